import random
import sys
from collections import Counter
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fleetgauge.llm import bpe
from fleetgauge.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from fleetgauge.llm.texts import Memo, PackedMemo, pack_token_ids, tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_row_counts,
    documents,
    preserves_conflicting_columns,
    prose,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.from_file(tokenizer_file(BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_file(BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return bpe.Encoder(vocabulary)


@pytest.fixture(scope="module")
def decoder(vocabulary):
    return bpe.Decoder(vocabulary)


@settings(deadline=None, max_examples=500, database=None)
@given(st.text() | st.text("aaeinrst '.=-\n0", max_size=80))
def test_encode_matches_reference_tokenizer(encoder, library, text):
    assert encoder.encode(text) == pack_token_ids(
        library.encode(text, add_special_tokens=False).ids
    )


def test_encode_matches_reference_tokenizer_across_unicode_planes(encoder, library):
    text = "".join(
        f"{chr(code_point)}'s "
        for code_point in range(0, 0x34000, 7)
        if not 0xD800 <= code_point < 0xE000
    )
    assert encoder.encode(text) == pack_token_ids(library.encode(text).ids)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 300) | st.integers(50_000, 50_300)))
def test_decode_matches_reference_tokenizer(decoder, library, ids):
    assert decoder.decode(pack_token_ids(ids)) == library.decode(
        ids, skip_special_tokens=False
    )


@pytest.mark.parametrize("seed", range(20))
def test_backtracking_matches_naive_bpe_for_random_merges(seed):
    rng = random.Random(seed)
    tokens, merges = [b"a", b"b"], {}
    while len(tokens) < 25:
        left, right = rng.choices(range(len(tokens)), k=2)
        if (merged := tokens[left] + tokens[right]) not in tokens and len(merged) < 7:
            merges[left, right] = len(tokens)
            tokens.append(merged)
    encoder = bpe.Encoder(bpe.Vocabulary(tokens, merges, {}, ".+"))
    for _ in range(50):
        ids = rng.choices([0, 1], k=30)
        text = b"".join(tokens[token] for token in ids).decode()
        while candidates := [
            (merges[pair], pos)
            for pos, pair in enumerate(pairwise(ids))
            if pair in merges
        ]:
            token, pos = min(candidates)
            ids[pos : pos + 2] = [token]
        assert encoder.encode(text) == pack_token_ids(ids)


def test_edge_case_documents_round_trip(vocabulary, library):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, prose(1, 50_000), "a" * 200_001]),
        (None, "nameless"),
        (3, "one"),
    ]
    docs_df = with_conflicting_columns(documents(rows)).selectExpr(
        "*", "1 AS token_ids", "2 AS decoded"
    )
    expected = Counter(
        (doc_id, pack_token_ids(library.encode(text or "").ids), text or "")
        for doc_id, text in rows
    )
    two_step_df = bpe.decode_documents(
        bpe.encode_documents(docs_df, vocabulary), vocabulary
    )
    for result_df in (bpe.encode_and_decode(docs_df, vocabulary), two_step_df):
        assert (
            collect_row_counts(result_df, "doc_id", "token_ids", "decoded") == expected
        )
        assert preserves_conflicting_columns(result_df)


def test_handles_null_token_ids_and_empty_input(spark, vocabulary):
    assert (
        bpe.decode_documents(spark.sql("SELECT binary(NULL) AS token_ids"), vocabulary)
        .first()
        .decoded
        == ""
    )
    assert bpe.encode_and_decode(documents([]), vocabulary).collect() == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.from_file(tokenizer_file(WORD_TOKENIZER))


def test_memo_respects_size_limit():
    memo = Memo(str.upper, limit=3)
    assert [memo[key] for key in [*"abcdea", "x" * 100]] == [*"ABCDEA", "X" * 100]
    assert memo.keys() == {"d", "e", "a"}


def test_encoder_cache_limits_retained_objects(encoder):
    blocks_before = sys.getallocatedblocks()
    for batch in range(250):
        encoder.encode("".join(f" {batch}{number:03}" for number in range(1_000)))
    assert sys.getallocatedblocks() - blocks_before < 450_000


def test_packed_memo_handles_slot_collisions_and_oversized_entries():
    cache_misses = []
    memo = PackedMemo(lambda key: cache_misses.append(key) or key + b"!", slots=1)
    keys = [b"", b"ab", b"ab", b"a", b"ab", b"x" * 300, b"ab", b"\0"]
    assert [memo[key] for key in keys] == [key + b"!" for key in keys]
    assert cache_misses == [b"", b"ab", b"a", b"ab", b"x" * 300, b"\0"]


def test_sliced_output_batches_align_with_input_rows(spark, vocabulary, library):
    docs_df = spark.range(300, numPartitions=1).selectExpr(
        "concat('text ', id) AS text"
    )
    for row in bpe.encode_and_decode(docs_df, vocabulary).collect():
        assert (row.token_ids, row.decoded) == (
            pack_token_ids(library.encode(row.text).ids),
            row.text,
        )
