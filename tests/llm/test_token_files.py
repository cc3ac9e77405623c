import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fleetgauge.llm import direct_codes
from fleetgauge.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from fleetgauge.llm.texts import pack_token_ids, tokenizer_file
from fleetgauge.llm.token_files import TextEncoder, TokenFiles
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns


class ByteCountingFile:
    def __init__(self, ids):
        self.content = b"".join(direct_codes.encode(np.array(ids, np.uint32)))
        self.bytes_read = 0

    def read_at(self, size, offset):
        self.bytes_read += size
        return self.content[offset : offset + size]


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, BYTE_TOKENIZER])
def encoders(request):
    tokenizer_json = Path(tokenizer_file(request.param)).read_text(encoding="utf-8")
    return TextEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.integers(0, 3) | st.integers(0, 300) | st.integers(0, 2**32 - 1),
        max_size=200,
    )
)
def test_token_ids_round_trip(ids):
    codes = direct_codes.CodeFile(ByteCountingFile(ids))
    assert (
        codes.ids(0, len(ids)).tolist()
        == ids
        == [codes[position] for position in range(len(codes))]
    )


def test_large_file_is_compact_and_random_access_reads_few_bytes():
    rng = np.random.default_rng(0)
    ids = rng.zipf(1.3, 300_000) % 50_000
    file = ByteCountingFile(ids)
    codes = direct_codes.CodeFile(file)
    assert len(codes.levels) == 3 and 8 * len(file.content) < 9 * len(ids)
    for position in [
        0,
        511,
        512,
        65_536,
        len(ids) - 1,
        *rng.integers(len(ids), size=200).tolist(),
    ]:
        file.bytes_read = 0
        assert codes[position] == ids[position] and file.bytes_read < 150
        assert (
            codes.ids(position, min(700, len(ids) - position))
            == ids[position : position + 700]
        ).all()
    with pytest.raises(IndexError):
        codes.ids(len(ids), 1)
    with pytest.raises(ValueError):
        direct_codes.CodeFile(pa.BufferReader(b"some other kind of file"))


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.text() | st.text("aJÉßs '.,!?\n\u030c\u00a0\x1c<|>1", max_size=30),
        min_size=1,
        max_size=4,
    )
)
def test_cached_encoding_matches_reference_tokenizer(encoders, texts):
    encoder, reference_tokenizer = encoders
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert encoder.encode(pa.array(texts)).to_pylist() == expected


def test_writes_edge_case_documents_in_order_across_files(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(seed, 80) for seed in range(40)),
        prose(0, 30_000),
    ]
    rows = [(None, "nameless"), (-5, "a"), (-5, "a"), (-5, "b"), *enumerate(texts)]
    reference_tokenizer = Tokenizer.from_file(tokenizer_file(WORD_TOKENIZER))
    expected_ids = [
        [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for _, text in rows
    ]
    files = TokenFiles(spark, str(tmp_path / "token files"))
    files.write(
        with_conflicting_columns(documents(rows)),
        tokenizer_file(WORD_TOKENIZER),
        2,
        file_tokens=1000,
    )

    stored_df = files.checksums(files.read(files.documents())).orderBy("start")
    assert [
        (row.doc_id, row.start, row.token_ids, row.ids_crc32)
        for row in stored_df.collect()
    ] == [
        (doc_id, start, ids, zlib.crc32(pack_token_ids(ids)))
        for (doc_id, _), start, ids in zip(
            rows, accumulate(map(len, expected_ids), initial=0), expected_ids
        )
    ]
    assert len(list(tmp_path.rglob("*.dac"))) > 10


def test_handles_empty_input(spark, tmp_path):
    files = TokenFiles(spark, str(tmp_path))
    files.write(documents([]), tokenizer_file(WORD_TOKENIZER), 2)
    assert files.read(files.documents()).collect() == []
