"""Byte-level BPE with a backtracking encoder (no merge loop) and an offset-table decoder.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is *compatible*,
meaning that encoding the pair's text yields the same two tokens. The encoder greedily picks the longest
matching token compatible with the previous one, and backtracks when there is none. Each prefix of the text
has only one such sequence, so every match is tried at most once and encoding runs in linear time.

Token ids are packed into binary values as little-endian uint32, the layout that data loaders memory-map.
"""

import json
import re
import sys
from dataclasses import dataclass
from itertools import groupby
from pathlib import Path

import ahocorasick
import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from fleetgauge.llm.texts import (
    Memo,
    PackedMemo,
    pack_token_ids,
    make_chunked_row_udf,
    make_worker_singleton,
    text_bytes,
)

CACHED_PIECES = 800_000
# Only recent pieces are also cached as Python objects, which are faster to look up but use 4x the memory.
RECENT_PIECES = 80_000
CACHED_PAIRS = 300_000

# The regex engine checks ranges of these rare non-BMP characters one by one, and is 3x faster without them.
_ASTRAL = re.compile("[\U00010000-\U0010ffff]")


@dataclass(frozen=True)
class Vocabulary:
    """BPE vocabulary: token bytes by id, merge rules, special tokens and the pre-tokenization pattern."""

    tokens: list[bytes]
    merges: dict[tuple[int, int], int]
    special: dict[str, int]
    pattern: str

    @classmethod
    def from_file(cls, path: str) -> "Vocabulary":
        """Read a byte-level BPE tokenizer in the JSON format of the tokenizers library."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_plain = not (
            config["normalizer"]
            or model["end_of_word_suffix"]
            or model.get("ignore_merges")
        )
        if (
            not is_plain
            or pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer["add_prefix_space"]
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        ids = model["vocab"]
        merges = {
            (ids[left], ids[right]): ids[left + right]
            for left, right in model["merges"]
        }
        if sorted(set(merges.values())) != list(merges.values()):
            raise ValueError(f"the ids of {path} do not follow the order of its merges")
        special = {token["content"]: token["id"] for token in config["added_tokens"]}
        char_to_byte = _build_char_to_byte_map()
        id_to_bytes = {
            token: bytes(char_to_byte[char] for char in name)
            for name, token in ids.items()
        }
        id_to_bytes |= {token: name.encode() for name, token in special.items()}
        return cls(
            [id_to_bytes.get(token, b"") for token in range(max(id_to_bytes) + 1)],
            merges,
            special,
            _split_pattern(),
        )


class Encoder:
    def __init__(self, vocabulary: Vocabulary):
        self._lengths = [len(token) for token in vocabulary.tokens]
        self._merges = vocabulary.merges
        self._halves = {token: pair for pair, token in vocabulary.merges.items()}
        self._special = {
            name: pack_token_ids([token]) for name, token in vocabulary.special.items()
        }
        special_tokens = sorted(vocabulary.special, key=len, reverse=True)
        self._around_special = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        ).split
        self._any_text = re.compile(vocabulary.pattern)
        self._basic_text = re.compile(
            re.sub(f"{_ASTRAL.pattern}-{_ASTRAL.pattern}", "", vocabulary.pattern)
        )
        self._matcher = self._reversed_matcher(vocabulary)
        # The full pair-compatibility table would have billions of entries, so it is populated lazily.
        self._compatible = Memo(
            lambda pair: self._stay_apart(*pair, len(self._lengths)), CACHED_PAIRS
        )
        packed_cache = PackedMemo(self._encode_piece, CACHED_PIECES)
        self._encoded = Memo(lambda piece: packed_cache[piece.encode()], RECENT_PIECES)

    def encode(self, text: str) -> bytes:
        """Encode ``text`` as packed token ids. Each special token maps to its own id."""
        ids = []
        for segment in self._around_special(text):
            if segment in self._special:
                ids.append(self._special[segment])
            else:
                pattern = (
                    self._any_text if _ASTRAL.search(segment) else self._basic_text
                )
                ids.extend(map(self._encoded.__getitem__, pattern.findall(segment)))
        return b"".join(ids)

    def _encode_piece(self, data: bytes) -> bytes:
        matches_by_start = [[] for _ in data]
        for end, token in self._matcher.iter(data[::-1].decode("latin-1")):
            matches_by_start[~end].append(token)
        candidates = list(map(iter, matches_by_start))
        lengths = self._lengths
        compatible = self._compatible
        tokens, position = [], 0
        while position < len(data):
            for token in candidates[position]:
                if not tokens or compatible[tokens[-1], token]:
                    tokens.append(token)
                    position += lengths[token]
                    break
            else:
                position -= lengths[tokens.pop()]
        return pack_token_ids(tokens)

    def _reversed_matcher(self, vocabulary: Vocabulary) -> ahocorasick.Automaton:
        """Build an automaton that scans reversed text for the tokens starting at each byte, longest first."""
        special_ids = set(vocabulary.special.values())
        reachable = {
            token for token, length in enumerate(self._lengths) if length == 1
        } - special_ids
        for (left, right), token in self._merges.items():
            if (
                left in reachable
                and right in reachable
                and self._stay_apart(left, right, token)
            ):
                reachable.add(token)
        matcher = ahocorasick.Automaton()
        for token in reachable:
            matcher.add_word(vocabulary.tokens[token][::-1].decode("latin-1"), token)
        matcher.make_automaton()
        return matcher

    def _stay_apart(self, left: int, right: int, id_limit: int) -> bool:
        """Return True if no merge with an id below ``id_limit`` crosses the boundary between two tokens.

        Undoes the merges that built the tokens in reverse order. At each step, the two tokens adjacent to
        the boundary must not have a higher-priority merge of their own.
        """
        while self._merges.get((left, right), id_limit) >= id_limit:
            if left in self._halves and (left > right or right not in self._halves):
                id_limit, left = left, self._halves[left][1]
            elif right in self._halves:
                # Equal-rank merges apply left to right, so the merge across the boundary would win a tie.
                id_limit = right + 1
                right = self._halves[right][0]
            else:
                return True
        return False


class Decoder:
    """Decodes token ids using a contiguous array of token bytes and a table of start offsets."""

    def __init__(self, vocabulary: Vocabulary):
        self._bytes = np.frombuffer(b"".join(vocabulary.tokens), np.uint8)
        self._unknown = len(vocabulary.tokens)
        self._offsets = np.cumsum([0, *map(len, vocabulary.tokens), 0])

    def decode(self, packed_ids: bytes) -> str:
        ids = np.minimum(np.frombuffer(packed_ids, "<u4"), self._unknown)
        starts = self._offsets[ids]
        lengths = self._offsets[ids + 1] - starts
        shifts = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
        return (
            self._bytes[shifts + np.arange(len(shifts))]
            .tobytes()
            .decode(errors="replace")
        )


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each document into a ``token_ids`` column, replacing any existing column of that name.

    Null text is treated as empty and yields no ids. No tokens are added or truncated. Duplicate rows get
    the same encoding, and empty input returns an empty DataFrame.
    """
    get_encoder = make_worker_singleton(docs.sparkSession, Encoder, vocabulary)
    encode_udf = make_chunked_row_udf(
        lambda text: get_encoder().encode(text.decode(errors="replace")), "binary"
    )
    return docs.withColumn("token_ids", encode_udf(text_bytes()))


def decode_documents(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` text column, replacing any existing column of that name.

    Null ids decode to an empty string. Unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    get_decoder = make_worker_singleton(df.sparkSession, Decoder, vocabulary)
    decode_udf = make_chunked_row_udf(
        lambda ids: get_decoder().decode(ids or b""), "string"
    )
    return df.withColumn("decoded", decode_udf("token_ids"))


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Apply the equivalent of ``encode_documents`` then ``decode_documents`` in a single Python UDF."""
    get_codec = make_worker_singleton(
        docs.sparkSession, lambda vocab: (Encoder(vocab), Decoder(vocab)), vocabulary
    )

    def round_trip(text: bytes) -> tuple[bytes, str]:
        encoder, decoder = get_codec()
        ids = encoder.encode(text.decode(errors="replace"))
        return ids, decoder.decode(ids)

    result_col = make_chunked_row_udf(
        round_trip, "struct<token_ids binary, decoded string>"
    )(text_bytes())
    nested_df = docs.drop("token_ids", "decoded").select(
        struct("*").alias("row"), result_col.alias("both")
    )
    return nested_df.select("row.*", "both.*")


def _build_char_to_byte_map() -> dict[str, int]:
    """Map tokenizer characters to bytes. Printable bytes represent themselves; others use code points from 256."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
    ]
    non_printable = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + n): byte for n, byte in enumerate(non_printable)
    }


def _split_pattern() -> str:
    """Build the pre-tokenization regex. BPE merges apply only within the pieces it matches."""
    letter, digit, space = map(_character_class, (r"\p{L}", r"\p{N}", r"\s"))
    return (
        f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{digit}]+| ?[^{space}{letter}{digit}]+"
        f"|[{space}]+(?![^{space}])|[{space}]+"
    )


def _character_class(name: str) -> str:
    """Return the ranges of a Unicode class according to the tokenizers library, which lacks the newest characters."""
    candidates = "".join(
        regex.findall(name, "".join(map(chr, range(sys.maxunicode + 1))))
    )
    runs = Split(Regex(f"{name}+"), "removed", invert=True).pre_tokenize_str(candidates)
    class_chars = "".join(run for run, _ in runs)
    ranges = (
        list(run)
        for _, run in groupby(
            enumerate(class_chars), lambda item: ord(item[1]) - item[0]
        )
    )
    return "".join(f"{re.escape(run[0][1])}-{re.escape(run[-1][1])}" for run in ranges)
