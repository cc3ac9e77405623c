"""Tokenized corpus storage: directly addressable code (DAC) files plus a Parquet document index.

Tasks write directly to the shared file system, using file names that are unique per task attempt. A file is
visible only once the index references it, and Spark commits the index, so executor loss cannot corrupt the corpus.
"""

import json
import os
import re
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate, batched, chain, groupby
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, left, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from tokenizers import Tokenizer

from fleetgauge.files import Location
from fleetgauge.llm import direct_codes
from fleetgauge.llm.texts import make_worker_singleton, text_bytes
from fleetgauge.operators.joins import join_small_table
from fleetgauge.operators.sequences import running_sum, scan_by_range

INDEX_SCHEMA = "doc_id bigint, file string, offset bigint, n_tokens bigint"
CACHE_BYTES = 64 << 20
WORDS_PER_CALL = 100
ROWS_PER_READ = 500

# Config of a tokenizer that lowercases, drops whitespace and never merges letters with punctuation.
WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
LATIN_LETTERS = "[A-Za-zÀ-ÖØ-öø-ÿ]+"
PUNCTUATION = "[.,;:!?]+"

_IDS = pa.list_(pa.uint32())

EncodedDocument = tuple[int | None, np.ndarray]


class TextEncoder:
    """Encodes text arrays with the tokenizers library, without special tokens or truncation.

    If the tokenizer config guarantees that words are encoded independently, token ids are cached per word and
    only distinct cache misses are sent to the tokenizer. This produces the same ids many times faster.
    """

    def __init__(self, tokenizer_json: str):
        # Disable tokenizer parallelism because each task has a single core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        suffix = config["model"].get("end_of_word_suffix")
        self._by_word = (
            suffix
            and (config["normalizer"] or {}).get("normalizers") == WORD_NORMALIZERS
            and (config["pre_tokenizer"] or {}).get("pretokenizers") == WORD_SPLITTERS
            and all(
                re.fullmatch(r"<\S+>", token["content"])
                for token in config["added_tokens"]
            )
        )
        if self._by_word:
            self._word_ends = [
                token_id
                for token, token_id in config["model"]["vocab"].items()
                if token.endswith(suffix)
            ]
            self._forget()

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        return (
            _encode_by_segment(texts, self._encode_words)
            if self._by_word
            else self._encode_each(texts)
        )

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        """Encode words via the cache, first lowercasing Latin words and splitting off their trailing punctuation."""
        is_latin = pc.match_substring_regex(
            words, f"^{LATIN_LETTERS}(?:{PUNCTUATION})?$"
        )
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(words), PUNCTUATION, r" \0"
        )
        return _encode_by_segment(pc.if_else(is_latin, normalized, words), self._recall)

    def _recall(self, words: pa.StringArray) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > CACHE_BYTES:
            self._forget()
        # Build the hash table from the few requested words and probe it with the much larger cache.
        is_requested = pc.is_in(self._words, words)
        hits = self._words.filter(is_requested)
        hit_ids = self._ids.filter(is_requested)
        dict_encoded = pa.concat_arrays([hits, words]).dictionary_encode()
        misses = dict_encoded.dictionary[len(hits) :]
        is_alpha = pc.match_substring_regex(misses, f"^{LATIN_LETTERS}$")
        encoded = [
            self._encode_each(misses.filter(pc.invert(is_alpha))),
            self._encode_plain(misses.filter(is_alpha)),
        ]
        miss_ids = pa.concat_arrays(encoded).take(
            pc.sort_indices(pc.sort_indices(is_alpha))
        )
        self._words, self._ids = pa.concat_arrays(
            [self._words, misses]
        ), pa.concat_arrays([self._ids, miss_ids])
        return pa.concat_arrays([hit_ids, miss_ids]).take(
            dict_encoded.indices[len(hits) :]
        )

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array([], _IDS)

    def _encode_plain(self, words: pa.StringArray) -> pa.ListArray:
        """Batch-encode alphabetic words. Each has exactly one end-of-word token, which is used to split the output."""
        lines = [
            " ".join(batch) for batch in batched(words.to_pylist(), WORDS_PER_CALL)
        ]
        ids = np.fromiter(chain.from_iterable(self._library_ids(lines)), np.uint32)
        return pa.ListArray.from_arrays(
            np.append(0, np.flatnonzero(np.isin(ids, self._word_ends)) + 1), ids
        )

    def _encode_each(self, texts: pa.StringArray) -> pa.ListArray:
        return pa.array(self._library_ids(texts.to_pylist()), _IDS)

    def _library_ids(self, texts: list[str]) -> Iterator[list[int]]:
        for batch in batched(texts, WORDS_PER_CALL):
            yield from (
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            )


def _encode_by_segment(
    texts: pa.StringArray, encode: Callable[[pa.StringArray], pa.ListArray]
) -> pa.ListArray:
    """Split texts on whitespace, ``encode`` each distinct segment once, and concatenate the ids per text."""
    segments = pc.ascii_split_whitespace(texts)
    dict_encoded = segments.flatten().dictionary_encode()
    ids = encode(dict_encoded.dictionary).take(dict_encoded.indices)
    return pa.ListArray.from_arrays(ids.offsets.take(segments.offsets), ids.values)


class TokenFiles:
    """A write-once tokenized corpus stored in the directory ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._codes = Location(spark, path) / "codes"
        self._index = Location(spark, path) / "index"

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        eos_token_id: int,
        file_tokens: int = 1 << 24,
    ) -> None:
        """Write each document's untruncated token ids, followed by ``eos_token_id``, in ascending ``doc_id`` order.

        Null text is treated as empty and produces only the EOS token. Null ids sort first, ties are ordered by
        text, and duplicate rows are kept. Empty input produces an empty corpus. Other columns are not read.
        Output rolls over to a new file after the document that brings it to at least ``file_tokens`` tokens.
        """
        get_encoder = make_worker_singleton(
            self.spark, TextEncoder, Path(tokenizer_path).read_text(encoding="utf-8")
        )
        codes_uri = self._codes.uri
        eos = np.uint32(eos_token_id)

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            encoded_docs = (
                (doc_id, np.append(ids.values, eos))
                for batch in batches
                for doc_id, ids in zip(
                    batch["doc_id"].to_pylist(), get_encoder().encode(batch["text"])
                )
            )
            for file_number, documents in enumerate(
                _group_into_files(encoded_docs, file_tokens)
            ):
                yield _write_file(codes_uri, file_number, documents)

        self._codes.create_folder()
        text = make_valid_utf8(text_bytes().cast("string"))
        texts = docs.select(col("doc_id").cast("bigint"), text.alias("text"))
        # A text prefix spreads null or duplicate ids across partitions while keeping the sampled range bounds small.
        ordered = texts.repartitionByRange(
            "doc_id", left("text", lit(32))
        ).sortWithinPartitions("doc_id", "text")
        ordered.mapInArrow(write_files, INDEX_SCHEMA).write.parquet(self._index.path)

    def documents(self) -> DataFrame:
        """Return each ``doc_id`` with its ``file``, ``offset``, ``n_tokens`` and global token offset ``start``."""
        index = self.spark.read.schema(INDEX_SCHEMA).parquet(self._index.path)
        file_sizes = index.groupBy("file").agg(F.sum("n_tokens").alias("size"))
        file_ends = scan_by_range(file_sizes, [], ["file"], end=running_sum("size"))
        start = col("end") - col("size") + col("offset")
        return join_small_table(index, file_ends, ["file"], "inner", "offset").select(
            *index.columns, start.alias("start")
        )

    def read(self, ranges: DataFrame) -> DataFrame:
        """Add ``token_ids`` for arbitrary token ranges, each given by ``file``, ``offset`` and ``n_tokens``."""
        return self._with_ids(
            ranges, "token_ids", "array<bigint>", lambda ids: ids.astype(np.int64)
        )

    def checksums(self, ranges: DataFrame) -> DataFrame:
        """Add ``ids_crc32``, the CRC-32 of each range's token ids as little-endian uint32 values."""
        return self._with_ids(ranges, "ids_crc32", "bigint", zlib.crc32)

    def _with_ids(
        self,
        ranges: DataFrame,
        column: str,
        data_type: str,
        convert: Callable[[np.ndarray], Any],
    ) -> DataFrame:
        ranges = ranges.drop(column)
        codes_uri = self._codes.uri
        schema = ranges.withColumn(column, lit(None).cast(data_type)).schema
        arrow_type = to_arrow_type(schema[column].dataType)

        def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), ROWS_PER_READ):
                    rows = batch.slice(start, ROWS_PER_READ)
                    yield rows.append_column(
                        column,
                        pa.array(
                            map(convert, _read_token_ranges(codes_uri, rows)),
                            arrow_type,
                        ),
                    )

        return ranges.sortWithinPartitions("file", "offset").mapInArrow(
            read_ranges, schema
        )


def _group_into_files(
    encoded_docs: Iterable[EncodedDocument], file_tokens: int
) -> Iterator[list[EncodedDocument]]:
    documents, token_count = [], 0
    for doc_id, ids in encoded_docs:
        documents.append((doc_id, ids))
        token_count += len(ids)
        if token_count >= file_tokens:
            yield documents
            documents, token_count = [], 0
    if documents:
        yield documents


def _write_file(
    codes_uri: str, file_number: int, documents: list[EncodedDocument]
) -> pa.RecordBatch:
    """Write a task's next file and return its index rows. File names sort in corpus order."""
    file_name = f"{TaskContext.get().partitionId():08d}-{file_number:06d}-{uuid.uuid4().hex}.dac"
    doc_ids, token_arrays = zip(*documents)
    filesystem, root = fs.FileSystem.from_uri(codes_uri)
    with filesystem.open_output_stream(f"{root}/{file_name}") as file:
        file.writelines(direct_codes.encode(np.concatenate(token_arrays)))
    token_counts = list(map(len, token_arrays))
    columns = {
        "doc_id": pa.array(doc_ids, pa.int64()),
        "file": [file_name] * len(token_counts),
        "offset": list(accumulate(token_counts[:-1], initial=0)),
        "n_tokens": token_counts,
    }
    return pa.record_batch(columns)


def _read_token_ranges(codes_uri: str, ranges: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Yield each range's token ids. Contiguous ranges share a cumulative gap and are coalesced into one read."""
    filesystem, root = fs.FileSystem.from_uri(codes_uri)
    offsets = ranges["offset"].to_numpy()
    token_counts = ranges["n_tokens"].to_numpy()
    group_keys = zip(
        ranges["file"].to_pylist(), offsets + token_counts - np.cumsum(token_counts)
    )
    start_row = 0
    for (file_name, _), group in groupby(group_keys):
        ends = np.cumsum(token_counts[start_row : start_row + len(list(group))])
        with filesystem.open_input_file(f"{root}/{file_name}") as file:
            ids = direct_codes.CodeFile(file).ids(
                int(offsets[start_row]), int(ends[-1])
            )
        yield from np.split(ids, ends[:-1])
        start_row += len(ends)
