"""Toxicity classification based on compression distance.

One Zstandard dictionary is trained on toxic text and one on non-toxic text. Each window of a document is
compressed with both, and is flagged if the toxic dictionary saves enough bytes. That threshold, and the
logistic regression that maps flagged windows to a probability, are calibrated on documents held out from
dictionary training.

Two preprocessing steps make the small saving from a toxic word measurable. First, each word is hashed to
8 bytes before compression, so short and long words have equal weight and substrings do not match. Second,
each dictionary is trained only on the discriminative words of its class, because vocabulary shared by both
classes would otherwise fill both dictionaries and mask the signal.
"""

from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetgauge.llm.texts import (
    normalize_text,
    make_row_udf,
    make_worker_singleton,
    hash_ngrams,
    text_bytes,
    hash_words,
)
from fleetgauge.runtime import materialize

CODE_BYTES = 8
CALIBRATION_FOLDS = 4
# Bottom-k sketch: texts that share half of their smallest word n-gram hashes are near-duplicates.
SKETCH_WORDS, SKETCH_SIZE = 8, 6
# A word is discriminative for a class if it is this many times more likely to occur in that class's documents.
MIN_LIFT = 20
# Cap the words each document can vote for, so a shared passage cannot get all of its words selected.
VOTES_PER_DOCUMENT = 8
# The trainer fails on too few samples regardless of length, so long ones are split to give at least this many.
MIN_TRAINING_SAMPLES = 8
# Zstandard stores a window uncompressed unless it shrinks; padding ensures every match affects the output size.
PADDING = bytes(24)

_NO_WORD = b"\xff" * CODE_BYTES
_MODEL_SCHEMA = """
    dictionaries struct<toxic binary, ordinary binary, window_words bigint>,
    min_saving bigint, weights array<double>"""


@dataclass(frozen=True)
class Dictionaries:
    toxic: bytes
    ordinary: bytes
    window_words: int


@dataclass(frozen=True)
class ToxicityModel:
    dictionaries: Dictionaries
    min_saving: int
    weights: tuple[float, ...]

    def probability(self, savings: np.ndarray) -> float:
        return float(_sigmoid(_features(savings, self.min_saving) @ self.weights))


class WindowCompressor:
    """Compresses the windows of a text with both dictionaries."""

    def __init__(self, dictionaries: Dictionaries):
        self._toxic = self._compressor(dictionaries.toxic).compress
        self._ordinary = self._compressor(dictionaries.ordinary).compress
        self._window_bytes = dictionaries.window_words * CODE_BYTES

    def savings(self, codes: np.ndarray) -> np.ndarray:
        """Return the bytes saved per window by the toxic dictionary relative to the non-toxic one."""
        stream, size = codes.tobytes(), self._window_bytes
        windows = (
            PADDING + stream[start : start + size] + PADDING
            for start in range(0, len(stream), size)
        )
        return np.array(
            [
                len(self._ordinary(window)) - len(self._toxic(window))
                for window in windows
            ]
        )

    @staticmethod
    def _compressor(content: bytes) -> zstandard.ZstdCompressor:
        # The fast strategy with a target length disables literal compression, so only matches affect the size.
        params = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_FAST,
            target_length=1,
            min_match=7,
            hash_log=18,
            window_log=17,
        )
        # Load as raw content, since a trained dictionary's entropy tables would favour it on every window.
        dictionary = zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=params)
        return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 6000,
    sample_bytes: int = 20 << 20,
    window_words: int = 16,
    dictionary_bytes: int = 32 << 10,
) -> ToxicityModel:
    """Train a toxicity model on the ``docs`` labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    The model is fitted in a single task on a pseudo-random stratified sample of at most ``sample_rows``
    documents and ``sample_bytes`` of text per class, weighted by class size. Labels with a null id or
    value are ignored, and duplicate ids take the maximum label. Without toxic examples, the model
    classifies everything as non-toxic.
    """
    sample_df, class_sizes = _stratified_sample(docs, labels, sample_rows)

    def fit(batches: Iterable[pa.RecordBatch]) -> ToxicityModel:
        documents, classes = _select_within_budget(batches, sample_bytes)
        sample_weights = class_sizes[classes] / np.bincount(classes)[classes]
        return _fit(
            documents, classes == 1, sample_weights, window_words, dictionary_bytes
        )

    schema = StructType.fromDDL(_MODEL_SCHEMA)

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_pylist(
            [asdict(fit(batches))], to_arrow_schema(schema)
        )

    model_row = sample_df.mapInArrow(fit_partition, schema).first()
    if model_row is None:
        # Spark runs no task for a sample that it knows to be empty.
        return fit([])
    return ToxicityModel(
        Dictionaries(*model_row.dictionaries),
        model_row.min_saving,
        tuple(model_row.weights),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 to ``docs``, replacing any existing column of that name.

    The score depends only on the text and covers all of its windows. Null text is treated as empty, and
    text without words scores low. Duplicate rows get the same score, and empty input gives empty output.
    """
    get_compressor = make_worker_singleton(
        docs.sparkSession, WindowCompressor, model.dictionaries
    )
    score_udf = make_row_udf(
        lambda text: model.probability(get_compressor().savings(_codes(text))), "double"
    )
    return docs.withColumn("score", score_udf(text_bytes()))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, with all columns unchanged."""
    scored_df = score_toxicity(docs.select("text", struct("*").alias("row")), model)
    return scored_df.where(col("score") < threshold).select("row.*")


def _codes(text: bytes) -> np.ndarray:
    return hash_words(normalize_text(text).split())


def _stratified_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> tuple[DataFrame, np.ndarray]:
    """Return up to ``max_rows`` documents per class in one hash-ordered partition, and both class sizes."""
    labels_df = labels.select("doc_id", col("toxic").cast("int")).where(
        col("toxic").isin(0, 1)
    )
    labels_df = labels_df.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    matched_df = materialize(
        labels_df.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    class_sizes = matched_df.agg(
        *(count_if(col("toxic") == label) for label in (0, 1))
    ).first()
    id_hash = xxhash64("doc_id")
    neg_df, pos_df = (
        matched_df.where(col("toxic") == label).orderBy(id_hash).limit(max_rows)
        for label in (0, 1)
    )
    joined_df = docs.select("doc_id", text_bytes().alias("text")).join(
        broadcast(neg_df.union(pos_df)), "doc_id"
    )
    sample_df = joined_df.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    return sample_df.repartition(1).sortWithinPartitions(id_hash), np.array(class_sizes)


def _select_within_budget(
    batches: Iterable[pa.RecordBatch], size: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the word hashes and class of each text that fits within a per-class budget of ``size`` bytes.

    Near-duplicates of an earlier text are skipped, as they would make its rare words look discriminative.
    """
    documents = []
    classes = []
    remaining_bytes = [size, size]
    seen_hashes = [set(), set()]
    for batch in batches:
        for text, label in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
            codes = _codes(text)
            sketch = set(
                np.unique(hash_ngrams(codes, SKETCH_WORDS))[:SKETCH_SIZE].tolist()
            )
            if (
                len(text) <= remaining_bytes[label]
                and 2 * len(sketch & seen_hashes[label]) < SKETCH_SIZE
            ):
                remaining_bytes[label] -= len(text)
                seen_hashes[label] |= sketch
                documents.append(codes)
                classes.append(label)
    return documents, np.array(classes, int)


def _fit(
    documents: list[np.ndarray],
    is_toxic: np.ndarray,
    sample_weights: np.ndarray,
    window_words: int,
    size: int,
) -> ToxicityModel:
    def train_dictionaries(train_mask: np.ndarray) -> Dictionaries:
        pos, neg = (
            [documents[i] for i in np.flatnonzero(train_mask & mask)]
            for mask in (is_toxic, ~is_toxic)
        )
        return Dictionaries(
            _train_dictionary(pos, neg, size),
            _train_dictionary(neg, pos, size),
            window_words,
        )

    folds = np.arange(len(documents)) % CALIBRATION_FOLDS
    compressors = [
        WindowCompressor(train_dictionaries(folds != fold))
        for fold in range(CALIBRATION_FOLDS)
    ]
    savings = [
        compressors[fold].savings(codes) for fold, codes in zip(folds, documents)
    ]
    return ToxicityModel(
        train_dictionaries(folds >= 0), *_calibrate(savings, is_toxic, sample_weights)
    )


def _train_dictionary(
    class_docs: list[np.ndarray], other_docs: list[np.ndarray], size: int
) -> bytes:
    """Train a dictionary on the words that distinguish ``class_docs`` from ``other_docs``."""
    selected = _select_discriminative_words(class_docs, other_docs)
    filtered = (
        np.array([code for code in codes.tolist() if code in selected], np.uint64)
        for codes in class_docs
    )
    step = max(size // (MIN_TRAINING_SAMPLES * CODE_BYTES), 1)
    samples = [
        codes[start : start + step].tobytes()
        for codes in filtered
        for start in range(0, len(codes), step)
    ]
    if sum(map(len, samples)) <= size:
        # Too little data to train on, and all of it fits, so fall back to a raw-content dictionary.
        return np.array(sorted(selected), np.uint64).tobytes() or _NO_WORD
    return zstandard.train_dictionary(
        size, samples, k=CODE_BYTES, d=CODE_BYTES, level=1, split_point=1.0
    ).as_bytes()


def _select_discriminative_words(
    class_docs: list[np.ndarray], other_docs: list[np.ndarray]
) -> set[int]:
    """Greedily select words with a much higher document frequency in ``class_docs``, by descending lift."""
    words, doc_indices = _postings(class_docs)
    other_words, _ = _postings(other_docs)
    vocabulary, starts, counts = np.unique(words, return_index=True, return_counts=True)
    other_counts = np.searchsorted(other_words, vocabulary, "right") - np.searchsorted(
        other_words, vocabulary
    )
    lift = counts / max(len(class_docs), 1) * (len(other_docs) + 1) / (other_counts + 1)
    candidates = np.flatnonzero((lift >= MIN_LIFT) & (counts > 1))
    vote_counts = np.zeros(len(class_docs), int)
    selected = set()
    for word_idx in candidates[np.argsort(-lift[candidates], kind="stable")]:
        posting_list = doc_indices[
            starts[word_idx] : starts[word_idx] + counts[word_idx]
        ]
        if np.count_nonzero(vote_counts[posting_list] < VOTES_PER_DOCUMENT) > 1:
            selected.add(int(vocabulary[word_idx]))
            vote_counts[posting_list] += 1
    return selected


def _postings(documents: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (word hash, document index) pairs as two parallel arrays, sorted by word hash."""
    distinct = [np.unique(codes) for codes in documents]
    words = np.concatenate([np.empty(0, np.uint64), *distinct])
    order = np.argsort(words)
    return (
        words[order],
        np.repeat(np.arange(len(distinct)), [len(codes) for codes in distinct])[order],
    )


def _features(savings: np.ndarray, min_saving: int) -> np.ndarray:
    num_flagged = np.count_nonzero(savings >= min_saving)
    num_windows = len(savings)
    return np.array(
        [
            1.0,
            np.log1p(num_flagged),
            np.log1p(num_windows),
            np.sqrt(num_flagged / max(num_windows, 1)),
        ]
    )


def _calibrate(
    savings: list[np.ndarray], is_toxic: np.ndarray, weights: np.ndarray
) -> tuple[int, tuple[float, ...]]:
    """Return the window flagging threshold and logistic coefficients that minimize the weighted log loss."""
    # Add a synthetic example that labels text without words as non-toxic.
    savings, is_toxic, weights = (
        [*savings, np.empty(0)],
        np.append(is_toxic, False),
        np.append(weights, 1.0),
    )
    candidates = []
    for min_saving in range(1, CODE_BYTES):
        features = np.array(
            [_features(doc_savings, min_saving) for doc_savings in savings]
        )
        coefs = _logistic_regression(features, is_toxic, weights / weights.mean())
        loss = weights @ np.logaddexp(0, np.where(is_toxic, -1, 1) * (features @ coefs))
        candidates.append((loss, min_saving, tuple(coefs.tolist())))
    return min(candidates)[1:]


def _logistic_regression(
    features: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    l2_penalty: float = 0.1,
    num_iterations: int = 30,
) -> np.ndarray:
    """Fit a logistic regression by Newton's method. The L2 penalty keeps the result finite for separable classes."""
    coefs = np.zeros(features.shape[1])
    for _ in range(num_iterations):
        probs = _sigmoid(features @ coefs)
        gradient = features.T @ (weights * (probs - labels)) + l2_penalty * coefs
        hessian = (
            features.T * (weights * probs * (1 - probs))
        ) @ features + l2_penalty * np.eye(len(coefs))
        coefs -= np.linalg.solve(hessian, gradient)
    return coefs


def _sigmoid(value: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -value))
