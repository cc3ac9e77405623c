"""Predefined corpus audit queries. Each applies one operator to a whole table and returns row-level results.

The data directory holds ``documents``, ``labels``, ``pages`` and ``embeddings`` as ``<table>.parquet``. Texts and
token ids are reported as digests, so that two runs or two systems can be compared cheaply.
"""

from contextlib import closing

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    regexp_extract_all,
    sha2,
    size,
)

from fleetgauge.llm import bpe, licenses, mixing, url_filter
from fleetgauge.llm.exact_dedup import DigestIndex, find_exact_duplicates
from fleetgauge.llm.neighbours import nearest_neighbours
from fleetgauge.llm.simhash import find_near_duplicates
from fleetgauge.llm.substrings import remove_repeated_spans
from fleetgauge.llm.texts import WORD_PATTERN, tokenizer_file
from fleetgauge.llm.token_files import TokenFiles
from fleetgauge.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from fleetgauge.runtime import configure_session, new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
SOURCE_WEIGHTS = (5, 2, 1)
LABEL_FOLDS = 5
QUERY_ID_MODULUS = 20
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    configure_session(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out for evaluation."""
    return crc32(col("doc_id").cast("string")) % LABEL_FOLDS == 0


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def byte_vocabulary() -> bpe.Vocabulary:
    return bpe.Vocabulary.from_file(tokenizer_file(BYTE_TOKENIZER))


def build_mix_config(docs: DataFrame) -> mixing.MixConfig:
    return mixing.MixConfig(mixing.assign_round_robin_weights(docs, SOURCE_WEIGHTS))


def new_digest_index(spark: SparkSession) -> DigestIndex:
    return DigestIndex(spark, new_scratch_path(spark, "digest_index"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    return find_near_duplicates(read_table(spark, data_dir, "documents")).drop(
        "identity", "keeper"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % QUERY_ID_MODULUS == 0)
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.encode_and_decode(docs, byte_vocabulary()).select(
        "doc_id", *token_digests()
    )


def token_digests() -> list[Column]:
    return [
        (length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL. URLs matched by the listed rules serve as labels to mine rules for the rest."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    listed_rules = url_filter.create_listed_rules(spark, URL_RULES)
    mined_rules = url_filter.mine_url_rules(
        url_filter.apply_listed_rules(pages, listed_rules)
    )
    return url_filter.classify_urls(pages, listed_rules, mined_rules).drop("url")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words removed by substring deduplication, and a digest of the rest."""
    cleaned = remove_repeated_spans(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    remaining_text = concat_ws(" ", regexp_extract_all("text", lit(WORD_PATTERN), 0))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2(remaining_text, 256).alias("kept_sha256")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it is in the holdout set."""
    scored = score_toxicity(
        read_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    predicted = (col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group, using a new digest index."""
    docs = read_table(spark, data_dir, "documents")
    with closing(new_digest_index(spark)) as index:
        return find_exact_duplicates(docs, index, batch="documents").drop("identity")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels, with exact matches of the core licenses reported separately."""
    scanned = licenses.scan_licenses(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    core_phrases = [notice.phrase for notice in licenses.CORE_NOTICES]
    core_matches = F.filter(
        "matches",
        lambda match: (match["edits"] == 0) & match["phrase"].isin(core_phrases),
    )
    return scanned.select(
        "doc_id",
        "n_words",
        size(core_matches).cast("bigint").alias("n_base"),
        array_min(core_matches["word"]).alias("first_word"),
        array_max(core_matches["word"]).alias("last_word"),
        array_join(licenses.distinct_labels(core_matches), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, and read back each document's offset, length and checksum."""
    docs = read_table(spark, data_dir, "documents")
    files = TokenFiles(spark, new_scratch_path(spark, "token_files"))
    files.write(docs, tokenizer_file(WORD_TOKENIZER), END_OF_DOCUMENT)
    return files.checksums(files.documents()).select(
        "doc_id", "start", "n_tokens", "ids_crc32"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the weighted mix, with its source's size and target."""
    docs = read_table(spark, data_dir, "documents")
    sampled_words = (col("size") * col("copies")).alias("taken")
    plan = mixing.plan_mix(docs, build_mix_config(docs))
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )
