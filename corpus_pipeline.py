"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory, and processes the full
output of the previous stage. All but the last return rows of ``docs`` with their columns unchanged. Null text
is treated as empty, and empty input produces empty output; see each operator for other edge cases.
"""

import argparse
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.files import ScratchFolder
from fleetgauge.llm import queries
from fleetgauge.llm.bpe import encode_and_decode
from fleetgauge.llm.exact_dedup import drop_exact_duplicates
from fleetgauge.llm.mixing import mix_sources
from fleetgauge.llm.simhash import drop_near_duplicates
from fleetgauge.llm.toxicity import drop_toxic
from fleetgauge.runtime import build_session, new_scratch_path, write_and_reload


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus's labelled documents."""
    return drop_toxic(docs, queries.toxicity_model(spark, sf_dir))


def dedup_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping one row with the largest id."""
    with closing(queries.new_digest_index(spark)) as index:
        return drop_exact_duplicates(docs, index, batch="documents")


def dedup_near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates with SimHash, keeping one row with the smallest id per cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents (up to 3x) to match each source's target share of words."""
    return mix_sources(docs, queries.build_mix_config(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, token count, token digest and decoded-text digest."""
    encoded = encode_and_decode(
        docs.select("doc_id", "source", "text"), queries.byte_vocabulary()
    )
    return encoded.select("doc_id", *queries.token_digests(), "source", "token_ids")


STAGES = [
    ("toxicity", filter_toxic),
    ("exact_dedup", dedup_exact),
    ("near_dedup", dedup_near),
    ("mixing", mix),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to Parquet for the next stage.

    Only the final result is retained, in the new directory ``output`` or, by default, the shared scratch directory.
    """
    *intermediate_stages, (last_name, last_stage) = STAGES
    docs = queries.read_table(spark, sf_dir, "documents")
    with ScratchFolder(spark, "pipeline") as scratch:
        for name, stage in intermediate_stages:
            docs = scratch.table(stage(spark, docs, sf_dir), name)
        return write_and_reload(
            last_stage(spark, docs, sf_dir),
            output or new_scratch_path(spark, last_name),
        )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a tokenized training mix."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args()
    run(build_session(), args.corpus, args.output)
