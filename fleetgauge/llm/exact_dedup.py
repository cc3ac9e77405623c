"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table that is bucketed and sorted by digest. Each new batch is aggregated to one row
per digest and repartitioned to match the buckets, so the sort-merge anti-join that finds new texts never
shuffles the index, regardless of its size. The new digests are then appended.
"""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, lower

from fleetgauge.files import Location
from fleetgauge.llm.texts import (
    select_by_identity,
    make_row_udf,
    row_identity,
    text_bytes,
)
from fleetgauge.operators.joins import salted_join
from fleetgauge.runtime import materialize, get_shuffle_partitions


class DigestIndex:
    """Persistent index mapping each text ``digest`` to the ``keep_id`` and ``batch`` of its canonical document.

    The index is stored in the directory ``path`` and does not support concurrent writers. ``buckets`` applies
    only when creating the index; it defaults to the session's shuffle partition count.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        index_dir = Location(spark, path)
        buckets_file = index_dir / "_buckets"
        if not buckets_file.exists():
            buckets_file.write_text(str(buckets or get_shuffle_partitions(spark)))
        self.spark = spark
        self.buckets = int(buckets_file.read_text())
        self.table = (
            f"digest_index_{hashlib.sha256(index_dir.uri.encode()).hexdigest()[:16]}"
        )
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self.table} (digest binary, keep_id bigint, batch string)
                USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS
                LOCATION :folder""",
            args={"folder": index_dir.qualified_path},
        )

    def close(self) -> None:
        """Drop the index table from the session catalog without deleting its files."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.table}")

    def entries(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table)

    def merge_join(self, df: DataFrame, how: str) -> DataFrame:
        """Join ``df`` with the index on ``digest`` using a bucketed sort-merge join."""
        return df.repartition(self.buckets, "digest").join(
            self.entries().hint("merge"), "digest", how
        )

    def append_unseen(self, entries: DataFrame) -> None:
        """Append the ``entries`` whose digest is not yet in the index. Expects one row per digest."""
        self.merge_join(
            entries.select("digest", "keep_id", "batch"), "left_anti"
        ).write.insertInto(self.table)


def find_exact_duplicates(docs: DataFrame, index: DigestIndex, batch: str) -> DataFrame:
    """Add ``docs`` to the index as ``batch`` and map each row to the canonical document for its text.

    Texts are compared after lowercasing A-Z; null is treated as empty. A text indexed by an earlier batch
    keeps its canonical document. Otherwise the largest ``doc_id`` is kept, and a null id only if there is
    no other. Rerunning a batch under the same name is idempotent and returns the same result.

    Returns one row per input row (none for empty input): ``doc_id``, ``keep_id``, ``group_size`` (rows in
    this batch with that text), ``kept``, ``text_sha256`` and ``identity``. Rows with the same id and text
    get the same result. Other input columns are not read.
    """
    digest_udf = make_row_udf(
        lambda text: hashlib.sha256(text.lower()).digest(), "binary"
    )
    digests = materialize(
        docs.select("doc_id", row_identity(), digest_udf(text_bytes()).alias("digest"))
    )
    groups = materialize(
        digests.groupBy("digest").agg(
            F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
        )
    )
    index.append_unseen(groups.withColumn("batch", lit(batch)))
    canonical_df = materialize(index.merge_join(groups.drop("keep_id"), "inner"))
    return salted_join(
        digests,
        canonical_df,
        ["digest"],
        "inner",
        spread_by="doc_id",
        sizes="group_size",
    ).select(
        "doc_id",
        "keep_id",
        "group_size",
        ((col("batch") == batch) & col("doc_id").eqNullSafe(col("keep_id"))).alias(
            "kept"
        ),
        lower(F.hex("digest")).alias("text_sha256"),
        "identity",
    )


def drop_exact_duplicates(docs: DataFrame, index: DigestIndex, batch: str) -> DataFrame:
    """Deduplicate ``docs`` using ``find_exact_duplicates``, returning one row per new text with all columns."""
    retained_df = find_exact_duplicates(docs, index, batch).filter("kept")
    # Rows with the same id may have texts that differ only in case, so keep one per digest.
    return select_by_identity(
        docs,
        retained_df.groupBy("text_sha256").agg(F.min("identity").alias("identity")),
    )
