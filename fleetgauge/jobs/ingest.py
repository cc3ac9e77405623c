"""Ingest exported files into the typed tables that ``Telemetry`` reads.

Each run processes the files that have arrived since the previous run. Writes are idempotent: every table
skips batches or polls it already contains, so retrying an interrupted batch writes only the missing data.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    nullif,
    struct,
    to_date,
    when,
    zeroifnull,
)

from fleetgauge.functions.columns import is_true, explode_structs
from fleetgauge.functions.numbers import is_finite
from fleetgauge.functions.paths import is_counter_path
from fleetgauge.jobs.workspace import Workspace
from fleetgauge.operators.extents import Extent
from fleetgauge.operators.joins import join_small_table
from fleetgauge.operators.polls import POLL_KEYS
from fleetgauge.runtime import run_in_parallel, materialize, create_empty_df
from fleetgauge.sources.exports import read_counter_files, read_poll_files
from fleetgauge.sources.schemas import POLL_TABLES, get_schema
from fleetgauge.streaming.feed import foreach_batch_writer, run_streams

_SAMPLE_COLUMNS = ["server", "ts", "path", "instance_name", "cooked_value"]
_OUTCOME_SCHEMA = "outcome string, row_count bigint, last_received timestamp"


def _rejection_reason() -> Column:
    """Return the reason a sample is rejected, or null if it is valid."""
    has_required_fields = (
        col("server").isNotNull()
        & col("ts").isNotNull()
        & col("received_at").isNotNull()
    )
    return (
        when(col("unreadable").isNotNull() | ~has_required_fields, "unreadable")
        .when(~is_true(is_counter_path("path")), "bad_path")
        .when(~is_true(is_finite("cooked_value")), "bad_value")
    )


def _deduplicate_with_counts(rows: DataFrame) -> DataFrame:
    """Deduplicate samples, counting occurrences in ``copies``. Rejected samples are deduplicated per ``file``.

    Partitioning by series and day keeps repeated names together. Partitioned by sample, they would compress
    poorly in the shuffle, the stored batch and the history table. Unreadable lines are partitioned by their text.
    """
    rejected_file = when(col("reason").isNotNull(), col("file"))
    with_day = rows.withColumns({"file": rejected_file, "day": to_date("ts")})
    repartitioned = with_day.repartition("server", "path", "day", "unreadable")
    deduplicated = repartitioned.groupBy(
        *_SAMPLE_COLUMNS, "reason", "unreadable", "file", "day"
    ).agg(
        F.min("received_at").alias("received_at"),
        F.max("received_at").alias("last_received"),
        count("*").alias("copies"),
    )
    return deduplicated.drop("day")


class CounterIngest:
    """Ingest counter files into ``counter_samples``, quarantining invalid rows and dropping duplicates."""

    def __init__(self, out: Workspace):
        self._work = out / "counter_ingest"
        self.samples = out.history("counter_samples.parquet", "ts")
        self.quarantine = self._work.history("quarantine", "ts")
        self._tally = self._work.history("tally")

    def run(self, folder: str) -> None:
        rows = read_counter_files(self._work.spark, folder).withColumns(
            {
                "instance_name": nullif("instance_name", lit("")),
                "reason": _rejection_reason(),
            }
        )
        run_streams(
            [
                foreach_batch_writer(
                    rows, self._work, self._load, condense=_deduplicate_with_counts
                )
            ]
        )

    def report(self) -> DataFrame:
        """Return the row count and latest received time per server, day and outcome."""
        if not self._tally.exists():
            return create_empty_df(
                self._work.spark, f"server string, day date, {_OUTCOME_SCHEMA}"
            )
        rejected = self.quarantine.read().select(
            "server", to_date("ts"), "reason", "copies", "last_received"
        )
        return self._sum_up(self._tally.read().union(rejected))

    def _load(self, rows: DataFrame, batch_id: int) -> None:
        is_valid = col("reason").isNull()
        flagged = self._mark_new(rows.filter(is_valid), batch_id)
        new_samples = flagged.filter(col("new") == 1).select(
            *_SAMPLE_COLUMNS, "received_at"
        )
        outcomes = [
            struct(lit("stored"), "new", "received_at"),
            struct(lit("repeat"), col("copies") - col("new"), "last_received"),
        ]
        outcome_counts = flagged.select(
            "server",
            to_date("ts").alias("day"),
            explode_structs(outcomes, _OUTCOME_SCHEMA),
        )
        run_in_parallel(
            self._work.spark,
            lambda: self.samples.write(new_samples, batch_id),
            lambda: self.quarantine.write(rows.filter(~is_valid), batch_id),
            lambda: self._tally.write(
                self._sum_up(outcome_counts.filter(col("row_count") > 0)), batch_id
            ),
        )

    def _mark_new(self, samples: DataFrame, batch_id: int) -> DataFrame:
        """Set ``new`` to 0 if an earlier batch stored the sample, and to 1 otherwise."""
        loads = self.samples.loads()
        previous_loads = loads[:-1] if self.samples.last_batch() == batch_id else loads
        if not previous_loads:
            return samples.withColumn("new", lit(1))
        # A struct join key makes the comparison null-safe for instance names.
        join_key = struct(_SAMPLE_COLUMNS).alias("sample")
        stored = self.samples.read_loads(previous_loads, Extent(samples, "ts").days)
        existing_keys = stored.select(join_key, lit(0).alias("new"))
        flagged = (
            samples.select("*", join_key)
            .join(existing_keys, "sample", "left")
            .fillna({"new": 1})
        )
        return materialize(flagged.drop("sample"))

    @staticmethod
    def _sum_up(outcome_counts: DataFrame) -> DataFrame:
        return outcome_counts.groupBy("server", "day", "outcome").agg(
            F.sum("row_count").alias("row_count"),
            F.max("last_received").alias("last_received"),
        )


class PollIngest:
    """Ingest JSON poll exports into the five poll tables and a register, quarantining malformed lines.

    The register lists every completed poll, which distinguishes an empty poll from a missing one.
    """

    def __init__(self, out: Workspace):
        self._work = out / "poll_ingest"
        self.tables = {
            name: out.history(f"{name}.parquet", "collected_at") for name in POLL_TABLES
        }
        self.register = self._work.history("register", "collected_at")
        self.quarantine = self._work.history("quarantine", "day")
        self._files = self._work.history("files")

    def run(self, folder: str) -> None:
        lines = read_poll_files(self._work.spark, folder)
        run_streams(
            [
                foreach_batch_writer(
                    lines, self._work, self._load, condense=_add_line_ids
                )
            ]
        )

    def report(self) -> DataFrame:
        """Return counts of read, quarantined, duplicate and stored lines per source and folder date."""
        if not self.register.exists():
            counts_schema = "lines bigint, quarantined bigint, repeats bigint, polls bigint, entries bigint"
            return create_empty_df(
                self._work.spark, f"source string, day date, {counts_schema}"
            )
        group_keys = ["source", "day"]
        registered = self.register.read().withColumnRenamed("folder_day", "day")
        count_dfs = [
            self._files.read().select(*group_keys, "lines"),
            self.quarantine.read().select(*group_keys, lit(1).alias("quarantined")),
            registered.select(*group_keys, lit(1).alias("polls"), "entries"),
        ]
        rows = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), count_dfs
        ).fillna(0)
        lines = F.sum("lines")
        quarantined = F.sum("quarantined")
        polls = F.sum("polls")
        return rows.groupBy(group_keys).agg(
            lines.alias("lines"),
            quarantined.alias("quarantined"),
            (lines - quarantined - polls).alias("repeats"),
            polls.alias("polls"),
            F.sum("entries").alias("entries"),
        )

    def _load(self, lines: DataFrame, batch_id: int) -> None:
        file_keys = ["source", "day", "file"]
        malformed = lines.dropna(subset="unreadable").select(
            *file_keys, col("unreadable").alias("line")
        )
        line_counts = lines.groupBy(file_keys).agg(count("*").alias("lines"))
        completed = materialize(_completed_polls(lines))
        extent = Extent(completed)

        def append_polls(table: str) -> None:
            self.tables[table].append_new(
                _deduplicate_polls(lines, completed, table), POLL_KEYS, extent
            )

        run_in_parallel(
            self._work.spark,
            *(partial(append_polls, table) for table in POLL_TABLES),
            lambda: self.quarantine.write(malformed, batch_id),
            lambda: self._files.write(line_counts, batch_id),
        )
        self.register.append_new(
            completed.drop("first_line", "copies"), ["source", *POLL_KEYS], extent
        )


def _add_line_ids(lines: DataFrame) -> DataFrame:
    """Add a ``line_id`` to each line. It is persisted with the batch, so all readers see the same ids."""
    return lines.withColumn("line_id", monotonically_increasing_id())


def _completed_polls(lines: DataFrame) -> DataFrame:
    """Return one register row per poll, with its ``first_line`` and its number of ``copies``."""
    summaries = lines.select(
        "source",
        "day",
        "line_id",
        coalesce(*map(_poll_summary, POLL_TABLES)).alias("poll"),
    )
    polls = summaries.dropna(subset="poll").select("source", "day", "line_id", "poll.*")
    return polls.groupBy("source", *POLL_KEYS).agg(
        F.min("day").alias("folder_day"),
        F.max("entries").alias("entries"),
        F.min("line_id").alias("first_line"),
        count("*").alias("copies"),
    )


def _deduplicate_polls(lines: DataFrame, completed: DataFrame, table: str) -> DataFrame:
    """Return the first occurrence of each poll for ``table``.

    Duplicates are identified by key, which avoids sorting or shuffling the large arrays unless very many
    polls were resent.
    """
    duplicates = completed.filter(
        (col("source") == table) & (col("copies") > 1)
    ).select(*POLL_KEYS, "first_line")
    polls = lines.dropna(subset=table).select(f"{table}.*", "line_id")
    joined = join_small_table(polls, duplicates, POLL_KEYS, "left", spread_by="line_id")
    return joined.filter(col("line_id") == coalesce("first_line", "line_id")).drop(
        "line_id", "first_line"
    )


def _poll_summary(table: str) -> Column:
    """Return a struct of the poll's keys and entry count, or null if the line has no poll for ``table``."""
    poll = col(table)
    array_cols = (
        poll[name] for name in get_schema(table).names if name not in POLL_KEYS
    )
    entry_count = sum(
        zeroifnull(array_size(array_col)) for array_col in array_cols
    ).alias("entries")
    return when(
        poll.isNotNull(),
        struct(*(poll[name].alias(name) for name in POLL_KEYS), entry_count),
    )
