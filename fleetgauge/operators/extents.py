"""The time range of a DataFrame, used to limit how much of a stored table a run has to scan."""

import threading
from datetime import date

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, timestamp_micros, to_date, unix_micros

from fleetgauge.functions.columns import ColumnOrName, as_column


class Extent:
    """The dates and timestamp bounds of ``df``, computed lazily and cached."""

    def __init__(self, df: DataFrame, time: ColumnOrName = "collected_at"):
        self._rows = df
        self._time = time
        self._measured: list[Row] | None = None
        self._lock = threading.Lock()

    @property
    def days(self) -> list[date]:
        """The sorted UTC dates that have at least one row."""
        return sorted(row.day for row in self._by_day())

    def covers(self, time: ColumnOrName) -> Column:
        """Return whether ``time`` is between the earliest and latest timestamps, inclusive."""
        bounds = [bound for row in self._by_day() for bound in (row.first, row.last)]
        if not bounds:
            return lit(False)
        min_ts, max_ts = (
            timestamp_micros(lit(bound)) for bound in (min(bounds), max(bounds))
        )
        return as_column(time).between(min_ts, max_ts)

    def _by_day(self) -> list[Row]:
        with self._lock:
            if self._measured is None:
                epoch_micros = unix_micros(as_column(self._time).cast("timestamp"))
                by_day = self._rows.groupBy(to_date(self._time).alias("day"))
                daily_bounds = by_day.agg(
                    F.min(epoch_micros).alias("first"),
                    F.max(epoch_micros).alias("last"),
                )
                self._measured = daily_bounds.dropna().collect()
            return self._measured
