"""Registry of streaming jobs, keyed by name."""

from collections.abc import Callable
from dataclasses import dataclass

from fleetgauge.jobs.sessions import track_sessions
from fleetgauge.jobs.transactions import measure_transactions
from fleetgauge.jobs.workspace import Workspace
from fleetgauge.sources.telemetry import Telemetry
from fleetgauge.streaming.feed import StreamJob


@dataclass(frozen=True)
class Stream:
    """A streaming job and its source tables.

    ``backfill`` is the equivalent batch job. It writes to the same tables, so the stream adds only new data.
    """

    job: StreamJob
    follows: list[str]
    backfill: Callable[[Telemetry, Workspace], None] | None = None


STREAMS = {}
