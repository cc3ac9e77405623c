"""Test doubles for a metrics service."""

import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark import TaskContext
from pyspark.sql import DataFrame

from fleetgauge.jobs.workspace import Workspace
from fleetgauge.sinks.series import parse_series
from fleetgauge.sinks.transports import SendFn, Transport

# Default tags added at delivery to points from a server with no tags of its own.
DELIVERY_TAGS = ["role:database", "app:sqlserver", "env:prod"]


@dataclass(frozen=True)
class RejectingTransport:
    """Returns ``status`` for documents that contain ``text`` and forwards the rest to ``inner``."""

    inner: Transport
    text: str = ""
    status: int = 503

    @contextmanager
    def connect(self) -> Iterator[SendFn]:
        with self.inner.connect() as send:
            yield lambda document_id, body: (
                self.status if self.text in body else send(document_id, body)
            )


@dataclass(frozen=True)
class ThrottlingTransport:
    """Returns HTTP 429 for a document until ``wait_s`` seconds after its first send attempt."""

    inner: Transport
    wait_s: float

    @contextmanager
    def connect(self) -> Iterator[SendFn]:
        first_attempt_at = {}

        def send(document_id: str, body: str) -> int:
            now = time.monotonic()
            return (
                429
                if now < first_attempt_at.setdefault(document_id, now) + self.wait_s
                else inner_send(document_id, body)
            )

        with self.inner.connect() as inner_send:
            yield send


@dataclass(frozen=True)
class FailOnceTransport:
    """Simulates executor loss by failing each task's first attempt after all its documents are sent."""

    inner: Transport

    @contextmanager
    def connect(self) -> Iterator[SendFn]:
        with self.inner.connect() as send:
            yield send
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("task lost")


def with_rejecting_transport(
    workspace: Workspace, text: str = "", status: int = 503
) -> Workspace:
    return replace(
        workspace, transport=RejectingTransport(workspace.transport, text, status)
    )


def read_delivered_series(workspace: Workspace) -> DataFrame:
    """Read the series delivered to the workspace's folder transport."""
    return parse_series(workspace.transport.received(workspace.spark))
