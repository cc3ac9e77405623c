"""Transports for sending documents to a metrics service. They run inside tasks and must be picklable."""

import gzip
import http.client
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, closing, contextmanager
from dataclasses import dataclass, field
from http import HTTPStatus
from typing import Protocol
from urllib.parse import urlsplit

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index

from fleetgauge.files import Location
from fleetgauge.operators.joins import broadcast_if_small
from fleetgauge.runtime import create_empty_df

SendFn = Callable[[str, str], int]

NO_RESPONSE = 0


class Transport(Protocol):
    def connect(self) -> AbstractContextManager[SendFn]:
        """Open a connection for one task and yield ``send(document_id, body) -> HTTP status``."""


@dataclass(frozen=True)
class HttpTransport:
    """POSTs documents over one keep-alive connection per task.

    Pass credentials in ``headers``; they are not logged or stored. The document ID is sent as
    ``Idempotency-Key``, because a retried task may resend a document. After ``patience`` consecutive
    requests with no response, a task stops sending and leaves its documents pending for the next run.
    Set ``compress`` if the service accepts gzip; repeated tags make documents highly compressible.
    """

    endpoint: str = field(repr=False)
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_s: float = 30.0
    patience: int = 3
    compress: bool = False

    def __post_init__(self) -> None:
        if urlsplit(self.endpoint).scheme not in ("http", "https"):
            raise ValueError("the endpoint must be an http or https URL")

    @contextmanager
    def connect(self) -> Iterator[SendFn]:
        url = urlsplit(self.endpoint)
        target = (url.path or "/") + (f"?{url.query}" if url.query else "")
        connection_cls = (
            http.client.HTTPSConnection
            if url.scheme == "https"
            else http.client.HTTPConnection
        )
        headers = {"Content-Type": "application/json", **self.headers}
        if self.compress:
            headers["Content-Encoding"] = "gzip"
        consecutive_failures = 0

        def send(document_id: str, body: str) -> int:
            nonlocal consecutive_failures
            if consecutive_failures >= self.patience:
                return NO_RESPONSE
            content = (
                gzip.compress(body.encode(), compresslevel=1)
                if self.compress
                else body.encode()
            )
            try:
                connection.request(
                    "POST", target, content, {**headers, "Idempotency-Key": document_id}
                )
                response = connection.getresponse()
                response.read()
            except (OSError, http.client.HTTPException):
                # The next request reconnects; this document stays pending for the next run.
                connection.close()
                consecutive_failures += 1
                return NO_RESPONSE
            consecutive_failures = 0
            return response.status

        with closing(connection_cls(url.netloc, timeout=self.timeout_s)) as connection:
            yield send


class FolderTransport:
    """Accepts every document and writes it to a shared folder, for dry runs and offline delivery.

    Each task writes one Zstandard-compressed file of ``<document id><tab><document>`` lines. The file
    is committed by rename before the task's receipts are, so a receipt never exists without its document.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self._uri = Location(spark, folder).uri

    @contextmanager
    def connect(self) -> Iterator[SendFn]:
        filesystem, root = fs.FileSystem.from_uri(self._uri)
        filesystem.create_dir(root)
        filename = f"{uuid.uuid4().hex}.tsv.zst"

        def send(document_id: str, body: str) -> int:
            stream.write(f"{document_id}\t{body}\n".encode())
            return HTTPStatus.ACCEPTED

        with filesystem.open_output_stream(
            f"{root}/_{filename}", buffer_size=1 << 20
        ) as stream:
            yield send
        filesystem.move(f"{root}/_{filename}", f"{root}/{filename}")

    def received(self, spark: SparkSession) -> DataFrame:
        """Read the stored documents (``document_id``, ``body``), deduplicated by ID.

        Duplicates are detected from the IDs alone to avoid shuffling the large bodies of unique documents.
        """
        if not Location(spark, self.folder).exists():
            return create_empty_df(spark, "document_id string, body string")
        df = spark.read.text(self.folder).select(
            substring_index("value", "\t", 1).alias("document_id"),
            substring_index("value", "\t", -1).alias("body"),
        )
        counts_df = df.groupBy("document_id").count()
        duplicate_ids_df = broadcast_if_small(
            counts_df.filter(col("count") > 1).select("document_id")
        )
        if duplicate_ids_df.isEmpty():
            return df
        unique_df, duplicates_df = (
            df.join(duplicate_ids_df, "document_id", how)
            for how in ("left_anti", "left_semi")
        )
        return unique_df.union(duplicates_df.dropDuplicates(["document_id"]))
