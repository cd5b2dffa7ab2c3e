"""Send documents from the executors to a search server's bulk API."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import suppress
from dataclasses import dataclass, field
from http import HTTPStatus
from http.client import HTTPException
from itertools import chain, repeat
from urllib.error import HTTPError
from urllib.parse import unquote
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from reelsync.model import INT, LONG, TEXT, struct_type
from reelsync.operators.replies import MIN_SERVER_ERROR_STATUS, HTTP_TOO_MANY_REQUESTS
from reelsync.retry import Backoff
from reelsync.scratch import stage, stage_all
from reelsync.session import register_pickle_by_value
from reelsync.sources.bulk_files import format_bulk_pair

INDEXED = "indexed"
REJECTED = "rejected"
UNDELIVERED = "undelivered"
OUTCOME_SCHEMA = struct_type(
    index_name=TEXT, id=TEXT, outcome=TEXT, status=INT, reason=TEXT, attempts=LONG
)

# These indicate a bad URL or bad credentials, so every other request would fail too.
FATAL_STATUSES = (HTTPStatus.UNAUTHORIZED, HTTPStatus.FORBIDDEN, HTTPStatus.NOT_FOUND)
# Maximum number of response body bytes stored with each document of a failed request.
MAX_REASON_LENGTH = 500


class DeliveryError(RuntimeError):
    """Raised when delivery fails with a non-retryable error or after retries are exhausted."""


class _RetryableDeliveryError(ConnectionError):
    """Raised when some documents in a bulk request should be retried."""


@dataclass
class _Delivery:
    """A document's bulk request lines and its current delivery state."""

    index_name: str
    id: str
    lines: bytes
    outcome: str = UNDELIVERED
    status: int | None = None
    reason: str | None = None
    attempts: int = 0


def http_post(request: Request, timeout: float) -> tuple[int, bytes]:
    """Send the request and return the status and body. Raises ``OSError`` if no complete response is received."""
    try:
        with urlopen(request, timeout=timeout) as response:
            return response.status, response.read()
    except HTTPError as http_error:
        return http_error.code, http_error.read()
    except HTTPException as error:
        raise ConnectionError(f"broken reply: {error!r}") from error


@dataclass(frozen=True)
class SearchServer:
    """Client for a search server's bulk endpoint, limited to ``connections`` concurrent connections.

    Each task sends about ``documents_per_task`` documents, which bounds how many are resent when Spark retries a task.
    """

    url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    documents_per_request: int = 1000
    bytes_per_request: int = 5_000_000
    documents_per_task: int = 100_000
    timeout: float = 60.0
    backoff: Backoff = field(default_factory=Backoff)
    transport: Callable[[Request, float], tuple[int, bytes]] = http_post

    def send_all(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Send a task's ``(index_name, id, lines)`` rows in size-limited bulk requests and yield their outcomes."""
        for deliveries in self._requests(batches):
            self._settle(deliveries)
            yield pa.RecordBatch.from_pylist(
                list(map(vars, deliveries)), to_arrow_schema(OUTCOME_SCHEMA)
            )

    def _requests(self, batches: Iterable[pa.RecordBatch]) -> Iterator[list[_Delivery]]:
        buffer, size_bytes = [], 0
        for delivery in (
            _Delivery(**row) for batch in batches for row in batch.to_pylist()
        ):
            size_bytes += len(delivery.lines)
            if buffer and (
                len(buffer) == self.documents_per_request
                or size_bytes > self.bytes_per_request
            ):
                yield buffer
                buffer, size_bytes = [], len(delivery.lines)
            buffer.append(delivery)
        if buffer:
            yield buffer

    def _settle(self, deliveries: list[_Delivery]) -> None:
        """Send the documents with backoff, retrying only those without a final outcome."""
        pending = list(deliveries)

        def send_pending() -> int:
            status, body = self._post(pending)
            if status == HTTPStatus.OK:
                items = chain(_parse_response_items(body), repeat(None))
                pending[:] = [
                    doc
                    for doc, item in zip(pending, items, strict=False)
                    if not _record_item_outcome(doc, item)
                ]
                if pending:
                    raise _RetryableDeliveryError(
                        f"{len(pending)} documents were throttled or not answered"
                    )
            return status

        with suppress(_RetryableDeliveryError):
            if self.backoff.run(send_pending) != HTTPStatus.REQUEST_ENTITY_TOO_LARGE:
                return
            if midpoint := len(pending) // 2:
                self._settle(pending[:midpoint])
                self._settle(pending[midpoint:])
            else:
                pending[0].outcome = REJECTED

    def _post(self, deliveries: list[_Delivery]) -> tuple[int, bytes]:
        headers = {"Content-Type": "application/x-ndjson", **self.headers}
        for doc in deliveries:
            doc.attempts += 1
        request = Request(
            f"{self.url.rstrip('/')}/_bulk",
            b"".join(doc.lines for doc in deliveries),
            headers,
        )
        status, body = self.transport(request, self.timeout)
        reason = body[:MAX_REASON_LENGTH].decode(errors="replace")
        if status in FATAL_STATUSES:
            raise DeliveryError(f"the search server answered {status}: {reason}")
        if _is_transient(status):
            raise ConnectionError(f"the search server answered {status}")
        for doc in deliveries:
            doc.status, doc.reason = status, reason
        return status, body


def deliver(documents_df: DataFrame, server: SearchServer) -> DataFrame:
    """Eagerly send ``(index_name, id, document)`` rows and return one ``OUTCOME_SCHEMA`` row per document.

    ``outcome`` is indexed, rejected (the server refused the document) or undelivered (the whole request failed,
    or retries were exhausted). Requests replace whole documents by ID, so request and task retries are idempotent.
    A null ``document`` deletes the document with that ID.
    """
    register_pickle_by_value()
    spark = documents_df.sparkSession
    lines = F.encode(F.concat(format_bulk_pair(), F.lit("\n")), "UTF-8")
    pairs_df = stage(
        documents_df.select("index_name", "id", lines.alias("lines")),
        server.documents_per_task,
    )
    paths = sorted(map(unquote, pairs_df.inputFiles()))

    def send_file_group(start: int) -> DataFrame:
        group_df = spark.read.schema(pairs_df.schema).parquet(
            *paths[start : start + server.connections]
        )
        return group_df.coalesce(server.connections).mapInArrow(
            server.send_all, OUTCOME_SCHEMA
        )

    # Materialize the outcomes so that downstream actions do not resend the documents.
    return stage_all(
        spark,
        map(send_file_group, range(0, len(paths), server.connections)),
        OUTCOME_SCHEMA,
    )


def _is_transient(status: int) -> bool:
    return status == HTTP_TOO_MANY_REQUESTS or status >= MIN_SERVER_ERROR_STATUS


def _parse_response_items(body: bytes) -> list:
    """Return the bulk response's per-document items in request order, or an empty list if it is malformed."""
    with suppress(ValueError):
        match json.loads(body):
            case {"items": list(items)}:
                return items
    return []


def _record_item_outcome(delivery: _Delivery, item: object) -> bool:
    """Update ``delivery`` from its bulk response item and return whether the outcome is final."""
    match item.get("index", item.get("delete")) if isinstance(item, dict) else None:
        case {"_id": delivery.id, "status": int(status)} as result:
            error = result.get("error")
            reason = error.get("reason") if isinstance(error, dict) else error
            delivery.status, delivery.reason = status, str(reason) if reason else None
            if not _is_transient(status):
                delivery.outcome = REJECTED if error else INDEXED
    return delivery.outcome != UNDELIVERED
