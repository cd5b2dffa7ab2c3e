"""An in-process fake search server and fault injection helpers. Nothing here opens a port."""

from __future__ import annotations

import json
import sys
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from pathlib import Path
from urllib.request import Request

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class RecordingTransport:
    """Fake transport that handles bulk requests and records each processed request in a file.

    ``outages`` are consumed first: exceptions are raised and status codes are returned with a non-JSON body.
    ``refusals`` maps ids to reject to their status codes, and each occurrence of an id in ``throttled`` causes
    one 429. Requests larger than ``most_bytes`` get a 413.
    """

    folder: Path
    outages: list = field(default_factory=list)
    refusals: dict[str, int] = field(default_factory=dict)
    throttled: list[str] = field(default_factory=list)
    most_bytes: int = 10**9

    def __call__(self, request: Request, timeout: float) -> tuple[int, bytes]:
        assert request.full_url.endswith(".invalid/_bulk")
        assert request.get_header("Content-type") == "application/x-ndjson"
        if self.outages:
            outage = self.outages.pop(0)
            if isinstance(outage, Exception):
                raise outage
            return outage, b"<html>Sorry</html>"
        if len(request.data) > self.most_bytes:
            return 413, b"too large"
        self.folder.mkdir(exist_ok=True)
        (self.folder / uuid.uuid4().hex).write_bytes(request.data)
        items = []
        lines = map(json.loads, request.data.split(b"\n")[:-1])
        for action in lines:
            if "delete" in action:
                items.append({"delete": {**action["delete"], "status": 200}})
                continue
            next(lines)
            status = self.refusals.get(doc_id := action["index"]["_id"], 201)
            if doc_id in self.throttled:
                self.throttled.remove(doc_id)
                status = 429
            error = (
                None if status == 201 else {"type": "refused", "reason": "not today"}
            )
            items.append(
                {"index": {**action["index"], "status": status, "error": error}}
            )
        return 200, json.dumps({"items": items}).encode()

    def requests(self) -> list[bytes]:
        return [path.read_bytes() for path in self.folder.iterdir()]

    def documents(self) -> dict[tuple[str, str], dict]:
        lines = [
            json.loads(line)
            for request in self.requests()
            for line in request.split(b"\n")[:-1]
        ]
        keys = [
            (action["index"]["_index"], action["index"]["_id"]) for action in lines[::2]
        ]
        return dict(zip(keys, lines[1::2], strict=True))


def fail_on_calls(call_numbers: set[int], func: Callable, error: Exception) -> Callable:
    """Wrap ``func`` so that the calls in ``call_numbers`` (1-based) raise ``error`` instead."""
    calls = []

    def wrapper(*args, **kwargs):
        calls.append(None)
        if len(calls) in call_numbers:
            raise error
        return func(*args, **kwargs)

    return wrapper
