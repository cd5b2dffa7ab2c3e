"""Pure Python reference implementation of strict index schema validation, used to verify the Spark expressions."""

from __future__ import annotations

import json
import re
from collections import defaultdict

from reelsync.model import INDEXES, MEMBER_PATHS


def parse_object(body: str | None) -> dict | None:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        value = json.loads(body or "", parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def is_number(value) -> bool:
    return isinstance(value, int | float) and not isinstance(value, bool)


def validate_write(write: dict) -> tuple[str, list[str]]:
    if write["index_name"] not in INDEXES:
        return "unknown_index", []
    document = parse_object(write["body"])
    if document is None:
        return "malformed", []
    errors = list(_problems(document, INDEXES[write["index_name"]].schema.names))
    for verdict in ("unknown_field", "wrong_type"):
        if paths := sorted(
            {path for error_type, path in errors if error_type == verdict}
        ):
            return verdict, paths
    return "accepted", []


def load_all(writes: list[dict]) -> list[dict]:
    """Return each document's latest accepted write, if any, with its accepted and rejected write counts."""
    writes_by_document = defaultdict(list)
    for write in sorted(writes, key=lambda write: write["write_id"]):
        writes_by_document[write["index_name"], write["doc_id"]].append(write)
    documents = []
    for history in writes_by_document.values():
        accepted_writes = [
            write for write in history if validate_write(write)[0] == "accepted"
        ]
        stored_write = (
            accepted_writes[-1]
            if accepted_writes
            else history[-1] | {"write_id": None, "body": None}
        )
        counts = {
            "accepted_writes": len(accepted_writes),
            "rejected_writes": len(history) - len(accepted_writes),
        }
        documents.append(
            stored_write | counts | {"last_verdict": validate_write(history[-1])[0]}
        )
    return documents


def _problems(document: dict, allowed: list[str], prefix: str = ""):
    for field_name, field_value in document.items():
        if field_name not in allowed:
            yield "unknown_field", prefix + field_name
            continue
        for value in field_value if isinstance(field_value, list) else [field_value]:
            if field_name in MEMBER_PATHS and isinstance(value, dict):
                yield from _problems(value, ["id", "name"], f"{field_name}.")
            elif value is not None and not _is_valid_field_value(field_name, value):
                yield "wrong_type", prefix + field_name


def _is_valid_field_value(field_name: str, value) -> bool:
    if field_name == "rating":
        return is_number(value) or (
            isinstance(value, str)
            and bool(re.fullmatch(r"-?(0|[1-9]\d*)(\.\d+)?([eE][-+]?\d+)?", value))
        )
    return field_name not in MEMBER_PATHS and not isinstance(value, list | dict)
