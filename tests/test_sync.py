"""Test pagination, cascading updates, recovery and retries in the incremental sync."""

from __future__ import annotations

import random

import pytest
from reelsync.retry import Backoff
from tests.compare import collect_sorted_tuples
from tests.fakes import fail_on_calls
from tests.odd_catalog import at

NO_WAIT_BACKOFF = Backoff(attempts=3, first_wait=0)


def get_written_ids(report):
    return {
        name: [
            row[0] for row in collect_sorted_tuples(write_result.documents.select("id"))
        ]
        for name, write_result in report.written.items()
    }


def test_backoff_doubles_delay_up_to_maximum(monkeypatch):
    delays = []
    monkeypatch.setattr("reelsync.retry.time.sleep", delays.append)
    assert (
        Backoff(6, 1, 5).run(
            fail_on_calls({1, 2, 3, 4, 5}, lambda: "done", TimeoutError())
        )
        == "done"
    )
    with pytest.raises(ValueError, match="a bug"):
        Backoff().run(fail_on_calls({1}, lambda: "done", ValueError("a bug")))
    assert delays == [1, 2, 4, 5, 5]


def test_non_transient_error_is_not_retried_indefinitely():
    with pytest.raises(PermissionError):
        Backoff(first_wait=0).run(
            fail_on_calls(set(range(1, 7)), lambda: "done", PermissionError())
        )
