"""Tests for bulk file import/export and document delivery to a search server."""

from __future__ import annotations

import io
import json
from http.client import IncompleteRead
from pathlib import Path
from urllib.error import HTTPError
from urllib.request import Request

import pytest
from pyspark.errors import PythonException

from reelsync.model import FILM, INDEXES
from reelsync.plans.loading.bulk import bulk_export, deliver_catalog, import_bulk_files
from reelsync.retry import Backoff
from reelsync.sources import search_server
from reelsync.sources.bulk_files import (
    TruncatedBulkFile,
    find_latest_export,
    read_bulk_files,
    write_bulk_files,
)
from reelsync.sources.parquet import read_catalog
from reelsync.sources.search_server import SearchServer, deliver
from tests.compare import (
    assert_rows_equal,
    create_dataframe,
    get_physical_plan,
    sql_rows,
    collect_sorted_tuples,
)
from tests.fakes import RecordingTransport, fail_on_calls
from tests.odd_catalog import EDGE_CASE_BODIES, build_small_catalog, write_tables
from tests.plain_json import parse_object

DOCUMENT_SCHEMA = "index_name string, id string, document string"


def test_bulk_files_round_trip_across_split_boundaries(spark, set_conf, tmp_path):
    bodies = [
        body for _, body in EDGE_CASE_BODIES if body is not None and "\n" not in body
    ] + ["lone\rreturn", "x" * 3000]
    documents = [("filmwork", f'"{i % 7}\n', body) for i, body in enumerate(bodies * 3)]
    export_dir = write_bulk_files(
        create_dataframe(spark, documents, DOCUMENT_SCHEMA).coalesce(1),
        str(tmp_path),
        documents_per_file=45,
    )
    assert sorted(
        file.read_bytes().count(b"\n") for file in Path(export_dir).glob("part-*")
    )[1:] == [90, 90]

    set_conf(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    assert_rows_equal(
        import_bulk_files(spark, export_dir),
        [(*row, parse_object(row[2]) is not None) for row in documents],
    )
    assert "Exchange" not in get_physical_plan(import_bulk_files(spark, export_dir))


def test_bulk_file_truncated_after_action_line_raises(spark, tmp_path):
    action = '{"index": {"_index": "genre", "_id": "g1"}}\n'
    for name in ("cut.ndjson", "cut_too.ndjson"):
        (tmp_path / name).write_text(action + "{}\n" + action)
    with pytest.raises(TruncatedBulkFile, match="cut.ndjson"):
        read_bulk_files(spark, str(tmp_path))


def test_new_export_replaces_previous_export(spark, small_dir, tmp_path):
    bulk_export(spark, small_dir, str(tmp_path))
    smaller_dir = write_tables(
        tmp_path / "smaller", {"film": build_small_catalog()["film"][2:3]}
    )
    assert collect_sorted_tuples(
        bulk_export(spark, smaller_dir, str(tmp_path)).select("id")
    ) == [("f3",)]

    files = Path(find_latest_export(spark, f"{tmp_path}/{FILM}")).glob("part-*")
    action, document, remainder = b"".join(file.read_bytes() for file in files).split(
        b"\n"
    )
    assert (json.loads(action), remainder) == (
        {"index": {"_index": FILM, "_id": "f3"}},
        b"",
    )
    assert list(json.loads(document)) == INDEXES[FILM].schema.names


def make_server(transport, **settings):
    return SearchServer(
        "http://search.invalid/",
        connections=1,
        backoff=Backoff(4, 0),
        transport=transport,
        **settings,
    )


def test_delivery_retries_transient_failures_and_reports_per_document_outcomes(
    spark, small_dir, tmp_path
):
    transport = RecordingTransport(
        tmp_path, [ConnectionResetError(), TimeoutError(), 503], {"f2": 400, "p1": 429}
    )
    server = make_server(transport, documents_per_request=4, bytes_per_request=700)
    outcomes_df = deliver_catalog(read_catalog(spark, small_dir), server)

    expected = {
        (row["index_name"], row["id"]): json.loads(row["document"])
        for row in sql_rows(small_dir, "FROM {{json_documents}}")
    }
    assert transport.documents() == expected
    expected_failures = {
        "f2": ("rejected", 400, "not today"),
        "p1": ("undelivered", 429, "not today"),
    }
    assert_rows_equal(
        outcomes_df.drop("attempts"),
        [
            (*key, *expected_failures.get(key[1], ("indexed", 201, None)))
            for key in expected
        ],
    )
    assert collect_sorted_tuples(outcomes_df.select("attempts").distinct()) == [
        (1,),
        (4,),
    ]
    num_retries = sum(b'"_id":"p1"' in request for request in transport.requests()) - 1
    request_sizes = [
        (request.count(b"\n") // 2, len(request)) for request in transport.requests()
    ]
    assert sum(count for count, _ in request_sizes) == len(expected) + num_retries
    assert all(
        count <= 4 and (size <= 700 or count == 1) for count, size in request_sizes
    )


def genres(spark, bodies):
    return create_dataframe(
        spark,
        [("genre", f"g{i}", body) for i, body in enumerate(bodies)],
        DOCUMENT_SCHEMA,
    ).coalesce(1)


def test_only_throttled_documents_are_retried(spark, tmp_path):
    transport = RecordingTransport(tmp_path, throttled=["g2", "g2"])
    outcomes_df = deliver(genres(spark, ["{}"] * 4), make_server(transport))
    assert_rows_equal(
        outcomes_df.select("outcome", "attempts"),
        [("indexed", 1)] * 3 + [("indexed", 3)],
    )
    assert sorted(request.count(b"\n") // 2 for request in transport.requests()) == [
        1,
        1,
        4,
    ]


def test_oversized_request_is_split_until_only_oversized_document_is_rejected(
    spark, tmp_path
):
    server = make_server(
        RecordingTransport(tmp_path, most_bytes=200), documents_per_task=5
    )
    outcomes_df = deliver(
        genres(spark, ["{}", json.dumps({"name": "x" * 300}), *["{}"] * 9]), server
    )
    expected = [("rejected", 413, "too large")] + [("indexed", 201, None)] * 10
    assert_rows_equal(outcomes_df.select("outcome", "status", "reason"), expected)


def test_bad_request_reports_status_and_auth_error_fails_fast(spark, tmp_path):
    outcomes_df = deliver(
        genres(spark, ["{}"]), make_server(RecordingTransport(tmp_path, [400]))
    )
    assert_rows_equal(
        outcomes_df, [("genre", "g0", "undelivered", 400, "<html>Sorry</html>", 1)]
    )
    with pytest.raises(PythonException, match="answered 401"):
        deliver(genres(spark, ["{}"]), make_server(RecordingTransport(tmp_path, [401])))


def test_unacknowledged_documents_are_marked_undelivered(spark, tmp_path):
    outcomes_df = deliver(
        create_dataframe(spark, [("genre", "g1", "{}")], DOCUMENT_SCHEMA),
        make_server(RecordingTransport(tmp_path, [200] * 4)),
    )
    assert_rows_equal(outcomes_df.select("id", "outcome"), [("g1", "undelivered")])


def test_delivery_fails_when_outage_exhausts_retries(spark, tmp_path):
    with pytest.raises(PythonException, match="answered 502"):
        deliver(
            create_dataframe(spark, [("genre", "g1", "{}")], DOCUMENT_SCHEMA),
            make_server(RecordingTransport(tmp_path, [502] * 4)),
        )


def test_http_post_returns_http_errors_and_raises_connection_error_on_incomplete_read(
    monkeypatch,
):
    request = Request("http://search.invalid/_bulk", b"")
    http_error = HTTPError(request.full_url, 400, "bad", None, io.BytesIO(b"no"))
    monkeypatch.setattr(
        search_server,
        "urlopen",
        fail_on_calls({1}, fail_on_calls({1}, None, IncompleteRead(b"")), http_error),
    )
    assert search_server.http_post(request, 1) == (400, b"no")
    with pytest.raises(ConnectionError):
        search_server.http_post(request, 1)
