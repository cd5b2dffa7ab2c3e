"""Tests for syncing link changes and deletes across multiple runs and restarts."""

from __future__ import annotations

from functools import partial

import pytest

from reelsync.plans.sync.journal import JournalSync, delete_sync, link_change_sync
from reelsync.sources.indexes import IndexStore
from reelsync.sources.parquet import read_catalog, read_table
from reelsync.sources.search_server import SearchServer
from tests.compare import assert_rows_equal, list_files_recursively, sql_rows
from tests.fakes import RecordingTransport
from tests.odd_catalog import (
    generate_edge_case_tables,
    build_small_catalog,
    write_tables,
)


def test_link_change_sync_is_incremental_and_idempotent(spark, odd_dir, tmp_path):
    tables = generate_edge_case_tables()
    output_dir = tmp_path / "output"
    tables["catalog_journal"] = [
        entry for entry in tables["catalog_journal"] if entry[0] < 200
    ]
    link_change_sync(spark, write_tables(tmp_path / "earlier", tables), str(output_dir))
    link_change_sync(spark, odd_dir, str(output_dir))
    stored_df = IndexStore(spark, f"{output_dir}/indexes").read_all().drop("name")
    assert_rows_equal(stored_df, sql_rows(odd_dir, "FROM {{link_change_sync}}"))

    files_before = list_files_recursively(output_dir)
    assert (
        link_change_sync(spark, odd_dir, str(output_dir)).isEmpty()
        and list_files_recursively(output_dir) == files_before
    )


def test_delete_propagates_to_server_and_is_not_undone_by_later_link(spark, tmp_path):
    journal = [
        (1, None, "person", "delete", "p1", None),
        (2, None, "film_actor", "add", "f4", "p1"),
    ]
    source_dir = write_tables(tmp_path / "source", build_small_catalog())
    delete_sync(spark, source_dir, str(tmp_path))
    transport = RecordingTransport(tmp_path / "requests")
    indexes = IndexStore(
        spark,
        f"{tmp_path}/indexes",
        SearchServer("http://search.invalid", transport=transport),
    )
    sync = JournalSync(
        spark, partial(read_catalog, spark, source_dir), indexes, f"{tmp_path}/state"
    )
    journal_df = read_table(
        spark,
        write_tables(tmp_path / "later", {"catalog_journal": journal}),
        "catalog_journal",
    )
    sync.sync_deletes(journal_df)
    sync.sync_links(journal_df)
    assert b'{"delete":{"_index":"person","_id":"p1"}}\n' in transport.requests()
    assert (
        indexes.read_all()
        .filter("id = 'p1' OR array_contains(concat(actors.id, writers.id), 'p1')")
        .isEmpty()
    )
