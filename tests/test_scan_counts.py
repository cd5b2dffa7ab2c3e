"""Test how many times the sync jobs scan their source tables when broadcast joins are disabled."""

from __future__ import annotations

from functools import partial

import pytest
from pyspark.sql import functions as F

from reelsync.model import FILM, GENRE, LOG_SCHEMAS, PERSON
from reelsync.operators.busy import HotKeys
from reelsync.operators.documents import build_documents
from reelsync.operators.relations import join_member_names
from reelsync.sources import parquet
from reelsync.sources.indexes import IndexStore
from reelsync.sources.parquet import read_catalog, read_table
from reelsync.sqltext import load_statement
from reelsync.streaming.sync import StreamingSync
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    create_dataframe,
    collect_sorted_tuples,
)
from tests.odd_catalog import at, make_change_row, build_small_catalog, write_tables

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

EDIT_BATCHES = [
    [
        make_change_row(1, PERSON, "p2", None, first_name="Eve", last_name="New"),
        make_change_row(2, FILM, "f1", None, title="Recut"),
    ],
    [
        make_change_row(3, PERSON, "x7", None),
        make_change_row(4, GENRE, "g1", None, title="Saga"),
        make_change_row(5, PERSON, "late", None),
    ],
]


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory):
    """Write a synthetic catalog with a hot film, person and genre, null text, and duplicate, dangling and null links."""
    tables = build_small_catalog()
    ids = [f"x{i}" for i in range(2500)]
    tables["film"] += [
        (row_id, None, None, None, None, at("2024-01-01")) for row_id in ids
    ]
    tables["person"] += [(row_id, "Ann", row_id, None, None) for row_id in ids]
    tables["film_actor"] += [
        link
        for row_id in ids
        for link in ((row_id, "p1"), ("f1", row_id), (row_id, row_id))
    ]
    tables["film_writer"] += [
        ("x1", "p2"),
        ("x1", "p2"),
        ("x1", "late"),
        ("gone", "p2"),
        ("x2", None),
    ]
    tables["film_genre"] += [(row_id, "g1") for row_id in ids[:500]] + [
        (None, "g1"),
        ("x2", None),
    ]
    tables["catalog_change"] = [edit for batch in EDIT_BATCHES for edit in batch]
    return write_tables(tmp_path_factory.mktemp("busy"), tables)


@pytest.fixture
def scans_of(spark, busy_dir, monkeypatch):
    """Return a function that reports the scan count (rows read / table size) of `film_actor` or `person`."""
    rows_read = {
        name: spark.sparkContext.accumulator(0) for name in ("film_actor", "person")
    }

    def read_table_with_counter(spark, data_dir, name):
        df = read_table(spark, data_dir, name)
        accumulator = rows_read.get(name)

        def count_rows(batches):
            for batch in batches:
                accumulator.add(batch.num_rows)
                yield batch

        return df.mapInArrow(count_rows, df.schema) if accumulator else df

    monkeypatch.setattr(parquet, "read_table", read_table_with_counter)
    return (
        lambda name: rows_read[name].value / read_table(spark, busy_dir, name).count()
    )


def test_hot_keys_are_computed_lazily_and_cached(spark, busy_dir, scans_of):
    hot_keys = HotKeys(partial(read_catalog, spark, busy_dir))
    assert scans_of("film_actor") == 0
    for entity, expected in {
        FILM: ("f1", 13),
        PERSON: ("p1", 13),
        GENRE: ("g1", 3),
    }.items():
        assert_rows_equal(hot_keys.of(entity), [expected])
    assert scans_of("film_actor") == 2


def test_shared_hot_keys_spread_skewed_person_across_partitions(spark, busy_dir):
    catalog = read_catalog(spark, busy_dir)
    members_df = join_member_names(
        catalog, catalog.links, busy=HotKeys(lambda: catalog)
    )
    counts_df = members_df.groupBy(F.spark_partition_id()).agg(
        F.count_if(F.col("member_id") == "p1")
    )
    partition_counts = [count for _, count in collect_sorted_tuples(counts_df)]
    assert max(partition_counts) < sum(partition_counts) / 2


@pytest.mark.parametrize(
    ("entity", "sql"), [(FILM, "film_documents"), (PERSON, "person_documents")]
)
def test_stale_hot_keys_do_not_affect_documents(
    spark, busy_dir, small_dir, entity, sql
):
    for hot_keys_dir, source_dir in ((busy_dir, small_dir), (small_dir, busy_dir)):
        hot_keys = HotKeys(partial(read_catalog, spark, hot_keys_dir))
        assert_matches_sql(
            build_documents(read_catalog(spark, source_dir), entity, busy=hot_keys),
            source_dir,
            load_statement(sql),
        )


def test_subsequent_batch_scans_credits_and_persons_at_most_twice(
    spark, busy_dir, tmp_path, scans_of
):
    indexes = IndexStore(spark, f"{tmp_path}/indexes")
    job = StreamingSync(
        spark, partial(read_catalog, spark, busy_dir), indexes, str(tmp_path)
    )
    first_df, second_df = (
        create_dataframe(spark, edits * 2, LOG_SCHEMAS["catalog_change"])
        for edits in EDIT_BATCHES
    )
    job.apply(first_df, "first")
    credit_scans_before = scans_of("film_actor")
    person_scans_before = scans_of("person")
    job.apply(second_df, "second")
    assert_matches_sql(indexes.read_all(), busy_dir, load_statement("streaming_sync"))
    assert scans_of("film_actor") - credit_scans_before <= 2
    assert scans_of("person") - person_scans_before <= 2
