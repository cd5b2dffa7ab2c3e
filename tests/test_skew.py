"""Test that the default settings spread hot keys across partitions without changing results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelsync.operators.relations import film_members, join_member_names
from reelsync.operators.skew import busiest_keys, join_salted
from reelsync.plans.documents import builds, stages
from reelsync.sources.parquet import read_catalog
from reelsync.sqltext import load_statement
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    collect_dicts,
    collect_sorted_tuples,
)
from tests.odd_catalog import build_small_catalog, write_tables
from tests.test_shuffle_volume import run_and_measure_shuffle

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture(scope="module")
def hot_dir(tmp_path_factory):
    """Write a skewed catalog where one person and one film each account for a third of the credits."""
    tables = build_small_catalog()
    ids = [f"{i * 7919 % 65536:x}" for i in range(3000)]
    tables["film"] += [(row_id, None, None, None, None, None) for row_id in ids]
    tables["person"] += [(row_id, "Ann", row_id, None, None) for row_id in ids]
    tables["film_actor"] += [
        link
        for row_id in ids
        for link in ((row_id, "p1"), ("f1", row_id), (row_id, row_id))
    ]
    tables["film_writer"] += [(row_id, "p1") for row_id in ids[:50] * 2] + [
        ("f1", "p2")
    ] * 300
    return write_tables(tmp_path_factory.mktemp("hot"), tables)


def test_joins_spread_hot_keys_across_partitions(spark, hot_dir):
    catalog = read_catalog(spark, hot_dir)
    joins = {
        "member_id = 'p1'": join_member_names(catalog, catalog.links),
        "film_id = 'f1'": film_members(catalog),
    }
    for hot_key_predicate, joined_df in joins.items():
        counts_df = joined_df.groupBy(F.spark_partition_id()).agg(
            F.count_if(F.expr(hot_key_predicate))
        )
        partition_counts = [count for _, count in collect_sorted_tuples(counts_df)]
        assert max(partition_counts) < sum(partition_counts) / 2


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    skewed_df = spark.range(4000).selectExpr(
        "id", "CASE id % 4 WHEN 0 THEN 7 WHEN 1 THEN 5000 WHEN 2 THEN id END AS key"
    )
    lookup_df = spark.range(3000).selectExpr("id % 2000 AS key", "id AS value")
    assert_rows_equal(
        join_salted(skewed_df, lookup_df, "key", how),
        collect_dicts(skewed_df.join(lookup_df, "key", how)),
    )


@pytest.mark.parametrize(
    "job",
    [
        stages.film_documents,
        stages.person_documents,
        stages.films_per_person,
        stages.person_film_links,
        builds.nested_members,
    ],
)
def test_large_document_arrays_are_complete_and_ordered(spark, hot_dir, job):
    assert_matches_sql(job(spark, hot_dir), hot_dir, load_statement(job.__name__))


def test_hot_keys_are_counted_exactly_without_shuffling_rare_keys(spark):
    key_expr = "CASE WHEN id % 10 = 0 THEN 'star' WHEN id % 50 = 1 THEN 'extra' ELSE md5(string(id)) END AS key"
    df = spark.range(50_000).selectExpr(key_expr)
    hot_keys_df, shuffle_bytes = run_and_measure_shuffle(
        spark, lambda *_: busiest_keys(df, "key"), None
    )
    assert_rows_equal(hot_keys_df, [("star", 25), ("extra", 5)])
    assert shuffle_bytes < 8 * 50_000
