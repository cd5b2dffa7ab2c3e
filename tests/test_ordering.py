"""Tests for row numbering and running aggregates across partitions, against standard window functions and loops."""

from __future__ import annotations

import random
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from reelsync.functions.times import (
    floor_timestamp,
    format_timestamp,
    parse_timestamp,
    to_utc_date,
)
from reelsync.operators import ordering
from reelsync.plans.audits.page_ties import find_skipped_at_page_boundaries
from tests.compare import assert_rows_equal, create_dataframe, collect_dicts
from tests.odd_catalog import at

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def rows(spark):
    rng = random.Random(8)
    skewed_keys = ["hot"] * 12 + [None] * 6 + [f"key{i}" for i in range(12)]
    records = [
        (
            rng.choice(skewed_keys),
            position,
            rng.choice([None, None, rng.randrange(position + 1)]),
        )
        for position in range(600)
    ]
    return create_dataframe(
        spark, rng.sample(records, len(records)), "key string, place long, value long"
    )


@pytest.mark.parametrize("group", [[], ["key"]], ids=["whole", "grouped"])
def test_row_numbers_match_window_function(rows, group):
    expected_df = rows.withColumn(
        "position",
        F.row_number().over(Window.partitionBy(*group).orderBy(F.desc("place"))),
    )
    assert_rows_equal(
        ordering.with_row_number(rows, "position", [F.desc("place")], group),
        collect_dicts(expected_df),
    )


@pytest.mark.parametrize("group", [[], ["key"]], ids=["whole", "grouped"])
@pytest.mark.parametrize("running", [ordering.total, ordering.maximum, ordering.last])
def test_preceding_aggregates_match_window_function(rows, group, running):
    preceding_window = (
        Window.partitionBy(*group)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_col = {
        ordering.total: F.coalesce(F.sum("value").over(preceding_window), F.lit(0)),
        ordering.maximum: F.max("value").over(preceding_window),
        ordering.last: F.last("value", ignorenulls=True).over(preceding_window),
    }[running]
    actual_df = ordering.with_preceding_aggregate(
        rows, "before", running(F.col("value")), ["place"], group
    )
    assert_rows_equal(actual_df, collect_dicts(rows.withColumn("before", expected_col)))


def test_skipped_rows_match_simulated_cursor_pagination(spark):
    rng = random.Random(9)
    minutes = [*range(400), *[77] * 150]
    updates = [
        (
            rng.choice("ab"),
            f"row{i}",
            at("2024-01-01") + timedelta(minutes=rng.choice(minutes)),
        )
        for i in range(1500)
    ]
    expected = []
    for entity in "ab":
        pending, page_no = (
            sorted(
                (updated_at, row_id)
                for row_entity, row_id, updated_at in updates
                if row_entity == entity
            ),
            0,
        )
        while pending:
            page_no += 1
            cursor = pending[:7][-1][0]
            expected += [
                (entity, row_id, updated_at, page_no)
                for updated_at, row_id in pending[7:]
                if updated_at == cursor
            ]
            pending = [row for row in pending if row[0] > cursor]
    updates_df = create_dataframe(
        spark, updates, "entity string, id string, updated_at timestamp"
    )
    assert_rows_equal(
        find_skipped_at_page_boundaries(updates_df, page_size=7, block_size=12),
        expected,
    )


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kathmandu"])
def test_timestamp_functions_are_independent_of_session_time_zone(
    spark, set_conf, zone
):
    set_conf({"spark.sql.session.timeZone": zone})
    timestamp_strings = [
        "2024-03-10 02:30:00.000001",
        "2024-12-31 23:59:59.250000",
        "1969-12-31 23:59:59.500000",
    ]
    timestamp_col = parse_timestamp(F.col("text"))
    df = create_dataframe(spark, [(text,) for text in timestamp_strings], "text string")
    assert_rows_equal(
        df.select(
            timestamp_col.alias("instant"),
            format_timestamp(timestamp_col),
            to_utc_date(timestamp_col),
            floor_timestamp(timestamp_col, timedelta(hours=1)),
        ),
        [
            (at(text), text, at(text).date(), at(text[:13]))
            for text in timestamp_strings
        ],
    )
