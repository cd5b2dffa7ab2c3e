"""Approximate change log metrics, computed with mergeable sketches whose size does not grow with the log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelsync.functions.times import to_utc_date
from reelsync.operators.changes import deduplicate_changes
from reelsync.plans.defaults import SKETCH_PRECISION
from reelsync.sources.parquet import read_table

DAYS_PER_WEEK = 7

# The relative rank error of an approximate percentile is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 10_000


def approx_changed_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feed's distinct changed ids per day and per trailing week, to size incremental runs."""
    changes = read_table(spark, data_dir, "catalog_change")
    daily_sketches = changes.groupBy(
        "entity", to_utc_date(F.col("committed_at")).alias("day")
    ).agg(
        F.count("*").alias("deliveries"),
        F.hll_sketch_agg("id", SKETCH_PRECISION).alias("ids"),
    )
    # The window holds one sketch per calendar day, regardless of change volume.
    week = (
        Window.partitionBy("entity")
        .orderBy(F.unix_date("day"))
        .rangeBetween(1 - DAYS_PER_WEEK, 0)
    )
    estimates = {
        "day_ids": F.hll_sketch_estimate("ids"),
        "week_ids": F.hll_sketch_estimate(F.hll_union_agg("ids").over(week)),
    }
    return daily_sketches.withColumns(estimates).drop("ids")


def approx_commit_lag(
    spark: SparkSession, data_dir: str, percentiles: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Estimate percentiles of the lag between update and commit time, to choose a lookback window for each feed."""
    changes = read_table(spark, data_dir, "catalog_change").filter(
        F.col("updated_at").isNotNull()
    )
    lags = changes.withColumn(
        "lag", F.unix_micros("committed_at") - F.unix_micros("updated_at")
    )
    fractions = [percentile / 100 for percentile in percentiles]
    feed_stats = (
        deduplicate_changes(lags, "entity", "lag")
        .groupBy("entity")
        .agg(
            F.count("*").alias("changes"),
            F.percentile_approx("lag", fractions, RANK_ACCURACY).alias("lag_us"),
        )
    )
    lag_percentiles = feed_stats.select(
        "entity",
        "changes",
        F.inline(F.arrays_zip(F.lit(list(percentiles)).alias("percentile"), "lag_us")),
    )
    return lag_percentiles.select("entity", "percentile", "changes", "lag_us")


def approx_hot_rows(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Find each feed's heavy hitters: all ids with at least ``share`` of its deliveries, and none below half of that.

    The sketch tracks enough ids to keep the error under ``share / 4``, so a cutoff at ``0.75 * share`` is safe.
    """
    top_k = int(2 / share)
    max_items_tracked = int(20 / share)
    feed_stats = (
        read_table(spark, data_dir, "catalog_change")
        .groupBy("entity")
        .agg(
            F.count("*").alias("feed_deliveries"),
            F.call_function(
                "approx_top_k", F.col("id"), F.lit(top_k), F.lit(max_items_tracked)
            ).alias("top"),
        )
    )
    candidates = feed_stats.select(
        "entity", F.inline("top").alias("id", "deliveries"), "feed_deliveries"
    )
    return candidates.filter(
        F.col("deliveries") >= 0.75 * share * F.col("feed_deliveries")
    )
