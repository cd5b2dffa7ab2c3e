"""Audits for changes that a timestamp cursor misses: late commits and rows with a null timestamp."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsync.model import ENTITIES
from reelsync.operators.changes import (
    EPOCH,
    Cursor,
    deduplicate_changes,
    get_end_cursors,
    is_pending,
    is_within_lookback,
    get_latest_edits,
)
from reelsync.operators.frames import union_all
from reelsync.operators.keyed import upsert
from reelsync.operators.ordering import maximum, with_preceding_aggregate
from reelsync.scratch import stage
from reelsync.sources.parquet import read_catalog, read_table


def late_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes whose timestamp is null, or was at or behind their feed's high-water mark when they were committed."""
    changes = deduplicate_changes(
        read_table(spark, data_dir, "catalog_change"), "entity", "id", "updated_at"
    )
    with_high_water = with_preceding_aggregate(
        changes, "high_water", maximum(F.col("updated_at")), ["change_id"], ["entity"]
    )
    lag_us = F.unix_micros("high_water") - F.unix_micros("updated_at")
    problem = (
        F.when(F.col("updated_at").isNull(), "undated")
        .when(lag_us > 0, "late")
        .when(lag_us == 0, "tied")
    )
    return with_high_water.withColumns(
        {"problem": problem, "behind_us": lag_us}
    ).filter(F.col("problem").isNotNull())


def lookback_resync(
    spark: SparkSession, data_dir: str, look_back_days: float = 90
) -> DataFrame:
    """Simulate a resync with a lookback window behind each cursor, after applying the logged edits.

    The cursors start at the end of the snapshot. ``outcome`` is new (past the cursor regardless), recovered
    (edited, and read only because of the lookback), repeated (read but not edited) or missed (edited but not read).
    """
    catalog = read_catalog(spark, data_dir)
    end_cursors = get_end_cursors(catalog)
    changes = read_table(spark, data_dir, "catalog_change").select(
        "change_id", "entity", "id", "updated_at"
    )
    edits = stage(
        get_latest_edits(changes).drop("change_id").withColumn("edited", F.lit(True))
    )

    def classify_rows(entity: str) -> DataFrame:
        cursor = Cursor(end_cursors.get(entity, EPOCH).time)
        in_lookback = is_within_lookback(cursor, timedelta(days=look_back_days))
        snapshot = (
            catalog.stamps(entity)
            .filter(in_lookback)
            .withColumn("edited", F.lit(False))
        )
        merged = upsert(snapshot, edits.filter(F.col("entity") == entity), ["id"])
        outcome = (
            F.when(is_pending(cursor), "new")
            .when(~F.col("edited"), "repeated")
            .when(in_lookback, "recovered")
        )
        return merged.withColumn("outcome", outcome.otherwise("missed")).drop("edited")

    return union_all(map(classify_rows, ENTITIES))
