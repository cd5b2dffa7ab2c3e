"""Hourly progress metrics for the change feeds."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelsync.functions.times import floor_timestamp
from reelsync.model import LONG, TEXT, TIMESTAMP, struct_type
from reelsync.operators.keyed import filter_by_changed_keys, upsert
from reelsync.scratch import resolve_output_folder
from reelsync.sources.tables import StoredTable
from reelsync.streaming.runner import replay_log, run_available_now

HOUR_KEY = ["entity", "hour_start"]
DELIVERY_SCHEMA = struct_type(
    entity=TEXT, hour_start=TIMESTAMP, change_id=LONG, id=TEXT, updated_at=TIMESTAMP
)
HOURLY_PROGRESS_SCHEMA = struct_type(
    entity=TEXT,
    hour_start=TIMESTAMP,
    changes=LONG,
    ids=LONG,
    undated=LONG,
    cursor_at=TIMESTAMP,
)


class FeedProgress:
    """Recomputes metrics for only the hours affected by a batch, regardless of their age."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.deliveries = StoredTable(spark, f"{state_dir}/deliveries", DELIVERY_SCHEMA)
        self.hours = StoredTable(spark, f"{state_dir}/hours", HOURLY_PROGRESS_SCHEMA)

    def apply(self, changes_df: DataFrame, label: str) -> None:
        hourly_df = changes_df.withColumn(
            "hour_start", floor_timestamp(F.col("committed_at"), timedelta(hours=1))
        )
        appended_df = self.deliveries.append(hourly_df, label=label)
        metrics_df = (
            filter_by_changed_keys(
                self.deliveries.spanning(appended_df, "hour_start"),
                appended_df,
                HOUR_KEY,
            )
            .distinct()
            .groupBy(*HOUR_KEY)
            .agg(
                F.count("*").alias("changes"),
                F.count_distinct("id").alias("ids"),
                F.count_if(F.col("updated_at").isNull()).alias("undated"),
                F.max("updated_at").alias("cursor_at"),
            )
        )
        # This table stays small: one row per feed and hour, regardless of change volume.
        running_max_cursor = F.max("cursor_at").over(
            Window.partitionBy("entity").orderBy("hour_start")
        )
        self.hours.replace(
            upsert(self.hours.read(), metrics_df, HOUR_KEY).withColumn(
                "cursor_at", running_max_cursor
            )
        )


def streaming_feed_progress(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the edit log and return the change counts and cursor position per feed and commit hour."""
    work_dir = resolve_output_folder(spark, output_dir)
    progress = FeedProgress(spark, work_dir)
    run_available_now(
        replay_log(spark, data_dir, "catalog_change", work_dir),
        progress.apply,
        work_dir,
    )
    return progress.hours.read()
