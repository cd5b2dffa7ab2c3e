"""Sessionize a stream of edits into bursts per row, so that each burst needs only one rebuild."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelsync.functions.times import floor_timestamp, shift_timestamp
from reelsync.model import LONG, TEXT, TIMESTAMP, struct_type
from reelsync.operators.keyed import filter_by_changed_keys
from reelsync.scratch import resolve_output_folder, stage
from reelsync.sources.tables import StoredTable
from reelsync.streaming.runner import replay_log, run_available_now

BURST_GAP = timedelta(minutes=5)

ROW_KEY = ["entity", "id"]
EDIT_SCHEMA = struct_type(change_id=LONG, entity=TEXT, id=TEXT, updated_at=TIMESTAMP)
BURST_SCHEMA = struct_type(
    entity=TEXT,
    id=TEXT,
    started_at=TIMESTAMP,
    ended_at=TIMESTAMP,
    changes=LONG,
    last_change_id=LONG,
)


class EditBursts:
    """Merges each batch's new edits into the stored bursts of their rows. A late edit can merge two bursts."""

    def __init__(self, spark: SparkSession, state_dir: str, gap: timedelta = BURST_GAP):
        self.gap = gap
        self.counted = StoredTable(spark, f"{state_dir}/counted_edits", EDIT_SCHEMA)
        self.bursts = StoredTable(
            spark, f"{state_dir}/bursts", BURST_SCHEMA, [*ROW_KEY, "started_at"]
        )

    def apply(self, changes_df: DataFrame, label: str) -> None:
        timestamped_df = changes_df.filter(F.col("updated_at").isNotNull()).select(
            *EDIT_SCHEMA.names
        )
        edits_df = self.counted.append(
            self.counted.unseen(timestamped_df, "change_id").distinct(), label=label
        )
        single_edit_bursts_df = edits_df.selectExpr(
            *ROW_KEY,
            "updated_at AS started_at",
            "updated_at AS ended_at",
            "1L AS changes",
            "change_id AS last_change_id",
        )
        stored_df = filter_by_changed_keys(
            self.bursts.read(), edits_df, ROW_KEY
        ).withColumn("stored_at", F.col("started_at"))
        merged_df = stage(
            self._merge(single_edit_bursts_df, stored_df).filter("touched")
        )

        superseded_keys_df = merged_df.select(
            *ROW_KEY,
            F.explode(F.array_remove("stored_at", F.col("started_at"))).alias(
                "started_at"
            ),
        )
        self.bursts.upsert(merged_df, removed=superseded_keys_df, label=label)

    def _merge(self, new_df: DataFrame, stored_df: DataFrame) -> DataFrame:
        """Merge bursts. ``touched`` flags those with new edits; ``stored_at`` lists their stored bursts' start times."""
        # Edits in the same gap-sized time bucket always share a burst. Pre-aggregating them leaves at most two rows
        # per bucket, so the window partition size is bounded by elapsed time rather than by edit frequency.
        buckets_df = new_df.groupBy(
            *ROW_KEY, floor_timestamp(F.col("started_at"), self.gap).alias("period")
        ).agg(*_burst_aggregates())
        intervals_df = buckets_df.unionByName(stored_df, allowMissingColumns=True)
        window = Window.partitionBy(*ROW_KEY).orderBy("started_at")
        gap_cutoff = shift_timestamp(
            F.max("ended_at").over(window.rowsBetween(Window.unboundedPreceding, -1)),
            self.gap,
        )
        flagged_df = intervals_df.withColumn("opens", F.col("started_at") > gap_cutoff)
        sessionized_df = flagged_df.withColumn(
            "burst", F.count_if("opens").over(window)
        )
        return sessionized_df.groupBy(*ROW_KEY, "burst").agg(
            *_burst_aggregates(),
            (F.count("period") > 0).alias("touched"),
            F.collect_list("stored_at").alias("stored_at"),
        )


def streaming_edit_bursts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the edit log and return each row's bursts: consecutive edits at most five minutes apart."""
    work_dir = resolve_output_folder(spark, output_dir)
    job = EditBursts(spark, work_dir)
    run_available_now(
        replay_log(spark, data_dir, "catalog_change", work_dir), job.apply, work_dir
    )
    return job.bursts.read()


def _burst_aggregates() -> list[Column]:
    return [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("changes").alias("changes"),
        F.max("last_change_id").alias("last_change_id"),
    ]
