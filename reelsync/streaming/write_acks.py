"""Join the stream of index writes with the stream of bulk responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsync.functions.fields import coalesce_zero
from reelsync.model import LONG, TEXT, TIMESTAMP, struct_type
from reelsync.operators.frames import union_all
from reelsync.operators.keyed import filter_by_changed_keys
from reelsync.operators.replies import explode_reply_items
from reelsync.scratch import resolve_output_folder, stage
from reelsync.session import run_concurrently
from reelsync.sources.tables import StoredTable
from reelsync.streaming.runner import replay_log, run_available_now

ITEM_KEY = ["batch_id", "index_name", "doc_id"]

# An event is either a write or the aggregated responses for a document within one micro-batch.
EVENT_SCHEMA = struct_type(
    batch_id=LONG,
    index_name=TEXT,
    doc_id=TEXT,
    write_id=LONG,
    sent_at=TIMESTAMP,
    failures=LONG,
    acked_at=TIMESTAMP,
)
WRITE_STATE_SCHEMA = struct_type(
    write_id=LONG,
    index_name=TEXT,
    doc_id=TEXT,
    failures=LONG,
    acked_at=TIMESTAMP,
    wait_us=LONG,
)


class WriteAcknowledgements:
    """Tracks the state of each write. Writes and responses are both stored, so they can arrive late and in any order."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.events = StoredTable(spark, f"{state_dir}/events", EVENT_SCHEMA)
        self.states = StoredTable(
            spark, f"{state_dir}/write_states", WRITE_STATE_SCHEMA, ["write_id"]
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        """Process a micro-batch from ``union_writes_and_responses``."""
        is_write = F.col("write_id").isNotNull()
        items_df = explode_reply_items(
            batch_df.filter(~is_write).select("batch_id", "received_at", "body")
        )
        responses_df = items_df.groupBy(*ITEM_KEY).agg(
            F.count_if("failed").alias("failures"),
            F.min(F.when(~F.col("failed"), F.col("received_at"))).alias("acked_at"),
        )
        appended_df = self.events.append(
            union_all([batch_df.filter(is_write), responses_df]), label=label
        )

        affected_df = filter_by_changed_keys(
            self.events.spanning(appended_df, "batch_id"), appended_df, ITEM_KEY
        )
        totals_df = affected_df.groupBy(*ITEM_KEY).agg(
            coalesce_zero(F.sum("failures")).alias("failures"),
            F.min("acked_at").alias("acked_at"),
        )
        states_df = (
            affected_df.filter(is_write)
            .drop("failures", "acked_at")
            .join(stage(totals_df), ITEM_KEY)
        )
        self.states.upsert(
            states_df.withColumn(
                "wait_us", F.unix_micros("acked_at") - F.unix_micros("sent_at")
            )
        )


def union_writes_and_responses(
    writes_df: DataFrame, responses_df: DataFrame
) -> DataFrame:
    """Union both streams so that they share a checkpoint and a single writer."""
    return union_all([writes_df.drop("body"), responses_df])


def streaming_write_acks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the write and response logs and return each write's failure count and first acknowledgement time."""
    work_dir = resolve_output_folder(spark, output_dir)
    job = WriteAcknowledgements(spark, work_dir)
    streams = run_concurrently(
        spark,
        lambda log_name: replay_log(spark, data_dir, log_name, work_dir),
        ["index_write", "bulk_reply"],
    )
    run_available_now(
        union_writes_and_responses(*streams.values()), job.apply, work_dir
    )
    return job.states.read()
