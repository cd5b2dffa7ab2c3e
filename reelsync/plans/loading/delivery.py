"""Analyze the search server's bulk replies for errors, retries, batch reconciliation and outages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsync.functions.fields import coalesce_zero
from reelsync.operators.keyed import get_latest_per_key
from reelsync.operators.ordering import total, with_preceding_aggregate
from reelsync.operators.replies import (
    MIN_SERVER_ERROR_STATUS,
    has_failed,
    is_transient,
    explode_reply_items,
    with_parsed_items,
)
from reelsync.plans.loading.raw_documents import DOCUMENT_KEY
from reelsync.scratch import resolve_output_folder, scratch_scope, stage
from reelsync.session import run_concurrently
from reelsync.sources.parquet import read_table
from reelsync.sources.tables import publish


def bulk_errors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the failed items of all replies to a rejects table, and quarantine unparseable replies."""
    folder = resolve_output_folder(spark, output_dir)
    replies = with_parsed_items(read_table(spark, data_dir, "bulk_reply")).withColumn(
        "readable", F.col("items").isNotNull()
    )
    with scratch_scope(spark):
        error_replies = stage(
            replies.filter(~F.col("readable") | F.exists("items", has_failed)).drop(
                "items"
            )
        )
        failed_items = explode_reply_items(error_replies.filter("readable")).filter(
            "failed"
        )
        reject_cols = [
            "reply_id",
            "item_no",
            "batch_id",
            *DOCUMENT_KEY,
            "status",
            "error_type",
            "reason",
        ]
        outputs = {
            "rejects": failed_items.select(*reject_cols),
            "unreadable": error_replies.filter("NOT readable").drop("readable"),
        }
        return run_concurrently(
            spark, lambda name: publish(outputs[name], folder, name), outputs
        )["rejects"]


def bulk_retry_queue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Queue a retry for each document whose latest write got no reply or failed with a transient error.

    Older versions are never queued, so a retry cannot overwrite a newer document.
    """
    writes = read_table(spark, data_dir, "index_write")
    item_key = ["batch_id", *DOCUMENT_KEY]
    items = explode_reply_items(read_table(spark, data_dir, "bulk_reply")).select(
        *item_key, "reply_id", "item_no", "status"
    )
    latest_items = get_latest_per_key(items, item_key, F.struct("reply_id", "item_no"))
    latest_writes = get_latest_per_key(
        writes.select("write_id", *item_key), DOCUMENT_KEY, "write_id"
    )

    cause = F.when(F.col("reply_id").isNull(), "unanswered").when(
        is_transient(F.col("status")), "transient"
    )
    outcomes = latest_writes.join(latest_items, item_key, "left").select(
        "write_id", cause.alias("cause"), "status"
    )
    # Join the bodies last to avoid shuffling those of documents that were already delivered.
    retry_writes = writes.join(
        stage(outcomes.filter(F.col("cause").isNotNull())), "write_id"
    )
    retry_queue = retry_writes.select(
        *DOCUMENT_KEY, "write_id", "batch_id", "cause", "status", "body"
    )
    return publish(retry_queue, output_dir, "retry_queue")


def bulk_batch_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count items sent and attempts made per bulk request, and reconcile them with its latest parseable reply."""
    sent_counts = (
        read_table(spark, data_dir, "index_write")
        .groupBy("batch_id")
        .agg(F.count("*").alias("sent"))
    )
    reply_summary = F.struct(
        "reply_id",
        "received_at",
        F.size("items").alias("items"),
        F.size(F.filter("items", has_failed)).alias("failed"),
    )
    replies = with_parsed_items(read_table(spark, data_dir, "bulk_reply"))
    batch_replies = (
        replies.select(
            "batch_id",
            F.when(F.col("items").isNotNull(), reply_summary).alias("answer"),
        )
        .groupBy("batch_id")
        .agg(F.count("*").alias("attempts"), F.max("answer").alias("answer"))
    )
    batches = sent_counts.join(batch_replies, "batch_id", "full").select(
        "batch_id",
        coalesce_zero("sent").alias("sent"),
        coalesce_zero("attempts").alias("attempts"),
        coalesce_zero(F.col("answer.items") - F.col("answer.failed"))
        .cast("long")
        .alias("acknowledged"),
        coalesce_zero("answer.failed").cast("long").alias("failed"),
        F.col("answer.received_at").alias("answered_at"),
    )
    outcome = (
        F.when(F.col("attempts") == 0, "no_reply")
        .when(F.col("answered_at").isNull(), "no_answer")
        .when(
            F.col("acknowledged") + F.col("failed") != F.col("sent"), "count_mismatch"
        )
        .when(F.col("failed") > 0, "with_errors")
        .otherwise("complete")
    )
    return batches.withColumn("outcome", outcome)


def index_outage_periods(
    spark: SparkSession, data_dir: str, min_attempts: int = 3
) -> DataFrame:
    """Find search server outages (runs of consecutive failed attempts) and count the attempts and batches affected."""
    is_failed = F.col("failed")
    order_cols = ["received_at", "reply_id"]
    is_unavailable = F.col("http_status").isNull() | (
        F.col("http_status") >= MIN_SERVER_ERROR_STATUS
    )
    attempts = read_table(spark, data_dir, "bulk_reply").select(
        *order_cols, "batch_id", is_unavailable.alias("failed")
    )
    # Gaps and islands: a run of failures and the success that ends it share the same count of preceding successes.
    numbered = with_preceding_aggregate(
        attempts, "run", total((~is_failed).cast("long")), order_cols
    )
    runs = numbered.groupBy("run").agg(
        F.min_by("reply_id", F.struct(*order_cols)).alias("first_reply_id"),
        F.min("received_at").alias("started_at"),
        F.max(F.when(is_failed, F.col("received_at"))).alias("last_failed_at"),
        F.max(F.when(~is_failed, F.col("received_at"))).alias("recovered_at"),
        F.count_if(is_failed).alias("attempts"),
        F.count_distinct(F.when(is_failed, F.col("batch_id"))).alias("batches"),
    )
    return runs.filter(F.col("attempts") >= min_attempts).drop("run")
