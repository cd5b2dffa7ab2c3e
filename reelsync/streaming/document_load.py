"""Streaming ingestion of raw documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelsync.plans.loading.raw_documents import DOCUMENT_KEY, DocumentLoader
from reelsync.scratch import resolve_output_folder
from reelsync.streaming.runner import replay_log, run_available_now


def streaming_document_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the write log through the loader and return every document seen, with its latest accepted version."""
    work_dir = resolve_output_folder(spark, output_dir)
    loader = DocumentLoader(spark, work_dir)
    run_available_now(
        replay_log(spark, data_dir, "index_write", work_dir),
        lambda writes_df, _: loader.load(writes_df),
        work_dir,
    )
    documents_df = loader.tallies().join(loader.documents(), DOCUMENT_KEY, "left")
    return documents_df.select(
        *DOCUMENT_KEY, "write_id", "body", "last_verdict", "rejected_writes"
    )
