"""Validate and upsert raw JSON documents from the write log."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsync.functions.times import parse_timestamp
from reelsync.model import INDEXES, LOG_SCHEMAS, LONG, TEXT, TEXT_ARRAY, struct_type
from reelsync.operators.changes import Cursor
from reelsync.operators.frames import union_all
from reelsync.operators.validation import (
    ACCEPTED,
    UNKNOWN_FIELD,
    with_validation_results,
)
from reelsync.scratch import resolve_output_folder, scratch_scope, stage_with_count
from reelsync.session import run_concurrently
from reelsync.sources.parquet import read_repartitioned, read_table
from reelsync.sources.tables import StoredTable, publish

DOCUMENT_KEY = ["index_name", "doc_id"]

WRITE_SCHEMA = LOG_SCHEMAS["index_write"]
REJECTED_WRITE_SCHEMA = struct_type(*WRITE_SCHEMA, verdict=TEXT, fields=TEXT_ARRAY)
PROGRESS_SCHEMA = struct_type(write_id=LONG, index_name=TEXT, doc_id=TEXT, verdict=TEXT)


class DocumentLoader:
    """Validate writes, quarantine the rejects, and upsert the rest into their indexes.

    A write is recorded in the progress table only after it has been upserted or quarantined. Loads are idempotent,
    so replaying a write after an interruption or by mistake is safe. An older write never replaces a newer one.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.indexes = {
            name: StoredTable(
                spark, f"{folder}/indexes/{name}", WRITE_SCHEMA, ["doc_id"]
            )
            for name in INDEXES
        }
        self.quarantine = StoredTable(
            spark, f"{folder}/quarantine", REJECTED_WRITE_SCHEMA, ["write_id"]
        )
        self.progress = StoredTable(spark, f"{folder}/progress", PROGRESS_SCHEMA)

    def load(self, writes: DataFrame) -> None:
        with scratch_scope(self.spark):
            validated, row_count = stage_with_count(
                with_validation_results(self.progress.unseen(writes, "write_id"))
            )
            if not row_count:
                return
            is_accepted = F.col("verdict") == ACCEPTED
            tasks: list[Callable[[], DataFrame]] = [
                partial(self.quarantine.upsert, validated.filter(~is_accepted))
            ]
            for name, index in self.indexes.items():
                tasks.append(
                    partial(
                        index.merge,
                        validated.filter(is_accepted & (F.col("index_name") == name)),
                        "write_id",
                    )
                )
            run_concurrently(self.spark, lambda task: task(), tasks)
            self.progress.append(validated)

    def documents(self) -> DataFrame:
        """Return the stored documents from all indexes."""
        return union_all(index.read() for index in self.indexes.values())

    def tallies(self) -> DataFrame:
        """Return the accepted and rejected write counts and the latest verdict for every document processed."""
        is_accepted = F.col("verdict") == ACCEPTED
        return (
            self.progress.read()
            .groupBy(*DOCUMENT_KEY)
            .agg(
                F.count_if(is_accepted).alias("accepted_writes"),
                F.count_if(~is_accepted).alias("rejected_writes"),
                F.max_by("verdict", "write_id").alias("last_verdict"),
            )
        )


def validate_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate every write against its index's strict schema; store accepted writes and quarantine the rest.

    A single pass writes full rows and their verdicts to the ``status=accepted`` and ``status=quarantined`` partitions.
    """
    status = F.when(F.col("verdict") == ACCEPTED, "accepted").otherwise("quarantined")
    validated = with_validation_results(
        read_repartitioned(spark, data_dir, "index_write")
    ).withColumn("status", status)
    published = publish(
        validated, output_dir, "checked_writes", partition_by=["status"]
    )
    return published.select("write_id", *DOCUMENT_KEY, "verdict", "fields")


def validated_index_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate and load the write log; return each stored document with its accepted and rejected write counts."""
    loader = DocumentLoader(spark, resolve_output_folder(spark, output_dir))
    loader.load(read_repartitioned(spark, data_dir, "index_write"))
    documents = loader.documents().join(loader.tallies(), DOCUMENT_KEY)
    return documents.select(
        *DOCUMENT_KEY,
        "write_id",
        "sent_at",
        "body",
        "accepted_writes",
        "rejected_writes",
    )


def upsert_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stored_until: str = "2024-12-16 00:00:00",
) -> DataFrame:
    """Load writes sent before ``stored_until``, then upsert the rest; the latest write replaces the whole document.

    ``action`` reports the upsert result for each document: kept, replaced or inserted.
    """
    writes = read_table(spark, data_dir, "index_write")
    is_before_cutoff = F.col("sent_at") < parse_timestamp(Cursor.at(stored_until).time)
    table = StoredTable(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/documents",
        WRITE_SCHEMA,
        DOCUMENT_KEY,
    )
    table.merge(writes.filter(is_before_cutoff), "write_id")
    previous_versions = table.read().select(
        *DOCUMENT_KEY, F.col("write_id").alias("before")
    )
    table.merge(writes.filter(~is_before_cutoff), "write_id")

    action = F.when(F.col("before").isNull(), "inserted").when(
        F.col("before") < F.col("write_id"), "replaced"
    )
    merged = table.read().join(previous_versions, DOCUMENT_KEY, "left")
    return merged.select(
        *DOCUMENT_KEY,
        "write_id",
        "batch_id",
        "body",
        action.otherwise("kept").alias("action"),
    )


def unknown_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of fields not defined in the index schemas, to inform schema changes."""
    unknown_field_writes = with_validation_results(
        read_repartitioned(spark, data_dir, "index_write")
    ).filter(F.col("verdict") == UNKNOWN_FIELD)
    field_paths = unknown_field_writes.withColumn("path", F.explode("fields"))
    return field_paths.groupBy("index_name", "path").agg(
        F.count("*").alias("writes"),
        F.count_distinct("doc_id").alias("documents"),
        F.min("sent_at").alias("first_seen"),
        F.max("sent_at").alias("last_seen"),
    )
