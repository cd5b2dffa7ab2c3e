"""Index maintenance: purge orphaned documents and compact the write log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsync.functions.fields import content_digest
from reelsync.functions.times import parse_timestamp
from reelsync.model import ENTITIES, ENTITY_TABLES, LONG, TEXT, TIMESTAMP, struct_type
from reelsync.operators.catalog import Catalog
from reelsync.operators.changes import Cursor
from reelsync.operators.keyed import get_latest_per_key
from reelsync.operators.ordering import last, with_preceding_aggregate
from reelsync.plans.loading.raw_documents import DOCUMENT_KEY, WRITE_SCHEMA
from reelsync.scratch import resolve_output_folder, scratch_scope, stage
from reelsync.sources.parquet import check_schemas, read_catalog, read_table
from reelsync.sources.tables import StoredTable, publish

STORED_DOCUMENT_SCHEMA = struct_type(*WRITE_SCHEMA, writes=LONG)
REMOVAL_SCHEMA = struct_type(
    index_name=TEXT, doc_id=TEXT, write_id=LONG, sent_at=TIMESTAMP, writes=LONG
)


def orphan_document_purge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete and return the documents whose source rows no longer exist, since feeds never propagate deletes.

    The first run initializes the indexes from the write log; later runs purge the stored indexes.
    """
    check_schemas(spark, data_dir, ENTITY_TABLES.values())
    folder = resolve_output_folder(spark, output_dir)
    documents_table = StoredTable(
        spark, f"{folder}/documents", STORED_DOCUMENT_SCHEMA, DOCUMENT_KEY
    )
    if not documents_table.exists():
        writes = read_table(spark, data_dir, "index_write")
        documents_table.replace(
            get_latest_per_key(writes, DOCUMENT_KEY, "write_id", writes=F.count("*"))
        )
    removals_table = StoredTable(
        spark, f"{folder}/removed", REMOVAL_SCHEMA, ["write_id"]
    )
    # Record removals before deleting, so a failure between the two writes cannot leave a deletion unrecorded.
    removed = removals_table.upsert(
        find_orphaned_documents(documents_table.read(), read_catalog(spark, data_dir))
    )
    documents_table.delete(removed)
    return removed


def find_orphaned_documents(documents: DataFrame, catalog: Catalog) -> DataFrame:
    """Return film, person and genre documents with no source row. Other indexes are unmanaged and are ignored."""
    source_keys = catalog.stamps().select(
        F.col("entity").alias("index_name"), F.col("id").alias("doc_id")
    )
    return documents.filter(F.col("index_name").isin(*ENTITIES)).join(
        source_keys, DOCUMENT_KEY, "left_anti"
    )


def index_log_compaction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    retain_from: str = "2024-12-24 00:00:00",
) -> DataFrame:
    """Publish a compacted write log that supports point-in-time recovery of the indexes from ``retain_from`` onward."""
    with scratch_scope(spark):
        return publish(
            compact_log(read_table(spark, data_dir, "index_write"), retain_from),
            output_dir,
            "write_log",
        )


def compact_log(writes: DataFrame, retain_from: str) -> DataFrame:
    """Per document, drop consecutive duplicate bodies, then all but the latest write sent before ``retain_from``.

    Writes are compared by digest to avoid sorting the document bodies.
    """
    digest = content_digest("body")
    is_recent = F.col("sent_at") >= parse_timestamp(Cursor.at(retain_from).time)
    digests = stage(
        writes.select(
            *DOCUMENT_KEY, "write_id", is_recent.alias("recent"), digest.alias("digest")
        )
    )
    with_previous = with_preceding_aggregate(
        digests, "previous", last(F.col("digest")), ["write_id"], DOCUMENT_KEY
    )
    deduplicated = with_previous.filter(~F.col("digest").eqNullSafe(F.col("previous")))

    boundary_ids = deduplicated.groupBy(*DOCUMENT_KEY).agg(
        F.max(F.when(~F.col("recent"), F.col("write_id"))).alias("baseline"),
        F.max("write_id").alias("newest"),
    )
    flagged_ids = boundary_ids.selectExpr(
        "stack(2, baseline, false, newest, true) AS (write_id, is_current)"
    ).dropna()
    flagged_ids = flagged_ids.unionByName(
        deduplicated.filter("recent").select(
            "write_id", F.lit(False).alias("is_current")
        )
    )
    retained_ids = stage(
        flagged_ids.groupBy("write_id").agg(F.bool_or("is_current").alias("is_current"))
    )
    return writes.join(retained_ids, "write_id").select(
        "write_id", *DOCUMENT_KEY, "sent_at", "body", "is_current"
    )
