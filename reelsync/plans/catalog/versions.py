"""Build the current catalog tables and per-row version history from the change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsync.functions.fields import content_digest
from reelsync.model import (
    CATALOG_SCHEMAS,
    ENTITIES,
    ENTITY_ROW_SCHEMA,
    ENTITY_TABLES,
    LONG,
    VALUE_COLUMNS,
    struct_type,
)
from reelsync.operators.changes import deduplicate_changes
from reelsync.operators.frames import union_all, union_tagged
from reelsync.operators.ordering import last, total, with_preceding_aggregate
from reelsync.scratch import resolve_output_folder, scratch_scope
from reelsync.session import run_concurrently
from reelsync.sources.parquet import read_catalog, read_table
from reelsync.sources.tables import StoredTable, publish


def open_entity_table(spark: SparkSession, folder: str, entity: str) -> StoredTable:
    """Open a stored entity table in which each row records the last ``change_id`` applied to it."""
    table_name = ENTITY_TABLES[entity]
    return StoredTable(
        spark,
        f"{folder}/{table_name}",
        struct_type(*CATALOG_SCHEMAS[table_name], change_id=LONG),
        ["id"],
    )


def catalog_merge_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the change log into the film, person and genre tables; the highest ``change_id`` replaces the whole row.

    The tables are initialized from the snapshot on the first run only. ``action`` describes each row relative to
    the snapshot: kept, updated or inserted.
    """
    folder = resolve_output_folder(spark, output_dir)
    snapshot = read_catalog(spark, data_dir)
    changes = read_table(spark, data_dir, "catalog_change")

    def merge_entity(entity: str) -> DataFrame:
        table = open_entity_table(spark, folder, entity)
        if not table.exists():
            table.replace(snapshot.entity(entity).to(table.schema))
        table.merge(changes.filter(F.col("entity") == entity), "change_id")
        return table.read().join(
            snapshot.entity(entity).select("id", F.lit(True).alias("known")),
            "id",
            "left",
        )

    action = (
        F.when(F.col("change_id").isNull(), "kept")
        .when(F.col("known"), "updated")
        .otherwise("inserted")
    )
    merged = union_tagged("entity", run_concurrently(spark, merge_entity, ENTITIES))
    return merged.select(*ENTITY_ROW_SCHEMA.names, "change_id", action.alias("action"))


def catalog_version_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each row's versions with their validity intervals (SCD Type 2) for point-in-time lookups."""
    with scratch_scope(spark):
        return publish(
            version_history(read_table(spark, data_dir, "catalog_change")),
            output_dir,
            "version_history",
        )


def version_history(changes: DataFrame) -> DataFrame:
    """Collapse each row's consecutive changes with identical values into a single version.

    Version boundaries are detected by comparing digests, so the value columns are shuffled only once.
    """
    key_cols = ["entity", "id"]
    order_cols = ["change_id"]
    digests = changes.withColumn("digest", content_digest(*VALUE_COLUMNS))
    digests = deduplicate_changes(digests, *key_cols, "committed_at", "digest")
    with_previous = with_preceding_aggregate(
        digests, "previous", last(F.col("digest")), order_cols, key_cols
    )
    flagged = with_previous.select(
        *key_cols,
        *order_cols,
        "committed_at",
        F.expr("digest IS DISTINCT FROM previous").alias("starts"),
    )
    numbered = with_preceding_aggregate(
        flagged, "earlier", total(F.col("starts").cast("long")), order_cols, key_cols
    )

    version_changes = numbered.select(
        *key_cols, F.expr("earlier + int(starts)").alias("version"), "change_id"
    )
    # A change that starts a new version also closes the previous one.
    version_ends = numbered.filter("starts AND earlier > 0").selectExpr(
        *key_cols, "earlier AS version", "committed_at"
    )
    versions = (
        union_all([version_changes, version_ends])
        .groupBy(*key_cols, "version")
        .agg(
            F.min("change_id").alias("change_id"),
            F.max("committed_at").alias("valid_to"),
            F.count("change_id").alias("changes"),
        )
    )
    change_values = (
        changes.dropDuplicates(order_cols)
        .withColumnRenamed("committed_at", "valid_from")
        .drop(*key_cols)
    )
    return versions.join(change_values, order_cols).select(
        *key_cols,
        "version",
        *order_cols,
        "valid_from",
        "valid_to",
        "changes",
        *VALUE_COLUMNS,
    )
