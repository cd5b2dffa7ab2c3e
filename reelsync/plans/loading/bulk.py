"""Export and import bulk files, and deliver documents directly to a search server."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsync.functions.fields import coalesce_zero
from reelsync.functions.json_values import with_json_object
from reelsync.model import CATALOG_SCHEMAS, ENTITIES, MEMBER_PATHS
from reelsync.operators.catalog import Catalog
from reelsync.operators.documents import (
    build_all_documents,
    build_documents,
    serialize_documents,
)
from reelsync.scratch import resolve_output_folder
from reelsync.session import run_concurrently
from reelsync.sources.bulk_files import read_bulk_files, write_bulk_files
from reelsync.sources.parquet import check_schemas, read_catalog
from reelsync.sources.search_server import SearchServer, deliver
from reelsync.sources.tables import publish

LABEL_FIELDS = ("title", "full_name", "name")
LINK_FIELDS = (*MEMBER_PATHS, "film_ids")


def bulk_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all documents as bulk files, one folder per index, and return the exported records.

    ``field_count``, ``label`` and ``link_count`` are computed from the written lines to verify the export.
    """
    check_schemas(spark, data_dir, CATALOG_SCHEMAS)
    catalog = read_catalog(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)

    def export_index(name: str) -> str:
        return write_bulk_files(
            serialize_documents({name: build_documents(catalog, name)}),
            f"{folder}/{name}",
        )

    records = read_bulk_files(
        spark, *run_concurrently(spark, export_index, ENTITIES).values()
    )
    parsed = records.select(
        "*",
        F.json_tuple("body", *LABEL_FIELDS, *LINK_FIELDS).alias(
            *LABEL_FIELDS, *LINK_FIELDS
        ),
    )
    return parsed.select(
        "index_name",
        F.col("doc_id").alias("id"),
        F.col("body").alias("document"),
        F.size(F.json_object_keys("body")).alias("field_count"),
        F.coalesce(*LABEL_FIELDS).alias("label"),
        sum(
            coalesce_zero(F.json_array_length(field)).cast("long")
            for field in LINK_FIELDS
        ).alias("link_count"),
    )


def import_bulk_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Read bulk files as one row per action/body pair, to replay or inspect a load.

    ``readable`` is true if the body parses as a single JSON object.
    """
    records = with_json_object(read_bulk_files(spark, *paths), "body", "readable")
    return records.withColumn("readable", F.col("readable").isNotNull())


def deliver_catalog(
    catalog: Catalog, server: SearchServer, output_dir: str | None = None
) -> DataFrame:
    """Send all documents to a search server and record each document's delivery result."""
    return publish(
        deliver(serialize_documents(build_all_documents(catalog)), server),
        output_dir,
        "deliveries",
    )
