"""Parse the search server's bulk API responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsync.functions import json_values as J

HTTP_TOO_MANY_REQUESTS = 429
MIN_SERVER_ERROR_STATUS = 500


def with_parsed_items(responses: DataFrame) -> DataFrame:
    """Add the ``items`` array parsed from each response ``body``, or null if the body cannot be parsed."""
    parsed = J.with_json_object(responses, "body", "items")
    return parsed.withColumn("items", J.as_array(J.field("items", "items")))


def has_failed(item: Column) -> Column:
    """Check whether an item has an error. Null or empty errors are ignored, as servers also send them on success."""
    return J.is_truthy(J.field(item, "index.error"))


def is_transient(status: Column) -> Column:
    """Check whether a status indicates a retryable server-side failure rather than a problem with the document."""
    return (status == HTTP_TOO_MANY_REQUESTS) | (status >= MIN_SERVER_ERROR_STATUS)


def parse_item_outcome(item: Column, item_no: Column) -> Column:
    """Parse an item into a struct of ``(item_no, index_name, doc_id, status, failed, error_type, reason)``."""
    error = J.field(item, "index.error")
    return F.struct(
        item_no.alias("item_no"),
        J.as_string(J.field(item, "index._index")).alias("index_name"),
        J.as_string(J.field(item, "index._id")).alias("doc_id"),
        J.as_int(J.field(item, "index.status")).alias("status"),
        has_failed(item).alias("failed"),
        J.as_string(J.field(error, "type")).alias("error_type"),
        F.coalesce(J.as_string(error), J.as_string(J.field(error, "reason"))).alias(
            "reason"
        ),
    )


def explode_reply_items(responses: DataFrame) -> DataFrame:
    """Explode parseable responses into one row per item, with all input columns except ``body`` plus its outcome."""
    columns = [name for name in responses.columns if name != "body"]
    items = with_parsed_items(responses).select(
        *columns, F.posexplode("items").alias("item_no", "item")
    )
    return items.withColumn(
        "outcome", parse_item_outcome(F.col("item"), F.col("item_no"))
    ).select(*columns, "outcome.*")
