"""Strict index schema validation for built documents and for raw JSON from other producers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from reelsync.functions import json_values as J
from reelsync.functions.fields import evaluate_once, map_lookup, coalesce_empty_array
from reelsync.model import INDEXES, MEMBERS_TYPE, IndexSpec, SchemaError

UNKNOWN_INDEX = "unknown_index"
MALFORMED = "malformed"
UNKNOWN_FIELD = "unknown_field"
WRONG_TYPE = "wrong_type"
ACCEPTED = "accepted"

JSON_NUMBER_PATTERN = r"\A-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?\z"


def require_schema(documents: DataFrame, index: IndexSpec) -> None:
    """Raise ``SchemaError`` unless the documents have exactly the index's fields and types, including nested ones."""
    expected = {
        (column.name, column.dataType.simpleString()) for column in index.schema
    }
    mismatched = sorted({name for name, _ in expected ^ set(documents.dtypes)})
    if mismatched:
        raise SchemaError(
            f"{index.name} documents differ from the index schema in: {', '.join(mismatched)}"
        )


def reject_reason(index: IndexSpec) -> Column:
    """Return the reason a correctly typed document cannot be indexed, or null if it is valid."""
    reason = F.when(F.col("id").isNull(), "id is missing")
    for column in index.schema:
        if column.dataType == DoubleType():
            # Spark orders NaN above infinity, so this catches both.
            reason = reason.when(
                F.abs(column.name) >= float("inf"),
                f"{column.name} is not a finite number",
            )
    return reason


def with_validation_results(writes: DataFrame) -> DataFrame:
    """Validate each JSON ``body`` against the schema of its ``index_name``. Invalid bodies never raise an error.

    Adds ``verdict``, the first applicable of unknown_index, malformed, unknown_field, wrong_type and
    accepted, and ``fields``, the sorted field paths that caused an unknown_field or wrong_type verdict.
    """
    parsed = J.with_json_object(writes, "body", "_document")
    errors = _document_errors(F.col("index_name"), F.col("_document"))
    verdict = (
        F.when(~F.col("index_name").isin(*INDEXES), UNKNOWN_INDEX)
        .when(F.col("_problems").isNull(), MALFORMED)
        .when(F.array_contains("_problems.verdict", UNKNOWN_FIELD), UNKNOWN_FIELD)
        .when(F.array_contains("_problems.verdict", WRONG_TYPE), WRONG_TYPE)
        .otherwise(ACCEPTED)
    )
    error_paths = F.filter(
        "_problems", lambda error: error["verdict"] == F.col("verdict")
    )["path"]
    validated = parsed.withColumn("_problems", evaluate_once(errors)).withColumn(
        "verdict", verdict
    )
    return validated.select(
        *writes.columns,
        "verdict",
        coalesce_empty_array(F.sort_array(F.array_distinct(error_paths))).alias(
            "fields"
        ),
    )


def _document_errors(index_name: Column, document: Column) -> Column:
    """Return an array of ``(verdict, path)`` errors, with nulls for passed checks, or null if the document is null."""
    kind_by_type = {MEMBERS_TYPE: "members", DoubleType(): "number"}
    field_kinds = {
        f"{index.name}/{column.name}": kind_by_type.get(column.dataType, "text")
        for index in INDEXES.values()
        for column in index.schema
    }

    def validate_field(entry: Column) -> Column:
        name = entry["key"]
        values = _as_value_array(entry["value"])
        kind = map_lookup(field_kinds, F.concat(index_name, F.lit("/"), name))
        return (
            F.when(
                kind == "text",
                F.array(
                    _validation_error(
                        WRONG_TYPE, name, F.exists(values, J.is_container)
                    )
                ),
            )
            .when(
                kind == "members",
                F.flatten(
                    F.transform(values, lambda member: _member_errors(name, member))
                ),
            )
            .when(
                kind == "number",
                F.array(
                    _validation_error(WRONG_TYPE, name, ~F.forall(values, _is_numeric))
                ),
            )
            .otherwise(F.array(_validation_error(UNKNOWN_FIELD, name)))
        )

    return F.flatten(F.transform(F.map_entries(J.as_object(document)), validate_field))


def _member_errors(path: Column, member: Column) -> Column:
    def validate_field(entry: Column) -> Column:
        field_path = F.concat(path, F.lit("."), entry["key"])
        type_error = _validation_error(
            WRONG_TYPE,
            field_path,
            F.exists(_as_value_array(entry["value"]), J.is_container),
        )
        is_known_field = entry["key"].isin(*MEMBERS_TYPE.elementType.names)
        return F.when(is_known_field, type_error).otherwise(
            _validation_error(UNKNOWN_FIELD, field_path)
        )

    non_object_errors = F.array(
        _validation_error(WRONG_TYPE, path, ~J.is_missing_or_null(member))
    )
    return F.coalesce(
        F.transform(F.map_entries(J.as_object(member)), validate_field),
        non_object_errors,
    )


def _as_value_array(value: Column) -> Column:
    """Wrap a non-array value in an array, since every field accepts either a single value or a flat array."""
    return F.coalesce(J.as_array(value), F.array(value))


def _is_numeric(value: Column) -> Column:
    return (
        J.is_missing_or_null(value)
        | J.is_number(value)
        | (J.is_string(value) & J.as_string(value).rlike(JSON_NUMBER_PATTERN))
    )


def _validation_error(
    verdict: str, path: Column, condition: Column | None = None
) -> Column:
    error = F.struct(F.lit(verdict).alias("verdict"), path.alias("path"))
    return error if condition is None else F.when(condition, error)
