"""Audits that reconcile stored documents with the catalog and across indexes."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from reelsync.functions import json_values as J
from reelsync.functions.fields import coalesce_empty_array
from reelsync.model import (
    CREDIT_TABLES,
    ENTITIES,
    FILM,
    INDEXES,
    MEMBER_PATHS,
    PERSON,
    TEXT,
    IndexSpec,
)
from reelsync.operators.catalog import Catalog
from reelsync.operators.documents import build_documents
from reelsync.operators.frames import semi_join, union_all, union_tagged
from reelsync.operators.keyed import get_latest_per_key
from reelsync.operators.relations import (
    member_entity,
    get_member_names,
    join_member_names,
    get_role_titles,
)
from reelsync.operators.skew import semi_join_links
from reelsync.scratch import stage
from reelsync.session import run_concurrently
from reelsync.sources.parquet import read_catalog, read_table


def get_stored_documents(writes: DataFrame, index_name: str) -> DataFrame:
    """Return ``(id, write_id, document)`` for each document's latest write. ``document`` is null if parsing fails."""
    index_writes = writes.filter(F.col("index_name") == index_name).selectExpr(
        "doc_id AS id", "write_id", "body"
    )
    return J.with_json_object(
        get_latest_per_key(index_writes, ["id"], "write_id"), "body", "document"
    ).drop("body")


def index_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored indexes with a full rebuild to find missing or unreadable documents and stale fields."""
    catalog = read_catalog(spark, data_dir)
    writes = read_table(spark, data_dir, "index_write")

    def audit_index(name: str) -> DataFrame:
        return diff_stored_documents(
            catalog, get_stored_documents(writes, name), INDEXES[name]
        )

    return union_tagged("index_name", run_concurrently(spark, audit_index, ENTITIES))


def diff_stored_documents(
    catalog: Catalog, stored: DataFrame, index: IndexSpec
) -> DataFrame:
    """Return ``(id, difference, write_id)`` for each difference between stored documents and a rebuild from the catalog.

    Values are compared as JSON. Array order is ignored, a missing field equals null, and unexpected fields are
    ignored. Stored arrays are exploded and compared with the links, so the expected arrays are never built.
    """
    array_fields = [
        column.name for column in index.schema if isinstance(column.dataType, ArrayType)
    ]
    scalar_fields = [name for name in index.schema.names if name not in array_fields]
    parsed = F.struct(
        *(
            _cast_json_value(J.field("document", column.name), column)
            for column in index.schema
        )
    )
    stored = stage(
        stored.select(
            "id",
            "write_id",
            F.when(F.col("document").isNotNull(), parsed).alias("held"),
        )
    )

    def diff_field(name: str) -> Column:
        value = F.col(f"held.{name}.value")
        type_matches = F.col(f"held.{name}.fits")
        return F.when(
            ~(
                type_matches
                if name in array_fields
                else type_matches & value.eqNullSafe(F.col(name))
            ),
            name,
        )

    differences = (
        F.when(F.col("write_id").isNull(), F.lit(["missing"]))
        .when(F.col("held.id.fits").isNull(), F.lit(["unreadable"]))
        .otherwise(F.array(*map(diff_field, index.schema.names)))
    )
    # Spark prunes the joins that are only needed for the array fields.
    expected = build_documents(catalog, index.name).select(*scalar_fields)
    findings = expected.join(stored, "id", "left").select(
        "id", F.explode(differences).alias("difference"), "write_id"
    )
    if array_fields:
        findings = findings.unionByName(
            semi_join(
                _find_mismatched_arrays(catalog, stored, index, array_fields),
                "id",
                expected,
            )
        )
    return findings.filter(F.col("difference").isNotNull())


def stale_member_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find failed cascading updates: stored film documents that still embed a deleted member or a stale name."""
    catalog = read_catalog(spark, data_dir)
    films = get_stored_documents(read_table(spark, data_dir, "index_write"), FILM)
    members = films.select(
        F.col("id").alias("film_id"), F.inline(_extract_members(*MEMBER_PATHS))
    ).dropna(subset="member_id")
    current = get_member_names(catalog).selectExpr(
        "entity", "member_id", "name AS current_name", "true AS present"
    )
    joined = members.withColumn("entity", member_entity()).join(
        current, ["entity", "member_id"], "left"
    )

    is_renamed = ~F.col("name").eqNullSafe(F.col("current_name"))
    problem = F.when(F.col("present").isNull(), "deleted").when(is_renamed, "renamed")
    findings = joined.select(
        "film_id", "path", "member_id", problem.alias("problem"), "current_name"
    )
    return findings.dropna(subset="problem").distinct()


def cross_index_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find credits listed in only one of the film and person indexes, where both documents exist and are readable."""
    writes = read_table(spark, data_dir, "index_write")
    referenced_ids = {
        FILM: _extract_members(*CREDIT_TABLES)["member_id"],
        PERSON: F.transform(
            coalesce_empty_array(J.as_array(J.field("document", "film_ids"))),
            J.as_string,
        ),
    }
    references_by_index = {
        name: get_stored_documents(writes, name)
        .filter(F.col("document").isNotNull())
        .select("id", ids.alias("listed"))
        for name, ids in referenced_ids.items()
    }
    references = stage(union_tagged("listed_by", references_by_index))
    films, persons = (
        references.filter(F.col("listed_by") == name) for name in (FILM, PERSON)
    )
    credits = union_all(
        [
            films.selectExpr(
                "id AS film_id",
                "explode(array_distinct(listed)) AS person_id",
                "listed_by",
            ),
            persons.selectExpr(
                "explode(array_distinct(listed)) AS film_id",
                "id AS person_id",
                "listed_by",
            ),
        ]
    )
    pairs = credits.groupBy("film_id", "person_id").agg(
        F.count("*").alias("sides"), F.min("listed_by").alias("listed_by")
    )
    unmatched = pairs.filter(F.col("sides") == 1).drop("sides")
    return semi_join(semi_join(unmatched, "film_id", films), "person_id", persons)


def _extract_members(*paths: str) -> Column:
    """Extract ``(path, member_id, name)`` from each element of a film's member arrays. Wrong JSON types yield nulls."""

    def extract_path(path: str) -> Column:
        def parse_member(member: Column) -> Column:
            member_id = J.as_string(J.field(member, "id"))
            name = J.as_string(J.field(member, "name"))
            return F.struct(
                F.lit(path).alias("path"),
                member_id.alias("member_id"),
                name.alias("name"),
            )

        return F.transform(
            coalesce_empty_array(J.as_array(J.field("document", path))), parse_member
        )

    return F.concat(*map(extract_path, paths))


def _find_mismatched_arrays(
    catalog: Catalog, stored: DataFrame, index: IndexSpec, array_fields: list[str]
) -> DataFrame:
    """Find correctly typed stored arrays whose elements differ from the links when compared as multisets."""

    def normalize_array(name: str) -> Column:
        values = F.col(f"held.{name}.value")
        members = (
            values
            if name in MEMBER_PATHS
            else F.transform(values, lambda text: _member_struct(F.lit(None), text))
        )
        return F.struct(
            F.lit(name).alias("difference"),
            F.col(f"held.{name}.fits"),
            members.alias("elements"),
        )

    fields = stored.select(
        "id", "write_id", F.inline(F.array(*map(normalize_array, array_fields)))
    ).filter("fits")
    actual = fields.select(
        "id",
        "difference",
        F.explode("elements").alias("element"),
        F.lit(1).alias("surplus"),
    )
    expected = _get_expected_elements(
        catalog, stored.select("id"), index.name
    ).withColumn("surplus", F.lit(-1))
    count_diffs = (
        actual.union(expected)
        .groupBy("id", "difference", "element")
        .agg(F.sum("surplus").alias("surplus"))
    )
    mismatches = (
        count_diffs.filter("surplus != 0").select("id", "difference").distinct()
    )
    return fields.join(mismatches, ["id", "difference"]).select(
        "id", "difference", "write_id"
    )


def _get_expected_elements(
    catalog: Catalog, ids: DataFrame, index_name: str
) -> DataFrame:
    """Return ``(id, field, element)`` for every expected array element of the documents with the given ids."""

    def select_text_elements(
        df: DataFrame, id_col: str, field: str | Column, value_col: str
    ) -> DataFrame:
        return df.dropna(subset=value_col).select(
            id_col, F.lit(field), _member_struct(F.lit(None), F.col(value_col))
        )

    if index_name == PERSON:
        films = semi_join_links(
            catalog.credits.drop("path"), "person_id", ids
        ).distinct()
        roles = semi_join_links(get_role_titles(catalog), "person_id", ids)
        return select_text_elements(films, "person_id", "film_ids", "film_id").union(
            select_text_elements(roles, "person_id", "roles", "role")
        )
    members = stage(
        join_member_names(catalog, semi_join_links(catalog.links, "film_id", ids))
    )
    names = select_text_elements(
        members, "film_id", F.concat("path", F.lit("_names")), "name"
    )
    return names.union(
        members.select(
            "film_id", "path", _member_struct(F.col("member_id"), F.col("name"))
        )
    )


def _member_struct(member_id: Column, name: Column) -> Column:
    return F.struct(member_id.cast(TEXT).alias("id"), name.alias("name"))


def _cast_json_value(value: Column, column: StructField) -> Column:
    """Cast a JSON value to the field's type, with ``fits`` flagging a type match. Null is never valid for an array."""
    type_matches = _has_type(value, column.dataType)
    if isinstance(column.dataType, ArrayType):
        type_matches &= ~J.is_missing_or_null(value)
    return F.struct(
        type_matches.alias("fits"), value.try_cast(column.dataType).alias("value")
    ).alias(column.name)


def _has_type(value: Column, data_type: DataType) -> Column:
    """Return whether a JSON value is null or matches ``data_type`` without coercion."""
    if isinstance(data_type, ArrayType):
        type_matches = F.forall(
            J.as_array(value), lambda element: _has_type(element, data_type.elementType)
        )
    elif isinstance(data_type, StructType):
        field_checks = (
            _has_type(J.field(value, column.name), column.dataType)
            for column in data_type
        )
        type_matches = reduce(and_, field_checks, J.as_object(value).isNotNull())
    else:
        type_matches = J.is_string(value) if data_type == TEXT else J.is_number(value)
    return J.is_missing_or_null(value) | type_matches.eqNullSafe(True)
