"""Audits for catalog data quality issues that would propagate to documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsync.functions.fields import LIST_SEPARATOR, full_name, map_lookup
from reelsync.model import (
    CREDIT_KINDS,
    FILM,
    GENRE,
    LINK_TABLES,
    LINK_TARGETS,
    MEMBER_PATHS,
    PERSON,
)
from reelsync.operators.frames import semi_join, union_all, union_tagged
from reelsync.operators.relations import join_member_names, get_role_titles
from reelsync.sources.parquet import read_catalog
from reelsync.sources.tables import publish


def link_integrity_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish orphaned and duplicate links, which would be dropped from documents or produce duplicate members."""
    catalog = read_catalog(spark, data_dir)

    def check_link_table(name: str) -> DataFrame:
        links = catalog.table(name)
        pairs = (
            links.toDF("left_id", "right_id")
            .groupBy("left_id", "right_id")
            .agg(F.count("*").alias("row_count"))
        )
        for side, column in zip(("left", "right"), links.columns, strict=True):
            target_ids = catalog.table(LINK_TARGETS[column]).selectExpr(
                f"id AS {side}_id", f"false AS {side}_missing"
            )
            pairs = pairs.join(target_ids, f"{side}_id", "left")
        return pairs.select(
            "left_id", "right_id", "row_count", "left_missing", "right_missing"
        )

    pairs = union_tagged(
        "link_table", {name: check_link_table(name) for name in LINK_TABLES}
    ).fillna(True)
    return publish(
        pairs.filter("row_count > 1 OR left_missing OR right_missing"),
        output_dir,
        "link_findings",
    )


def incomplete_record_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the records that would produce incomplete documents, break comma-separated lists or never enter a feed."""
    catalog = read_catalog(spark, data_dir)
    path_flags = (F.bool_or(F.col("path") == path).alias(path) for path in MEMBER_PATHS)
    member_flags = (
        join_member_names(catalog, catalog.links)
        .groupBy(F.col("film_id").alias("id"))
        .agg(*path_flags)
    )
    role_counts = (
        get_role_titles(catalog)
        .groupBy(F.col("person_id").alias("id"))
        .agg(F.count("*").alias("roles"))
    )
    findings = {
        FILM: _problems(
            catalog.film.join(member_flags, "id", "left"),
            no_name=F.col("title").isNull(),
            no_rating=F.col("rating").isNull(),
            **{f"no_{path}": ~F.col(path).eqNullSafe(True) for path in MEMBER_PATHS},
        ),
        PERSON: _problems(
            catalog.person.join(role_counts, "id", "left"),
            no_name=full_name().isNull(),
            comma_in_name=F.concat_ws(" ", "first_name", "last_name").contains(
                LIST_SEPARATOR
            ),
            no_roles=F.col("roles").isNull(),
        ),
        GENRE: _problems(
            catalog.genre,
            no_name=F.col("title").isNull(),
            comma_in_name=F.col("title").contains(LIST_SEPARATOR),
        ),
    }
    return publish(union_tagged("entity", findings), output_dir, "record_findings")


def role_credit_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find persons whose roles do not match their credits. Documents source the two from different tables."""
    catalog = read_catalog(spark, data_dir)
    roles = get_role_titles(catalog).select(
        "person_id", F.lower(F.trim("role")).alias("kind")
    )
    credits = catalog.credits.select(
        "person_id", map_lookup(CREDIT_KINDS, F.col("path")).alias("kind"), "film_id"
    )
    credits_and_roles = union_all(
        [credits, roles.filter(F.col("kind").isin(*CREDIT_KINDS.values()))]
    ).distinct()
    summary = credits_and_roles.groupBy("person_id", "kind").agg(
        F.count("film_id").alias("films"),
        F.bool_or(F.col("film_id").isNull()).alias("has_role"),
    )
    mismatches = semi_join(
        summary.filter(F.col("has_role") != (F.col("films") > 0)),
        "person_id",
        catalog.person,
    )
    problem = F.when(F.col("has_role"), "role_without_credit").otherwise(
        "credit_without_role"
    )
    return mismatches.select("person_id", "kind", problem.alias("problem"), "films")


def _problems(df: DataFrame, **checks: Column) -> DataFrame:
    """Return ``(id, problem)`` for each check condition a row matches, and for each row with a null ``updated_at``."""
    checks["undated"] = F.col("updated_at").isNull()
    problems = F.array(*(F.when(condition, name) for name, condition in checks.items()))
    return df.select("id", F.explode(problems).alias("problem")).filter(
        F.col("problem").isNotNull()
    )
