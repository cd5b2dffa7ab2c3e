"""Run individual document build stages to trace the lineage of a document's values. No output is written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsync.functions.ids import encode_id, decode_id
from reelsync.functions.times import format_timestamp, parse_timestamp
from reelsync.model import CATALOG_SCHEMAS, CREDIT_TABLES, ENTITIES, ENTITY_TABLES
from reelsync.operators import documents
from reelsync.operators.digests import digest, hash_id_columns
from reelsync.operators.frames import cast_to_schema, union_tagged
from reelsync.operators.relations import (
    join_member_names,
    get_person_names,
    get_role_titles,
)
from reelsync.operators.skew import find_hot_keys, left_join_links
from reelsync.plans.documents.builds import build_keywords
from reelsync.sources.parquet import read_catalog, table_path


def document_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog row's index name and document id, cast to string regardless of the source key type."""

    def read_ids(table: str) -> DataFrame:
        return cast_to_schema(
            spark.read.parquet(table_path(data_dir, table)).select("id"),
            CATALOG_SCHEMAS[table],
        )

    return union_tagged(
        "index_name",
        {entity: read_ids(table) for entity, table in ENTITY_TABLES.items()},
    )


def person_full_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's full name as it appears in documents, or null if either name part is null."""
    return get_person_names(read_catalog(spark, data_dir)).toDF("id", "full_name")


def film_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's rating as the floating-point value used in its document."""
    return film_documents(spark, data_dir).select("id", "rating")


def row_cursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's ``updated_at`` as a cursor string, along with the timestamp parsed back from it."""
    timestamps = read_catalog(spark, data_dir).stamps()
    cursors = timestamps.select(
        "entity", "id", format_timestamp(F.col("updated_at")).alias("cursor_text")
    )
    return cursors.withColumn("read_back", parse_timestamp(F.col("cursor_text")))


def film_person_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join films to their credited persons; a film with no match gets one row with nulls."""
    return _join_film_members(spark, data_dir, *CREDIT_TABLES).toDF(
        "film_id", "path", "person_id", "name"
    )


def film_genre_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join films to their genres; a film with no match gets one row with nulls."""
    return (
        _join_film_members(spark, data_dir, "genres")
        .drop("path")
        .toDF("film_id", "genre_id", "name")
    )


def person_role_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join persons to their role titles; a person with no match gets one row with a null title."""
    catalog = read_catalog(spark, data_dir)
    return _ids(catalog.person, "person_id").join(
        get_role_titles(catalog), "person_id", "left"
    )


def person_film_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join persons to their credits; a person with no match gets one row with nulls.

    Credits for films missing from the catalog are included.
    """
    catalog = read_catalog(spark, data_dir)
    return left_join_links(
        _ids(catalog.person, "person_id"), catalog.credits, "person_id"
    )


def persons_per_film(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's actors, writers and directors as arrays of ``(id, name)``."""
    return _attach_film_arrays(spark, data_dir, *CREDIT_TABLES)


def genres_per_film(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's genres as an array of ``(id, name)``."""
    return _attach_film_arrays(spark, data_dir, "genres")


def roles_per_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's role titles as an array."""
    return person_assembly(spark, data_dir).select("id", "roles")


def films_per_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's film ids, with one array per credit type."""
    catalog = read_catalog(spark, data_dir)
    return documents.attach_arrays(
        catalog.person.select("id"), documents.film_arrays(catalog.credits)
    )


def distinct_filmography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's distinct film ids across all credit types."""
    return person_documents(spark, data_dir).select("id", "film_ids")


def film_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's source columns with its four member arrays."""
    return documents.assemble_films(read_catalog(spark, data_dir))


def person_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's source columns with their roles and three film arrays."""
    return documents.assemble_persons(read_catalog(spark, data_dir))


def film_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one nested document per film with its genres, actors, writers and directors."""
    return documents.build_films(read_catalog(spark, data_dir))


def person_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one document per person."""
    return documents.build_persons(read_catalog(spark, data_dir))


def genre_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one document per genre."""
    return documents.build_genres(read_catalog(spark, data_dir))


def json_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each document of the three indexes as one line of JSON."""
    return documents.serialize_documents(
        documents.build_all_documents(read_catalog(spark, data_dir))
    )


def keyword_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unanalyzed keyword values of every document."""
    catalog = read_catalog(spark, data_dir)
    return union_tagged(
        "index_name", {name: build_keywords(catalog, name) for name in ENTITIES}
    )


def _ids(df: DataFrame, alias: str) -> DataFrame:
    return df.select(F.col("id").alias(alias))


def _join_film_members(spark: SparkSession, data_dir: str, *paths: str) -> DataFrame:
    catalog = read_catalog(spark, data_dir)
    links = hash_id_columns(catalog.links.filter(F.col("path").isin(*paths)), "film_id")
    films = catalog.film.select("id", digest("id").alias("film_id"))
    members = join_member_names(catalog, links).withColumn(
        "member_id", encode_id("member_id")
    )
    joined = left_join_links(films, members, "film_id", find_hot_keys(links, "film_id"))
    return joined.select(
        F.col("id").alias("film_id"),
        "path",
        decode_id("member_id").alias("member_id"),
        "name",
    )


def _attach_film_arrays(spark: SparkSession, data_dir: str, *paths: str) -> DataFrame:
    catalog = read_catalog(spark, data_dir)
    member_arrays = documents.build_member_arrays(
        catalog, catalog.links.filter(F.col("path").isin(*paths))
    )
    return documents.attach_arrays(catalog.film, member_arrays).select("id", *paths)
