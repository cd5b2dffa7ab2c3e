"""Full loads of the film, person and genre indexes and their exact-match keyword tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsync.functions.ids import encode_id, decode_id
from reelsync.model import ENTITIES, FILM, GENRE, INDEXES, PERSON
from reelsync.operators.catalog import Catalog
from reelsync.operators.digests import join_on_id
from reelsync.operators.documents import build_documents, build_films
from reelsync.operators.frames import union_all, union_tagged
from reelsync.operators.relations import film_members, get_members_with_ordinals
from reelsync.scratch import resolve_output_folder, scratch_scope, stage
from reelsync.session import run_concurrently
from reelsync.sources.indexes import IndexStore
from reelsync.sources.parquet import check_schemas, read_catalog, read_table
from reelsync.sources.tables import publish


def film_index_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the film index: one nested document per film with its genres, actors, writers and directors."""
    return _build_index(spark, data_dir, output_dir, FILM)


def person_index_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the person index: one document per person with full name, roles, films and birth date."""
    return _build_index(spark, data_dir, output_dir, PERSON)


def genre_index_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the genre index: one document per genre."""
    return _build_index(spark, data_dir, output_dir, GENRE)


def films_by_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the documents of films that appear in the index write log and still exist in the catalog."""
    film_writes = read_table(spark, data_dir, "index_write").filter(
        F.col("index_name") == FILM
    )
    return build_films(
        read_catalog(spark, data_dir),
        stage(film_writes.select(F.col("doc_id").alias("id")).distinct()),
    )


def nested_members(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one record per film member, so that a search matches id and name against the same member."""
    with scratch_scope(spark):
        members = get_members_with_ordinals(read_catalog(spark, data_dir))
        return publish(
            members.select("film_id", "path", "ordinal", "member_id", "name"),
            output_dir,
            "members",
        )


def keyword_index_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each index's exact-match table: ids, member ids, raw titles and filmographies as unanalyzed values."""
    catalog = read_catalog(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    tables = run_concurrently(
        spark,
        lambda name: publish(build_keywords(catalog, name), folder, f"keywords/{name}"),
        ENTITIES,
    )
    return union_tagged("index_name", tables)


def build_keywords(catalog: Catalog, index_name: str) -> DataFrame:
    """Return the distinct ``(field, value, id)`` rows for one index.

    Reads the link tables directly to avoid collecting a film's entire cast into one row.
    """

    def select_keywords(
        df: DataFrame, field: str | Column, value_col: str, id_col: str
    ) -> DataFrame:
        return df.select(
            F.lit(field).alias("field"),
            F.col(value_col).alias("value"),
            F.col(id_col).alias("id"),
        )

    keyword_dfs = [select_keywords(catalog.entity(index_name), "id", "id", "id")]
    if index_name == FILM:
        keyword_dfs.append(
            select_keywords(
                catalog.film.filter(F.col("title").isNotNull()),
                "title.raw",
                "title",
                "id",
            )
        )
        members = film_members(catalog, lambda names: names.drop("name"), distinct=True)
        keyword_dfs.append(
            select_keywords(
                members, F.concat("path", F.lit(".id")), "member_id", "film_id"
            )
        )
    if index_name == PERSON:
        persons = catalog.person.select(F.col("id").alias("person_id"))
        links = catalog.credits.select(
            encode_id("film_id").alias("film_id"), "person_id"
        )
        credits = join_on_id(links, persons, "person_id", distinct=True).withColumn(
            "film_id", decode_id("film_id")
        )
        keyword_dfs.append(select_keywords(credits, "film_ids", "film_id", "person_id"))
    return union_all(keyword_dfs)


def _build_index(
    spark: SparkSession, data_dir: str, output_dir: str | None, index_name: str
) -> DataFrame:
    check_schemas(spark, data_dir, INDEXES[index_name].tables)
    documents = build_documents(read_catalog(spark, data_dir), index_name)
    return (
        IndexStore(spark, f"{resolve_output_folder(spark, output_dir)}/indexes")
        .replace(index_name, documents)
        .documents
    )
