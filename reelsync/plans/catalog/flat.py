"""Jobs that build and parse flat extracts, in which relations are denormalized into comma-separated lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsync.functions.fields import full_name, join_list, split_list, zip_members
from reelsync.model import CREDIT_KINDS, MEMBER_PATHS
from reelsync.operators.changes import Cursor, get_next_page
from reelsync.operators.documents import assemble_films, assemble_persons
from reelsync.plans.defaults import RECENT_SINCE
from reelsync.scratch import stage
from reelsync.sources.parquet import read_catalog

NAME_LISTS = {
    path: "genres_titles" if path == "genres" else f"{path}_names"
    for path in MEMBER_PATHS
}


def film_flat_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per film, with member ids and names as comma-separated lists."""
    return flatten_films(assemble_films(read_catalog(spark, data_dir)))


def person_flat_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per person, with comma-separated roles and a list of films for each kind of credit."""
    return flatten_persons(assemble_persons(read_catalog(spark, data_dir)))


def film_changes(
    spark: SparkSession,
    data_dir: str,
    since: str = RECENT_SINCE,
    page_size: int | None = None,
) -> DataFrame:
    """Return the flat extract of films updated after ``since``, optionally limited to the oldest page."""
    catalog = read_catalog(spark, data_dir)
    page = stage(get_next_page(catalog.film, Cursor.at(since), page_size).select("id"))
    return flatten_films(assemble_films(catalog, page))


def person_changes(
    spark: SparkSession,
    data_dir: str,
    since: str = RECENT_SINCE,
    page_size: int | None = None,
) -> DataFrame:
    """Return the flat extract of persons updated after ``since``, optionally limited to the oldest page."""
    catalog = read_catalog(spark, data_dir)
    page = stage(
        get_next_page(catalog.person, Cursor.at(since), page_size).select("id")
    )
    return flatten_persons(assemble_persons(catalog, page))


def genre_changes(
    spark: SparkSession,
    data_dir: str,
    since: str = RECENT_SINCE,
    page_size: int | None = None,
) -> DataFrame:
    """Return the genres updated after ``since``, optionally limited to the oldest page."""
    return get_next_page(
        read_catalog(spark, data_dir).genre, Cursor.at(since), page_size
    )


def flatten_films(films: DataFrame) -> DataFrame:
    """Convert assembled films' member arrays to comma-separated lists. Nothing is escaped, and null names are skipped."""
    list_cols = []
    for path, names_col in NAME_LISTS.items():
        list_cols += [
            join_list(F.col(f"{path}.id")).alias(f"{path}_ids"),
            join_list(F.col(f"{path}.name")).alias(names_col),
        ]
    return films.select(
        "id", "updated_at", "rating", "type", "title", "description", *list_cols
    )


def flatten_persons(persons: DataFrame) -> DataFrame:
    """Convert assembled persons' arrays to comma-separated lists."""
    array_fields = ["roles", *(f"films_as_{kind}" for kind in CREDIT_KINDS.values())]
    list_cols = (join_list(F.col(name)).alias(name) for name in array_fields)
    return persons.select(
        "id",
        "updated_at",
        full_name().alias("full_name"),
        F.col("birth_day").alias("birth"),
        *list_cols,
    )


def split_member_lists(flat_films: DataFrame) -> DataFrame:
    """Return ``(film_id, path, ids, names)`` for each path with a non-null id list, splitting both lists into arrays."""
    path_structs = (
        F.struct(
            F.lit(path).alias("path"),
            F.col(f"{path}_ids").alias("ids"),
            F.col(names_col).alias("names"),
        )
        for path, names_col in NAME_LISTS.items()
    )
    unpivoted = flat_films.select(
        F.col("id").alias("film_id"), F.inline(F.array(*path_structs))
    ).filter(F.col("ids").isNotNull())
    return unpivoted.withColumns(
        {"ids": split_list("ids"), "names": split_list("names")}
    )


def parse_flat_members(flat_films: DataFrame) -> DataFrame:
    """Zip the ids and names of a flat film extract back into members, and flag lists whose lengths differ.

    A comma inside a name, or a skipped null name, pairs the subsequent names with the wrong ids.
    """
    id_count = F.size("ids")
    name_count = F.size("names")
    return split_member_lists(flat_films).select(
        "film_id",
        "path",
        zip_members(F.col("ids"), F.col("names")).alias("members"),
        id_count.alias("id_count"),
        name_count.alias("name_count"),
        (id_count == name_count).alias("aligned"),
    )
