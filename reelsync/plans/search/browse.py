"""Precomputed browse pages for genres, titles and persons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsync.functions.fields import coalesce_empty_array, coalesce_zero
from reelsync.operators.keyed import top_n_per_key
from reelsync.operators.ordering import position_to_page, with_row_number
from reelsync.operators.skew import find_hot_keys, join_salted
from reelsync.plans.defaults import PAGE_SIZE
from reelsync.scratch import stage
from reelsync.sources.parquet import read_catalog

CREDIT_COUNTS = {"acted": "actors", "wrote": "writers", "directed": "directors"}


def top_films_per_genre(
    spark: SparkSession, data_dir: str, count: int = 20
) -> DataFrame:
    """Return the top-rated films in each genre, with the genre's total number of rated films."""
    catalog = read_catalog(spark, data_dir)
    rated_films = catalog.film.filter(F.col("rating").isNotNull()).selectExpr(
        "id AS film_id", "title", "rating"
    )
    films = catalog.film_genre.distinct().join(rated_films, "film_id")
    top_films = top_n_per_key(
        films,
        ["genre_id"],
        [F.desc("rating"), F.asc_nulls_last("title"), "film_id"],
        count,
    )
    totals = films.groupBy("genre_id").agg(F.count("*").alias("rated_films"))
    genres = catalog.genre.selectExpr("id AS genre_id", "title AS genre_name")
    pages = top_films.join(totals, "genre_id").join(genres, "genre_id")
    return pages.select(
        "genre_id", "rank", "genre_name", "film_id", "title", "rating", "rated_films"
    )


def title_listing(
    spark: SparkSession, data_dir: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Paginate all films sorted by raw title, with the number of films that share each title."""
    films = read_catalog(spark, data_dir).film.selectExpr("id AS film_id", "title")
    numbered = with_row_number(
        films, "position", [F.asc_nulls_last("title"), "film_id"]
    )
    duplicate_titles = stage(films.groupBy("title").count().filter(F.col("count") > 1))
    title_count = F.when(F.col("title").isNotNull(), F.coalesce("count", F.lit(1)))
    page_no = position_to_page(F.col("position"), page_size)
    listing = numbered.join(duplicate_titles, "title", "left")
    return listing.select(
        "film_id",
        "title",
        "position",
        page_no.alias("page_no"),
        title_count.alias("same_title"),
    )


def person_filmography(
    spark: SparkSession, data_dir: str, known_for: int = 3
) -> DataFrame:
    """Build each person's page: distinct film counts by credit type, mean film rating and top-rated films."""
    catalog = read_catalog(spark, data_dir)
    credit_flags = (
        F.bool_or(F.col("path") == path).alias(name)
        for name, path in CREDIT_COUNTS.items()
    )
    credits = catalog.credits.groupBy("film_id", "person_id").agg(*credit_flags)
    ratings = catalog.film.selectExpr("id AS film_id", "rating")
    films = stage(
        join_salted(
            credits, ratings, "film_id", hot=find_hot_keys(catalog.credits, "film_id")
        )
    )

    totals = films.groupBy("person_id").agg(
        *(F.count_if(name).alias(name) for name in CREDIT_COUNTS),
        F.count("*").alias("films"),
        F.try_divide(F.sum("rating").cast("double"), F.count("rating")).alias(
            "mean_rating"
        ),
    )
    top_films = top_n_per_key(
        films, ["person_id"], [F.desc_nulls_last("rating"), "film_id"], known_for
    )
    ranked = top_films.groupBy("person_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "film_id"))).alias("best")
    )
    persons = catalog.person.selectExpr("id AS person_id")
    pages = persons.join(totals, "person_id", "left").join(ranked, "person_id", "left")
    counts = (coalesce_zero(name).alias(name) for name in (*CREDIT_COUNTS, "films"))
    return pages.select(
        "person_id",
        *counts,
        "mean_rating",
        coalesce_empty_array("best.film_id").alias("known_for"),
    )
