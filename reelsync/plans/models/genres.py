"""Predict a film's genre from its title and description using naive Bayes.

The model is stored as two tables (one row per genre, and one per term-genre pair), so it scales with the vocabulary.
"""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsync.operators.analysis import distinct_terms
from reelsync.operators.documents import attach_arrays
from reelsync.operators.relations import get_film_genres
from reelsync.plans.models.training import (
    HOLDOUT,
    TRAIN,
    assign_split,
    deterministic_sum,
)
from reelsync.scratch import resolve_output_folder, stage
from reelsync.sources.parquet import read_catalog, read_repartitioned
from reelsync.sources.tables import publish

log = logging.getLogger(__name__)

UNLABELED = "unlabeled"

# Pseudo-count added to each term to dampen rare terms, spread across genres in proportion to their term counts.
SMOOTHING = 100


class GenreModel(NamedTuple):
    """A trained naive Bayes genre classifier.

    ``genres`` has columns ``(genre_id, films, terms)``, and ``weights`` has columns ``(term, genre_id, weight)``.
    ``labels`` is the sum of ``films`` over all genres, and ``commonest`` is the id of the genre with the most films.
    """

    genres: DataFrame
    weights: DataFrame
    labels: int
    commonest: str | None


def genre_suggestion(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict a genre for unlabeled films and for the holdout set used to evaluate the model.

    Writes the model, its holdout hit rate, and the baseline hit rate of always predicting the most frequent genre.
    """
    folder = resolve_output_folder(spark, output_dir)
    catalog = read_catalog(spark, data_dir)
    terms = distinct_terms(F.concat_ws(" ", "title", "description")).alias("terms")
    genres = (
        get_film_genres(catalog)
        .groupBy("film_id")
        .agg(F.collect_list("genre_id").alias("genres"))
    )
    films = attach_arrays(read_repartitioned(spark, data_dir, "film"), genres).select(
        "id", "genres", terms
    )
    films = stage(
        films.withColumn("split", assign_split("id", F.size("genres") > 0, UNLABELED))
    )

    model = train_genre_model(films.filter(F.col("split") == TRAIN), folder)
    films_to_score = films.filter(F.col("split") != TRAIN)
    predictions = stage(
        films_to_score.drop("terms").join(
            suggest_genres(model, films_to_score), "id", "left"
        )
    )

    def hit_rate(genre_id: Column) -> Column:
        return F.avg(F.array_contains("genres", genre_id).cast("double"))

    holdout_metrics = predictions.filter(F.col("split") == HOLDOUT).agg(
        F.count("*").alias("holdout_films"),
        hit_rate(F.col("genre_id")).alias("hit_rate"),
        hit_rate(F.lit(model.commonest).cast("string")).alias("baseline_hit_rate"),
    )
    log.info(
        "genre model: %s",
        publish(holdout_metrics, folder, "genre_model/scores").first().asDict(),
    )
    return predictions.selectExpr("id AS film_id", "split", "genre_id", "confidence")


def train_genre_model(films: DataFrame, folder: str) -> GenreModel:
    """Train on films with arrays of distinct ``terms`` and ``genres``, and write the model tables."""
    labeled = films.select(F.explode("genres").alias("genre_id"), "terms")
    genre_stats = labeled.groupBy("genre_id").agg(
        F.count("*").alias("films"), F.sum(F.size("terms")).alias("terms")
    )
    genre_stats = publish(genre_stats, folder, "genre_model/genres")
    top_genre_expr = F.min_by("genre_id", F.struct(-F.col("films"), "genre_id"))
    total_labels, total_terms, top_genre_id = genre_stats.agg(
        F.sum("films"), F.sum("terms"), top_genre_expr
    ).first()

    term_counts = (
        labeled.select("genre_id", F.explode("terms").alias("term"))
        .groupBy("term", "genre_id")
        .count()
    )
    # Weights are relative to a genre in which the term never occurs, so only pairs seen in training need a row.
    weight = F.log1p(F.col("count") / (SMOOTHING * F.col("terms") / F.lit(total_terms)))
    weights = term_counts.join(genre_stats, "genre_id").select(
        "term", "genre_id", weight.alias("weight")
    )
    return GenreModel(
        genre_stats,
        publish(weights, folder, "genre_model/weights"),
        total_labels or 0,
        top_genre_id,
    )


def suggest_genres(model: GenreModel, films: DataFrame) -> DataFrame:
    """Predict each film's genre from its ``terms`` and return ``(id, genre_id, confidence)``.

    Films with no known terms fall back to the most frequent genre.
    """
    term_weights = (
        films.select("id", F.explode("terms").alias("term"))
        .join(model.weights, "term")
        .drop("term")
    )
    fallback = films.select(
        "id",
        F.lit(model.commonest).cast("string").alias("genre_id"),
        F.lit(0.0).alias("weight"),
    )
    weight_sums = (
        term_weights.unionByName(fallback)
        .groupBy("id", "genre_id")
        .agg(deterministic_sum(F.col("weight")).alias("evidence"))
    )
    candidate = F.struct(
        (F.col("evidence") + F.log("films")).alias("score"), "genre_id", "films"
    )
    ranked_candidates = F.sort_array(F.collect_list(candidate), asc=False)
    film_candidates = (
        weight_sums.join(model.genres, "genre_id")
        .groupBy("id")
        .agg(ranked_candidates.alias("options"))
    )

    best = F.col("options")[0]
    # A genre with no matching terms contributes only its unnormalized prior: its number of training films.
    normalizer = F.aggregate(
        "options",
        model.labels * F.exp(-best["score"]),
        lambda acc, x: acc
        + F.exp(x["score"] - best["score"])
        - x["films"] * F.exp(-best["score"]),
    )
    return film_candidates.select(
        "id",
        best["genre_id"].alias("genre_id"),
        F.least(1 / normalizer, F.lit(1.0)).alias("confidence"),
    )
