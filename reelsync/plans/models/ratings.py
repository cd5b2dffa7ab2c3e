"""Predict a film's rating as the mean rating plus learned effects of its type, genres and directors.

The model is stored as a table with one row per feature, so it scales with the number of directors.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsync.functions.fields import coalesce_zero
from reelsync.operators.catalog import Catalog
from reelsync.operators.frames import union_all, union_tagged
from reelsync.plans.models.training import (
    HOLDOUT,
    TRAIN,
    assign_split,
    deterministic_sum,
)
from reelsync.scratch import resolve_output_folder, stage, stage_with_metrics
from reelsync.sources.parquet import read_catalog
from reelsync.sources.tables import publish

log = logging.getLogger(__name__)

UNRATED = "unrated"
LOWEST_RATING, HIGHEST_RATING = 0.0, 10.0

FEATURE_KEY = ["kind", "value"]

# Each (feature kinds, shrinkage) pass fits the residuals of the previous passes. Shrinkage is a pseudo-count
# of average-rated films added to every feature, which regularizes features with few observations.
FITTING_PASSES = (
    (("mean",), 0),
    (("type", "genre"), 5),
    (("type", "genre"), 5),
    (("director",), 2),
)


def rating_estimate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict ratings for unrated films and for the holdout set used to evaluate the model.

    Writes the model, its holdout RMSE, and the baseline RMSE of always predicting the mean.
    """
    folder = resolve_output_folder(spark, output_dir)
    is_train = F.col("split") == TRAIN
    mean_rating = F.avg(
        F.when(is_train & (F.col("kind") == "mean"), F.col("rating"))
    ).cast("double")
    features, train_metrics = stage_with_metrics(
        build_film_features(read_catalog(spark, data_dir)), mean=mean_rating
    )
    effects = publish(
        fit_effects(features.filter(is_train)), folder, "rating_model/effects"
    )

    clamped_estimate = F.least(
        F.greatest("estimate", F.lit(LOWEST_RATING)), F.lit(HIGHEST_RATING)
    )
    predictions = apply_effects(features.filter(~is_train), effects)
    predictions = stage(
        predictions.withColumn(
            "estimate", F.when(F.col("estimate").isNotNull(), clamped_estimate)
        )
    )

    def rmse(prediction: Column) -> Column:
        return F.sqrt(F.avg(F.pow(F.col("rating") - prediction, 2)))

    holdout_metrics = predictions.filter(F.col("split") == HOLDOUT).agg(
        F.count("*").alias("holdout_films"),
        rmse(F.col("estimate")).alias("rmse"),
        rmse(F.lit(train_metrics["mean"])).alias("baseline_rmse"),
    )
    log.info(
        "rating model: %s",
        publish(holdout_metrics, folder, "rating_model/scores").first().asDict(),
    )
    return predictions


def build_film_features(catalog: Catalog) -> DataFrame:
    """Return one ``(film_id, split, rating, kind, value, share)`` row per film and feature.

    A film's features of the same kind have equal shares that sum to 1.
    """
    films = catalog.film.withColumnRenamed("id", "film_id")
    direct_features = {
        "mean": F.lit(""),
        "type": F.coalesce(F.lower(F.trim("type")), F.lit("")),
    }
    linked_features = {
        "genre": catalog.film_genre,
        "director": catalog.table("film_director"),
    }
    features_by_kind = {
        kind: films.select("film_id", value) for kind, value in direct_features.items()
    } | linked_features
    features = union_tagged(
        "kind",
        {kind: df.toDF("film_id", "value") for kind, df in features_by_kind.items()},
    ).distinct()
    shares = features.groupBy("film_id", "kind").agg((1 / F.count("*")).alias("share"))
    labels = films.select(
        "film_id",
        assign_split("film_id", F.col("rating").isNotNull(), UNRATED).alias("split"),
        "rating",
    )
    return features.join(stage(labels.join(shares, "film_id")), ["film_id", "kind"])


def fit_effects(features: DataFrame) -> DataFrame:
    """Fit additive effects to the features of rated films and return ``(kind, value, effect)``."""
    effects = None
    for kinds, shrinkage in FITTING_PASSES:
        pass_features = features.filter(F.col("kind").isin(*kinds))
        residual = F.col("rating").cast("double")
        if effects is not None:
            pass_features = pass_features.join(
                apply_effects(features, effects).select("film_id", "estimate"),
                "film_id",
            )
            residual -= coalesce_zero("estimate")
        effect = deterministic_sum(F.col("share") * residual) / (
            deterministic_sum(F.col("share")) + shrinkage
        )
        pass_effects = stage(
            pass_features.groupBy(*FEATURE_KEY).agg(effect.alias("effect"))
        )
        effects = (
            pass_effects if effects is None else union_all([effects, pass_effects])
        )
    return effects.groupBy(*FEATURE_KEY).agg(
        deterministic_sum(F.col("effect")).alias("effect")
    )


def apply_effects(features: DataFrame, effects: DataFrame) -> DataFrame:
    """Return ``(film_id, split, rating, estimate)``; ``estimate`` is null if all of a film's features are unseen."""
    joined = features.join(effects, FEATURE_KEY, "left")
    return joined.groupBy("film_id", "split", "rating").agg(
        deterministic_sum(F.col("share") * F.col("effect")).alias("estimate")
    )
