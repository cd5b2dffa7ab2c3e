"""Individual text analysis steps applied to all film titles and descriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsync.functions.terms import stem
from reelsync.functions.tokens import ENGLISH_STOP_WORDS, RUSSIAN_STOP_WORDS
from reelsync.operators.analysis import unpivot_film_texts, explode_tokens
from reelsync.operators.documents import attach_arrays
from reelsync.operators.frames import literal_frame
from reelsync.operators.relations import get_film_genres
from reelsync.plans.defaults import SKETCH_PRECISION
from reelsync.sources.parquet import read_catalog, read_repartitioned

ALL_FILMS = "all"


def corpus_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every title and description into lowercase tokens with their positions."""
    return explode_tokens(
        unpivot_film_texts(read_repartitioned(spark, data_dir, "film"))
    )


def corpus_stop_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove English and Russian stop words, preserving the original token positions."""
    return corpus_tokens(spark, data_dir).filter(
        ~F.col("token").isin(*ENGLISH_STOP_WORDS, *RUSSIAN_STOP_WORDS)
    )


def corpus_stems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full vocabulary, including stop words, with each token's stem and occurrence count."""
    vocabulary = (
        corpus_tokens(spark, data_dir)
        .groupBy("token")
        .agg(F.count("*").alias("occurrences"))
    )
    return vocabulary.select("token", stem("token").alias("stem"), "occurrences")


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens and estimate distinct tokens in film descriptions, per genre id and across ``all`` films."""
    catalog = read_catalog(spark, data_dir)
    genres = (
        get_film_genres(catalog)
        .groupBy("film_id")
        .agg(F.collect_list("genre_id").alias("genres"))
    )
    films = attach_arrays(read_repartitioned(spark, data_dir, "film"), genres)
    texts = films.select(
        F.array_append("genres", ALL_FILMS).alias("scopes"),
        F.col("description").alias("text"),
    )
    token_counts = (
        explode_tokens(texts)
        .select(F.explode("scopes").alias("scope"), "token")
        .groupBy("scope")
        .agg(
            F.count("*").alias("tokens"),
            F.hll_sketch_estimate(F.hll_sketch_agg("token", SKETCH_PRECISION)).alias(
                "vocabulary"
            ),
        )
    )
    scopes = catalog.genre.select(F.col("id").alias("scope")).union(
        literal_frame(spark, "scope", [ALL_FILMS])
    )
    return scopes.join(token_counts, "scope", "left").fillna(0)
