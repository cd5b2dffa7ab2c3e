"""Similarity search over film descriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelsync.operators.similarity import find_similar_texts
from reelsync.sources.parquet import read_repartitioned


def approx_more_like_this(
    spark: SparkSession,
    data_dir: str,
    count: int = 5,
    threshold: float = 0.7,
    min_terms: int = 5,
) -> DataFrame:
    """For each film, find the films with the most similar descriptions, such as sequels and re-releases."""
    descriptions = read_repartitioned(spark, data_dir, "film").selectExpr(
        "id", "description AS text"
    )
    return find_similar_texts(descriptions, count, threshold, min_terms).toDF(
        "film_id", "similar_id", "similarity"
    )
