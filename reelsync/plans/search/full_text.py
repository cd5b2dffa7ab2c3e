"""Ranked, phrase and faceted search, each evaluating a batch of queries in one pass over the films."""

from __future__ import annotations

import operator
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelsync.functions.terms import postings
from reelsync.operators.analysis import (
    unpivot_film_texts,
    inverse_document_frequency,
    explode_terms,
)
from reelsync.operators.frames import semi_join, literal_frame, union_all
from reelsync.operators.keyed import top_n_per_key
from reelsync.operators.relations import (
    get_film_genres,
    member_entity,
    get_member_names,
)
from reelsync.operators.skew import join_salted
from reelsync.scratch import stage, stage_with_metrics
from reelsync.sources.parquet import read_catalog, read_repartitioned, read_table

# BM25 parameters: term frequency saturation (k1) and document length normalization (b).
BM25_K1, BM25_B = 1.2, 0.75

SAMPLE_PHRASES = (
    "edge of the city",
    "silent rivers",
    "lost in the storm",
    "night after night",
    "тайна старого дома",
    "дорога на север",
)
SAMPLE_QUERIES = (
    "secret island",
    "Silent RIVERS",
    "drama storm",
    "unknown comedy",
    "тайна дома",
)


def search_ranked_films(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the films whose descriptions best match each genre's description."""
    queries = read_table(spark, data_dir, "genre").selectExpr(
        "id AS query_id", "description AS text"
    )
    films = read_repartitioned(spark, data_dir, "film").selectExpr(
        "id", "description AS text"
    )
    return rank_by_relevance(queries, films, count).toDF(
        "genre_id", "rank", "film_id", "score"
    )


def rank_by_relevance(
    queries: DataFrame, documents: DataFrame, count: int
) -> DataFrame:
    """Return the top ``(id, text)`` documents by BM25 per ``(query_id, text)``, as ``(query_id, rank, id, score)``."""
    query_terms = stage(explode_terms(queries).select("query_id", "term"))
    term_vectors = documents.select("id", postings("text").alias("bag"))
    doc_length = F.nullif(
        F.aggregate("bag.frequency", F.lit(0), operator.add), F.lit(0)
    )
    term_vectors, corpus_stats = stage_with_metrics(
        term_vectors.withColumn("length", doc_length),
        size=F.count("length"),
        mean_length=F.avg("length"),
    )
    term_freqs = term_vectors.select("id", "length", F.inline("bag")).drop("positions")

    doc_freqs = (
        semi_join(term_freqs, "term", query_terms, "term").groupBy("term").count()
    )
    idf = inverse_document_frequency(F.lit(corpus_stats["size"]), F.col("count"))
    weights = stage(
        query_terms.join(doc_freqs, "term").select("query_id", "term", idf.alias("idf"))
    )
    length_norm = BM25_K1 * (
        1 - BM25_B + BM25_B * F.col("length") / F.lit(corpus_stats["mean_length"])
    )
    term_score = (
        F.col("idf")
        * (BM25_K1 + 1)
        * F.col("frequency")
        / (F.col("frequency") + length_norm)
    )
    scores = (
        term_freqs.join(weights, "term")
        .groupBy("query_id", "id")
        .agg(F.sum(term_score).alias("score"))
    )
    # Round to six decimals so that floating-point summation order cannot affect tie-breaking.
    top_docs = top_n_per_key(
        scores, ["query_id"], [F.round("score", 6).desc(), "id"], count
    )
    return top_docs.select("query_id", "rank", "id", "score")


def search_phrases(
    spark: SparkSession, data_dir: str, phrases: Sequence[str] = SAMPLE_PHRASES
) -> DataFrame:
    """Find stemmed phrase matches in titles and descriptions; a stop word in a phrase matches any single token."""
    window = Window.partitionBy("phrase")
    query_terms = _tokenize_queries(spark, "phrase", phrases).withColumn(
        "position", F.explode("positions")
    )
    offset = F.col("position") - F.min("position").over(window)
    query_terms = query_terms.select(
        "phrase",
        "term",
        offset.alias("offset"),
        F.count("*").over(window).alias("terms"),
    )

    matches = explode_terms(
        unpivot_film_texts(read_repartitioned(spark, data_dir, "film"))
    ).join(stage(query_terms), "term")
    # Each matched term implies a start position; the phrase matches where all its terms imply the same one.
    candidates = matches.withColumn("position", F.explode("positions")).withColumn(
        "start", F.expr("position - offset")
    )
    occurrences = (
        candidates.groupBy("phrase", "film_id", "field", "terms", "start")
        .count()
        .filter("count = terms")
    )
    return occurrences.groupBy("phrase", "film_id", "field").agg(
        F.count("*").alias("occurrences"), F.min("start").alias("first_position")
    )


def search_facets(
    spark: SparkSession, data_dir: str, queries: Sequence[str] = SAMPLE_QUERIES
) -> DataFrame:
    """Compute genre, type and rating facet counts for films that match all query terms across their text fields."""
    catalog = read_catalog(spark, data_dir)
    query_terms = _tokenize_queries(spark, "query", queries).select("query", "term")
    query_terms = stage(
        query_terms.withColumn("terms", F.count("*").over(Window.partitionBy("query")))
    )

    def match_terms(texts: DataFrame) -> DataFrame:
        return (
            explode_terms(texts)
            .join(query_terms, "term")
            .drop("frequency", "positions")
        )

    # Analyze each name once rather than once per film, and join only the matching names to the links.
    names = stage(
        match_terms(get_member_names(catalog).withColumnRenamed("name", "text"))
    )
    name_matches = join_salted(
        catalog.links.withColumn("entity", member_entity()),
        names,
        "member_id",
        also=["entity"],
    )
    matches = union_all(
        [
            name_matches,
            match_terms(
                unpivot_film_texts(read_repartitioned(spark, data_dir, "film"))
            ),
        ]
    )
    hits = matches.groupBy("query", "film_id", "terms").agg(
        F.count_distinct("term").alias("found")
    )
    hits = stage(
        hits.filter(F.col("found") == F.col("terms")).select("query", "film_id")
    )

    films = hits.join(catalog.film.withColumnRenamed("id", "film_id"), "film_id")
    film_facets_expr = "stack(3, 'total', 'all', 'type', type, 'rating', string(floor(rating))) AS (facet, value)"
    genres = films.join(get_film_genres(catalog), "film_id").selectExpr(
        "query", "'genre' AS facet", "genre_id AS value"
    )
    facets = (
        films.selectExpr("query", film_facets_expr)
        .unionByName(genres)
        .filter(F.col("value").isNotNull())
    )
    return facets.groupBy("query", "facet", "value").agg(F.count("*").alias("films"))


def _tokenize_queries(
    spark: SparkSession, col_name: str, queries: Sequence[str]
) -> DataFrame:
    return explode_terms(
        literal_frame(spark, col_name, queries).withColumn("text", F.col(col_name))
    )
