"""Search suggestion tables: title autocomplete and spelling correction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsync.functions.tokens import tokens
from reelsync.operators.frames import semi_join
from reelsync.operators.keyed import top_n_per_key
from reelsync.scratch import stage
from reelsync.sources.parquet import read_repartitioned

SHORTEST_PREFIX, LONGEST_PREFIX = 2, 10
MIN_MISSPELLING_LENGTH = 4
COMMON_WORD_MIN_FILMS = 3

# Sentinels that never occur in a token: a single-character wildcard, and a marker for a missing character.
_ANY, _MISSING = "?", "+"


def title_completion(spark: SparkSession, data_dir: str, top_n: int = 5) -> DataFrame:
    """Build the autocomplete table: the ``top_n`` highest-rated films for each title token prefix."""

    def get_prefixes(token: Column) -> Column:
        lengths = F.sequence(
            F.lit(SHORTEST_PREFIX), F.least(F.length(token), F.lit(LONGEST_PREFIX))
        )
        return F.transform(lengths, lambda length: F.left(token, length))

    title_tokens = F.filter(
        tokens("title"), lambda token: F.length(token) >= SHORTEST_PREFIX
    )
    prefix = F.explode(
        F.array_distinct(F.flatten(F.transform(title_tokens, get_prefixes)))
    )
    films_df = read_repartitioned(spark, data_dir, "film")
    matches_df = films_df.select(
        prefix.alias("prefix"), F.col("id").alias("film_id"), "title", "rating"
    )
    top_films_df = top_n_per_key(
        matches_df, ["prefix"], [F.desc_nulls_last("rating"), "film_id"], top_n
    )
    counts_df = matches_df.groupBy("prefix").agg(F.count("*").alias("matches"))
    return top_films_df.join(counts_df, "prefix").select(
        "prefix", "rank", "film_id", "title", "matches"
    )


def spelling_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each token found in only one film, suggest the most common token at edit distance 1."""
    distinct_tokens = F.array_distinct(tokens(F.concat_ws(" ", "title", "description")))
    tokens_df = read_repartitioned(spark, data_dir, "film").select(
        F.explode(distinct_tokens).alias("token")
    )
    vocab_df = stage(
        tokens_df.groupBy("token")
        .agg(F.count("*").alias("films"))
        .withColumn("length", F.length("token"))
    )
    rare_df = vocab_df.filter(
        (F.col("films") == 1) & (F.col("length") >= MIN_MISSPELLING_LENGTH)
    )
    return match_single_edit_words(
        rare_df, vocab_df.filter(F.col("films") >= COMMON_WORD_MIN_FILMS)
    )


def match_single_edit_words(rare_df: DataFrame, common_df: DataFrame) -> DataFrame:
    """Match rare words to common words that differ by one insertion, deletion, substitution or transposition.

    The inputs are disjoint sets of ``(token, films, length)``. Both are expanded into join keys such that words
    one edit apart share exactly one key and all others share none. This allows the common words to be
    pre-aggregated by key, so word pairs are never materialized.
    """
    prefix, char, next_char, suffix = (
        F.col(name) for name in ("before", "letter", "following", "after")
    )
    substituted = F.concat(prefix, F.lit(_ANY), next_char, suffix)
    # Deleting any character in a run of repeats gives the same word, so only delete the last one.
    deleted = F.when(char != next_char, F.concat(prefix, next_char, suffix))
    transposed = F.when(
        (char != next_char) & (next_char != ""),
        F.concat(prefix, next_char, char, suffix),
    )
    exact = F.when(prefix == "", F.col("token"))

    common_keys_df = _generate_edit_keys(
        common_df, rare_df, substituted, exact, F.concat(F.lit(_MISSING), deleted)
    )
    rare_keys_df = _generate_edit_keys(
        rare_df,
        common_df,
        substituted,
        deleted,
        transposed,
        F.concat(F.lit(_MISSING), exact),
    )
    sort_key = F.struct((-F.col("films")).alias("fewer"), "token", "films")
    candidates_df = common_keys_df.groupBy("key").agg(
        F.min(sort_key).alias("best"), F.count("*").alias("candidates")
    )
    candidates_df = rare_keys_df.join(candidates_df, "key")
    best_df = candidates_df.groupBy("token").agg(
        F.min("best").alias("best"), F.sum("candidates").alias("candidates")
    )
    return best_df.selectExpr(
        "token",
        "best.token AS suggestion",
        "best.films AS suggestion_films",
        "candidates",
    )


def _generate_edit_keys(
    words_df: DataFrame, other_df: DataFrame, *keys: Column
) -> DataFrame:
    """Generate join keys at each character position, skipping words whose length rules out a match in ``other_df``."""
    lengths_df = other_df.select(
        F.explode(F.sequence(F.col("length") - 1, F.col("length") + 1)).alias("length")
    ).distinct()
    words_df = semi_join(words_df, "length", stage(lengths_df), "length")
    positions_df = words_df.selectExpr("*", "explode(sequence(1, length)) AS place")
    chars_df = positions_df.selectExpr(
        "token",
        "films",
        "left(token, place - 1) AS before",
        "substring(token, place, 1) AS letter",
        "substring(token, place + 1, 1) AS following",
        "substring(token, place + 2) AS after",
    )
    return chars_df.select(
        "token", "films", F.explode(F.array(*keys)).alias("key")
    ).filter(F.col("key").isNotNull())
