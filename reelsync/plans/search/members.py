"""Batch name search over film cast and crew."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsync.functions.fields import full_name
from reelsync.model import PERSON
from reelsync.operators.analysis import distinct_terms
from reelsync.operators.frames import repartition_if_small
from reelsync.operators.skew import find_hot_keys, join_salted, semi_join_links
from reelsync.scratch import stage
from reelsync.sources.parquet import read_catalog, read_table

# Names with more terms than this are indexed by single terms instead of term pairs.
MAX_TERMS_TO_PAIR = 8
_LONG_NAME_MARKER = "*"


def search_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each name in the change log, count the credited persons whose name has all its terms, and their films."""
    catalog = read_catalog(spark, data_dir)
    edits = read_table(spark, data_dir, "catalog_change").filter(
        F.col("entity") == PERSON
    )
    names = edits.select(full_name().alias("query")).dropna().distinct()
    queries = stage(names.withColumn("wanted", distinct_terms("query"))).filter(
        F.size("wanted") > 0
    )
    persons = stage(
        repartition_if_small(catalog.person).select(
            F.col("id").alias("person_id"), distinct_terms(full_name()).alias("terms")
        )
    )

    # Deduplicate first, so identical names and spellings that normalize to the same terms are compared only once.
    matching_terms = stage(
        join_on_all_terms(
            queries.select("wanted").distinct(), persons.select("terms").distinct()
        )
    )
    matches = persons.join(matching_terms, "terms")
    matched_credits = join_salted(
        catalog.credits, matches.select("person_id", "wanted"), "person_id"
    )
    valid_credits = semi_join_links(
        matched_credits,
        "film_id",
        catalog.film,
        find_hot_keys(catalog.credits, "film_id"),
    )
    counts = valid_credits.groupBy("wanted", "path").agg(
        F.count_distinct("person_id").alias("persons"),
        F.count_distinct("film_id").alias("films"),
    )
    return queries.join(counts, "wanted").drop("wanted")


def join_on_all_terms(queries: DataFrame, names: DataFrame) -> DataFrame:
    """Join queries to the names whose ``terms`` contain all ``wanted`` terms; both arrays must be sorted ascending.

    The join uses a term pair as a blocking key, so a full-name query is compared only with names that share both
    terms, rather than everyone with the same first name.
    """
    terms = F.col("terms")
    query_terms = F.col("wanted")

    def build_term_pairs(term: Column, index: Column) -> Column:
        return F.transform(
            F.slice(terms, index + 1, F.size(terms)),
            lambda other: F.concat_ws(" ", term, other),
        )

    pairs = F.flatten(F.transform(terms, build_term_pairs))
    singles = F.transform(
        terms, lambda term: F.concat_ws(" ", term, F.lit(_LONG_NAME_MARKER))
    )
    name_index = names.withColumn(
        "key",
        F.explode(F.when(F.size(terms) <= MAX_TERMS_TO_PAIR, pairs).otherwise(singles)),
    )
    probe_keys = (
        F.concat_ws(" ", query_terms[0], suffix)
        for suffix in (F.element_at(query_terms, -1), F.lit(_LONG_NAME_MARKER))
    )
    candidates = queries.withColumn("key", F.explode(F.array(*probe_keys))).join(
        name_index, "key"
    )
    return candidates.filter(F.size(F.array_except(query_terms, terms)) == 0).drop(
        "key"
    )
