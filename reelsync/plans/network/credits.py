"""Connected components, PageRank and related films in the credit graph."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsync.model import FILM, PERSON
from reelsync.operators.catalog import Catalog
from reelsync.operators.digests import digest, hash_id_columns
from reelsync.operators.frames import union_tagged
from reelsync.operators.graphs import connected_components, page_rank
from reelsync.operators.overlap import find_top_overlapping_items
from reelsync.operators.skew import busiest_keys, join_salted
from reelsync.scratch import COMPRESSION, stage
from reelsync.sources.parquet import read_catalog

# First and last name of the placeholder for unidentified cast members. It is not a real person, so it gets no edges.
PLACEHOLDER_NAME = ("Unknown", "Performer")


class CreditGraph(NamedTuple):
    """Bipartite graph of ``(entity, id, node)`` nodes, with distinct credit edges from film ``a`` to person ``b``.

    All films and persons are numbered by entity and id. The numbers sort like the ids and are much cheaper to shuffle.
    """

    nodes: DataFrame
    edges: DataFrame


def build_credit_graph(catalog: Catalog) -> CreditGraph:
    first_name, last_name = PLACEHOLDER_NAME
    is_placeholder = F.col("first_name").eqNullSafe(first_name) & F.col(
        "last_name"
    ).eqNullSafe(last_name)
    entity_dfs = {
        FILM: catalog.film.select("id", F.lit(False).alias("placeholder")),
        PERSON: catalog.person.select("id", is_placeholder.alias("placeholder")),
    }
    sorted_entities = union_tagged("entity", entity_dfs).orderBy("entity", "id")
    nodes = stage(
        sorted_entities.withColumn("node", F.monotonically_increasing_id()),
        compression=COMPRESSION,
    )
    films = nodes.filter(F.col("entity") == FILM).selectExpr(
        "id AS film_id", "node AS a"
    )
    persons = (
        nodes.filter(F.col("entity") == PERSON)
        .filter("NOT placeholder")
        .selectExpr("id AS person_id", "node AS b")
    )
    links = hash_id_columns(catalog.credits.drop("path"), "film_id", "person_id")
    hot_films, hot_persons = (
        busiest_keys(catalog.credits, key, key_of=digest)
        for key in ("film_id", "person_id")
    )
    credits = join_salted(
        links, hash_id_columns(persons, "person_id"), "person_id", hot=hot_persons
    ).select("film_id", "b")
    edges = join_salted(
        credits,
        hash_id_columns(films, "film_id"),
        "film_id",
        hot=hot_films,
        distinct=True,
    )
    return CreditGraph(
        nodes.drop("placeholder"),
        stage(edges.select("a", "b"), compression=COMPRESSION),
    )


def credit_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the credit graph; each one can be reindexed independently."""
    nodes = stage(
        connected_components(*build_credit_graph(read_catalog(spark, data_dir)))
    )
    components = nodes.groupBy("root").agg(
        F.min(F.concat_ws(":", "entity", "id")).alias("component"),
        F.count_if(F.col("entity") == FILM).alias("films"),
        F.count_if(F.col("entity") == PERSON).alias("persons"),
    )
    return join_salted(nodes, stage(components), "root").select(
        "entity", "id", "component", "films", "persons"
    )


def credit_rank(
    spark: SparkSession, data_dir: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score films and persons by PageRank in the credit graph, as a static boost for search results."""
    graph = build_credit_graph(read_catalog(spark, data_dir))
    return graph.nodes.join(page_rank(graph.edges, iterations, damping), "node").drop(
        "node"
    )


def related_films_by_credits(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """For each film, return the films with the largest cast and crew overlap, requiring at least two shared people."""
    graph = build_credit_graph(read_catalog(spark, data_dir))
    overlaps = find_top_overlapping_items(graph.edges.toDF("item", "element"), count)
    films = graph.nodes.filter(F.col("entity") == FILM).select("node", "id")
    related = overlaps.join(films.toDF("item", "film_id"), "item").join(
        films.toDF("other", "related_id"), "other"
    )
    return related.select("film_id", "rank", "related_id", "shared")
