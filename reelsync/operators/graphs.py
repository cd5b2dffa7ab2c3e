"""Connected components and PageRank on an undirected graph, given as distinct edges ``(a, b)`` of numeric node ids."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsync.scratch import COMPRESSION, stage, stage_with_count
from reelsync.session import register_pickle_by_value

# Reusing a seed keeps the same minimum-hash nodes as roots, which contracts densely connected graphs fastest.
STEPS_PER_HASH_SEED = 6

NEIGHBOURS_PER_ROW = 1000
ITERATIONS_PER_CHECKPOINT = 5

# Node ids that differ only in this many low bits form a block, so an offset within a block fits in one byte.
BLOCK_BITS = 7
# Approximate number of rank contributions a task buffers before summing them, which bounds its memory use.
SHARES_AT_ONCE = 4_000_000
_BLOCK_SUMS_SCHEMA = "block long, places array<tinyint>, sums array<double>"


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge as ``(node, neighbour)`` in both directions."""
    return edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with a numeric ``root`` that uniquely identifies its connected component.

    The graph is contracted until no edges remain: each node merges into the minimum-hash node among itself and
    its neighbours. Later steps each use a new hash seed, which shrinks any graph, including long chains, by a
    constant fraction per step (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    mappings = []
    edges, edge_count = stage_with_count(edges)
    while edge_count:
        node_key, neighbour_key = (
            _hash_sort_key(name, seed=max(len(mappings), STEPS_PER_HASH_SEED))
            for name in ("node", "neighbour")
        )
        node_roots = stage(
            symmetrize_edges(edges)
            .groupBy("node")
            .agg(F.min(F.least(node_key, neighbour_key))["node"].alias("root"))
        )
        mappings.append(node_roots)
        for endpoint in ("a", "b"):
            edges = edges.join(
                node_roots.toDF(endpoint, f"root_{endpoint}"), endpoint
            ).drop(endpoint)
        contracted = edges.select(
            F.least("root_a", "root_b").alias("a"),
            F.greatest("root_a", "root_b").alias("b"),
        )
        edges, edge_count = stage_with_count(
            contracted.filter(F.col("a") != F.col("b")).distinct()
        )

    # Compose the mappings in reverse, smallest first, so that the full node set is joined only once.
    roots = None
    for mapping in [*reversed(mappings), nodes.withColumn("root", F.col("node"))]:
        if roots is not None:
            joined = mapping.join(
                roots.select(
                    F.col("node").alias("root"), F.col("root").alias("_final")
                ),
                "root",
                "left",
            )
            mapping = joined.withColumn("root", F.coalesce("_final", "root")).drop(
                "_final"
            )
        roots = mapping
    return roots


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Run PageRank for a fixed number of iterations and return ``(node, degree, score)`` for each non-isolated node.

    Adjacency lists are split into rows of bounded length, with the chunk number as part of the join key.
    Each iteration therefore joins one row per node rather than per edge, and hubs are spread across tasks.
    Each task pre-aggregates rank contributions by target node and shuffles one row of sums per block of nodes.
    """
    register_pickle_by_value()
    directed_edges = symmetrize_edges(edges)
    degrees, node_count = stage_with_count(
        directed_edges.groupBy("node").agg(F.count("*").alias("degree"))
    )
    chunk_count = F.ceil(F.col("degree") / NEIGHBOURS_PER_ROW)
    chunked = directed_edges.join(degrees, "node").withColumn(
        "part", F.pmod(F.xxhash64("neighbour"), chunk_count)
    )
    adjacency = chunked.groupBy("node", "part", "degree").agg(
        F.collect_list("neighbour").alias("neighbours")
    )
    adjacency = stage(adjacency, compression=COMPRESSION)
    hubs = stage(
        degrees.filter(chunk_count > 1).select("node", chunk_count.alias("parts"))
    )

    uniform_score = 1 / max(node_count, 1)
    score = (1 - damping) * uniform_score + damping * F.sum("sums")
    node = F.shiftleft("block", BLOCK_BITS) + F.col("places")
    scores = degrees.select("node", F.lit(uniform_score).alias("score"))
    for iteration in range(iterations):
        if iteration and iteration % ITERATIONS_PER_CHECKPOINT == 0:
            scores = stage(scores)
        chunk_id = F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1))
        sources = (
            scores.join(hubs, "node", "left")
            .withColumn("part", chunk_id)
            .join(adjacency, ["node", "part"])
        )
        contributions = sources.select(
            "neighbours", (F.col("score") / F.col("degree")).alias("share")
        )
        block_sums = contributions.mapInArrow(
            _sum_rank_contributions, _BLOCK_SUMS_SCHEMA
        ).repartition("block")
        partial_sums = block_sums.select(
            "block", F.inline(F.arrays_zip("places", "sums"))
        )
        scores = (
            partial_sums.groupBy("block", "places")
            .agg(score.alias("score"))
            .select(node.alias("node"), "score")
        )
    return degrees.join(scores, "node")


def _sum_rank_contributions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Aggregate ``(neighbours, share)`` rows into partial sums of rank contributions per neighbour."""
    nodes, contributions, buffered_count = [], [], 0
    for batch in batches:
        neighbours = batch["neighbours"]
        nodes.append(neighbours.flatten().to_numpy())
        contributions.append(
            np.repeat(batch["share"].to_numpy(), neighbours.value_lengths().to_numpy())
        )
        buffered_count += len(nodes[-1])
        if buffered_count >= SHARES_AT_ONCE:
            yield _sum_by_block(np.concatenate(nodes), np.concatenate(contributions))
            nodes, contributions, buffered_count = [], [], 0
    if buffered_count:
        yield _sum_by_block(np.concatenate(nodes), np.concatenate(contributions))


def _sum_by_block(nodes: np.ndarray, contributions: np.ndarray) -> pa.RecordBatch:
    unique_nodes, node_indices = np.unique(nodes, return_inverse=True)
    blocks, block_starts = np.unique(unique_nodes >> BLOCK_BITS, return_index=True)
    list_offsets = np.append(block_starts, len(unique_nodes)).astype(np.int32)
    node_offsets = pa.ListArray.from_arrays(
        list_offsets, (unique_nodes % 2**BLOCK_BITS).astype(np.int8)
    )
    sums = pa.ListArray.from_arrays(
        list_offsets, np.bincount(node_indices, contributions)
    )
    return pa.record_batch(
        {"block": blocks.astype(np.int64), "places": node_offsets, "sums": sums}
    )


def _hash_sort_key(node: str, seed: int) -> Column:
    return F.struct(
        F.xxhash64(node, F.lit(seed)).alias("hash"), F.col(node).alias("node")
    )
