"""Exact top-k inner product search using the three-phase uniform threshold (TPUT) algorithm.

An inner product is a sum over slices of the dimensions, so each slice has its own list of partial scores (Cao and
Wang, "Efficient top-k query calculation in distributed networks", 2004).

1. Gather the top k entries of every local list. The k-th best of their totals is a safe cutoff for the query.
2. Send the cutoff to every shard. A vector can only reach it if one of its m partial scores reaches cutoff / m, so
   only those entries are selected, and vectors whose upper bound is below the cutoff are pruned.
3. Look up the missing partial scores of the remaining vectors to compute their exact totals.

Vectors are packed into shards and queries into blocks, both of bounded size. All slices of a shard stay in one task,
so list entries are never shuffled: a shard returns at most k rows per query, even if every vector ties.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsync.llm.arrays import offsets_to_parent_indices, concat_ranges
from reelsync.llm.tables import Batches, map_batches, deduplicate_by_key
from reelsync.operators.keyed import top_n_per_key
from reelsync.scratch import stage, stage_with_count

MISSING_SCORE = -(1 << 62)
# Squared norm limits: below the first, inner products cannot overflow int64; below the second, doubles are also exact.
MOST_SQUARED_NORM = 2.0**60
EXACT_IN_DOUBLES = 2.0**52
SCORES_PER_STEP = 1 << 20
MAX_TASKS = 50_000

Entries = tuple[np.ndarray, np.ndarray]


def quantize(embedding: Column, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``, or null if it is null, not finite or too large for int64."""
    scaled = F.transform(embedding, lambda component: component.cast("double") * scale)
    return F.transform(
        scaled, lambda component: F.when(F.abs(component) < 2.0**62, F.floor(component))
    )


def search_top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    slices: int = 2,
    shard_rows: int = 8192,
    block_rows: int = 2048,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's ``k`` highest inner products.

    Both inputs have ``vec_id`` and ``vector``, an array of integers; other columns are ignored. Ties go to the smaller
    id, and a query never matches the vector with the same id. Rows with a null id, vector or component are dropped, as
    are vectors with a squared norm of 2^60 or more. Duplicate ids keep the greatest vector. Shorter vectors are
    zero-padded. A query returns fewer than ``k`` rows if there are not enough vectors.
    """
    (queries, query_count), (vectors, vector_count) = stage_with_count(
        _filter_valid_vectors(queries)
    ), stage_with_count(_filter_valid_vectors(vectors))
    num_blocks = max(-(-query_count // block_rows), 1)
    num_shards = max(
        -(-vector_count // shard_rows),
        -(-vectors.sparkSession.sparkContext.defaultParallelism // num_blocks),
    )
    shards_df = stage(_packed(vectors, "shard", num_shards, "vectors")).withColumn(
        "block", _explode_range(num_blocks)
    )

    def run_search_pass(
        cutoffs: DataFrame, choose: Callable[[np.ndarray, np.ndarray], Entries]
    ) -> DataFrame:
        blocks_df = _packed(cutoffs, "block", num_blocks, "queries").withColumn(
            "shard", _explode_range(num_shards)
        )
        # Each (shard, block) pair is small but compute-heavy, so base the partition count on pairs, not data size.
        left, right = (
            df.repartition(min(num_shards * num_blocks, MAX_TASKS), "shard", "block")
            for df in (shards_df, blocks_df)
        )
        joined_df = left.join(right.hint("merge"), ["shard", "block"]).select(
            "queries", "vectors"
        )
        candidates_df = map_batches(
            joined_df,
            partial(_search_shards, choose, k, slices),
            "query_id long, vec_id long, score long",
        )
        return top_n_per_key(
            candidates_df, ["query_id"], [F.desc("score"), F.asc("vec_id")], k
        )

    no_cutoff = F.lit(MISSING_SCORE + slices)
    first_pass_df = run_search_pass(
        queries.withColumn("cutoff", no_cutoff),
        lambda lists, _: select_top_k_per_list(lists, k),
    )
    cutoffs = stage(
        first_pass_df.filter(F.col("rank") == k).selectExpr(
            "query_id AS vec_id", "score AS cutoff"
        )
    )
    queries_with_cutoffs = queries.join(cutoffs, "vec_id", "left").withColumn(
        "cutoff", F.coalesce("cutoff", no_cutoff)
    )
    return run_search_pass(queries_with_cutoffs, sufficient_entries).select(
        "query_id", "rank", "vec_id", "score"
    )


def select_top_k_per_list(lists: np.ndarray, k: int) -> Entries:
    """Return ``(query, vector)`` indices of each list's top ``k``. ``lists`` is indexed by slice, query and vector."""
    kth = max(lists.shape[2] - k, 0)
    top_k_mask = np.zeros(lists.shape[1:], bool)
    for slice_scores in lists:
        np.put_along_axis(
            top_k_mask, np.argpartition(slice_scores, kth)[:, kth:], True, axis=1
        )
    return np.nonzero(top_k_mask)


def sufficient_entries(lists: np.ndarray, cutoffs: np.ndarray) -> Entries:
    """Return ``(query, vector)`` indices that may reach the cutoff, based only on entries that meet the threshold."""
    thresholds = -(-cutoffs // len(lists))
    query_indices, vector_indices = np.nonzero(
        (lists >= thresholds[:, None]).any(axis=0)
    )
    upper_bounds = np.maximum(
        lists[:, query_indices, vector_indices], thresholds[query_indices] - 1
    ).sum(axis=0)
    is_candidate = upper_bounds >= cutoffs[query_indices]
    return query_indices[is_candidate], vector_indices[is_candidate]


def _search_shards(
    choose: Callable[[np.ndarray, np.ndarray], Entries],
    k: int,
    slices: int,
    batches: Batches,
) -> Batches:
    """For each (block, shard) pair, compute exact scores for the selected entries and keep each query's top ``k``."""
    for batch in batches:
        for block, shard in zip(batch["queries"], batch["vectors"], strict=True):
            vector_ids = shard.values.field("vec_id").to_numpy()
            for query_chunk, lists in _compute_partial_scores(
                block.values, shard.values, slices
            ):
                query_ids = query_chunk.field("vec_id").to_numpy()
                lists[:, query_ids[:, None] == vector_ids] = MISSING_SCORE // slices
                query_indices, vector_indices = choose(
                    lists, query_chunk.field("cutoff").to_numpy()
                )
                scores = lists[:, query_indices, vector_indices].sum(axis=0)
                order = np.lexsort(
                    (vector_ids[vector_indices], -scores, query_indices)
                )[concat_ranges(0, np.bincount(query_indices)) < k]
                order = order[
                    query_ids[query_indices[order]] != vector_ids[vector_indices[order]]
                ]
                columns = [
                    query_ids[query_indices[order]],
                    vector_ids[vector_indices[order]],
                    scores[order],
                ]
                yield pa.record_batch(columns, ["query_id", "vec_id", "score"])


def _compute_partial_scores(
    block: pa.StructArray, shard: pa.StructArray, slices: int
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield chunks of queries with their partial scores, indexed by slice, query and vector."""
    all_vectors = pa.concat_arrays([block.field("vector"), shard.field("vector")])
    lengths = np.diff(offsets := all_vectors.offsets.to_numpy())
    matrix = np.zeros((len(all_vectors), lengths.max()))
    matrix[offsets_to_parent_indices(offsets), concat_ranges(0, lengths)] = (
        all_vectors.flatten().to_numpy()
    )
    if np.square(matrix).sum(axis=1).max() >= EXACT_IN_DOUBLES:
        matrix = matrix.astype(np.int64)
    parts = np.array_split(matrix, slices, axis=1)
    chunk_size = max(SCORES_PER_STEP // len(shard), 1)
    for start in range(0, len(block), chunk_size):
        rows = slice(start, min(start + chunk_size, len(block)))
        yield block[rows], np.array(
            [part[rows] @ part[len(block) :].T for part in parts], np.int64
        )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    return deduplicate_by_key(typed_df, "vec_id", "vector").filter(
        squared_norm < MOST_SQUARED_NORM
    )


def _packed(
    df: DataFrame, bucket_col: str, num_buckets: int, list_col: str
) -> DataFrame:
    bucket = (
        F.pmod(F.xxhash64("vec_id"), F.lit(num_buckets)).cast("int").alias(bucket_col)
    )
    return df.groupBy(bucket).agg(F.collect_list(F.struct("*")).alias(list_col))


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
