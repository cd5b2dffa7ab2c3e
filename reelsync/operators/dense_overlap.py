"""Top-k overlap join for densely overlapping sets, without materializing every pair.

An inverted index lists each set under each of its elements, along with its suffix of more frequent elements. A pair's
full overlap is found under its rarest shared element, so the top matches per posting list include every true top match.
Postings are compared in blocks by multiplying their binary matrices, and each block emits only the top matches per set.
A first pass within each block gives every set a lower bound on its top overlaps. The second pass skips postings with
too few remaining elements to reach that bound, which amounts to prefix filtering with a per-set threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsync.operators.copies import DuplicateGroups
from reelsync.operators.frames import semi_join
from reelsync.operators.keyed import top_n_per_key
from reelsync.operators.skew import join_salted
from reelsync.scratch import stage, stage_with_metrics
from reelsync.session import register_pickle_by_value

BLOCK_SIZE = 1024


class _Block(NamedTuple):
    """A block of sets in coordinate format: the set ids, and each element with the row index of its set."""

    ids: np.ndarray
    rows: np.ndarray
    elements: np.ndarray


def compute_top_overlaps(
    sets: DataFrame, count: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return each id's top ``count`` ``(id, other, score)``, given ``(id, elements)`` with the rarest element first.

    Self-matches are included in the ranking. Only overlaps of two or more are guaranteed to be found.
    """
    register_pickle_by_value()
    hash_parts = (
        F.xxhash64(F.lit(part), "elements").alias(part) for part in ("high", "low")
    )
    duplicate_groups = DuplicateGroups(
        sets.withColumn("fingerprint", F.struct(*hash_parts)), count
    )
    postings = semi_join(sets, "id", duplicate_groups.leaders).select(
        "*", F.posexplode("elements").alias("place", "element")
    )
    suffix = F.slice("elements", F.col("place") + 2, F.size("elements"))
    postings = postings.select("element", "id", suffix.alias("rest")).filter(
        F.size("rest") > 0
    )
    block_counts = postings.groupBy("element").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    block_counts, metrics = stage_with_metrics(block_counts, most=F.max("blocks"))
    postings = stage(
        join_salted(postings, block_counts, "element").withColumn(
            "block", F.pmod(F.xxhash64("id"), "blocks")
        )
    )

    def group_into_blocks(entries: DataFrame, output_column: str) -> DataFrame:
        sorted_entries = F.sort_array(F.collect_list(F.struct("id", "rest")))
        return entries.groupBy("element", "blocks", "block").agg(
            sorted_entries.alias(output_column)
        )

    def score_block_pairs(block_pairs: DataFrame) -> DataFrame:
        overlaps = block_pairs.mapInArrow(
            partial(_top_overlaps_for_batches, count), "a long, b long, score long"
        )
        return overlaps.groupBy("a", "b").agg(F.max("score").alias("score"))

    candidate_blocks = group_into_blocks(postings, "holders")
    scores = stage(
        score_block_pairs(candidate_blocks.withColumn("seekers", F.col("holders")))
    )
    if (metrics["most"] or 0) > 1:
        thresholds = top_n_per_key(scores, ["a"], [F.desc("score")], count).filter(
            F.col("rank") == count
        )
        postings_with_threshold = postings.join(
            thresholds.selectExpr("a AS id", "score"), "id", "left"
        )
        query_blocks = group_into_blocks(
            postings_with_threshold.filter("size(rest) + 1 >= coalesce(score, 0)"),
            "seekers",
        )
        other_blocks_expr = "explode(array_remove(sequence(0, blocks - 1), block))"
        row_blocks = query_blocks.selectExpr(
            "element", "block AS row", f"{other_blocks_expr} AS column", "seekers"
        )
        column_blocks = candidate_blocks.selectExpr(
            "element", f"{other_blocks_expr} AS row", "block AS column", "holders"
        )
        block_pairs = row_blocks.join(column_blocks, ["element", "row", "column"])
        scores = (
            scores.union(score_block_pairs(block_pairs))
            .groupBy("a", "b")
            .agg(F.max("score").alias("score"))
        )
    return duplicate_groups.best_matches(scores)


def _top_overlaps_for_batches(
    count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        overlaps = map(
            partial(_top_overlaps_for_block_pair, count),
            _iter_blocks(batch["seekers"]),
            _iter_blocks(batch["holders"]),
        )
        yield pa.record_batch(list(np.hstack(list(overlaps))), ["a", "b", "score"])


def _iter_blocks(column: pa.ListArray) -> Iterator[_Block]:
    ids, suffixes = column.flatten().flatten()
    ids, rows, elements = (
        array.to_numpy()
        for array in (ids, suffixes.value_parent_indices(), suffixes.flatten())
    )
    offsets = np.searchsorted(
        column.value_parent_indices().to_numpy(), np.arange(len(column) + 1)
    )
    for (row_start, row_end), (element_start, element_end) in zip(
        pairwise(offsets), pairwise(np.searchsorted(rows, offsets)), strict=True
    ):
        yield _Block(
            ids[row_start:row_end],
            rows[element_start:element_end] - row_start,
            elements[element_start:element_end],
        )


def _top_overlaps_for_block_pair(
    count: int, seekers: _Block, holders: _Block
) -> np.ndarray:
    """Find the top candidates in ``holders`` for each query set in ``seekers``.

    The result has three rows: query ids, candidate ids and overlaps. Candidates are sorted by id, which breaks ties.
    """
    elements = np.union1d(seekers.elements, holders.elements)

    def to_binary_matrix(block: _Block) -> np.ndarray:
        matrix = np.zeros((len(block.ids), len(elements)), np.float32)
        matrix[block.rows, elements.searchsorted(block.elements)] = 1
        return matrix

    suffix_overlaps = (to_binary_matrix(seekers) @ to_binary_matrix(holders).T).astype(
        np.int64
    )
    num_candidates = len(holders.ids)
    count = min(count, num_candidates)
    columns = (
        (np.arange(num_candidates) - num_candidates * suffix_overlaps)
        .argpartition(count - 1)[:, :count]
        .ravel()
    )
    rows = np.arange(len(columns)) // count
    matches = np.array(
        [seekers.ids[rows], holders.ids[columns], suffix_overlaps[rows, columns] + 1]
    )
    return matches[:, matches[2] > 1]
