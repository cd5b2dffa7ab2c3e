"""Exact Jaccard self-join on word shingles, using prefix filtering with multiple global orderings.

If two sets meet the similarity threshold, their prefixes overlap under *any* ordering of the shingles (Chaudhuri, Ganti
and Kaushik, 2006). Candidates are generated from the prefixes under one ordering, and must also share a prefix shingle
under each additional ordering (Rong et al., "Efficient and scalable processing of string similarity join", 2013) before
they are verified. Every ordering puts frequent shingles last and sorts the rest by its own hash. Sets of very different
sizes cannot match, so each size class has its own posting lists.

Documents with identical sets are deduplicated before the join. ``find_similar_pairs`` returns every match between
distinct sets, whereas ``find_similar_components`` avoids enumerating all pairs in a group: a few probes from each
posting list are compared with the rest and then removed. A list is resolved once its remaining documents are connected,
which takes one probe for a group of near duplicates. The final iteration probes whatever remains, so no edge that would
merge two components is missed. Shingles are represented by 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise
from operator import add, and_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsync.llm.arrays import (
    to_list_array,
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    run_start_mask,
    segment_sums,
)
from reelsync.llm.recurring import duplicate_mask, filter_duplicate_keys
from reelsync.llm.tables import (
    Batches,
    freeing_shuffles,
    map_batches,
    collect_top_by_weight,
    deduplicate_by_key,
    release_staged_resources,
)
from reelsync.llm.texts import (
    TextBatch,
    annotate_documents,
    hash_shingles,
    valid_utf8_text,
)
from reelsync.operators.graphs import connected_components
from reelsync.operators.keyed import top_n_per_key
from reelsync.operators.skew import find_hot_keys, join_salted
from reelsync.scratch import stage, stage_with_count, stage_with_metrics

# Size limits of the shingle frequency hash table. It only affects the orderings, so errors cost time, not correctness.
SLOTS, MOST_COMMON_SLOTS = 1 << 23, 1 << 19
# A sort key is the shingle's frequency level followed by this many hash bits.
HASH_BITS = 57
# The first iteration probes one document per posting list; each later one multiplies the probe count by this factor.
PROBE_GROWTH = 16
# Once at most this many comparisons per posting remain, a final iteration runs them all.
LAST_STEP_COMPARISONS = 2000
PARITY_WORDS = 16
# Larger sets saturate the fixed-width parity bitmap that is joined to the postings.
LARGE_SET_THRESHOLD = 64 * PARITY_WORDS


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if their sets of ``words``-word shingles have a Jaccard similarity of ``percent`` or more."""

    words: int = 5
    percent: int = 80
    orders: int = 3

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingles and their offsets."""
        shingles, offsets = hash_shingles(TextBatch(texts).spaced_words(), self.words)
        distinct_indices = np.flatnonzero(
            run_start_mask(
                _sort_segments(shingles, offsets), offsets_to_parent_indices(offsets)
            )
        )
        return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)

    def prefixes(
        self, shingles: np.ndarray, offsets: np.ndarray, levels: np.ndarray, order: int
    ) -> tuple:
        """Return each set's sorted prefix keys under the given ordering, and their offsets."""
        keys = _lookup_frequency_levels(shingles, levels).astype(
            np.uint64
        ) << np.uint64(HASH_BITS)
        keys |= mix64(shingles + np.uint64(order)) >> np.uint64(64 - HASH_BITS)
        sizes = np.diff(offsets)
        lengths = np.minimum(sizes * (100 - self.percent) // 100 + 1, sizes)
        return _sort_segments(keys, offsets)[concat_ranges(offsets[:-1], lengths)].view(
            np.int64
        ), lengths_to_offsets(lengths)

    def size_classes(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each set's size class and the prefix length to index in the next class (0 if it cannot match there).

        The smaller set of a pair needs a shorter prefix (Xiao et al., "Efficient similarity joins", 2008).
        """
        bounds = float(max(2, -(-100 // self.percent))) ** np.arange(64)
        classes, max_classes = (
            np.searchsorted(bounds, size, "right")
            for size in (sizes, sizes * 100 // self.percent)
        )
        return classes, (sizes * (100 - self.percent) // (100 + self.percent) + 1) * (
            max_classes > classes
        )

    def reached_by(self, overlap: Column, total_size: Column) -> Column:
        """Check whether two sets meet the threshold, given their intersection size and the sum of their sizes."""
        return (100 + self.percent) * overlap >= self.percent * total_size


class SimilarityJoinResult(NamedTuple):
    """Result of a self-join in which the minimum id represents all documents with the same shingle set.

    ``members`` has every ``doc_id`` with its ``n_shingles`` and ``representative``. ``pairs`` has one row per matching
    pair of representatives: ``left_id``, a greater ``right_id``, and their ``jaccard`` similarity.
    """

    members: DataFrame
    pairs: DataFrame

    def counts(self) -> DataFrame:
        """Return ``members`` with ``n_links``, the number of other documents each one matches, including duplicates."""
        group_sizes = stage(
            self.members.groupBy("representative").agg(F.count("*").alias("copies"))
        )
        edges = self.pairs.selectExpr(
            "stack(2, left_id, right_id, right_id, left_id) AS (representative, partner)"
        )
        neighbor_sizes = join_salted(
            edges, group_sizes.toDF("partner", "copies"), "partner"
        ).drop("partner")
        match_counts = (
            group_sizes.unionByName(neighbor_sizes)
            .groupBy("representative")
            .agg((F.sum("copies") - 1).alias("n_links"))
        )
        return join_salted(self.members, stage(match_counts), "representative").select(
            *self.members.columns, "n_links"
        )


class _PrefixIndex(NamedTuple):
    """Inverted index on prefix tokens, with per-document stats (``cards``) and set representatives (``leaders``)."""

    docs: DataFrame
    cards: DataFrame
    leaders: DataFrame
    postings: DataFrame
    hot_tokens: DataFrame
    levels: np.ndarray


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> SimilarityJoinResult:
    """Return all matching pairs of distinct shingle sets, and the documents that share each set.

    Thousands of near duplicates of one text produce millions of pairs; ``find_similar_components`` finds such groups
    in linear time. Edge cases are handled the same way, so a text without words represents only itself and has no pair.
    """
    with freeing_shuffles(docs.sparkSession):
        index = _build_prefix_index(docs, similarity)
        postings = index.postings.join(
            index.leaders.withColumn("component", F.col("doc_id")), "doc_id"
        )
        candidates = _candidates(
            postings, postings, index.hot_tokens, similarity
        ).filter("probe < other")
        matches = _verify_pairs(
            _prune_candidates(candidates, index.cards, similarity)[0], index, similarity
        )
        pairs = stage(
            matches.selectExpr("probe AS left_id", "other AS right_id", "jaccard")
        )
    min_ids_by_digest = index.leaders.select("digest", F.col("doc_id").alias("least"))
    return SimilarityJoinResult(
        stage(_assign_group_ids(index.cards, min_ids_by_digest, "representative")),
        pairs,
    )


def find_similar_components(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id`` (its connected component's minimum id).

    Words are split on ASCII whitespace, with A-Z lowercased. A text with too few words for a shingle becomes a single
    shingle; a null text or one without words matches nothing. Rows with a null id are dropped, and duplicate ids keep
    the greatest text. Texts are not truncated, and other columns are ignored.
    """
    with freeing_shuffles(docs.sparkSession):
        index = _build_prefix_index(docs, similarity)
        nodes = _assign_components(index, similarity)
    release_staged_resources(docs.sparkSession)
    min_ids = stage(nodes.groupBy("component").agg(F.min("doc_id").alias("least")))
    min_ids_by_digest = stage(
        join_salted(nodes.select("digest", "component"), min_ids, "component")
    )
    return _assign_group_ids(index.cards, min_ids_by_digest, "component_id")


def _build_prefix_index(docs: DataFrame, similarity: SimilarityConfig) -> _PrefixIndex:
    docs = deduplicate_by_key(
        docs.select(F.col("doc_id").cast("long"), valid_utf8_text().alias("text"))
    )
    set_stats, levels = _compute_set_stats(docs, similarity)
    release_staged_resources(docs.sparkSession)
    schema = "token long, doc_id long, position long, private float, again boolean"
    postings = stage(
        filter_duplicate_keys(
            map_batches(
                docs, partial(_build_prefix_postings, similarity, levels), schema
            ),
            "token",
        )
    )
    representatives = stage(
        set_stats.groupBy("digest", "size", "parity").agg(
            F.min("doc_id").alias("doc_id")
        )
    )
    hot_tokens = stage(
        find_hot_keys(
            postings.filter(F.shiftright("token", HASH_BITS) > 0), "token", 1000
        )
    )
    return _PrefixIndex(docs, set_stats, representatives, postings, hot_tokens, levels)


def _assign_group_ids(
    set_stats: DataFrame, min_ids_by_digest: DataFrame, name: str
) -> DataFrame:
    """Return each document's set size and group id: its digest's minimum id, or its own id if its set is empty."""
    group_id = F.when(F.col("size") > 0, F.col("least")).otherwise(F.col("doc_id"))
    joined = join_salted(
        set_stats.select("doc_id", "size", "digest"), min_ids_by_digest, "digest"
    )
    return joined.select(
        "doc_id", F.col("size").alias("n_shingles"), group_id.alias(name)
    )


def _lookup_frequency_levels(shingles: np.ndarray, levels: np.ndarray) -> np.ndarray:
    return levels.take(shingles.view(np.int64) & (SLOTS - 1))


def _sort_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    return values


def _compute_set_stats(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, np.ndarray]:
    """Compute each set's size, digest and parity bitmaps, and the log count of within-batch repeats per hash slot."""

    def compute_batch_stats(texts: pa.Array) -> dict:
        shingles, offsets = similarity.sets(texts)
        sorted_shingles = np.sort(shingles)
        sizes = np.diff(offsets)
        slots, counts = np.unique(
            sorted_shingles[~run_start_mask(sorted_shingles)].view(np.int64)
            & (SLOTS - 1),
            return_counts=True,
        )
        return {
            "size": sizes,
            "digest": [
                hashlib.sha256(shingles[start:end]).digest()[:16]
                for start, end in pairwise(offsets)
            ],
            "parity": _compute_parity_bitmaps(
                shingles, offsets, np.full(len(sizes), PARITY_WORDS)
            ),
            "fine_parity": _compute_parity_bitmaps(
                shingles, offsets, 1 << np.log2(sizes // 32 + 1).astype(np.int64)
            ),
            "recurrences": to_list_array(
                np.zeros(len(slots)), len(texts), {"slot": slots, "count": counts}
            ),
        }

    stats_schema = (
        "size long, digest binary, parity array<long>, fine_parity array<long>"
    )
    stats_schema += ", recurrences array<struct<slot: long, count: long>>"
    set_stats = stage(
        annotate_documents(docs, compute_batch_stats, stats_schema, ["doc_id"])
    )
    counts = stage(
        set_stats.select(F.inline("recurrences"))
        .groupBy("slot")
        .agg(F.sum("count").alias("count"))
    )
    top_slots = collect_top_by_weight(counts, "count", MOST_COMMON_SLOTS)
    levels = np.zeros(SLOTS, np.uint8)
    levels[top_slots["slot"].to_numpy()] = 1 + np.log2(top_slots["count"].to_numpy())
    return set_stats.drop("recurrences"), levels


def _compute_parity_bitmaps(
    shingles: np.ndarray, offsets: np.ndarray, words: np.ndarray
) -> pa.ListArray:
    """Build a bitmap of ``words`` longs (a power of two) per set; a bit is 1 if an odd number of shingles hash to it."""
    set_indices = offsets_to_parent_indices(offsets)
    word_offsets = lengths_to_offsets(words)
    bit_indices = 64 * word_offsets[set_indices] + (
        shingles.view(np.int64) & (64 * words - 1)[set_indices]
    )
    parity_bits = (
        np.bincount(bit_indices, minlength=64 * word_offsets[-1]).astype(np.uint8) & 1
    )
    return to_list_array(
        offsets_to_parent_indices(word_offsets),
        len(words),
        np.packbits(parity_bits).view(np.int64),
    )


def _build_prefix_postings(
    similarity: SimilarityConfig, levels: np.ndarray, batches: Batches
) -> Batches:
    """Emit a posting per prefix shingle. ``private`` is the fraction of the document's shingles that are rare."""
    for batch in batches:
        shingles, set_offsets = similarity.sets(batch["text"])
        rare_counts = segment_sums(
            _lookup_frequency_levels(shingles, levels) == 0, set_offsets, np.int64
        )
        rare_fractions = (rare_counts / np.maximum(np.diff(set_offsets), 1)).astype(
            np.float32
        )
        tokens, offsets = similarity.prefixes(shingles, set_offsets, levels, 0)
        classes, next_class_lengths = similarity.size_classes(np.diff(set_offsets))
        next_class_indices = concat_ranges(offsets[:-1], next_class_lengths)
        token_indices = np.concatenate([np.arange(len(tokens)), next_class_indices])
        doc_indices = offsets_to_parent_indices(offsets)[token_indices]
        tokens = (
            np.concatenate([tokens, tokens[next_class_indices] + 1])
            + classes[doc_indices]
        )
        positions = token_indices - offsets[doc_indices]
        columns = [
            tokens,
            batch["doc_id"].take(doc_indices),
            positions,
            rare_fractions[doc_indices],
            duplicate_mask(tokens),
        ]
        yield pa.record_batch(
            columns, ["token", "doc_id", "position", "private", "again"]
        )


def _assign_components(index: _PrefixIndex, similarity: SimilarityConfig) -> DataFrame:
    """Label each representative with ``component``, the id of its connected component."""
    representatives = index.leaders
    postings = index.postings
    hot_tokens = index.hot_tokens
    spark = representatives.sparkSession
    nodes = representatives.withColumn("component", F.col("doc_id"))
    probe_limit = 1
    while True:
        release_staged_resources(spark)
        unresolved_tokens, avg_comparisons = _find_unresolved_postings(
            postings.join(nodes, "doc_id")
        )
        if not avg_comparisons:
            return nodes
        is_last_step = probe_limit > 1 and avg_comparisons <= LAST_STEP_COMPARISONS
        postings = stage(
            join_salted(postings, unresolved_tokens, "token", hot=hot_tokens)
        )
        node_postings = postings.join(nodes, "doc_id")
        probes = node_postings.filter(F.col("component") != F.col("largest"))
        probes = (
            probes
            if is_last_step
            else top_n_per_key(probes, ["token"], ["private", "doc_id"], probe_limit)
        )
        probes = stage(probes.select("token", "doc_id", "position"))

        release_staged_resources(spark)
        candidates = _candidates(
            probes.join(nodes, "doc_id"), node_postings, hot_tokens, similarity
        )
        pairs, pair_count = _prune_candidates(candidates, index.cards, similarity)
        if pair_count:
            edges = (
                _verify_pairs(pairs, index, similarity)
                .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
                .distinct()
            )
            release_staged_resources(spark)
            components = connected_components(
                nodes.withColumnRenamed("component", "node"), edges
            )
            nodes = stage(
                components.select(
                    *representatives.columns, F.col("root").alias("component")
                )
            )
        if is_last_step:
            return nodes
        postings = postings.drop("largest").join(
            probes.select("token", "doc_id"), ["token", "doc_id"], "left_anti"
        )
        probe_limit *= PROBE_GROWTH


def _find_unresolved_postings(postings: DataFrame) -> tuple[DataFrame, float | None]:
    """Return each multi-component list's ``token`` and ``largest`` component, and the mean comparisons left per posting.

    Ties on size go to the component with the highest fraction of rare shingles, since it would make the worst probe.
    """
    component_stats = postings.groupBy("token", "component").agg(
        F.count("*").alias("members"), F.min("private").alias("private")
    )
    token_stats = component_stats.groupBy("token").agg(
        F.max(F.struct("members", "private", "component"))["component"].alias(
            "largest"
        ),
        F.sum("members").cast("double").alias("members"),
        (F.sum("members") - F.max("members")).alias("outside"),
    )
    avg_comparisons = F.try_divide(
        F.sum(F.col("members") * F.col("outside")), F.sum("members")
    )
    token_stats, metrics = stage_with_metrics(
        token_stats.filter("outside > 0"), comparisons=avg_comparisons
    )
    return token_stats.select("token", "largest"), metrics["comparisons"]


def _candidates(
    probes: DataFrame, postings: DataFrame, hot: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return distinct cross-component pairs of a probe and a document in its posting list that pass two cheap filters.

    Positional filter: if this is their first shared shingle, the overlap is bounded by what remains of either set.
    Parity filter: each differing parity bit implies a shingle that is in only one of the sets.
    """
    doc_struct = F.struct("doc_id", "component", "size", "position", "parity")
    probes = probes.select("token", doc_struct.alias("a"))
    postings = postings.select("token", doc_struct.alias("b"))
    pairs = join_salted(postings, probes, "token", hot=hot)
    a, b = F.col("a"), F.col("b")
    total_size = a["size"] + b["size"]
    hamming_distance = reduce(
        add,
        (F.bit_count(a.parity[i].bitwiseXOR(b.parity[i])) for i in range(PARITY_WORDS)),
    )
    filtered = pairs.filter(
        (a.component != b.component)
        & similarity.reached_by(
            F.least(a["size"] - a.position, b["size"] - b.position), total_size
        )
        & similarity.reached_by(total_size - hamming_distance, 2 * total_size)
    )
    is_large = F.least(a["size"], b["size"]) > LARGE_SET_THRESHOLD
    candidates = filtered.select(a.doc_id, b.doc_id, a.component, b.component, is_large)
    return candidates.toDF("probe", "other", "a", "b", "large").distinct()


def _prune_candidates(
    candidates: DataFrame, set_stats: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, int]:
    """Return the candidates that pass the parity filters, and their count. Only pairs of large sets need another join.

    The result is staged as one table, so Spark knows its size and can avoid shuffling the sets when there are few pairs.
    """
    pairs, counts = stage_with_metrics(
        candidates, small=F.count_if(~F.col("large")), large=F.count_if("large")
    )
    if not counts["large"]:
        return pairs.drop("large"), counts["small"]
    large_pairs = _filter_by_fine_parity(pairs.filter("large"), set_stats, similarity)
    return stage_with_count(
        pairs.filter("NOT large").unionByName(large_pairs).drop("large")
    )


def _filter_by_fine_parity(
    pairs: DataFrame, set_stats: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Filter pairs of large sets using their higher-resolution parity bitmaps."""
    large_sets = set_stats.filter(F.col("size") > LARGE_SET_THRESHOLD)
    joined = pairs
    for join_key, side in (("other", "x"), ("probe", "y")):
        side_stats = large_sets.select(
            F.col("doc_id").alias(join_key),
            F.struct("size", F.col("fine_parity").alias("bits")).alias(side),
        )
        joined = join_salted(
            joined, side_stats, join_key, hot=find_hot_keys(pairs, join_key)
        )
    num_words = F.least(F.size("x.bits"), F.size("y.bits"))

    def fold_word(bitmap_col: str, word_index: Column) -> Column:
        """Return one word of a parity bitmap after XOR-folding it to the length of the shorter bitmap."""
        indices = F.sequence(word_index, F.size(bitmap_col) - 1, num_words)
        return F.aggregate(
            indices,
            F.lit(0).cast("long"),
            lambda acc, i: acc.bitwiseXOR(F.get(bitmap_col, i)),
        )

    def add_word_distance(acc: Column, word_index: Column) -> Column:
        return acc + F.bit_count(
            fold_word("x.bits", word_index).bitwiseXOR(fold_word("y.bits", word_index))
        )

    total_size = F.col("x.size") + F.col("y.size")
    hamming_distance = F.aggregate(
        F.sequence(F.lit(0), num_words - 1), F.lit(0), add_word_distance
    )
    return joined.filter(
        similarity.reached_by(total_size - hamming_distance, 2 * total_size)
    ).drop("x", "y")


def _verify_pairs(
    pairs: DataFrame, index: _PrefixIndex, similarity: SimilarityConfig
) -> DataFrame:
    """Return the pairs that pass the remaining prefix filters and meet the threshold, with their ``jaccard`` similarity.

    Shingle sets are larger than their texts, so they are only materialized here, for documents in a candidate pair.
    """
    docs, levels = index.docs, index.levels
    extra_orders = {f"prefix_{order}": order for order in range(1, similarity.orders)}

    def compute_sets_and_prefixes(texts: pa.Array) -> dict:
        sets = similarity.sets(texts)
        prefixes = {
            name: similarity.prefixes(*sets, levels, order)
            for name, order in extra_orders.items()
        }
        return {
            name: to_list_array(
                offsets_to_parent_indices(offsets), len(texts), keys.view(np.int64)
            )
            for name, (keys, offsets) in {"shingles": sets, **prefixes}.items()
        }

    candidate_docs = docs.join(
        stage(pairs.selectExpr("stack(2, probe, other) AS doc_id").distinct()), "doc_id"
    )
    sets_schema = ", ".join(
        f"{name} array<long>" for name in ("shingles", *extra_orders)
    )
    sets = stage(
        annotate_documents(
            candidate_docs, compute_sets_and_prefixes, sets_schema, ["doc_id"]
        )
    ).select("doc_id", F.struct("*"))
    other_sets = sets.toDF("other", "other_set")
    probe_sets = sets.toDF("probe", "probe_set")
    joined = join_salted(
        pairs.join(other_sets, "other"),
        probe_sets,
        "probe",
        hot=find_hot_keys(pairs, "probe", 50),
    )

    def count_overlap(name: str) -> Column:
        return F.size(F.array_intersect(f"other_set.{name}", f"probe_set.{name}")).cast(
            "long"
        )

    prefixes_overlap = reduce(
        and_, (count_overlap(name) > 0 for name in extra_orders), F.lit(True)
    )
    total_size = F.size("other_set.shingles").cast("long") + F.size(
        "probe_set.shingles"
    )
    matches = joined.filter(
        F.when(
            prefixes_overlap,
            similarity.reached_by(count_overlap("shingles"), total_size),
        )
    )
    return matches.select(
        *pairs.columns,
        (count_overlap("shingles") / (total_size - count_overlap("shingles"))).alias(
            "jaccard"
        ),
    )
