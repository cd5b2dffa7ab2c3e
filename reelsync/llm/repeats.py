"""Exact substring deduplication with a suffix array that is partitioned across the cluster.

Only anchor hashes are shuffled for the whole corpus. Contexts are extracted for each duplicated hash, deduplicated with
a count, and grouped into a bucket, whose suffix array gives the maximal repeats. A skewed bucket with many distinct
contexts, such as those around a common line, is split using progressively longer seeds until it is small enough.
Hashes are only used for partitioning: every repeat is found by comparing bytes. See ``suffix_array`` for terminology.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsync.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)
from reelsync.llm.recurring import duplicate_mask, filter_duplicate_keys
from reelsync.llm.repeat_groups import find_maximal_groups
from reelsync.llm.suffix_array import SuffixArray, find_anchors, seed_length
from reelsync.llm.tables import (
    Batches,
    freeing_shuffles,
    map_batches,
    deduplicate_by_key,
)
from reelsync.llm.texts import TextBatch, valid_utf8_text
from reelsync.operators.frames import union_all
from reelsync.operators.skew import join_salted
from reelsync.scratch import stage, stage_with_count

# Sizes of the lead ranges that an oversized bucket is split into. At size 1, all contexts in a bucket are identical.
GRANULARITIES = (16, 4, 1)
CONTEXTS_PER_ARRAY = 2048


class RepeatIndex:
    """Index of repeated substrings of ``width`` (at least 8) or more UTF-8 bytes in the ``text`` of ``docs``.

    Repeats never cross document boundaries. A null text is treated as empty. Rows with a null ``doc_id`` are dropped,
    and rows that share one are deduplicated by keeping the greatest text. Texts are not truncated, and other columns
    are ignored. ``bucket_size`` bounds the work per task and does not affect which bytes are removed.
    """

    def __init__(self, docs: DataFrame, width: int = 100, bucket_size: int = 256):
        if width < 8:
            raise ValueError("width must be at least 8")
        self._width = width
        self._choices = width - seed_length(width) + 1
        texts = docs.select(
            F.col("doc_id").cast("long"), valid_utf8_text().cast("binary").alias("text")
        )
        self._docs = deduplicate_by_key(texts)
        schema = "seed long, doc_id long, place long, again boolean"
        anchors = filter_duplicate_keys(
            map_batches(self._docs, partial(_build_anchor_rows, width), schema), "seed"
        )
        with freeing_shuffles(docs.sparkSession):
            self._places = stage(
                anchors.groupBy("doc_id").agg(F.collect_list("place").alias("places"))
            )
            self._levels = dict(self._small_buckets(bucket_size))

    def without_repeats(self) -> DataFrame:
        """Remove repeated substrings, returning ``doc_id``, ``n_bytes``, ``removed`` and ``kept`` for each document.

        A byte is removed if a window that covers it also occurs earlier, either in a document with a smaller ID or in
        the same document, so the first occurrence of every repeat is kept. ``kept`` holds the remaining bytes, and
        ``removed`` lists the maximal ``(start, end)`` byte ranges, which may end inside a multi-byte character.
        """
        first_occurrences = map_batches(
            self._sorted(),
            partial(_find_first_occurrence_windows, self._width),
            "doc_id long, place long",
        )
        with freeing_shuffles(first_occurrences.sparkSession):
            first_occurrences = stage(
                first_occurrences.groupBy("doc_id").agg(
                    F.collect_list("place").alias("originals")
                )
            )
        annotated_docs = self._docs.join(self._places, "doc_id", "left").join(
            first_occurrences, "doc_id", "left"
        )
        schema = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
        return map_batches(
            annotated_docs, partial(_remove_repeated_bytes, self._width), schema
        )

    def groups(self) -> DataFrame:
        """Return ``(repeat, occurrences, doc_id, start)`` for every occurrence of each full-length maximal repeat.

        No repeat can be extended in either direction without losing an occurrence, and every repeated window lies in a
        repeat with the same occurrence count. A rarer repeat that is only a chain of more frequent ones may be omitted,
        since a run of n identical bytes would otherwise produce n * n / 2 rows. Each occurrence gets its own row
        because a group may occur in most documents.
        """
        schema = "lead int, context binary, bucket long, shift long, doc_id long, start long, end long"
        join_key = F.struct("bucket", "lead", "context").alias("key")
        members = map_batches(
            self._sorted(), partial(_find_group_members, self._width), schema
        )
        members = members.select(
            join_key, "shift", F.struct("doc_id", "start", "end").alias("part")
        )
        occurrences = union_all(
            self._split(self._occurrences(), granularity)
            for granularity in self._levels
        )
        occurrences = stage(occurrences.select(join_key, "doc_id", "start"))
        parts = join_salted(occurrences, members, "key").withColumn(
            "start", F.col("start") + F.col("shift")
        )
        return find_maximal_groups(parts, self._docs)

    def _small_buckets(self, bucket_size: int) -> Iterator[tuple[int, DataFrame]]:
        """Yield each granularity with the distinct contexts of the buckets that need no further splitting."""
        contexts = self._occurrences()
        for granularity in (
            self._choices,
            *(size for size in GRANULARITIES if size < self._choices),
        ):
            distinct_contexts = stage(
                _deduplicate_contexts(self._split(contexts, granularity))
            )
            bucket_counts = distinct_contexts.groupBy("bucket").count()
            oversized, n_oversized = stage_with_count(
                bucket_counts.filter(F.col("count") > bucket_size).select("bucket")
            )
            if not n_oversized or granularity == 1:
                yield granularity, distinct_contexts
                return
            yield granularity, distinct_contexts.join(oversized, "bucket", "left_anti")
            contexts = distinct_contexts.join(oversized, "bucket", "left_semi")

    def _occurrences(self) -> DataFrame:
        """Return the context of every anchor with a duplicated seed.

        Contexts are extracted before exploding, to avoid copying the text into every row.
        """

        def extract_context(encoded_run: Column) -> Column:
            start = F.shiftright(encoded_run, 32)
            n_windows = F.shiftright(encoded_run, 16).bitwiseAND(0xFFFF)
            lead = encoded_run.bitwiseAND(0xFFFF)
            context = F.substring("text", start + 1, n_windows + self._width - 1)
            return F.struct(
                start.alias("start"),
                lead.cast("int").alias("lead"),
                context.alias("context"),
            )

        contexts = F.inline_outer(F.transform("places", extract_context))
        return self._docs.join(self._places, "doc_id").select(
            "doc_id", contexts, F.lit(1).alias("copies")
        )

    def _split(self, contexts: DataFrame, granularity: int) -> DataFrame:
        """Split contexts where their windows' leads cross a multiple of ``granularity``.

        Each part is bucketed by the bytes shared by all windows in its lead range.
        """
        lead = F.col("lead")
        min_lead = F.col("lead") + self._width - F.length("context")
        lower_bounds = F.sequence(
            min_lead - min_lead % granularity, lead, F.lit(granularity)
        )
        low = F.col("low")
        high = F.least(F.col("low") + granularity, F.lit(self._choices)) - 1
        shift = lead - F.least(lead, high)
        shared_bytes = F.substring("context", lead - low + 1, low + self._width - high)
        part = F.substring(
            "context", shift + 1, lead - shift - F.greatest(min_lead, low) + self._width
        )
        return contexts.withColumn("low", F.explode_outer(lower_bounds)).select(
            F.xxhash64(F.lit(granularity), low, shared_bytes).alias("bucket"),
            (lead - shift).alias("lead"),
            part.alias("context"),
            "doc_id",
            (F.col("start") + shift).alias("start"),
            "copies",
        )

    def _sorted(self) -> DataFrame:
        return (
            union_all(self._levels.values())
            .repartition("bucket")
            .sortWithinPartitions("bucket")
        )


def _deduplicate_contexts(contexts: DataFrame) -> DataFrame:
    """Return one row per distinct context, with its first occurrence and total number of copies."""
    aggregated = contexts.groupBy("bucket", "lead", "context").agg(
        F.min(F.struct("doc_id", "start")).alias("first"),
        F.sum("copies").alias("copies"),
    )
    return aggregated.select("bucket", "lead", "context", "first.*", "copies")


def _encode_window_run(
    starts: np.ndarray, window_counts: np.ndarray, leads: np.ndarray | int = 0
) -> np.ndarray:
    """Bit-pack each run of windows into one integer, since there are tens of runs per kilobyte of text."""
    return starts << 32 | window_counts << 16 | leads


def _build_anchor_rows(width: int, batches: Batches) -> Batches:
    for batch in batches:
        doc_indices, starts, window_counts, leads, seeds = find_anchors(
            TextBatch(batch["text"]), width
        )
        columns = [
            seeds,
            batch["doc_id"].take(doc_indices),
            _encode_window_run(starts, window_counts, leads),
            duplicate_mask(seeds),
        ]
        yield pa.record_batch(columns, ["seed", "doc_id", "place", "again"])


def _build_suffix_arrays(
    width: int, batches: Batches
) -> Iterator[tuple[pa.RecordBatch, SuffixArray]]:
    """Rebatch bucket-sorted contexts into bounded batches of complete buckets, and yield each with its suffix array."""

    def with_suffix_array(rows: pa.RecordBatch) -> tuple[pa.RecordBatch, SuffixArray]:
        return rows, SuffixArray(
            rows["bucket"].to_numpy(),
            rows["lead"].to_numpy(),
            TextBatch(rows["context"]),
            width,
        )

    pending: list[pa.RecordBatch] = []
    for batch in batches:
        for offset in range(0, len(batch), CONTEXTS_PER_ARRAY):
            rows = pa.concat_batches(
                [*pending, batch.slice(offset, CONTEXTS_PER_ARRAY)]
            )
            last_bucket_start = int(
                np.searchsorted(rows["bucket"].to_numpy(), rows["bucket"][-1].as_py())
            )
            pending = [rows.slice(last_bucket_start)]
            if last_bucket_start:
                yield with_suffix_array(rows.slice(0, last_bucket_start))
    yield from map(with_suffix_array, pending)


def _find_first_occurrence_windows(width: int, batches: Batches) -> Batches:
    """Yield the runs of first-occurrence windows: those not inside a later occurrence of any maximal repeat."""
    for contexts, suffix_array in _build_suffix_arrays(width, batches):
        doc_ids, starts, leads = (
            contexts[name].to_numpy() for name in ("doc_id", "start", "lead")
        )
        lengths, lows, highs = suffix_array.maximal_repeats().T
        members = concat_ranges(lows, highs - lows)
        sizes = highs - lows
        ranks = np.argsort(np.lexsort((starts + leads, doc_ids)))[
            suffix_array.rows[members]
        ]
        is_duplicate = ranks > np.repeat(
            np.minimum.reduceat(ranks, lengths_to_offsets(sizes)[:-1]), sizes
        )

        duplicate_starts = (suffix_array.rows * width + suffix_array.shifts)[
            members[is_duplicate]
        ]
        duplicate_ends = (
            duplicate_starts + np.repeat(lengths - width + 1, sizes)[is_duplicate]
        )
        coverage = np.subtract(
            *(
                np.bincount(bounds, minlength=len(leads) * width)
                for bounds in (duplicate_starts, duplicate_ends)
            )
        ).cumsum()
        window_counts = pc.binary_length(contexts["context"]).to_numpy() - width + 1
        is_first_occurrence = (coverage == 0) & (
            np.arange(width) < window_counts[:, None]
        ).ravel()
        run_starts, run_ends = (
            np.flatnonzero(np.diff(is_first_occurrence, prepend=False)).reshape(-1, 2).T
        )
        rows, shifts = np.divmod(run_starts, width)
        yield pa.record_batch(
            [
                doc_ids[rows],
                _encode_window_run(starts[rows] + shifts, run_ends - run_starts),
            ],
            ["doc_id", "place"],
        )


def _find_group_members(width: int, batches: Batches) -> Batches:
    """For each repeat that is maximal within the contexts, yield its offset in each one and its first occurrence."""
    for contexts, suffix_array in _build_suffix_arrays(width, batches):
        doc_ids, starts, copies = (
            contexts[name].to_numpy()[suffix_array.rows]
            for name in ("doc_id", "start", "copies")
        )
        starts = starts + suffix_array.shifts
        # A context with multiple copies is itself a repeat, unless an LCP interval already covers its full length.
        exceeds_lcp = suffix_array.lengths > np.maximum(
            suffix_array.common[:-1], suffix_array.common[1:]
        )
        leaves = np.flatnonzero(exceeds_lcp & (copies > 1) & (suffix_array.shifts == 0))
        groups = np.vstack(
            [
                suffix_array.maximal_repeats(),
                np.stack([suffix_array.lengths[leaves], leaves, leaves + 1], axis=1),
            ]
        )
        lengths, lows, highs = groups.T
        members, sizes, corpus_order = (
            concat_ranges(lows, highs - lows),
            highs - lows,
            np.lexsort((starts, doc_ids)),
        )
        first_members = np.repeat(
            corpus_order[
                np.minimum.reduceat(
                    np.argsort(corpus_order)[members], lengths_to_offsets(sizes)[:-1]
                )
            ],
            sizes,
        )
        columns = {
            name: contexts[name].take(suffix_array.rows[members])
            for name in ("lead", "context", "bucket")
        }
        columns |= {
            "shift": suffix_array.shifts[members],
            "doc_id": doc_ids[first_members],
            "start": starts[first_members],
        }
        yield pa.record_batch(
            {**columns, "end": starts[first_members] + np.repeat(lengths, sizes)}
        )


def _remove_repeated_bytes(width: int, batches: Batches) -> Batches:
    """Remove the bytes covered by windows that have a duplicated anchor and are not first occurrences."""
    for batch in batches:
        texts = TextBatch(batch["text"])
        events = []
        deltas = []
        for name, delta in (("places", 1), ("originals", -1)):
            encoded_runs = batch[name].flatten().to_numpy()
            starts = texts.offsets[pc.list_parent_indices(batch[name]).to_numpy()] + (
                encoded_runs >> 32
            )
            events += [starts, starts + (encoded_runs >> 16 & 0xFFFF)]
            deltas += [
                np.full(len(encoded_runs), delta),
                np.full(len(encoded_runs), -delta),
            ]
        order = np.argsort(events := np.concatenate(events))
        events = events[order]
        coverage = np.concatenate(deltas)[order].cumsum()
        repeat_indices = np.flatnonzero((coverage[:-1] > 0) & (np.diff(events) > 0))
        starts = events[repeat_indices]
        ends = events[repeat_indices + 1] + width - 1
        doc_indices = np.searchsorted(texts.offsets, starts, "right") - 1
        is_run_start = run_start_mask(doc_indices) | (starts > np.roll(ends, 1))
        doc_indices = doc_indices[is_run_start]
        starts = starts[is_run_start]
        ends = ends[np.roll(is_run_start, -1)]

        segment_lengths = np.diff(
            np.stack([starts, ends], axis=1).ravel(), prepend=0, append=len(texts.data)
        )
        kept_bytes = texts.data[
            np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        ]
        offsets = (
            texts.offsets
            - lengths_to_offsets(ends - starts)[
                np.searchsorted(doc_indices, np.arange(len(texts) + 1))
            ]
        )
        removed_runs = {
            "start": starts - texts.offsets[doc_indices],
            "end": ends - texts.offsets[doc_indices],
        }
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(texts.offsets),
                "removed": to_list_array(doc_indices, len(texts), removed_runs),
                "kept": to_binary_array(kept_bytes, offsets),
            }
        )
