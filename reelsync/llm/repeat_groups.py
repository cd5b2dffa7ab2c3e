"""Assemble maximal repeats from the partial repeats (parts) found in bounded contexts.

A part's *layout* is the documents it occurs in, together with each occurrence's offset from the first. Spans are byte
ranges in the first document of their layout. The parts of a long repeat share a layout and overlap, so they are merged
without reading any text. A substring that also occurs elsewhere has a different layout and leaves a gap, so the merged
spans are then extended in both directions for as long as all their occurrences match.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelsync.operators.frames import union_all
from reelsync.operators.skew import find_hot_keys, join_salted
from reelsync.scratch import stage, stage_with_metrics

# Bytes compared past each span boundary in the first iteration, and the growth factor for each later iteration.
FIRST_REACH, REACH_GROWTH = 32, 16
MAX_TEXT_BYTES = (1 << 31) - 1


def find_maximal_groups(parts: DataFrame, docs: DataFrame) -> DataFrame:
    """Return ``(repeat, occurrences, doc_id, start)`` for each part's longest extension that keeps every occurrence.

    ``parts`` has the ``doc_id`` and ``start`` of every occurrence of every ``part``, which is identified by the
    ``(doc_id, start, end)`` of its first occurrence. ``docs`` has ``doc_id`` and a binary ``text``. Parts with the same
    extension form a single group.
    """
    part_offsets = stage(
        parts.select(
            "part", "doc_id", (F.col("start") - F.col("part.start")).alias("distance")
        )
    )
    digest = F.bit_xor(F.xxhash64("doc_id", "distance")).alias("digest")
    part_stats = part_offsets.groupBy("part").agg(
        F.count("*").alias("occurrences"), digest
    )
    part_layouts = stage(
        part_stats.select(
            "part", F.struct("part.doc_id", "occurrences", "digest").alias("layout")
        )
    )
    representatives = stage(
        part_layouts.groupBy("layout").agg(F.min("part").alias("part"))
    )
    members = stage(join_salted(part_offsets, representatives, "part").drop("part"))
    join_members = partial(
        join_salted, members, key="layout", hot=stage(find_hot_keys(members, "layout"))
    )

    def extract_repeat(span: Column) -> Column:
        return span.withField(
            "repeat", F.substring("text", span.start + 1, span.end - span.start)
        )

    spans = stage(_merge_spans(part_layouts.select("layout", "part.start", "part.end")))
    maximal_spans = _merge_spans(
        union_all([spans, *_iter_span_extensions(spans, join_members, docs)])
    )
    repeats = stage(
        _extract_from_texts(
            maximal_spans.select("*", "layout.doc_id"), docs, extract_repeat
        ).select("layout", "start", "repeat")
    )
    return join_members(repeats).selectExpr(
        "repeat", "layout.occurrences", "doc_id", "start + distance AS start"
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each layout's adjacent or overlapping spans. They lie in one document, which bounds the partition size."""
    window_spec = Window.partitionBy("layout").orderBy("start", "end")
    has_gap = F.col("start") > F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_run_ids = spans.withColumn("apart", has_gap).withColumn(
        "run", F.count_if("apart").over(window_spec)
    )
    return (
        with_run_ids.groupBy("layout", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )


def _iter_span_extensions(
    spans: DataFrame, join_members: Callable[[DataFrame], DataFrame], docs: DataFrame
) -> Iterator[DataFrame]:
    """Iteratively yield the byte ranges past the span boundaries over which all occurrences match.

    A group's common prefix is that of its minimum and maximum, so large groups are aggregated before the shuffle.
    A boundary's ``room`` is its distance to the neighbouring span of the same layout, which continues the extension.
    """
    window_spec = Window.partitionBy("layout").orderBy("start")
    neighbours = {
        "previous": F.lag("end", 1, 0).over(window_spec),
        "next": F.lead("start", 1, MAX_TEXT_BYTES).over(window_spec),
    }
    unpivot_expr = "stack(2, start, -1, start - previous, end, 1, next - end) AS (edge, direction, room)"
    boundaries = spans.withColumns(neighbours).selectExpr("layout", unpivot_expr)
    lookahead = FIRST_REACH
    match_length = F.col("agreed")
    new_edge = F.col("edge") + F.col("direction") * F.col("agreed")
    while True:
        contexts = _extract_from_texts(
            join_members(boundaries), docs, _make_context_extractor(lookahead)
        )
        min_max = contexts.groupBy(*boundaries.columns).agg(
            F.min("bytes").alias("least"), F.max("bytes").alias("greatest")
        )
        matches = min_max.select(
            *boundaries.columns,
            _common_prefix_length("least", "greatest", lookahead).alias("agreed"),
        )
        can_extend = (match_length == lookahead) & (match_length < F.col("room"))
        matches, metrics = stage_with_metrics(matches, growing=F.max(can_extend))
        yield matches.select(
            "layout",
            F.least("edge", new_edge).alias("start"),
            F.greatest("edge", new_edge).alias("end"),
        )
        if not metrics["growing"]:
            return
        boundaries = (
            matches.filter(can_extend)
            .withColumns({"edge": new_edge, "room": F.col("room") - match_length})
            .drop("agreed")
        )
        lookahead = min(lookahead * REACH_GROWTH, MAX_TEXT_BYTES)


def _make_context_extractor(lookahead: int) -> Callable[[Column], Column]:
    """Return a function that adds a ``bytes`` field with up to ``lookahead`` bytes past an occurrence's boundary.

    Left contexts are reversed via hex, which also swaps each byte's nibbles but does not affect the match length.
    """

    def extract_context(boundary: Column) -> Column:
        position = boundary.edge + boundary.distance
        length = F.least(boundary.room, F.lit(lookahead))
        before = F.substring(
            "text",
            F.greatest(position - length, F.lit(0)) + 1,
            F.least(position, length),
        )
        after = F.substring("text", position + 1, length)
        return boundary.withField(
            "bytes",
            F.when(boundary.direction > 0, after).otherwise(
                F.unhex(F.reverse(F.hex(before)))
            ),
        )

    return extract_context


def _extract_from_texts(
    df: DataFrame, docs: DataFrame, extract: Callable[[Column], Column]
) -> DataFrame:
    """Apply ``extract`` to each row and its document's ``text``, without copying the text per row.

    The fields of the struct that ``extract`` returns become the output columns.
    """
    rows_by_doc = df.groupBy("doc_id").agg(
        F.collect_list(F.struct(*df.columns)).alias("rows")
    )
    return docs.join(rows_by_doc, "doc_id").select(
        F.inline_outer(F.transform("rows", extract))
    )


def _common_prefix_length(left: str, right: str, max_length: int) -> Column:
    """Find the common prefix length of two binary columns of at most ``max_length`` bytes, using binary search."""

    def extend_prefix(prefix_length: Column, step: Column) -> Column:
        left_chunk, right_chunk = (
            F.substring(name, prefix_length + 1, step) for name in (left, right)
        )
        return F.when(
            (F.length(left_chunk) == step) & (left_chunk == right_chunk),
            prefix_length + step,
        ).otherwise(prefix_length)

    return F.aggregate(
        F.lit([1 << bit for bit in reversed(range(max_length.bit_length()))]),
        F.lit(0),
        extend_prefix,
    )
