"""Audit for rows that a cursor with no id tiebreaker skips when a page boundary falls among equal timestamps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsync.model import ENTITIES
from reelsync.operators.changes import EPOCH, FEED_ORDER, get_pending_rows
from reelsync.operators.ordering import position_to_page, with_row_number
from reelsync.plans.defaults import PAGE_SIZE
from reelsync.scratch import stage, stage_with_metrics
from reelsync.sources.parquet import read_catalog

STEPS_PER_BLOCK = 512


def tie_skipped_rows(
    spark: SparkSession, data_dir: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return the rows that a loader with a timestamp-only cursor skipped at page boundaries, for backfilling."""
    return find_skipped_at_page_boundaries(
        get_pending_rows(read_catalog(spark, data_dir), dict.fromkeys(ENTITIES, EPOCH)),
        page_size,
    )


def find_skipped_at_page_boundaries(
    df: DataFrame, page_size: int, block_size: int = STEPS_PER_BLOCK
) -> DataFrame:
    """Return the ``(entity, id, updated_at)`` rows that share a full page's last timestamp but did not fit on it.

    Rows are only skipped within groups of tied timestamps. A group's skip count depends only on the number of rows
    skipped before it, modulo the page size, so each group independently precomputes its count for every remainder.
    """
    first = F.col("first")
    last = F.col("last")
    skipped = F.col("skipped")

    def get_page_end(skipped_before: Column) -> Column:
        return first + F.pmod(skipped_before - first, F.lit(page_size))

    numbered = with_row_number(df, "position", FEED_ORDER, ["entity"])
    ties = numbered.groupBy("entity", "updated_at").agg(
        F.min("position").alias("first"), F.max("position").alias("last")
    )
    ties, metrics = stage_with_metrics(ties.filter(first < last), span=F.max("first"))
    skip_counts = F.transform(
        _remainders(page_size),
        lambda remainder: F.greatest(last - get_page_end(remainder), F.lit(0)),
    )
    steps = ties.select("entity", first.alias("place"), skip_counts.alias("losses"))
    prior_skips = _compute_cumulative_skips(
        steps, metrics["span"] or 0, page_size, block_size
    ).withColumnRenamed("place", "first")

    split_ties = (
        ties.join(prior_skips, ["entity", "first"])
        .withColumn("end", get_page_end(skipped))
        .filter(F.col("end") < last)
    )
    skipped_rows = numbered.join(stage(split_ties), ["entity", "updated_at"]).filter(
        F.col("position") > F.col("end")
    )
    return skipped_rows.select(
        "entity",
        "id",
        "updated_at",
        position_to_page(F.col("end") - skipped, page_size).alias("page_no"),
    )


def _compute_cumulative_skips(
    steps: DataFrame, max_position: int, page_size: int, block_size: int
) -> DataFrame:
    """Return ``(entity, place, skipped)``, the total number of rows skipped before each step.

    Each step has a position ``place`` of at most ``max_position``, and skip counts ``losses`` indexed by remainder.
    This is a recursive prefix scan: a block of consecutive steps reduces to a single step, so the blocks' starting
    totals are computed first and each block then scans its own steps. No task holds more than one block at a time.
    """

    def apply_step(skipped: Column, step: Column) -> Column:
        return skipped + step["losses"][(skipped % page_size).cast("int")]

    def append_running_total(totals: Column, step: Column) -> Column:
        return F.array_append(totals, apply_step(F.element_at(totals, -1), step))

    block = F.call_function("div", F.col("place"), F.lit(block_size)).alias("block")
    blocks = steps.groupBy("entity", block).agg(
        F.sort_array(F.collect_list(F.struct("place", "losses"))).alias("steps")
    )
    if max_position < block_size:
        blocks = blocks.withColumn("skipped", F.lit(0).cast("long"))
    else:
        blocks = stage(blocks)
        skip_counts = F.transform(
            _remainders(page_size),
            lambda start: F.aggregate("steps", start, apply_step) - start,
        )
        block_steps = blocks.select(
            "entity", F.col("block").alias("place"), skip_counts.alias("losses")
        )
        block_offsets = _compute_cumulative_skips(
            block_steps, max_position // block_size, page_size, block_size
        )
        blocks = blocks.join(
            block_offsets.withColumnRenamed("place", "block"), ["entity", "block"]
        )

    running_totals = F.aggregate("steps", F.array("skipped"), append_running_total)
    skipped_before = F.slice(running_totals, 1, F.size("steps")).alias("skipped")
    return blocks.select(
        "entity",
        F.inline(F.arrays_zip(F.col("steps.place").alias("place"), skipped_before)),
    )


def _remainders(page_size: int) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.lit(page_size - 1))
