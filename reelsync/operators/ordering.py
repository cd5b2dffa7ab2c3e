"""Row numbers and running aggregates over groups of any size.

A window function sends each group to a single task, or the whole table if the window is unpartitioned. These
operators instead split rows into range partitions of roughly equal size. Each partition is processed independently,
and only one carry-over value per partition is combined across them. Rows are only guaranteed to share a
partition if both their group and sort keys are equal.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelsync.functions.fields import coalesce_zero
from reelsync.scratch import COMPRESSION, stage

SortOrder = Sequence[str | Column]

ORDINALS_PER_RUN = 100_000


@dataclass(frozen=True)
class RunningAggregate:
    """A mergeable aggregate of ``value``. ``combine`` merges an earlier partial result with a later one."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def total(value: Column) -> RunningAggregate:
    """Return a running sum that is 0 when there are no values."""
    return RunningAggregate(
        value, F.sum, lambda acc, x: coalesce_zero(acc) + coalesce_zero(x)
    )


def maximum(value: Column) -> RunningAggregate:
    """Return a running maximum that ignores nulls."""
    return RunningAggregate(value, F.max, F.greatest)


def last(value: Column) -> RunningAggregate:
    """Return a running aggregate that keeps the last non-null value."""
    return RunningAggregate(
        value, partial(F.last, ignorenulls=True), lambda acc, x: F.coalesce(x, acc)
    )


def with_preceding_aggregate(
    df: DataFrame,
    name: str,
    running: RunningAggregate,
    order_by: SortOrder,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add column ``name`` with the aggregate over all preceding rows in the group, excluding the current row."""
    window = Window.partitionBy("_slice", *group_by).orderBy(*order_by)
    partitioned = df.repartitionByRange(*group_by, *order_by).withColumn(
        "_slice", F.spark_partition_id()
    )
    # Range bounds are sampled, so stage the result to ensure that both uses below see the same partitions.
    staged = stage(
        partitioned.withColumns(
            {
                "_group": _group_key(group_by),
                "_row": F.row_number().over(window),
                "_before": running.aggregate(running.value).over(
                    window.rowsBetween(Window.unboundedPreceding, -1)
                ),
            }
        ),
        compression=COMPRESSION,
    )
    with_offsets = staged.join(
        F.broadcast(_compute_slice_offsets(staged, running)),
        ["_slice", "_group"],
        "left",
    )
    return with_offsets.select(
        *df.columns, running.combine(F.col("_carry"), F.col("_before")).alias(name)
    )


def with_row_number(
    df: DataFrame,
    name: str,
    order_by: SortOrder,
    group_by: Sequence[str] = (),
    first: int = 1,
) -> DataFrame:
    """Add column ``name`` with consecutive row numbers per group, starting at ``first``."""
    id_columns = {
        "_slice": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    staged = stage(df.orderBy(*group_by, *order_by).withColumns(id_columns)).withColumn(
        "_group", _group_key(group_by)
    )
    # Generated ids are consecutive within a partition, so each group needs only one offset per partition.
    stats = staged.groupBy("_slice", "_group").agg(
        F.min("_serial").alias("start"), F.count("*").alias("rows")
    )
    preceding_count = F.sum("rows").over(
        Window.partitionBy("_group").orderBy("_slice")
    ) - F.col("rows")
    offsets = stage(
        stats.select(
            "_slice",
            "_group",
            (first + preceding_count - F.col("start")).alias("_shift"),
        )
    )
    row_number = F.col("_serial") + F.col("_shift")
    return staged.join(offsets, ["_slice", "_group"]).select(
        *df.columns, row_number.alias(name)
    )


def explode_with_ordinals(
    counts: DataFrame, order_by: SortOrder, group_by: Sequence[str]
) -> DataFrame:
    """Repeat each row ``count`` times and add a 0-based ``ordinal`` within each group.

    This is efficient for many small groups, as only one row per partition is joined back. Pre-aggregating
    duplicates into counts also prevents a heavily duplicated row from skewing a partition.
    """
    with_offsets = with_preceding_aggregate(
        counts, "_first", total(F.col("count")), order_by, group_by
    )
    last_ordinal = F.col("_first") + F.col("count") - 1
    runs = with_offsets.withColumn(
        "_run", F.explode(F.sequence("_first", last_ordinal, F.lit(ORDINALS_PER_RUN)))
    )
    ordinals = F.sequence(
        "_run", F.least(F.col("_run") + ORDINALS_PER_RUN - 1, last_ordinal)
    ).cast("array<int>")
    return runs.withColumn("ordinal", F.explode(ordinals)).drop(
        "count", "_first", "_run"
    )


def position_to_page(position: Column, page_size: int) -> Column:
    """Convert a 1-based position to a 1-based page number."""
    return F.call_function("div", position - 1, F.lit(page_size)) + 1


def _group_key(group_by: Sequence[str]) -> Column:
    """Wrap the grouping columns in a struct to form a null-safe join key."""
    return F.struct(*(group_by or [F.lit(0).alias("all")]))


def _compute_slice_offsets(df: DataFrame, running: RunningAggregate) -> DataFrame:
    """Return each partition's first group and that group's aggregate over the preceding partitions.

    Only the first group can have started in an earlier partition.
    """
    inclusive_value = running.combine(F.col("_before"), running.value).alias("value")
    boundaries = df.groupBy("_slice").agg(
        F.min("_group").alias("opening"),
        F.max(F.struct("_group", "_row", inclusive_value)).alias("closing"),
    )
    unpivoted = boundaries.selectExpr(
        "_slice",
        "stack(2, false, opening, NULL, true, closing._group, closing.value) AS (closes, _group, value)",
    )
    cumulative = running.aggregate(F.col("value")).over(
        Window.partitionBy("_group").orderBy("_slice", "closes")
    )
    return (
        unpivoted.withColumn("_carry", cumulative)
        .filter(~F.col("closes"))
        .select("_slice", "_group", "_carry")
    )
