"""Joins and list aggregations for skewed data, where a few hot keys account for a large share of the rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsync.functions.ids import encode_id, decode_id
from reelsync.operators.frames import union_all

# Cap on salted keys, which bounds the broadcast size. Any key past the cap has under 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 10_000
# Hash buckets per shuffle partition, and how many of the largest are scanned for hot keys.
BUCKETS_PER_TASK, FULLEST_PER_TASK = 64, 4
ROWS_PER_SALT_BUCKET = 200
MAX_SALT_BUCKETS = 4096
# Lists longer than LONGEST_PLAIN_LIST are sorted in ranges, one per sort key prefix of RANGE_PREFIX characters.
LONGEST_PLAIN_LIST, RANGE_PREFIX = 2000, 3

# Called like ``busiest_keys``. Lets callers substitute precomputed hot keys.
HotKeyFinder = Callable[[DataFrame, str, int, Callable[[str], Column]], DataFrame]


def is_small(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the broadcast threshold, so the rows cannot overload a task."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def find_hot_keys(
    rows: DataFrame, key: str, rows_per_part: int = ROWS_PER_SALT_BUCKET
) -> DataFrame:
    """Return salt bucket counts ``(key, _parts)`` for the most frequent keys with more than ``rows_per_part`` rows."""
    return find_hot_keys_from_counts(rows.groupBy(key).count(), key, rows_per_part)


def busiest_keys(
    rows: DataFrame,
    key: str,
    rows_per_part: int = ROWS_PER_SALT_BUCKET,
    key_of: Callable[[str], Column] = F.col,
    shuffles: int = 1,
) -> DataFrame:
    """Approximate ``find_hot_keys`` on ``key_of(key)``. May omit keys with under a quarter of an average task's rows.

    Counting every key of a large link table shuffles nearly one row per link. Instead, rows are first counted by hash
    bucket, and only keys in the largest buckets are counted individually. If ``rows`` combines the keys of several
    shuffles, ``shuffles`` scales the number of buckets to cover all their tasks.
    """
    num_tasks = (
        shuffles
        * rows.sparkSession._jsparkSession.sessionState().conf().numShufflePartitions()
    )
    keys = rows.select(
        key,
        F.pmod(F.xxhash64(key), F.lit(BUCKETS_PER_TASK * num_tasks)).alias("_bucket"),
    )
    top_buckets = (
        keys.groupBy("_bucket")
        .count()
        .orderBy(F.desc("count"), "_bucket")
        .limit(FULLEST_PER_TASK * num_tasks)
    )
    candidates = keys.join(F.broadcast(top_buckets.drop("count")), "_bucket")
    return find_hot_keys_from_counts(
        candidates.groupBy(key_of(key)).count(), key, rows_per_part
    )


def find_hot_keys_from_counts(
    counts: DataFrame, key: str, rows_per_part: int = ROWS_PER_SALT_BUCKET
) -> DataFrame:
    """Like ``find_hot_keys``, but takes precomputed ``(key, count)`` rows."""
    counts = counts.toDF(key, "_rows").filter(F.col("_rows") > rows_per_part)
    num_salts = F.least(
        F.ceil(F.col("_rows") / rows_per_part), F.lit(MAX_SALT_BUCKETS)
    ).cast("int")
    return (
        counts.orderBy(F.desc("_rows"), key)
        .limit(MAX_HOT_KEYS)
        .select(key, num_salts.alias("_parts"))
    )


def join_salted(
    many: DataFrame,
    one: DataFrame,
    key: str,
    how: str = "inner",
    hot: DataFrame | None = None,
    also: Sequence[str] = (),
    distinct: bool = False,
) -> DataFrame:
    """Join ``many`` with ``one`` on ``key`` and the ``also`` columns, salting hot keys to spread them across tasks.

    Rows of ``one`` are replicated once per salt bucket of their key. ``how`` must be an inner, left, semi or anti join.
    ``hot`` is the result of ``find_hot_keys``, for callers that can count the keys more cheaply than from ``many``.
    The salt is a hash of the row, so it is deterministic across task retries. Broadcast joins do not shuffle and
    are not salted. Identical rows get the same salt, so applying ``distinct`` to a salted join needs no extra
    shuffle.
    """
    if is_small(one) or (how == "inner" and is_small(many)):
        joined = many.join(one, [key, *also], how)
    else:
        joined = join_with_salt_column(
            many, one, key, find_hot_keys(many, key) if hot is None else hot, how, also
        )
    return (joined.distinct() if distinct else joined).drop("_salt")


def join_with_salt_column(
    many: DataFrame,
    one: DataFrame,
    key: str,
    hot: DataFrame,
    how: str = "inner",
    also: Sequence[str] = (),
) -> DataFrame:
    """Run a salted join and keep the ``_salt`` column. Grouping by the join key and salt needs no extra shuffle."""
    hot = F.broadcast(hot)
    num_salts = F.coalesce("_parts", F.lit(1))
    salted = many.join(hot, key, "left").withColumn(
        "_salt", F.pmod(F.hash(*many.columns), num_salts)
    )
    replicated = one.join(hot, key, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.drop("_parts").join(
        replicated.drop("_parts"), [key, *also, "_salt"], how
    )


def semi_join_links(
    links: DataFrame, column: str, rows: DataFrame, hot: DataFrame | None = None
) -> DataFrame:
    """Return the links whose ``column`` matches an ``id`` in ``rows``."""
    return join_salted(
        links, rows.select(F.col("id").alias(column)), column, "left_semi", hot
    ).select(*links.columns)


def left_join_links(
    rows: DataFrame, links: DataFrame, key: str, hot: DataFrame | None = None
) -> DataFrame:
    """Left join ``rows`` with ``links``, salting the ``hot`` keys that have a large number of links."""
    if is_small(links):
        return rows.join(links, key, "left")
    hot = F.broadcast(find_hot_keys(links, key) if hot is None else hot)
    non_skewed = rows.join(hot, key, "left_anti").join(
        links.join(hot, key, "left_anti"), key, "left"
    )
    rows = rows.join(hot, key, "left_semi")
    links = links.join(hot, key, "left_semi")
    unmatched = rows.join(links.select(key).distinct(), key, "left_anti")
    return union_all([non_skewed, unmatched, join_salted(links, rows, key, hot=hot)])


def collect_sorted_lists(
    rows: DataFrame,
    key: str,
    sort_col: str,
    values: Mapping[str, Column],
    collect_fn: Callable[[Column], Column] = F.collect_list,
    counted: DataFrame | None = None,
    key_of: Callable[[str], Column] = F.col,
    find_hot: HotKeyFinder = busiest_keys,
) -> DataFrame:
    """Collect each of the ``values`` into an ascending array per ``key``.

    The values must sort in the same order as the string column ``sort_col``. Long lists are collected and sorted in
    parallel by ranges of ``sort_col``, so the final task only concatenates the ranges.
    ``counted`` is a cheaper input for hot key detection; its keys, mapped by ``key_of``, roughly match those of ``rows``.
    """

    def collect_sorted(value: Column) -> Column:
        return F.sort_array(collect_fn(value))

    counted = rows if counted is None else counted
    list_aggs = [collect_sorted(value).alias(name) for name, value in values.items()]
    if is_small(counted):
        return rows.groupBy(key).agg(*list_aggs)
    hot_keys = F.broadcast(find_hot(counted, key, LONGEST_PLAIN_LIST, key_of))
    ranges = (
        rows.join(hot_keys, key, "left_semi")
        .groupBy(key, F.left(sort_col, F.lit(RANGE_PREFIX)))
        .agg(*list_aggs)
    )
    combined = union_all(
        [rows.join(hot_keys, key, "left_anti"), ranges.select(key, *values)]
    )
    final_aggs = (
        F.concat(collect_sorted(value), F.flatten(F.sort_array(F.collect_list(name))))
        for name, value in values.items()
    )
    # Avoid map-side aggregation: partial lists would drop no values and be larger to shuffle than the raw rows.
    repartitioned = (
        combined.withColumn(sort_col, encode_id(sort_col))
        .repartition(key)
        .withColumn(sort_col, decode_id(sort_col))
    )
    return repartitioned.groupBy(key).agg(*final_aggs).toDF(key, *values)
