"""Change data capture: read the rows after a feed's cursor, and the edits in a change log."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsync.functions.times import format_timestamp, parse_timestamp, shift_timestamp
from reelsync.model import ENTITIES
from reelsync.operators.catalog import Catalog
from reelsync.operators.frames import union_all
from reelsync.operators.keyed import get_latest_per_key

FEED_ORDER = ("updated_at", "id")


@dataclass(frozen=True)
class Cursor:
    """A feed's position: a UTC timestamp string, and the id of the last row consumed at that timestamp.

    The id prevents rows with equal timestamps from being skipped between pages. Without one, all rows at that
    timestamp are treated as consumed.
    """

    time: str
    id: str | None = None

    @classmethod
    def at(cls, timestamp: str | datetime, last_id: str | None = None) -> Cursor:
        """Create a cursor from an ISO 8601 date or timestamp, assuming UTC unless it has an offset."""
        parsed = datetime.fromisoformat(str(timestamp))
        if parsed.tzinfo:
            parsed = parsed.astimezone(UTC).replace(tzinfo=None)
        return cls(parsed.isoformat(" ", "microseconds"), last_id)


EPOCH = Cursor.at("1970-01-01")


def is_pending(
    cursor: Cursor | None,
    sort_key: Callable[[Column], Column] = lambda text_id: text_id,
) -> Column:
    """Match rows after the cursor, or all rows without a cursor. Rows with a null ``updated_at`` never match.

    ``sort_key`` converts an id to the key that breaks timestamp ties.
    """
    updated_at = F.col("updated_at")
    if cursor is None:
        return updated_at.isNotNull()
    cursor_time = parse_timestamp(cursor.time)
    if cursor.id is None:
        return updated_at > cursor_time
    cursor_key = feed_sort_key(cursor_time, sort_key(F.lit(cursor.id)))
    # Only the timestamp predicate is pushed down, so the database's collation never affects id ordering.
    return (updated_at >= cursor_time) & (
        feed_sort_key(updated_at, sort_key(F.col("id"))) > cursor_key
    )


def feed_sort_key(updated_at: Column, key: Column) -> Column:
    """Build the composite sort key for the rows of a feed."""
    return F.struct(updated_at.alias("updated_at"), key.alias("id"))


def is_within_lookback(cursor: Cursor, lookback: timedelta) -> Column:
    """Match rows updated strictly after the cursor's timestamp minus ``lookback``."""
    return F.col("updated_at") > shift_timestamp(
        parse_timestamp(cursor.time), -lookback
    )


def get_next_page(
    df: DataFrame, cursor: Cursor | None, page_size: int | None = None
) -> DataFrame:
    """Return the oldest ``page_size`` rows after the cursor, or all of them if ``page_size`` is None."""
    pending = df.filter(is_pending(cursor))
    return (
        pending if page_size is None else pending.orderBy(*FEED_ORDER).limit(page_size)
    )


def get_pending_rows(
    catalog: Catalog, cursors: Mapping[str, Cursor | None], page_size: int | None = None
) -> DataFrame:
    """Return ``(entity, id, updated_at)`` for the next page of each feed in ``cursors``."""

    def read_pending(feed: str) -> DataFrame:
        return catalog.stamps(feed).filter(
            is_pending(cursors[feed], partial(catalog.sort_key, feed))
        )

    return union_all(
        get_next_page(read_pending(feed), None, page_size) for feed in cursors
    )


def summarize_feed_changes(changes: DataFrame) -> DataFrame:
    """Return each entity's row count ``found``, and the ``next_cursor`` string and ``next_id`` of its last row.

    Rows with a null ``updated_at`` are ignored.
    """
    timestamped = changes.filter(F.col("updated_at").isNotNull())
    summary = timestamped.groupBy("entity").agg(
        F.count("*").alias("found"), F.max(F.struct(*FEED_ORDER)).alias("end")
    )
    next_cursor = format_timestamp(F.col("end.updated_at"))
    return summary.select(
        "entity",
        "found",
        next_cursor.alias("next_cursor"),
        F.col("end.id").alias("next_id"),
    )


def feed_summary_agg(catalog: Catalog, feed: str) -> Column:
    """Aggregate ``(entity, id, updated_at)`` into a feed's row count ``found`` and its last ``time`` and ``id``.

    Rows with a null ``updated_at`` are ignored.
    """
    in_feed = (F.col("entity") == feed) & F.col("updated_at").isNotNull()
    max_key = F.max(
        F.when(
            in_feed,
            feed_sort_key(F.col("updated_at"), catalog.sort_key(feed, F.col("id"))),
        )
    )
    last_time = format_timestamp(max_key["updated_at"])
    last_id = max_key["id"].cast("string")
    return F.struct(
        F.count_if(in_feed).alias("found"), last_time.alias("time"), last_id.alias("id")
    )


def get_end_cursors(catalog: Catalog, *feeds: str) -> dict[str, Cursor]:
    """Return the end cursor of each given feed (default: all three), omitting feeds with no timestamped rows."""
    summaries = (
        catalog.stamps(*feeds)
        .agg(
            *(feed_summary_agg(catalog, feed).alias(feed) for feed in feeds or ENTITIES)
        )
        .first()
    )
    return {
        feed: Cursor(summary.time, summary.id)
        for feed, summary in summaries.asDict().items()
        if summary.found
    }


def deduplicate_changes(changes: DataFrame, *columns: str) -> DataFrame:
    """Select ``change_id`` and the given columns from a change log, dropping duplicate deliveries."""
    return changes.select("change_id", *columns).distinct()


def get_latest_edits(changes: DataFrame) -> DataFrame:
    """Return the current state of each edited row: its change with the highest ``change_id``."""
    return get_latest_per_key(changes, ["entity", "id"], "change_id")
