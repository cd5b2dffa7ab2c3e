"""Dry-run plans that compute pending sync work without writing any index or cursor."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsync.model import ENTITIES, FILM, GENRE, PERSON
from reelsync.operators.cascade import (
    get_affected_film_ids,
    get_changed_member_links,
    rebuild_documents,
)
from reelsync.operators.catalog import Catalog
from reelsync.operators.changes import (
    EPOCH,
    FEED_ORDER,
    Cursor,
    summarize_feed_changes,
    get_pending_rows,
)
from reelsync.operators.documents import serialize_documents
from reelsync.operators.frames import semi_join, literal_frame, union_all
from reelsync.operators.ordering import position_to_page, with_row_number
from reelsync.plans.defaults import BACKFILL_SINCE, PAGE_SIZE, RECENT_SINCE
from reelsync.scratch import stage
from reelsync.sources.cursors import CursorStore
from reelsync.sources.parquet import read_catalog


def get_pending_work(
    catalog: Catalog, cursors: CursorStore, default: Cursor = EPOCH
) -> DataFrame:
    """Return each feed's unprocessed rows, starting from its saved cursor or from ``default``."""
    return get_pending_rows(catalog, cursors.positions(ENTITIES, default))


def changed_since(
    spark: SparkSession, data_dir: str, since: str = RECENT_SINCE
) -> DataFrame:
    """Return the films, persons and genres updated strictly after ``since``."""
    return _get_changes_since(read_catalog(spark, data_dir), since, *ENTITIES)


def oldest_page(
    spark: SparkSession,
    data_dir: str,
    since: str = RECENT_SINCE,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return each feed's next page: its oldest pending changes, by timestamp and then id."""
    return get_pending_rows(
        read_catalog(spark, data_dir),
        dict.fromkeys(ENTITIES, Cursor.at(since)),
        page_size,
    )


def next_cursor(
    spark: SparkSession, data_dir: str, since: str = RECENT_SINCE
) -> DataFrame:
    """Return the cursor that each feed with pending changes would save after processing them all."""
    return summarize_feed_changes(changed_since(spark, data_dir, since)).drop("found")


def backlog_pages(
    spark: SparkSession, data_dir: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Split each feed's full backlog into consecutive pages with cursor bounds, to resume or parallelize a backfill."""
    backlog = get_pending_rows(read_catalog(spark, data_dir), dict.fromkeys(ENTITIES))
    numbered = with_row_number(backlog, "position", FEED_ORDER, ["entity"])
    sort_key = F.struct(*FEED_ORDER)
    pages = numbered.groupBy(
        "entity", position_to_page(F.col("position"), page_size).alias("page_no")
    ).agg(
        F.count("*").alias("row_count"),
        F.min(sort_key).alias("first"),
        F.max(sort_key).alias("last"),
    )
    bounds = (
        F.col(f"{bound}.{name}").alias(f"{bound}_{name}")
        for bound in ("first", "last")
        for name in FEED_ORDER
    )
    return pages.select("entity", "page_no", "row_count", *bounds)


def films_hit_by_persons(
    spark: SparkSession, data_dir: str, since: str = RECENT_SINCE
) -> DataFrame:
    """Return the ordered work list of films that credit a changed person as actor, writer or director."""
    changed_persons = F.count_distinct("member_id").alias("changed_persons")
    return _build_work_list(
        read_catalog(spark, data_dir), since, [PERSON], changed_persons
    )


def films_hit_by_genres(
    spark: SparkSession, data_dir: str, since: str = RECENT_SINCE
) -> DataFrame:
    """Return the ordered work list of films linked to a changed genre."""
    genre_ids = F.sort_array(F.collect_set("member_id")).alias("genre_ids")
    return _build_work_list(read_catalog(spark, data_dir), since, [GENRE], genre_ids)


def affected_films_ordered(
    spark: SparkSession, data_dir: str, since: str = RECENT_SINCE
) -> DataFrame:
    """Return one ordered work list for the person and genre cascades, counting each film's links to changed rows."""
    return _build_work_list(
        read_catalog(spark, data_dir),
        since,
        [PERSON, GENRE],
        F.count("*").alias("changed_links"),
    )


def cascade_refresh(
    spark: SparkSession, data_dir: str, since: str = RECENT_SINCE
) -> DataFrame:
    """Rebuild the documents, including all their members, of films that embed a changed person or genre."""
    catalog = read_catalog(spark, data_dir)
    return rebuild_documents(
        catalog,
        stage(_get_changes_since(catalog, since, PERSON, GENRE)),
        (PERSON, GENRE),
        FILM,
    )


def route_documents(
    spark: SparkSession, data_dir: str, since: str = RECENT_SINCE
) -> DataFrame:
    """Return the JSON documents that a run would write, each tagged with its target index."""
    catalog = read_catalog(spark, data_dir)
    changes = stage(_get_changes_since(catalog, since, *ENTITIES))
    return serialize_documents(
        {name: rebuild_documents(catalog, changes, ENTITIES, name) for name in ENTITIES}
    )


def sync_run_report(
    spark: SparkSession, data_dir: str, since: str = BACKFILL_SINCE
) -> DataFrame:
    """Report each feed's changed row count, cascaded film count and next cursor."""
    catalog = read_catalog(spark, data_dir)
    changes = stage(_get_changes_since(catalog, since, *ENTITIES))
    affected = semi_join(
        get_affected_film_ids(catalog, changes, (PERSON, GENRE)).distinct(),
        "id",
        catalog.film,
    )
    film_counts = affected.groupBy("entity").agg(F.count("*").alias("cascaded_films"))
    feeds = literal_frame(spark, "entity", ENTITIES)
    report = (
        feeds.join(summarize_feed_changes(changes), "entity", "left")
        .join(film_counts, "entity", "left")
        .fillna(0)
    )
    return report.select("entity", "found", "cascaded_films", "next_cursor", "next_id")


def _get_changes_since(catalog: Catalog, since: str, *feeds: str) -> DataFrame:
    return get_pending_rows(catalog, dict.fromkeys(feeds, Cursor.at(since)))


def _build_work_list(
    catalog: Catalog, since: str, feeds: list[str], agg_expr: Column
) -> DataFrame:
    """Return existing films linked to the feeds' changes, numbered by the film's ``updated_at`` with nulls last."""
    changes = stage(_get_changes_since(catalog, since, *feeds))
    affected = (
        union_all(get_changed_member_links(catalog, changes, feed) for feed in feeds)
        .groupBy("film_id")
        .agg(agg_expr)
    )
    films = catalog.film.select(F.col("id").alias("film_id"), "updated_at").join(
        affected, "film_id"
    )
    return with_row_number(
        films, "position", [F.asc_nulls_last("updated_at"), "film_id"]
    )
