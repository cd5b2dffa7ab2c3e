"""Change propagation: map changed ``(entity, id)`` rows to all the documents they make stale."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsync.functions.ids import encode_id, decode_id
from reelsync.model import CREDIT_TABLES, ENTITY_TABLES, FILM, GENRE, PERSON
from reelsync.operators.busy import HotKeys, make_hot_key_finder
from reelsync.operators.catalog import Catalog
from reelsync.operators.digests import join_on_id
from reelsync.operators.documents import build_documents
from reelsync.operators.frames import union_tagged
from reelsync.operators.sieves import apply_bloom_filter
from reelsync.operators.skew import is_small, semi_join_links
from reelsync.scratch import COMPRESSION, stage


def get_changed_ids(changes: DataFrame, entity: str) -> DataFrame:
    return changes.filter(F.col("entity") == entity).select("id")


def with_changed_person_credits(catalog: Catalog, changes: DataFrame) -> Catalog:
    """Prefilter the credits to changed persons, so that their documents and their cascade share a single scan."""
    if catalog.has_indexes or is_small(catalog.credits):
        return catalog
    filtered_credits = stage(
        apply_bloom_filter(
            catalog.credits, ["person_id"], get_changed_ids(changes, PERSON)
        ),
        compression=COMPRESSION,
    )
    tables = {
        name: filtered_credits.filter(F.col("path") == path).drop("path")
        for path, name in CREDIT_TABLES.items()
    }
    return catalog.overlaid(lambda name, df: tables.get(name, df))


def get_changed_member_links(
    catalog: Catalog, changes: DataFrame, entity: str, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Return ``(film_id, member_id)`` for each link to a changed person or genre, depending on ``entity``."""
    ids = get_changed_ids(changes, entity)
    scoped_catalog = catalog.focused(ENTITY_TABLES[entity], ids)
    links, member_column = (
        (scoped_catalog.credits, "person_id")
        if entity == PERSON
        else (scoped_catalog.film_genre, "genre_id")
    )
    links = links.selectExpr("film_id", f"{member_column} AS member_id")
    if is_small(ids):
        return semi_join_links(links, "member_id", ids)
    candidate_links = apply_bloom_filter(links, ["member_id"], ids).withColumn(
        "film_id", encode_id("film_id")
    )
    matched_links = join_on_id(
        candidate_links,
        ids.toDF("member_id").distinct(),
        "member_id",
        find_hot=make_hot_key_finder(hot_keys, entity),
    )
    return matched_links.select(decode_id("film_id").alias("film_id"), "member_id")


def get_affected_film_ids(
    catalog: Catalog,
    changes: DataFrame,
    feeds: Collection[str],
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Return an ``(entity, id)`` row for each change or link through which the feeds affect a film id."""
    film_ids_by_entity = {FILM: get_changed_ids(changes, FILM)} if FILM in feeds else {}
    for entity in (PERSON, GENRE):
        if entity in feeds:
            film_ids_by_entity[entity] = get_changed_member_links(
                catalog, changes, entity, hot_keys
            ).select(F.col("film_id").alias("id"))
    return union_tagged("entity", film_ids_by_entity)


def get_affected_indexes(feeds: Collection[str]) -> list[str]:
    """Return the indexes the feeds write to: their own, plus the film index, which embeds every entity."""
    return (
        [FILM, *(entity for entity in (PERSON, GENRE) if entity in feeds)]
        if feeds
        else []
    )


def get_stale_document_ids(
    catalog: Catalog,
    changes: DataFrame,
    feeds: Collection[str],
    index_name: str,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Return the ids of the documents in one index that are made stale by the feeds' ``changes``."""
    if index_name != FILM or set(feeds) == {FILM}:
        return get_changed_ids(changes, index_name)
    film_ids = (
        get_affected_film_ids(catalog, changes, feeds, hot_keys)
        .select(encode_id("id").alias("id"))
        .distinct()
    )
    return stage(film_ids.select(decode_id("id").alias("id")), compression=COMPRESSION)


def rebuild_documents(
    catalog: Catalog,
    changes: DataFrame,
    feeds: Collection[str],
    index_name: str,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Rebuild each stale document of one index once.

    Links are filtered by affected film rather than by changed member, so a film keeps its full cast.
    """
    feeds_overlap = index_name == FILM and {FILM} < set(feeds)
    cascade_catalog = (
        _exclude_stale_film_links(catalog, get_changed_ids(changes, FILM))
        if feeds_overlap
        else catalog
    )
    return build_documents(
        catalog,
        index_name,
        get_stale_document_ids(cascade_catalog, changes, feeds, index_name, hot_keys),
        hot_keys,
    )


def _exclude_stale_film_links(catalog: Catalog, stale_ids: DataFrame) -> Catalog:
    """Return the catalog to use for a cascade, which can skip films that are already in ``stale_ids``.

    If most films are stale, as in an initial load or a backfill, a Bloom filter prunes their links at scan time.
    """
    if (
        catalog.has_indexes
        or is_small(stale_ids)
        or 2 * stale_ids.count() < catalog.film.count()
    ):
        return catalog
    film_keys, stale_keys = (
        df.select(encode_id("id").alias("id")) for df in (catalog.film, stale_ids)
    )
    unchanged_ids = stage(
        film_keys.join(stale_keys, "id", "left_anti").select(
            decode_id("id").alias("id")
        ),
        compression=COMPRESSION,
    )
    return catalog.overlaid(
        lambda _, df: (
            apply_bloom_filter(df, ["film_id"], unchanged_ids)
            if "film_id" in df.columns
            else df
        )
    )
