"""The catalog's hot keys, computed once and shared by all joins and list aggregations that need to salt them."""

from __future__ import annotations

from collections.abc import Callable
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsync.model import FILM, GENRE, PERSON
from reelsync.operators.catalog import Catalog
from reelsync.operators.sieves import apply_bloom_filter
from reelsync.operators.skew import ROWS_PER_SALT_BUCKET, HotKeyFinder, busiest_keys


class HotKeys:
    """A lazily computed, thread-safe cache of the films, persons and genres with the most links.

    The counts only affect how rows are partitioned, so results stay correct if links change afterwards.
    Counting requires a full scan of the links, which should be avoided on an indexed source.
    """

    def __init__(self, open_catalog: Callable[[], Catalog]):
        self._open_catalog = open_catalog
        self._counted: DataFrame | None = None
        self._lock = Lock()

    def of(self, entity: str) -> DataFrame:
        """Return ``(id, _parts)`` for the entity's hot keys."""
        with self._lock:
            if self._counted is None:
                self._counted = _compute_catalog_hot_keys(self._open_catalog())
        return self._counted.filter(F.col("entity") == entity).drop("entity")


def make_hot_key_finder(
    hot_keys: HotKeys | None, entity: str, ids: DataFrame | None = None
) -> HotKeyFinder:
    """Return a finder that looks up the entity in ``hot_keys``, filtered by ``ids`` if given.

    Without ``hot_keys``, the finder counts the rows of its own input instead.
    """

    def lookup_hot_keys(
        _: DataFrame, key: str, row_threshold: int, key_fn: Callable[[str], Column]
    ) -> DataFrame:
        skewed_keys = hot_keys.of(entity).filter(
            F.col("_parts") * ROWS_PER_SALT_BUCKET > row_threshold
        )
        skewed_keys = (
            skewed_keys
            if ids is None
            else apply_bloom_filter(skewed_keys, ["id"], ids.select("id"))
        )
        return skewed_keys.select(key_fn("id").alias(key), "_parts")

    return busiest_keys if hot_keys is None else lookup_hot_keys


def _compute_catalog_hot_keys(catalog: Catalog) -> DataFrame:
    """Collect up to ``MAX_HOT_KEYS`` ``(entity, id, _parts)`` rows in memory, counting both link endpoints at once."""

    def stack_endpoints(links: DataFrame, entity: str, column: str) -> DataFrame:
        stacked = F.stack(
            F.lit(2), F.lit(FILM), "film_id", F.lit(entity), column
        ).alias("entity", "id")
        return links.select(stacked).select(F.struct("entity", "id").alias("end"))

    endpoints = stack_endpoints(catalog.credits, PERSON, "person_id").union(
        stack_endpoints(catalog.film_genre, GENRE, "genre_id")
    )
    hot_keys = busiest_keys(endpoints, "end", shuffles=2).select("end.*", "_parts")
    return endpoints.sparkSession.createDataFrame(hot_keys.toArrow())
