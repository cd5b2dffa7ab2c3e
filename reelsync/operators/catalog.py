"""Source-agnostic access to the nine catalog tables."""

from __future__ import annotations

from collections.abc import Callable
from copy import copy
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsync.model import (
    CATALOG_SCHEMAS,
    CREDIT_TABLES,
    ENTITIES,
    ENTITY_ROW_SCHEMA,
    ENTITY_TABLES,
    LINK_TARGETS,
)
from reelsync.operators.frames import union_all, union_tagged
from reelsync.operators.keyed import upsert
from reelsync.scratch import stage


class Catalog:
    """The catalog as DataFrames. ``load_table`` opens a table by name, and is called lazily on first access.

    An indexed source also provides ``lookup(table, column, ids)`` to fetch only the rows with those distinct ids.
    """

    def __init__(
        self,
        load_table: Callable[[str], DataFrame],
        lookup: Callable[[str, str, DataFrame], DataFrame] | None = None,
    ):
        self.table = cache(load_table)
        self._fetch = lookup

    @property
    def has_indexes(self) -> bool:
        return self._fetch is not None

    @property
    def film(self) -> DataFrame:
        return self.table("film")

    @property
    def person(self) -> DataFrame:
        return self.table("person")

    @property
    def genre(self) -> DataFrame:
        return self.table("genre")

    @property
    def film_genre(self) -> DataFrame:
        return self.table("film_genre")

    @property
    def credits(self) -> DataFrame:
        """The three credit tables as ``(path, film_id, person_id)``, including duplicate and dangling links."""
        return union_tagged(
            "path", {path: self.table(name) for path, name in CREDIT_TABLES.items()}
        )

    @property
    def links(self) -> DataFrame:
        """The union of credits and genre links as ``(path, film_id, member_id)``."""
        genre_links = self.film_genre.select(
            F.lit("genres").alias("path"),
            "film_id",
            F.col("genre_id").alias("member_id"),
        )
        return self.credits.withColumnRenamed("person_id", "member_id").unionByName(
            genre_links
        )

    def focused(self, table: str, ids: DataFrame | None, links: bool = True) -> Catalog:
        """Return a catalog that pushes an ``ids`` filter down to one table and, if ``links`` is set, its link tables.

        Only an indexed source applies the filter. Other sources return all rows, so the caller must still join.
        """
        if ids is None or self._fetch is None:
            return self
        get_distinct_ids = cache(lambda: stage(ids.select("id").dropna().distinct()))

        def load_table(name: str) -> DataFrame:
            foreign_keys = [
                column
                for column in CATALOG_SCHEMAS[name].names
                if links and LINK_TARGETS.get(column) == table
            ]
            key_columns = ["id"] if name == table else foreign_keys
            return (
                self._fetch(name, key_columns[0], get_distinct_ids())
                if key_columns
                else self.table(name)
            )

        scoped_catalog = copy(self)
        scoped_catalog.table = cache(load_table)
        return scoped_catalog

    def overlaid(self, transform: Callable[[str, DataFrame], DataFrame]) -> Catalog:
        """Return a catalog that applies ``transform(name, df)`` to every table read or lookup."""
        transformed = copy(self)
        transformed.table = cache(lambda name: transform(name, self.table(name)))
        transformed._fetch = self._fetch and (
            lambda name, column, ids: transform(name, self._fetch(name, column, ids))
        )
        return transformed

    def sort_key(self, entity: str, text_id: Column) -> Column:
        """Convert an id to the sort key the source uses to break timestamp ties for that entity."""
        return text_id

    def entity(self, entity: str) -> DataFrame:
        return self.table(ENTITY_TABLES[entity])

    def stamps(self, *entities: str) -> DataFrame:
        """Return ``(entity, id, updated_at)`` for every row of the given entities (default: all three)."""
        timestamps = {
            name: self.entity(name).select("id", "updated_at")
            for name in entities or ENTITIES
        }
        return union_tagged("entity", timestamps)

    def entity_rows(self, *entities: str) -> DataFrame:
        """Return the full rows of the given entities (default: all three), filling missing columns with nulls."""
        tagged_dfs = (
            self.entity(name).withColumn("entity", F.lit(name))
            for name in entities or ENTITIES
        )
        return union_all(df.to(ENTITY_ROW_SCHEMA) for df in tagged_dfs)

    def edited(self, edits: DataFrame) -> Catalog:
        """Return the catalog with ``edits`` upserted. Expects at most one edit per entity and id."""
        entity_by_table = {table: entity for entity, table in ENTITY_TABLES.items()}

        def apply_edits(name: str, df: DataFrame) -> DataFrame:
            if name not in entity_by_table:
                return df
            return upsert(
                df,
                edits.filter(F.col("entity") == entity_by_table[name]).select(
                    *df.columns
                ),
                ["id"],
            )

        return self.overlaid(apply_edits)
