"""Column expressions for individual fields of documents and flat extracts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

LIST_SEPARATOR = ","


def full_name(first: str = "first_name", last: str = "last_name") -> Column:
    """Concatenate the first and last name with a space. Return null if either is null."""
    return F.concat(first, F.lit(" "), last)


def coalesce_empty_array(values: Column | str) -> Column:
    """Replace null with an empty array."""
    return F.coalesce(values, F.array())


def coalesce_zero(count: Column | str) -> Column:
    """Replace null with zero."""
    return F.coalesce(count, F.lit(0))


def map_lookup(mapping: Mapping[str, str], key: Column) -> Column:
    """Look up ``key`` in a small literal map. Return null if it is missing."""
    return F.try_element_at(
        F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values()))), key
    )


def join_list(values: Column) -> Column:
    """Join the non-null values with commas. Return null if there are none."""
    return F.when(
        F.size(F.array_compact(values)) > 0, F.array_join(values, LIST_SEPARATOR)
    )


def split_list(text: Column | str) -> Column:
    """Split on commas, preserving whitespace and empty elements. Return an empty array for null input."""
    return coalesce_empty_array(F.split(text, LIST_SEPARATOR))


def zip_members(ids: Column, names: Column) -> Column:
    """Zip ids and names into ``(id, name)`` structs, truncating to the shorter array."""
    pairs = F.zip_with(
        ids,
        names,
        lambda member_id, name: F.struct(member_id.alias("id"), name.alias("name")),
    )
    return F.slice(pairs, 1, F.least(F.size(ids), F.size(names)))


def to_document_json(*fields: str) -> Column:
    """Serialize the fields as single-line JSON, including null fields."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def content_digest(*columns: str) -> Column:
    """Compute a SHA-256 digest of the columns, including nulls, to compare wide rows without shuffling them."""
    return F.unhex(F.sha2(to_document_json(*columns), 256))


def evaluate_once(expr: Column) -> Column:
    """Wrap an expression so downstream filters and joins do not recompute it. Use only as a top-level column.

    Predicate pushdown inlines a projected expression into every pushed filter. A generator blocks that
    pushdown, which is worthwhile for expensive expressions such as JSON parsing and stemming.
    """
    return F.explode(F.array(expr))
