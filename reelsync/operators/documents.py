"""Folding the catalog's many-to-many relations into one nested document per film, person and genre.

A document holds its lists whole, so this is the one place where all links of a film or person meet in a
row. A long list is sorted in parts by many tasks first, and jobs that need no documents work on the links instead.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsync.functions.fields import to_document_json, full_name, coalesce_empty_array
from reelsync.model import (
    CREDIT_KINDS,
    ENTITIES,
    ENTITY_TABLES,
    FILM,
    GENRE,
    INDEXES,
    MEMBER_PATHS,
    PERSON,
)
from reelsync.operators.busy import HotKeys, make_hot_key_finder
from reelsync.operators.catalog import Catalog
from reelsync.operators.digests import digest, hash_id_columns
from reelsync.operators.frames import semi_join, union_tagged
from reelsync.operators.relations import (
    member_entity,
    join_member_names,
    get_role_titles,
)
from reelsync.operators.sieves import apply_bloom_filter
from reelsync.operators.skew import (
    HotKeyFinder,
    busiest_keys,
    is_small,
    collect_sorted_lists,
)
from reelsync.scratch import stage

# Gives the form of an id column by which arrays are gathered and attached.
KeyFunc = Callable[[str], Column]


def build_member_arrays(
    catalog: Catalog,
    links: DataFrame,
    key_of: KeyFunc = F.col,
    busy: HotKeys | None = None,
    ids: DataFrame | None = None,
) -> DataFrame:
    """Per ``film_id``, one array of ``(id, name)`` for each path, ascending by id, all in one shuffle.

    If the links are those of the films in ``ids``, no other ``busy`` film is searched for among them.
    """
    member = F.struct(F.col("member_id").alias("id"), "name")
    arrays = {path: _value_for_path(path, member) for path in MEMBER_PATHS}
    members = join_member_names(
        catalog, links.withColumn("film_id", key_of("film_id")), busy=busy
    )
    find_hot = make_hot_key_finder(busy, FILM, ids)
    return collect_sorted_lists(
        members,
        "film_id",
        "member_id",
        arrays,
        counted=links,
        key_of=key_of,
        find_hot=find_hot,
    )


def build_role_arrays(roles: DataFrame) -> DataFrame:
    """Per ``person_id``, the ascending ``roles``, repeats included."""
    return roles.groupBy("person_id").agg(
        F.sort_array(F.collect_list("role")).alias("roles")
    )


def film_arrays(
    credits: DataFrame, key_of: KeyFunc = F.col, find_hot: HotKeyFinder = busiest_keys
) -> DataFrame:
    """Per ``person_id``, the ascending film ids of each kind of credit, repeats included."""
    arrays = {
        f"films_as_{kind}": _value_for_path(path, F.col("film_id"))
        for path, kind in CREDIT_KINDS.items()
    }
    keyed = credits.withColumn("person_id", key_of("person_id"))
    return collect_sorted_lists(
        keyed,
        "person_id",
        "film_id",
        arrays,
        counted=credits,
        key_of=key_of,
        find_hot=find_hot,
    )


def filmographies(
    credits: DataFrame, key_of: KeyFunc = F.col, find_hot: HotKeyFinder = busiest_keys
) -> DataFrame:
    """Per ``person_id``, the distinct ``film_ids`` of all kinds of credit, ascending."""
    keyed = credits.withColumn("person_id", key_of("person_id"))
    arrays = {"film_ids": F.col("film_id")}
    return collect_sorted_lists(
        keyed, "person_id", "film_id", arrays, F.collect_set, credits, key_of, find_hot
    )


def attach_arrays(
    rows: DataFrame, arrays: DataFrame, key_of: KeyFunc = F.col
) -> DataFrame:
    """Add the arrays whose first column is the ``key_of`` each row's ``id``; a row without any gets empty ones."""
    key, *names = arrays.columns
    joined = rows.join(
        arrays.withColumnRenamed(key, "_key"), key_of("id") == F.col("_key"), "left"
    ).drop("_key")
    return joined.withColumns({name: coalesce_empty_array(name) for name in names})


def get_film_links(catalog: Catalog, ids: DataFrame) -> DataFrame:
    """All links of the films in ``ids``, and perhaps some others."""
    links = apply_bloom_filter(catalog.links, ["film_id"], ids.select("id"))
    # Once staged, the links of a few films are broadcast to the scan of persons instead of shuffling it.
    return stage(links) if is_small(ids) else links


def assemble_films(
    catalog: Catalog,
    ids: DataFrame | None = None,
    busy: HotKeys | None = None,
    links: DataFrame | None = None,
) -> DataFrame:
    """Each film's own columns with its four member arrays; only for the films in ``ids``, if given.

    A caller that already has their ``links_of_films`` passes them as ``links``.
    """
    catalog = catalog.focused("film", ids)
    if ids is None:
        links = catalog.links
    else:
        if links is None:
            links = get_film_links(catalog, ids)
            # The links of a few films are cheaper to count than the whole catalog.
            busy = None if is_small(ids) else busy
        for entity in (PERSON, GENRE):
            members = links.filter(member_entity() == entity).selectExpr(
                "member_id AS id"
            )
            catalog = catalog.focused(ENTITY_TABLES[entity], members, links=False)
    return _join_arrays_by_digest(
        catalog.film, ids, build_member_arrays(catalog, links, digest, busy, ids)
    )


def assemble_persons(catalog: Catalog, ids: DataFrame | None = None) -> DataFrame:
    """Each person's own columns with roles and the films of each kind of credit; only for ``ids``, if given."""
    return _assemble_persons_with_films(catalog, ids, film_arrays)


def build_films(
    catalog: Catalog,
    ids: DataFrame | None = None,
    busy: HotKeys | None = None,
    links: DataFrame | None = None,
) -> DataFrame:
    """Film documents, each with all its members; only for the films in ``ids``, if given."""
    names = {f"{path}_names": F.array_compact(f"{path}.name") for path in MEMBER_PATHS}
    films = assemble_films(catalog, ids, busy, links).withColumns(
        {"rating": F.col("rating").cast("double"), **names}
    )
    return films.select(*INDEXES[FILM].schema.names)


def build_persons(
    catalog: Catalog, ids: DataFrame | None = None, busy: HotKeys | None = None
) -> DataFrame:
    """Person documents; only for the persons in ``ids``, if given. Credits of absent films count too."""
    persons = _assemble_persons_with_films(catalog, ids, filmographies, busy)
    return persons.select(
        "id",
        full_name().alias("full_name"),
        "roles",
        "film_ids",
        F.col("birth_day").cast("string"),
    )


def build_genres(catalog: Catalog, ids: DataFrame | None = None) -> DataFrame:
    """Genre documents; only for the genres in ``ids``, if given."""
    return _filter_by_ids(catalog.focused("genre", ids).genre, ids).select(
        "id", F.col("title").alias("name"), "description"
    )


def build_documents(
    catalog: Catalog,
    entity: str,
    ids: DataFrame | None = None,
    busy: HotKeys | None = None,
) -> DataFrame:
    """The documents of one index. Builds that share ``busy`` do not each search the links for hot keys."""
    if entity == GENRE:
        return build_genres(catalog, ids)
    return {FILM: build_films, PERSON: build_persons}[entity](catalog, ids, busy)


def build_all_documents(catalog: Catalog) -> dict[str, DataFrame]:
    """All documents, by index name."""
    return {entity: build_documents(catalog, entity) for entity in ENTITIES}


def serialize_documents(documents: Mapping[str, DataFrame]) -> DataFrame:
    """The documents of several indexes as ``(index_name, id, document)``, each as one line of JSON."""
    texts = {
        name: rows.select("id", to_document_json(*rows.columns).alias("document"))
        for name, rows in documents.items()
    }
    return union_tagged("index_name", texts)


def _assemble_persons_with_films(
    catalog: Catalog,
    ids: DataFrame | None,
    list_films: Callable[..., DataFrame],
    busy: HotKeys | None = None,
) -> DataFrame:
    catalog = catalog.focused("person", ids)
    roles, credits = get_role_titles(catalog), catalog.credits
    if ids is not None:
        roles, credits = (
            apply_bloom_filter(links, ["person_id"], ids.select("id"))
            for links in (roles, credits)
        )
        if is_small(ids) and not is_small(credits):
            credits, busy = stage(credits), None
    films = list_films(credits, digest, make_hot_key_finder(busy, PERSON, ids))
    return _join_arrays_by_digest(
        catalog.person,
        ids,
        build_role_arrays(hash_id_columns(roles, "person_id")),
        films,
    )


def _join_arrays_by_digest(
    table: DataFrame, ids: DataFrame | None, *arrays: DataFrame
) -> DataFrame:
    """Exactly the rows in ``ids``, with arrays gathered by digest. All joins use that key, so the rows move once."""
    if ids is not None:
        table = apply_bloom_filter(table, ["id"], ids.select("id"))
        if not is_small(ids.select("id")):
            keys = ids.select(digest("id").alias("_key")).distinct()
            table = table.join(keys, digest("id") == F.col("_key")).drop("_key")
    for own in arrays:
        table = attach_arrays(table, own, digest)
    return table


def _filter_by_ids(table: DataFrame, ids: DataFrame | None) -> DataFrame:
    return table if ids is None else semi_join(table, "id", ids)


def _value_for_path(path: str, value: Column) -> Column:
    return F.when(F.col("path") == path, value)
