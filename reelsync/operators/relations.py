"""The catalog's many-to-many relations as rows, joined with the names of the entities they reference."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelsync.functions.fields import full_name
from reelsync.functions.ids import encode_id, decode_id
from reelsync.model import GENRE, PERSON
from reelsync.operators.busy import HotKeys, make_hot_key_finder
from reelsync.operators.catalog import Catalog
from reelsync.operators.digests import (
    digest,
    hash_id_columns,
    join_on_digest,
    join_on_id,
)
from reelsync.operators.frames import union_all, union_tagged
from reelsync.operators.ordering import explode_with_ordinals
from reelsync.operators.skew import (
    LONGEST_PLAIN_LIST,
    busiest_keys,
    join_with_salt_column,
    join_salted,
    semi_join_links,
)
from reelsync.scratch import COMPRESSION, stage

# Takes (member_id, name) and may filter rows or add columns. Runs once per name rather than once per link.
MemberTransform = Callable[[DataFrame], DataFrame]


def get_person_names(catalog: Catalog) -> DataFrame:
    """Return ``(member_id, name)`` for every person."""
    return catalog.person.select(
        F.col("id").alias("member_id"), full_name().alias("name")
    )


def get_genre_names(catalog: Catalog) -> DataFrame:
    """Return ``(member_id, name)`` for every genre."""
    return catalog.genre.select(
        F.col("id").alias("member_id"), F.col("title").alias("name")
    )


def get_member_names(catalog: Catalog) -> DataFrame:
    """Return ``(entity, member_id, name)`` for every person and genre."""
    return union_tagged(
        "entity", {PERSON: get_person_names(catalog), GENRE: get_genre_names(catalog)}
    )


def member_entity(path_column: str = "path") -> Column:
    """Map a member path to its entity type."""
    return F.when(F.col(path_column) == "genres", GENRE).otherwise(PERSON)


def join_member_names(
    catalog: Catalog,
    links: DataFrame,
    transform: MemberTransform = lambda names: names,
    busy: HotKeys | None = None,
) -> DataFrame:
    """Add the member's ``name`` to each link, keeping duplicates and dropping links to missing persons or genres.

    Genres are joined separately from persons to avoid shuffling on their few, very frequent ids.
    """

    def join_names(entity: str, entity_links: DataFrame, names: DataFrame) -> DataFrame:
        return join_on_id(
            entity_links,
            transform(names),
            "member_id",
            find_hot=make_hot_key_finder(busy, entity),
        )

    is_genre = F.col("path") == "genres"
    persons = join_names(PERSON, links.filter(~is_genre), get_person_names(catalog))
    return persons.unionByName(
        join_names(GENRE, links.filter(is_genre), get_genre_names(catalog))
    )


def film_members(
    catalog: Catalog,
    transform: MemberTransform = lambda names: names,
    distinct: bool = False,
) -> DataFrame:
    """Return ``(member_id, path, film_id, name)`` for each film document member, deduplicated if ``distinct``."""
    return _join_existing_films(
        catalog,
        join_member_names(
            catalog, hash_id_columns(catalog.links, "film_id"), transform
        ),
        distinct,
    )


def get_members_with_ordinals(
    catalog: Catalog,
    transform: MemberTransform = lambda names: names,
    with_ids: bool = True,
) -> DataFrame:
    """Return the ``film_members`` rows with a 0-based ``ordinal`` within each film and path.

    Members are numbered in the partitions of the film join. Only films with very many members are salted across
    tasks; their duplicate links are aggregated into a ``count`` and renumbered using range partitions.

    ``member_id`` accounts for most of a staged row's size, so pass ``with_ids=False`` if it is not needed.
    """
    links = hash_id_columns(catalog.links, "film_id")
    hot_keys = F.broadcast(
        stage(busiest_keys(catalog.links, "film_id", LONGEST_PLAIN_LIST, digest))
    )
    hot_counts = (
        links.join(hot_keys, "film_id", "left_semi").groupBy(*links.columns).count()
    )
    members = join_member_names(
        catalog,
        union_all([links.join(hot_keys, "film_id", "left_anti"), hot_counts]),
        transform,
    )

    films = (
        catalog.film.select(encode_id("id").alias("id"))
        .distinct()
        .withColumn("film_id", digest(decode_id("id")))
    )
    ordinal = (
        F.row_number().over(
            Window.partitionBy("film_id", "_salt", "path").orderBy(
                decode_id("member_id")
            )
        )
        - 1
    )
    joined = join_with_salt_column(
        members.withColumn("member_id", encode_id("member_id")),
        films,
        "film_id",
        hot_keys,
    )
    joined = joined.withColumn("ordinal", ordinal)
    if not with_ids:
        joined = joined.withColumn(
            "member_id", F.when(F.col("count").isNotNull(), F.col("member_id"))
        )
    joined = stage(
        joined.withColumn("film_id", F.col("id")).drop("id", "_salt"),
        compression=COMPRESSION,
    )
    joined = joined.withColumns(
        {name: decode_id(name) for name in ("film_id", "member_id")}
    )
    renumbered = explode_with_ordinals(
        joined.filter("count IS NOT NULL").drop("ordinal"),
        ["member_id"],
        ["film_id", "path"],
    )
    numbered = joined.filter("count IS NULL").drop("count").unionByName(renumbered)
    return numbered if with_ids else numbered.drop("member_id")


def get_film_genres(catalog: Catalog) -> DataFrame:
    """Return the distinct ``(film_id, genre_id)`` links to existing genres."""
    return semi_join_links(catalog.film_genre, "genre_id", catalog.genre).distinct()


def get_role_titles(catalog: Catalog) -> DataFrame:
    """Return ``(person_id, role)`` for each link to an existing role with a non-null title."""
    links = catalog.table("person_role")
    roles = catalog.focused(
        "role_type", links.selectExpr("role_id AS id"), links=False
    ).table("role_type")
    role_titles = roles.filter(F.col("title").isNotNull()).selectExpr(
        "id AS role_id", "title AS role"
    )
    return join_salted(links, role_titles, "role_id").select("person_id", "role")


def _join_existing_films(
    catalog: Catalog, members: DataFrame, distinct: bool = False
) -> DataFrame:
    """Keep members whose ``film_id`` digest matches an existing film, and replace the digest with the film's id."""
    films = catalog.film.select(F.col("id").alias("film_id")).distinct()
    hot_keys = busiest_keys(catalog.links, "film_id", key_of=digest)
    matched = join_on_digest(
        members.withColumn("member_id", encode_id("member_id")),
        films,
        "film_id",
        hot_keys,
        distinct,
    )
    return matched.withColumn("member_id", decode_id("member_id")).select(
        *members.columns
    )
