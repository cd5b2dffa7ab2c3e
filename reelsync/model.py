"""Schemas of the catalog tables and of the three search indexes built from them."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# An entity's name is also the name of its change feed and of its index.
FILM = "filmwork"
PERSON = "person"
GENRE = "genre"
ENTITY_TABLES = {FILM: "film", PERSON: "person", GENRE: "genre"}
ENTITIES = tuple(ENTITY_TABLES)

# A path names a nested array of members (persons or genres) in the film document.
CREDIT_TABLES = {
    "actors": "film_actor",
    "writers": "film_writer",
    "directors": "film_director",
}
CREDIT_KINDS = {"actors": "actor", "writers": "writer", "directors": "director"}
MEMBER_PATHS = ("genres", *CREDIT_TABLES)

# The table referenced by each foreign key column of a link table.
LINK_TARGETS = {
    "film_id": "film",
    "person_id": "person",
    "genre_id": "genre",
    "role_id": "role_type",
}
LINK_TABLES = (*CREDIT_TABLES.values(), "film_genre", "person_role")

TEXT = StringType()
TEXT_ARRAY = ArrayType(TEXT)
INT = IntegerType()
LONG = LongType()
TIMESTAMP = TimestampType()
RATING = DecimalType(3, 1)


def struct_type(*leading_fields: StructField, **fields: DataType) -> StructType:
    """Build a struct type from ``leading_fields``, followed by nullable ``fields`` in the order given."""
    return StructType(
        [
            *leading_fields,
            *(StructField(name, data_type) for name, data_type in fields.items()),
        ]
    )


MEMBERS_TYPE = ArrayType(struct_type(id=TEXT, name=TEXT))

CATALOG_SCHEMAS = {
    "film": struct_type(
        id=TEXT,
        title=TEXT,
        description=TEXT,
        rating=RATING,
        type=TEXT,
        updated_at=TIMESTAMP,
    ),
    "person": struct_type(
        id=TEXT,
        first_name=TEXT,
        last_name=TEXT,
        birth_day=DateType(),
        updated_at=TIMESTAMP,
    ),
    "genre": struct_type(id=TEXT, title=TEXT, description=TEXT, updated_at=TIMESTAMP),
    "role_type": struct_type(id=TEXT, title=TEXT),
    "film_actor": struct_type(film_id=TEXT, person_id=TEXT),
    "film_writer": struct_type(film_id=TEXT, person_id=TEXT),
    "film_director": struct_type(film_id=TEXT, person_id=TEXT),
    "film_genre": struct_type(film_id=TEXT, genre_id=TEXT),
    "person_role": struct_type(person_id=TEXT, role_id=TEXT),
}

# The editable columns of all three entity tables; columns that belong to another table are null.
VALUE_COLUMNS = {
    "title": TEXT,
    "description": TEXT,
    "rating": RATING,
    "type": TEXT,
    "first_name": TEXT,
    "last_name": TEXT,
    "birth_day": DateType(),
}
ENTITY_ROW_SCHEMA = struct_type(
    entity=TEXT, id=TEXT, updated_at=TIMESTAMP, **VALUE_COLUMNS
)

LOG_SCHEMAS = {
    "catalog_change": struct_type(
        change_id=LONG,
        entity=TEXT,
        id=TEXT,
        updated_at=TIMESTAMP,
        committed_at=TIMESTAMP,
        **VALUE_COLUMNS,
    ),
    "index_write": struct_type(
        write_id=LONG,
        batch_id=LONG,
        index_name=TEXT,
        doc_id=TEXT,
        sent_at=TIMESTAMP,
        body=TEXT,
    ),
    "bulk_reply": struct_type(
        reply_id=LONG, batch_id=LONG, received_at=TIMESTAMP, http_status=INT, body=TEXT
    ),
    "catalog_journal": struct_type(
        entry_id=LONG,
        committed_at=TIMESTAMP,
        table_name=TEXT,
        action=TEXT,
        left_id=TEXT,
        right_id=TEXT,
    ),
}

TABLE_SCHEMAS = CATALOG_SCHEMAS | LOG_SCHEMAS


@dataclass(frozen=True)
class IndexSpec:
    """A search index definition: its strict document schema, source tables, and how its text fields are analyzed."""

    name: str
    schema: StructType
    tables: tuple[str, ...]
    stemmed_fields: tuple[str, ...]
    unstemmed_fields: tuple[str, ...] = ()

    @property
    def text_fields(self) -> tuple[str, ...]:
        return self.stemmed_fields + self.unstemmed_fields


INDEXES = {
    FILM: IndexSpec(
        FILM,
        struct_type(
            id=TEXT,
            genres=MEMBERS_TYPE,
            rating=DoubleType(),
            type=TEXT,
            title=TEXT,
            description=TEXT,
            directors_names=TEXT_ARRAY,
            genres_names=TEXT_ARRAY,
            actors_names=TEXT_ARRAY,
            writers_names=TEXT_ARRAY,
            actors=MEMBERS_TYPE,
            writers=MEMBERS_TYPE,
            directors=MEMBERS_TYPE,
        ),
        tables=("film", "person", "genre", "film_genre", *CREDIT_TABLES.values()),
        stemmed_fields=(
            "title",
            "description",
            "directors_names",
            "genres_names",
            "actors_names",
            "writers_names",
        ),
        unstemmed_fields=("type",),
    ),
    PERSON: IndexSpec(
        PERSON,
        struct_type(
            id=TEXT,
            full_name=TEXT,
            roles=TEXT_ARRAY,
            film_ids=TEXT_ARRAY,
            birth_day=TEXT,
        ),
        tables=("person", "role_type", "person_role", *CREDIT_TABLES.values()),
        stemmed_fields=("full_name", "roles"),
        unstemmed_fields=("birth_day",),
    ),
    GENRE: IndexSpec(
        GENRE,
        struct_type(id=TEXT, name=TEXT, description=TEXT),
        tables=("genre",),
        stemmed_fields=("name", "description"),
    ),
}


def get_source_tables(index_names: Iterable[str]) -> set[str]:
    """Return the catalog tables that the given indexes are built from."""
    return {table for name in index_names for table in INDEXES[name].tables}


class SchemaError(ValueError):
    """Raised when a table or a set of documents does not match its declared schema."""
