"""A small test catalog and its logs, covering edge cases. All data, including the malformed JSON, is synthetic."""

from __future__ import annotations

import json
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from reelsync.model import LINK_TABLES, TABLE_SCHEMAS

Tables = dict[str, list[tuple]]

WORDS = """
    secret island islands silent river rivers storm night after edge of the city lost in comedy running ponies
    actor's brothers’ relational hopefulness тайна тайны старого дома дорога на север звёзды ещё и война 1987 3.14
""".split()

EDGE_CASE_BODIES = [
    ("filmwork", None),
    ("filmwork", ""),
    ("filmwork", "   "),
    ("filmwork", "null"),
    ("filmwork", '[{"id": "f1"}]'),
    ("filmwork", '{"id": "f1", "title": "cut of'),
    ("filmwork", '{"id": "f1"} trailing'),
    ("filmwork", '{"id": "f1"}{"id": "f2"}'),
    ("filmwork", '{"id": "f1"},"1"]'),
    ("filmwork", '{"id": "f1",}'),
    ("filmwork", "{'id': 'f1'}"),
    ("filmwork", '{"rating": NaN}'),
    ("filmwork", '{"rating": 01}'),
    ("filmwork", '{"title": "raw\ttab"}'),
    ("filmwork", ' \n{"id": "f1"}\r\n'),
    ("filmwork", "{}"),
    ("filmwork", '{"index": {"_index": "genre", "_id": "g1"}}'),
    (
        "filmwork",
        '{"id": 7, "title": true, "type": ["a", null, 1.5], "description": []}',
    ),
    ("filmwork", '{"rating": "7.5"}'),
    (
        "filmwork",
        '{"rating": ["-1e3", 2, null, 1e999, 123456789012345678901234567890123456789012]}',
    ),
    ("filmwork", '{"rating": "7.5\\n"}'),
    ("filmwork", '{"rating": "high", "title": {"en": "x"}}'),
    ("filmwork", '{"rating": true}'),
    ("filmwork", '{"rating": [[7]], "actors_names": [["a"]]}'),
    (
        "filmwork",
        '{"slug": null, "Title": "x", "rating": "high", "": 1, "a.b": {"c": 1}}',
    ),
    (
        "filmwork",
        '{"actors": [{"id": "p1", "age": 3}, {"id": "p2", "age": null}, 5], "genres": {"ID": 1}}',
    ),
    (
        "filmwork",
        '{"actors": {"id": "p1", "name": "Ann Lee"}, "writers": [null, {}], "directors": null}',
    ),
    ("filmwork", '{"actors": ["p1"], "writers": [[{"age": 1}]], "genres": "g1"}'),
    (
        "filmwork",
        '{"actors": [{"id": {"x": 1}, "name": ["a", ["b"]]}, {"id": ["p1", null], "name": 4}]}',
    ),
    ("filmwork", '{"actors": "[{\\"id\\": \\"p1\\", \\"age\\": 3}]"}'),
    ("person", '{"roles": "actor", "film_ids": ["f1", 2, null], "birth_day": 1970}'),
    ("person", '{"roles": [{"title": "actor"}]}'),
    ("person", '{"actors": [{"age": 3}], "rating": 1}'),
    ("genre", '{"name": "Драма", "description": "\\u0414\\ud83c\\udfac"}'),
    ("genre", '{"title": "Drama"}'),
    ("Filmwork", '{"id": "f1"}'),
    ("filmwork_v2", None),
    ("", '{"slug": 1}'),
]

EDGE_CASE_ERRORS = [
    *(
        None,
        False,
        True,
        0,
        0.0,
        1,
        "",
        "0",
        "false",
        "{}",
        "mapper said no",
        {},
        [],
        [1],
    ),
    {
        "type": "strict_mapping",
        "reason": "unknown field",
        "caused_by": {"type": "inner", "reason": "inner"},
    },
    {"caused_by": {"type": "inner"}},
    {"type": 5, "reason": [{"a": 1}, {"A": "x"}]},
]


def at(iso_timestamp: str) -> datetime:
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)


def write_tables(output_dir: Path, tables: Tables) -> str:
    """Write every table as Parquet and return the output directory. Tables missing from ``tables`` are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for table_name in TABLE_SCHEMAS:
        write_rows(
            output_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(output_dir)


def write_rows(path: Path, table_name: str, rows: list[tuple]) -> None:
    schema = TABLE_SCHEMAS[table_name]
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def make_change_row(
    change_id: int, entity: str, row_id: str, updated_at: datetime | None, **values
) -> tuple:
    """Build a change log row. ``committed_at`` defaults to 2025-01-01 plus ``7 * change_id`` minutes."""
    fields = {
        "change_id": change_id,
        "entity": entity,
        "id": row_id,
        "updated_at": updated_at,
        **values,
    }
    fields.setdefault(
        "committed_at", at("2025-01-01") + timedelta(minutes=7 * change_id)
    )
    return tuple(fields.get(name) for name in TABLE_SCHEMAS["catalog_change"].names)


def build_small_catalog() -> Tables:
    """Build a five-film catalog, small enough to write the expected documents by hand."""
    return {
        "film": [
            (
                "f1",
                "The Long Road",
                "The ponies running",
                Decimal("8.1"),
                "movie",
                at("2024-12-01"),
            ),
            (
                "f2",
                "Commas",
                None,
                Decimal("6.0"),
                "movie",
                at("2024-12-02 03:00:00.25"),
            ),
            ("f3", "Война и мир", None, None, "series", at("2024-12-02 03:00:00.25")),
            ("f4", "", "", Decimal("0.0"), None, at("2024-12-03")),
            (
                "f5",
                "Undated",
                'line\nbreak "quoted" \\ 🎬',
                Decimal("10.0"),
                "TV Shows",
                None,
            ),
        ],
        "person": [
            ("p1", "Ann", "Lee", date(1970, 1, 2), at("2024-07-01")),
            ("p2", "Bob", "Ray, Jr.", None, at("2024-12-01")),
            ("p3", "Solo", None, date(1900, 1, 1), None),
            (
                "p4",
                "Иван",
                "Петров",
                date(1980, 5, 6),
                at("2024-12-01 00:00:00.000001"),
            ),
            ("p5", "Ann", "Lee", None, at("2024-12-03")),
        ],
        "genre": [
            ("g1", "Drama", "Secret storms, secret rivers", at("2024-12-01")),
            ("g2", "Action, Adventure", None, at("2024-12-02")),
            ("g3", "Комедия", "тайна дома", at("2024-12-03")),
        ],
        "role_type": [
            ("r1", "actor"),
            ("r2", "writer"),
            ("r3", "director"),
            ("r4", None),
            ("r5", " Actor "),
            ("r6", "a, b"),
        ],
        "film_actor": _parse_pairs("f1:p1 f2:p2 f2:p4 f3:p3 f3:p4 f5:p4 f4:p9 f9:p2"),
        "film_writer": _parse_pairs("f1:p1 f2:p1 f2:p1"),
        "film_director": _parse_pairs("f1:p4 f2:p4"),
        "film_genre": _parse_pairs("f1:g1 f2:g1 f2:g2 f2:g9 f9:g2"),
        "person_role": _parse_pairs(
            "p1:r1 p1:r2 p2:r5 p2:r4 p3:r1 p3:r1 p4:r1 p4:r3 p4:r9 p9:r1"
        ),
    }


def generate_edge_case_tables(seed: int = 7) -> Tables:
    """Extend the small catalog with edge-case rows, enough random rows to fill several pages, and matching logs."""
    rng = random.Random(seed)
    tables = build_small_catalog()
    tables["film"] += [
        (
            "",
            None,
            "night after night after night",
            None,
            "",
            at("1969-12-31 23:59:59.5"),
        ),
        (
            "F,1",
            " the EDGE-of a city",
            "edge near the city; city of the edge",
            Decimal("7.9"),
            "the",
            at("1970-01-01"),
        ),
        (
            "🎬",
            "🎬",
            "rock'n'roll don’t ''x'' a_b cafe\N{COMBINING ACUTE ACCENT} 𝐀𝐁𝐂",
            Decimal("7.9"),
            "movie",
            at("2024-07-01"),
        ),
        (
            "ｚ",
            "ｚ",
            "secert silnt islandd rivor тайна дорго " + "y" * 400,
            None,
            "movie",
            at("2024-07-02"),
        ),
        ("shared", "Commas", "the of and и", Decimal("6.0"), "movie", at("2024-12-24")),
    ]
    tables["person"] += [
        ("", "", "", date(2057, 9, 14), at("2024-08-01")),
        ("unknown", "Unknown", "Performer", None, at("2024-12-05")),
        ("nameless", None, "Performer", None, at("2024-12-05")),
        ("shared", " ann ", "LEE " + " ".join(WORDS), None, at("2023-01-01")),
    ]
    tables["genre"] += [
        ("shared", None, "the", at("2024-12-09")),
        ("g4", "", "", None),
        ("g5", "drama ", "island", None),
    ]

    timestamps = [
        None,
        *(
            at("2024-06-25") + timedelta(days=9 * step, microseconds=step)
            for step in range(21)
        ),
    ]
    timestamps += [at("2024-12-01")] * 8
    descriptions = [_words(rng, 14) for _ in range(110)]
    for i in range(170):
        rating = rng.choice(
            [None, *(Decimal(tenths) / 10 for tenths in range(50, 90, 7))]
        )
        description = rng.choice(descriptions) + rng.choice(["", f" {_words(rng, 2)}"])
        tables["film"].append(
            (
                f"film{i}",
                _words(rng, 3),
                description,
                rating,
                "movie",
                rng.choice(timestamps),
            )
        )
        first_name = rng.choice(["Ann", "Bob", "Will", "Иван", None])
        last_name = rng.choice(["Lee", "Rivers", "Storm", "Ann"])
        tables["person"].append(
            (f"person{i}", first_name, last_name, None, rng.choice(timestamps))
        )

    film_ids, person_ids, genre_ids, role_ids = (
        [row[0] for row in tables[table_name]]
        for table_name in ("film", "person", "genre", "role_type")
    )
    film_ids = [*film_ids[5:], "new film"]
    person_ids = [
        *person_ids[5:],
        "new person",
        *["unknown"] * 20,
        *person_ids[20:26] * 6,
    ]
    for table_name, row_count, left_ids, right_ids in [
        ("film_actor", 380, film_ids, person_ids),
        ("film_writer", 60, film_ids, person_ids),
        ("film_director", 60, film_ids, person_ids),
        ("film_genre", 200, film_ids, [*genre_ids, "new genre"]),
        ("person_role", 200, person_ids, role_ids),
    ]:
        tables[table_name] += [
            (rng.choice(left_ids), rng.choice(right_ids)) for _ in range(row_count)
        ]

    tables["catalog_change"] = _generate_changes(
        rng, {"filmwork": film_ids, "person": person_ids, "genre": genre_ids}
    )
    tables["index_write"] = _generate_writes(rng)
    tables["bulk_reply"] = _generate_responses(rng, tables["index_write"])
    tables["catalog_journal"] = _generate_journal(rng, tables)
    return tables


def _generate_journal(rng: random.Random, tables: Tables) -> list[tuple]:
    entries = [
        ("film_writer", "add", "f2", "p1"),
        ("film_actor", "add", "f4", "p5"),
        ("film_actor", "remove", "f4", "p5"),
        ("film_actor", "add", "f5", None),
        ("film_actor", "Add", "f5", "p3"),
        ("film_producer", "add", "f5", "p3"),
        ("film_actor", "delete", "f5", None),
        ("film", "remove", "f5", "p4"),
        *(("film", "delete", row_id, None) for row_id in ("f1", "f1", "f9", "film3")),
        *(
            ("person", "delete", row_id, None)
            for row_id in ("p9", "shared", "person17")
        ),
        ("genre", "delete", "g2", None),
        ("role_type", "delete", "r4", None),
        ("role_type", "delete", "r3", None),
    ]
    for table_name in rng.choices(LINK_TABLES, k=120):
        (left_id, right_id), (_, other_right_id) = rng.choices(
            tables[table_name][8:30], k=2
        )
        entries.append(
            (
                table_name,
                rng.choice(["add", "remove"]),
                left_id,
                rng.choice([right_id, right_id, other_right_id]),
            )
        )
    rows = [(3 * i, at("2025-01-01"), *entry) for i, entry in enumerate(entries)]
    return rng.sample(rows + rows[::9], len(rows + rows[::9]))


def _parse_pairs(text: str) -> list[tuple]:
    return [tuple(pair.split(":")) for pair in text.split()]


def _words(rng: random.Random, max_words: int) -> str:
    return " ".join(rng.choices(WORDS, k=rng.randint(1, max_words)))


def _generate_changes(
    rng: random.Random, ids_by_entity: dict[str, list[str]]
) -> list[tuple]:
    start = at("2025-01-02")
    interval = timedelta(minutes=5)
    timestamps = [
        None,
        at("2024-03-01"),
        at("2024-11-20"),
        *(start + interval * step for step in range(30)),
    ]
    timestamps += [
        start + interval * step + timedelta(microseconds=1) for step in (5, 30, 32)
    ]
    rows = [
        make_change_row(-3, "studio", "f1", start, title="an entity without a table"),
        make_change_row(
            0,
            "filmwork",
            "f1",
            None,
            title="The Long Road",
            first_name="a column that films lack",
        ),
        make_change_row(
            1,
            "filmwork",
            "new film",
            start,
            title="Brand new",
            description="secret secret island",
        ),
        make_change_row(
            2, "person", "new person", start, first_name="Lee", last_name="Ann"
        ),
        make_change_row(3, "genre", "new genre", at("2024-01-01"), title="New"),
        make_change_row(4, "person", "p5", start, first_name="The", last_name="Will"),
        make_change_row(
            5,
            "person",
            "p1",
            start,
            first_name="Ann",
            last_name="Lee",
            birth_day=date(1971, 1, 1),
        ),
        make_change_row(
            6, "person", "shared", start, first_name="unknown", last_name="performers"
        ),
        make_change_row(
            7, "person", "p3", start, first_name="ponies", last_name="Secret Island"
        ),
    ]
    for change_id in range(10, 2400, 11):
        entity = rng.choice(["filmwork"] * 12 + ["person"] * 7 + ["genre"])
        values = {
            "filmwork": {
                "title": rng.choice([None, "", "Night", "night"]),
                "description": rng.choice([None, _words(rng, 6)]),
            },
            "person": {
                "first_name": rng.choice([None, "Ann", "Bob"]),
                "last_name": rng.choice(["Lee", "River"]),
            },
            "genre": {"title": rng.choice([None, "Drama"])},
        }[entity]
        row_id = (
            "film0"
            if entity == "filmwork" and rng.random() < 0.5
            else rng.choice(ids_by_entity[entity][:40])
        )
        rows.append(
            make_change_row(change_id, entity, row_id, rng.choice(timestamps), **values)
        )
    rows += rng.sample(rows, 30)
    rng.shuffle(rows)
    return rows


def _generate_writes(rng: random.Random) -> list[tuple]:
    ann = {"id": "p1", "name": "Ann Lee"}
    ivan = {"name": "Иван Петров", "id": "p4", "age": 44}
    latest_bodies = {
        ("filmwork", "f1"): {
            "id": "f1",
            "rating": 8.10,
            "actors": [ann],
            "writers": [ann, ann],
            "directors": [ivan],
        },
        ("filmwork", "f2"): {
            "rating": 6,
            "actors": [ivan, {"id": "p2", "name": "Bob Ray, Jr."}],
            "genres": [{"id": "g9"}],
        },
        ("filmwork", "f3"): {
            "actors": [{"id": "p3"}, ivan],
            "writers": None,
            "directors": [],
            "genres": [{"id": "p1"}],
        },
        ("filmwork", "f4"): {
            "rating": "0.0",
            "title": "",
            "type": [],
            "actors": [None],
            "writers": {"id": "p1"},
        },
        ("filmwork", "f5"): {
            "rating": 1e1,
            "actors": [
                {"id": "p3", "name": 5},
                {"id": "p4", "name": "Old"},
                ivan,
                {"id": 4},
            ],
        },
        ("filmwork", "gone"): {"actors": [ann], "genres_names": "Drama"},
        ("person", "p1"): {
            "id": "p1",
            "roles": ["writer", "actor"],
            "film_ids": ["f2", "f1"],
            "birth_day": "1970-01-02",
        },
        ("person", "p3"): {"roles": ["actor"], "film_ids": "f3"},
        ("person", "p4"): {
            "full_name": ["Иван Петров"],
            "film_ids": ["f1", "f1", "f4", None, 5, ["f2"], "film3"],
        },
        ("genre", "g1"): {
            "id": "g1",
            "name": "Drama",
            "description": "Secret storms, secret rivers",
        },
        ("genre", "f1"): {},
    }
    documents = [
        (index_name, f"film{i}", body)
        for i, (index_name, body) in enumerate(EDGE_CASE_BODIES)
    ]
    documents += [
        (index_name, rng.choice(["f1", "f1", "p1", "gone"]), body)
        for index_name, body in rng.choices(EDGE_CASE_BODIES, k=50)
    ]
    documents += [
        ("genre", "g2", body)
        for body in rng.choices([None, "{}", '{"name": "x"}', "no body"], k=30)
    ]
    documents += [
        (*key, json.dumps(body, ensure_ascii=rng.random() < 0.5))
        for key, body in latest_bodies.items()
    ]
    days = [1, 10, 15, 16, 20, 23, 24, 28]
    return [
        (3 * i, i // 4, index_name, doc_id, at(f"2024-12-{rng.choice(days):02}"), body)
        for i, (index_name, doc_id, body) in enumerate(documents)
    ]


def _generate_responses(rng: random.Random, writes: list[tuple]) -> list[tuple]:
    malformed_bodies = [
        None,
        "",
        "<html>Bad gateway</html>",
        '{"items": [{"ind',
        '{"items": {}}',
        '{"items": "[]"}',
        '{"items": []} x',
    ]
    edge_case_items = [
        None,
        5,
        [],
        {"index": None},
        {"create": {"error": "x"}},
        {"index": {"_id": 7, "status": "429", "error": "x"}},
    ]
    rows = []
    for reply_id in range(120):
        batch_id = rng.randint(2, writes[-1][1] + 2)
        items = [
            {
                "index": {
                    "_index": index_name,
                    "_id": doc_id,
                    "status": rng.choice([200, 400, 429, 500, None]),
                    "error": error,
                }
            }
            for _, write_batch_id, index_name, doc_id, _, _ in writes
            for error in [rng.choice([None] * 30 + EDGE_CASE_ERRORS)]
            if write_batch_id == batch_id and rng.random() < 0.95
        ]
        items += rng.sample(edge_case_items, rng.choice([0, 0, 0, 2]))
        body = (
            rng.choice(malformed_bodies)
            if rng.random() < 0.4
            else json.dumps({"errors": False, "items": items})
        )
        received_at = at("2024-12-15") + timedelta(hours=rng.randint(0, 80))
        rows.append(
            (
                2 * reply_id,
                batch_id,
                received_at,
                rng.choice([None, 503, 500, 499, 200]),
                body,
            )
        )
    return rows + [(500 + i, 3, at("2025-02-01"), None, None) for i in range(3)]
