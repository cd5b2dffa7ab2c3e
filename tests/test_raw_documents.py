"""Tests for validating, loading and auditing raw JSON documents against brute-force Python implementations."""

from __future__ import annotations

import json
import random
from collections import defaultdict

from reelsync.model import INDEXES
from reelsync.operators.validation import with_validation_results
from reelsync.plans.audits.stored_documents import index_drift_audit
from reelsync.plans.loading import delivery, raw_documents, upkeep
from reelsync.plans.loading.raw_documents import (
    DOCUMENT_KEY,
    REJECTED_WRITE_SCHEMA,
    DocumentLoader,
)
from reelsync.sources.tables import StoredTable, read_published
from reelsync.streaming.document_load import streaming_document_load
from tests.compare import (
    assert_rows_equal,
    list_files_recursively,
    create_dataframe,
    sql_rows,
    collect_sorted_tuples,
)
from tests.plain_json import is_number, load_all, parse_object, validate_write


def load_writes_with_verdicts(data_dir):
    return [
        write | dict(zip(("verdict", "fields"), validate_write(write), strict=True))
        for write in sql_rows(data_dir, "FROM index_write")
    ]


def test_every_write_is_accepted_or_quarantined(spark, data_dir, tmp_path):
    writes = load_writes_with_verdicts(data_dir)
    assert len({write["verdict"] for write in writes}) == 5
    assert_rows_equal(
        raw_documents.validate_documents(spark, data_dir, str(tmp_path)), writes
    )
    quarantined_df = read_published(spark, f"{tmp_path}/checked_writes").filter(
        "status = 'quarantined'"
    )
    assert_rows_equal(
        quarantined_df.select(*REJECTED_WRITE_SCHEMA.names),
        [write for write in writes if write["verdict"] != "accepted"],
    )


def random_value(rng, depth):
    scalars = [None, True, 0, -1.5, 10**40, 1e-300, "", "7", "1e5", "x", "{}", "Я🎬"]
    kind = rng.choice(["scalar", "scalar", "array", "object"]) if depth else "scalar"
    if kind == "array":
        return [random_value(rng, depth - 1) for _ in range(rng.randrange(4))]
    if kind == "object":
        return random_object(rng, ["id", "name"] * 6 + ["ID", "", "a.b"], depth - 1)
    return rng.choice(scalars)


def random_object(rng, field_names, depth):
    return {
        name: random_value(rng, depth)
        for name in rng.choices(field_names, k=rng.randrange(3))
    }


def test_validation_matches_reference_on_fuzzed_bodies(spark):
    # Synthetic JSON bodies, some of them deliberately corrupted.
    rng = random.Random(10)
    field_names = [
        "id",
        "rating",
        "rating",
        "title",
        "actors",
        "actors",
        "genres",
        "roles",
        "name",
    ]
    bodies = [json.dumps(random_object(rng, field_names, 3)) for _ in range(6000)]
    for body in bodies[:2000]:
        offset = rng.randrange(len(body) + 1)
        bodies.append(
            body[:offset]
            + rng.choice(' ,:"{}[]0e.-\\')
            + body[offset + rng.randrange(2) :]
        )
    bodies += [f'{{"{name}": {"[" * 800}{"]" * 800}}}' for name in field_names] + [
        '{"id": "twice", "id": "twice"}'
    ]
    writes = [
        {"index_name": rng.choice([*INDEXES, "filmwork", "filmwork"]), "body": body}
        for body in bodies
    ]
    validated_df = with_validation_results(
        create_dataframe(
            spark,
            [tuple(write.values()) for write in writes],
            "index_name string, body string",
        )
    )
    assert_rows_equal(
        validated_df, [(*write.values(), *validate_write(write)) for write in writes]
    )


def test_validation_handles_bodies_exceeding_builtin_parser_limits(spark):
    # Synthetic JSON bodies.
    long_name = "n" * 50_001
    nested_json = '[{"a": ' * 20_000 + "1" + "}]" * 20_000
    expected = {
        f'{{"title": "{"x" * 21_000_000}"}}': ("accepted", []),
        f'{{"rating": {"9" * 1001}, "actors": [{{"id": "é🎬", "name": [true, null]}}]}}': (
            "accepted",
            [],
        ),
        f'{{"{long_name}": 1}}': ("unknown_field", [long_name]),
        f'{{"title": {"[" * 1000}{"]" * 1000}}}': ("wrong_type", ["title"]),
        f'{{"title": {nested_json}, "type": "]\\"}}"}}': ("wrong_type", ["title"]),
        f'{{"title": {nested_json.replace("1", "NaN")}}}': ("malformed", []),
        f'{{"title": {nested_json}}} x': ("malformed", []),
        f'{{"title": {nested_json}': ("malformed", []),
    }
    rows = [("filmwork", *row) for row in enumerate(expected)]
    writes_df = create_dataframe(spark, rows, "index_name string, no long, body string")
    verdicts_df = with_validation_results(writes_df).select("no", "verdict", "fields")
    assert_rows_equal(
        verdicts_df, [(i, *verdict) for i, verdict in enumerate(expected.values())]
    )


def test_load_keeps_latest_accepted_write_and_is_idempotent(spark, data_dir, tmp_path):
    writes = load_writes_with_verdicts(data_dir)
    expected = [
        document for document in load_all(writes) if document["accepted_writes"]
    ]
    assert_rows_equal(
        raw_documents.validated_index_load(spark, data_dir, str(tmp_path)), expected
    )
    rejected = [write for write in writes if write["verdict"] != "accepted"]
    assert_rows_equal(DocumentLoader(spark, str(tmp_path)).quarantine.read(), rejected)

    files_before = list_files_recursively(tmp_path)
    assert_rows_equal(
        raw_documents.validated_index_load(spark, data_dir, str(tmp_path)), expected
    )
    assert list_files_recursively(tmp_path) == files_before


def test_streaming_document_load(spark, data_dir):
    assert_rows_equal(
        streaming_document_load(spark, data_dir),
        load_all(load_writes_with_verdicts(data_dir)),
    )


def test_unknown_field_census(spark, data_dir):
    occurrences_by_field = defaultdict(list)
    for write in load_writes_with_verdicts(data_dir):
        for path in write["fields"] if write["verdict"] == "unknown_field" else []:
            occurrences_by_field[write["index_name"], path].append(
                (write["sent_at"], write["doc_id"])
            )
    expected = [
        (
            *key,
            len(occurrences),
            len({doc_id for _, doc_id in occurrences}),
            min(occurrences)[0],
            max(occurrences)[0],
        )
        for key, occurrences in occurrences_by_field.items()
    ]
    assert_rows_equal(raw_documents.unknown_field_census(spark, data_dir), expected)


def holds(actual, expected):
    if isinstance(expected, dict):
        return isinstance(actual, dict) and all(
            holds(actual.get(name), expected_value)
            for name, expected_value in expected.items()
        )
    if isinstance(expected, list):
        if not isinstance(actual, list) or len(actual) != len(expected):
            return False
        return all(
            sum(holds(item, expected_item) for item in actual)
            == expected.count(expected_item)
            for expected_item in expected
        )
    return actual == expected and is_number(actual) == is_number(expected)


def test_drift_audit(spark, data_dir):
    last_writes = {
        (write["index_name"], write["doc_id"]): write
        for write in sql_rows(data_dir, "FROM {{last_writes}}")
    }
    expected = []
    for document in sql_rows(data_dir, "FROM {{all_documents}}"):
        key = document["index_name"], document["id"]
        if key not in last_writes:
            expected.append((*key, "missing", None))
        elif (body := parse_object(last_writes[key]["body"])) is None:
            expected.append((*key, "unreadable", last_writes[key]["write_id"]))
        else:
            stale_fields = [
                name
                for name in INDEXES[key[0]].schema.names
                if not holds(body.get(name), document[name])
            ]
            expected += [
                (*key, name, last_writes[key]["write_id"]) for name in stale_fields
            ]
    assert_rows_equal(index_drift_audit(spark, data_dir), expected)


def test_upsert_documents_is_idempotent(spark, odd_dir, tmp_path):
    first_run = collect_sorted_tuples(
        raw_documents.upsert_documents(spark, odd_dir, str(tmp_path))
    )
    assert_rows_equal(
        raw_documents.upsert_documents(spark, odd_dir, str(tmp_path)),
        [(*row[:-1], "kept") for row in first_run],
    )


def test_purge_removes_only_orphans_and_records_removals(spark, odd_dir, tmp_path):
    removed = collect_sorted_tuples(
        upkeep.orphan_document_purge(spark, odd_dir, str(tmp_path))
    )
    assert removed
    assert upkeep.orphan_document_purge(spark, odd_dir, str(tmp_path)).isEmpty()
    assert_rows_equal(
        StoredTable(
            spark, f"{tmp_path}/removed", upkeep.REMOVAL_SCHEMA, ["write_id"]
        ).read(),
        removed,
    )
    documents_df = (
        StoredTable(
            spark, f"{tmp_path}/documents", upkeep.STORED_DOCUMENT_SCHEMA, DOCUMENT_KEY
        )
        .read()
        .drop("writes")
    )
    assert_rows_equal(
        documents_df,
        sql_rows(
            odd_dir,
            "FROM {{last_writes}} ANTI JOIN {{orphan_document_purge}} USING (write_id)",
        ),
    )


def test_unparseable_bulk_responses_are_quarantined(spark, odd_dir, tmp_path):
    delivery.bulk_errors(spark, odd_dir, str(tmp_path))
    expected = sql_rows(
        odd_dir, "FROM bulk_reply ANTI JOIN {{readable_replies}} USING (reply_id)"
    )
    assert expected
    assert_rows_equal(read_published(spark, f"{tmp_path}/unreadable"), expected)
