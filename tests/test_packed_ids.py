"""Tests that UUIDs are shuffled in packed form and that id encoding is lossless."""

from __future__ import annotations

from random import Random
from uuid import UUID

import pyarrow.parquet as pq
import pytest

from reelsync.functions.ids import encode_id, decode_id
from reelsync.model import FILM, PERSON
from reelsync.operators.cascade import get_stale_document_ids
from reelsync.operators.digests import join_on_id
from reelsync.operators.relations import get_members_with_ordinals
from reelsync.operators.sieves import bloom_anti_join
from reelsync.sources.parquet import read_catalog
from reelsync.sources.tables import StoredTable
from tests.compare import assert_rows_equal, create_dataframe, sql_rows
from tests.odd_catalog import build_small_catalog, write_tables
from tests.test_shuffle_volume import run_and_measure_shuffle

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

NUM_LINKS = 2000


@pytest.fixture(scope="module")
def uuid_dirs(tmp_path_factory):
    """Write the small catalog twice with synthetic UUIDs added: lowercase (packable) and uppercase (left as text)."""

    def write_catalog(convert_case):
        rng, tables = Random(1), build_small_catalog()
        links = [
            tuple(convert_case(str(UUID(bytes=rng.randbytes(16)))) for _ in range(2))
            for _ in range(NUM_LINKS)
        ]
        tables["film"] += [
            (film_id, None, None, None, None, None) for film_id, _ in links
        ]
        tables["person"] += [
            (person_id, "Ann", "Lee", None, None) for _, person_id in links
        ]
        tables["film_actor"] += links + [
            link
            for film_id, person_id in links[:99]
            for link in (("f1", person_id), (film_id, "p1"))
        ]
        return write_tables(tmp_path_factory.mktemp("uuids"), tables)

    return write_catalog(str.lower), write_catalog(str.upper)


def run_with_packed_ids(spark, job, uuid_dirs):
    """Return the job's rows for lowercase UUIDs, asserting that packing saves over ten shuffle bytes per link."""
    (rows, packed_bytes), (_, unpacked_bytes) = (
        run_and_measure_shuffle(spark, job, data_dir) for data_dir in uuid_dirs
    )
    assert packed_bytes < unpacked_bytes - 10 * NUM_LINKS
    return rows


def test_id_encoding_round_trips(spark):
    uuid = str(UUID(int=0xABC << 100))
    ids = [
        uuid,
        uuid.upper(),
        f"{uuid}\n",
        uuid.replace("-", ""),
        "",
        "\x01" + "a" * 16,
        "Ёж 🎬",
        None,
    ]
    encoded_df = create_dataframe(
        spark, [(raw_id,) for raw_id in ids], "id string"
    ).withColumn("short", encode_id("id"))
    assert_rows_equal(
        encoded_df.select("id", decode_id("short").alias("back")),
        [(raw_id, raw_id) for raw_id in ids],
    )


def test_cascade_shuffles_packed_ids(spark, uuid_dirs):
    def get_stale_film_ids(spark, data_dir):
        catalog = read_catalog(spark, data_dir)
        return get_stale_document_ids(catalog, catalog.stamps(PERSON), [PERSON], FILM)

    expected_sql = "SELECT DISTINCT film_id AS id FROM {{credit_links}} WHERE person_id IN (SELECT id FROM person)"
    assert_rows_equal(
        run_with_packed_ids(spark, get_stale_film_ids, uuid_dirs),
        sql_rows(uuid_dirs[0], expected_sql),
    )


def test_bloom_anti_join_shuffles_packed_ids(spark, uuid_dirs):
    def anti_join_links(spark, data_dir):
        links_df = read_catalog(spark, data_dir).table("film_actor")
        return bloom_anti_join(links_df, links_df.filter("film_id != 'f1'"))

    expected_sql = "SELECT * FROM film_actor WHERE film_id = 'f1'"
    assert_rows_equal(
        run_with_packed_ids(spark, anti_join_links, uuid_dirs),
        sql_rows(uuid_dirs[0], expected_sql),
    )


def test_replayed_rows_are_matched_by_packed_ids(spark, uuid_dirs, tmp_path_factory):
    def replay_upsert(spark, data_dir):
        persons_df = read_catalog(spark, data_dir).person.select("id", "first_name")
        table = StoredTable(
            spark,
            str(tmp_path_factory.mktemp("replayed")),
            persons_df.schema,
            ["id"],
            wide=True,
        )
        table.upsert(persons_df)
        return table.read(replayed=table.upsert(persons_df.filter("id < '8'")))

    expected_sql = "SELECT id, first_name, id < '8' AS replayed FROM person"
    assert_rows_equal(
        run_with_packed_ids(spark, replay_upsert, uuid_dirs),
        sql_rows(uuid_dirs[0], expected_sql),
    )


def test_members_with_ordinals_are_staged_with_packed_ids(spark, uuid_dirs):
    files = get_members_with_ordinals(read_catalog(spark, uuid_dirs[0])).inputFiles()
    staged_rows = [
        row
        for path in files
        for row in pq.read_table(path.removeprefix("file://")).to_pylist()
    ]
    assert len(staged_rows) > NUM_LINKS
    assert (
        max(
            len(row[column])
            for row in staged_rows
            for column in ("film_id", "member_id")
        )
        == 17
    )


def test_join_on_id_shuffles_packed_ids(spark, uuid_dirs):
    def join_links_to_persons(spark, data_dir):
        catalog = read_catalog(spark, data_dir)
        links_df = catalog.table("film_actor").select("person_id")
        persons_df = catalog.person.selectExpr("id AS person_id")
        return join_on_id(links_df, persons_df, "person_id")

    expected_sql = (
        "SELECT person_id FROM film_actor WHERE person_id IN (SELECT id FROM person)"
    )
    assert_rows_equal(
        run_with_packed_ids(spark, join_links_to_persons, uuid_dirs),
        sql_rows(uuid_dirs[0], expected_sql),
    )
