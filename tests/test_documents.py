"""Tests for document building against hand-written expected rows, and for index validation."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reelsync.model import FILM, SchemaError
from reelsync.plans.catalog.flat import film_flat_extract, parse_flat_members
from reelsync.plans.catalog.versions import catalog_merge_changes
from reelsync.plans.documents.builds import film_index_build
from reelsync.plans.documents.stages import film_documents, person_documents
from reelsync.sources.indexes import IndexStore
from tests.compare import assert_rows_equal, collect_sorted_tuples
from tests.odd_catalog import build_small_catalog, write_tables

ANN = {"id": "p1", "name": "Ann Lee"}
BOB = {"id": "p2", "name": "Bob Ray, Jr."}
IVAN = {"id": "p4", "name": "Иван Петров"}


def test_film_members_preserve_commas_duplicates_and_null_names(spark, small_dir):
    assert_rows_equal(
        film_documents(spark, small_dir).select(
            "id", "rating", "actors", "actors_names", "writers", "genres_names"
        ),
        [
            ("f1", 8.1, [ANN], ["Ann Lee"], [ANN], ["Drama"]),
            (
                "f2",
                6.0,
                [BOB, IVAN],
                ["Bob Ray, Jr.", "Иван Петров"],
                [ANN, ANN],
                ["Drama", "Action, Adventure"],
            ),
            ("f3", None, [{"id": "p3", "name": None}, IVAN], ["Иван Петров"], [], []),
            ("f4", 0.0, [], [], [], []),
            ("f5", 10.0, [IVAN], ["Иван Петров"], [], []),
        ],
    )


def test_person_documents_list_distinct_film_ids_including_missing_films(
    spark, small_dir
):
    assert_rows_equal(
        person_documents(spark, small_dir),
        [
            ("p1", "Ann Lee", ["actor", "writer"], ["f1", "f2"], "1970-01-02"),
            ("p2", "Bob Ray, Jr.", [" Actor "], ["f2", "f9"], None),
            ("p3", None, ["actor", "actor"], ["f3"], "1900-01-01"),
            (
                "p4",
                "Иван Петров",
                ["actor", "director"],
                ["f1", "f2", "f3", "f5"],
                "1980-05-06",
            ),
            ("p5", "Ann Lee", [], [], None),
        ],
    )


def test_commas_and_null_names_misalign_flat_lists(spark, small_dir):
    assert_rows_equal(
        parse_flat_members(film_flat_extract(spark, small_dir))
        .filter("path = 'actors'")
        .drop("path"),
        [
            ("f1", [ANN], 1, 1, True),
            (
                "f2",
                [{"id": "p2", "name": "Bob Ray"}, {"id": "p4", "name": " Jr."}],
                2,
                3,
                False,
            ),
            ("f3", [{"id": "p3", "name": "Иван Петров"}], 2, 1, False),
            ("f5", [IVAN], 1, 1, True),
        ],
    )


def test_rebuild_drops_deleted_films_without_affecting_existing_readers(
    spark, small_dir, tmp_path
):
    original_df = film_index_build(spark, small_dir, str(tmp_path))
    tables = build_small_catalog()
    del tables["film"][1:]
    film_index_build(spark, write_tables(tmp_path / "smaller", tables), str(tmp_path))
    assert collect_sorted_tuples(
        IndexStore(spark, f"{tmp_path}/indexes").read(FILM).select("id")
    ) == [("f1",)]
    assert original_df.count() == 5


@pytest.mark.parametrize(
    ("field", "value"),
    [
        ("slug", "title"),
        ("rating", "title"),
        (
            "actors",
            "transform(actors, actor -> struct(actor.id, actor.name, 3 AS age))",
        ),
    ],
)
def test_upsert_raises_on_schema_mismatch(spark, small_dir, tmp_path, field, value):
    with pytest.raises(SchemaError, match=field):
        IndexStore(spark, str(tmp_path)).upsert(
            FILM, film_documents(spark, small_dir).withColumn(field, F.expr(value))
        )


def test_invalid_documents_are_written_to_rejects_table(spark, small_dir, tmp_path):
    invalid_columns = {
        "id": F.expr("nullif(id, 'f1')"),
        "rating": F.expr("if(id = 'f2', double('NaN'), rating)"),
    }
    indexes = IndexStore(spark, str(tmp_path))
    result = indexes.upsert(
        FILM, film_documents(spark, small_dir).withColumns(invalid_columns)
    )
    assert (result.loaded, result.rejected, indexes.read(FILM).count()) == (3, 2, 3)
    assert_rows_equal(
        indexes.rejects[FILM].read().select("id", "reason"),
        [(None, "id is missing"), ("f2", "rating is not a finite number")],
    )


@pytest.mark.parametrize("job", [film_index_build])
@pytest.mark.parametrize("problem", ["missing", "string"])
def test_source_schema_drift_fails_job_before_writing(spark, tmp_path, job, problem):
    source_dir = write_tables(tmp_path / "source", build_small_catalog())
    films = pq.read_table(f"{source_dir}/film.parquet").drop_columns("rating")
    pq.write_table(
        (
            films
            if problem == "missing"
            else films.append_column("rating", pa.array("abcde"))
        ),
        f"{source_dir}/film.parquet",
    )
    with pytest.raises(SchemaError, match=f"film.rating .* {problem}"):
        job(spark, source_dir, str(tmp_path / "output"))
    assert not (tmp_path / "output").exists()


def test_change_log_merge_is_idempotent(spark, odd_dir, tmp_path):
    first_run = collect_sorted_tuples(
        catalog_merge_changes(spark, odd_dir, str(tmp_path))
    )
    assert (
        collect_sorted_tuples(catalog_merge_changes(spark, odd_dir, str(tmp_path)))
        == first_run
    )
