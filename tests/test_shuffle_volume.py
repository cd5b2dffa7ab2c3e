"""Test shuffle volume with broadcast joins disabled, measured in full-length IDs per link."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import suppress
from datetime import UTC, datetime
from pathlib import Path
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from reelsync.model import FILM, GENRE, INDEXES, PERSON, TABLE_SCHEMAS
from reelsync.operators import graphs, similarity
from reelsync.operators.cascade import rebuild_documents
from reelsync.operators.documents import build_films
from reelsync.plans.network import credits
from reelsync.plans.sync import journal
from reelsync.plans.text import terms
from reelsync.scratch import stage
from reelsync.sources.indexes import IndexStore
from reelsync.sources.parquet import read_catalog
from reelsync.streaming.runner import replay_log
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    create_dataframe,
    get_physical_plan,
)
from tests.odd_catalog import build_small_catalog, write_tables

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

ROWS, LINKS, ID_LENGTH = 200, 6000, 2000
OLD = datetime(2024, 1, 1, tzinfo=UTC)
NEW = datetime(2025, 1, 1, tzinfo=UTC)


def make_row(table_name, **values):
    return tuple(map(values.get, TABLE_SCHEMAS[table_name].names))


@pytest.fixture(scope="module")
def long_ids_dir(tmp_path_factory):
    """Write a synthetic catalog whose IDs dominate its size. 5% of rows are recent, edited, relinked or deleted."""
    rng = Random(1)
    tables = {name: [] for name in TABLE_SCHEMAS}
    film_ids, person_ids = (
        [rng.randbytes(ID_LENGTH // 2).hex() for _ in range(ROWS)] for _ in range(2)
    )
    tables["genre"], tables["role_type"] = [
        make_row("genre", id="g", title="Drama", updated_at=OLD)
    ], [("r", "actor")]
    tables["film_genre"], tables["person_role"] = [(film_ids[0], "g")], [
        (person_ids[0], "r")
    ]
    tables["film_actor"] = [
        (rng.choice(film_ids), rng.choice(person_ids)) for _ in range(LINKS)
    ]
    changes, entries = [], []
    for i, (film_id, person_id) in enumerate(zip(film_ids, person_ids, strict=True)):
        updated_at = OLD if i % 20 else NEW
        text = " ".join(f"w{i // 2}x{j}" for j in range(9 + i % 2))
        tables["film"].append(
            make_row(
                "film",
                id=film_id,
                title=f"Film {i}",
                description=text,
                updated_at=updated_at,
            )
        )
        tables["person"].append(
            make_row(
                "person",
                id=person_id,
                first_name="Ann",
                last_name=f"L{i}",
                updated_at=updated_at,
            )
        )
        if updated_at == NEW:
            changes += [(FILM, film_id), (PERSON, person_id)]
            entries += [
                ("film_actor", "add", film_id, person_id),
                ("film_actor", "remove", *tables["film_actor"][i]),
            ]
            entries += [
                ("film", "delete", film_id, None),
                ("person", "delete", person_id, None),
            ]
    for i, (entity, entity_id) in enumerate(changes):
        tables["catalog_change"].append(
            make_row("catalog_change", change_id=i, entity=entity, id=entity_id)
        )
    for i, entry in enumerate(entries):
        values = dict(
            zip(("table_name", "action", "left_id", "right_id"), entry, strict=True)
        )
        tables["catalog_journal"].append(
            make_row("catalog_journal", entry_id=i, **values)
        )
    return write_tables(tmp_path_factory.mktemp("long_ids"), tables)


def get_shuffle_file_sizes(spark):
    """Return the size in bytes of each shuffle file in the local session, keyed by path."""
    sizes = {}
    for local_dir in (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirs()
    ):
        for path in Path(local_dir.getPath()).glob("*/shuffle_*.data"):
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
    return sizes


def run_and_measure_shuffle(spark, job, data_dir):
    """Run the job and return its result DataFrame and the number of shuffle bytes written."""
    initial_sizes, observed_sizes = get_shuffle_file_sizes(spark), {}
    # Spark can clean up the shuffle files of completed stages at any time, so poll them while the job runs.
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(lambda: stage(job(spark, data_dir)))
        while wait([future], timeout=0.2).not_done:
            observed_sizes |= get_shuffle_file_sizes(spark)
    result_df, observed_sizes = (
        future.result(),
        observed_sizes | get_shuffle_file_sizes(spark),
    )
    return result_df, sum(
        size for path, size in observed_sizes.items() if path not in initial_sizes
    )


def test_reading_upserted_index_shuffles_only_keys(spark, tmp_path):
    store, expected = IndexStore(spark, str(tmp_path)), {}
    for step in (1, 2, 3):
        documents = {
            f"g{i}": (f"g{i}", f"Genre {step}", "text")
            for i in range(0, 200 * step, step)
        }
        null_id_row = (None, "Without an id", None)
        store.upsert(
            GENRE,
            create_dataframe(
                spark, [null_id_row, *documents.values()], INDEXES[GENRE].schema
            ).repartition(2),
        )
        expected |= documents
    store.delete(
        GENRE,
        create_dataframe(
            spark,
            [(expected.pop(genre_id)[0],) for genre_id in ("g1", "g6")],
            "id string",
        ),
    )
    assert_rows_equal(store.read(GENRE), expected.values())
    exchange_inputs = re.findall(
        r"^\(\d+\) Exchange\n(Input.*)",
        get_physical_plan(store.read(GENRE)),
        re.MULTILINE,
    )
    assert exchange_inputs and not any(
        "description" in columns for columns in exchange_inputs
    )


def get_compression_codecs(paths):
    footers = [pq.read_metadata(str(path).removeprefix("file://")) for path in paths]
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def test_replayed_log_is_copied_with_zstd_compression(spark, odd_dir, tmp_path):
    replay_log(spark, odd_dir, "catalog_change", str(tmp_path))
    assert get_compression_codecs(tmp_path.rglob("*.parquet")) == {"ZSTD"}


def test_tfidf_vectors_do_not_shuffle_aggregation_buffers(spark):
    schema = "id string, number long, bag array<struct<term: long, count: int>>"
    term_counts_df = create_dataframe(
        spark, [("f1", 1, [{"term": 7, "count": 2}])], schema
    )
    plan = get_physical_plan(
        similarity._build_tfidf_vectors(term_counts_df, term_counts_df.select("id"), 1)
    )
    exchange_inputs = re.findall(r"^\(\d+\) Exchange\n(Input.*)", plan, re.MULTILINE)
    assert exchange_inputs and not any("buf#" in columns for columns in exchange_inputs)


def test_credit_graph_is_staged_with_zstd_compression(spark, small_dir):
    graph = credits.build_credit_graph(read_catalog(spark, small_dir))
    assert get_compression_codecs(
        [*graph.nodes.inputFiles(), *graph.edges.inputFiles()]
    ) == {"ZSTD"}


def test_delete_does_not_shuffle_keys_of_unaffected_documents(
    spark, tmp_path_factory, tmp_path
):
    # Generate films with IDs long enough to dominate the shuffle size.
    rng, tables = Random(2), build_small_catalog()
    film_ids = [rng.randbytes(ID_LENGTH // 2).hex() for _ in range(1000)]
    tables["film"] += [
        make_row("film", id=film_id, title="Film") for film_id in film_ids
    ]
    catalog = read_catalog(
        spark, write_tables(tmp_path_factory.mktemp("many_films"), tables)
    )
    store = IndexStore(spark, str(tmp_path / "indexes"))
    store.replace(FILM, build_films(catalog))
    journal_sync = journal.JournalSync(
        spark, lambda: catalog, store, str(tmp_path / "state")
    )
    entry = make_row(
        "catalog_journal",
        entry_id=1,
        table_name="film",
        action="delete",
        left_id=film_ids[0],
    )

    def run_delete(spark, _):
        journal_sync.sync_deletes(
            create_dataframe(spark, [entry], journal.JOURNAL_ENTRY_SCHEMA)
        )
        return journal_sync.outcomes.read()

    result_df, shuffle_bytes = run_and_measure_shuffle(spark, run_delete, None)
    assert_rows_equal(result_df, [(FILM, film_ids[0], journal.REMOVED)])
    assert shuffle_bytes < len(film_ids) * ID_LENGTH / 4


def test_cascade_skips_links_of_directly_changed_films(spark, long_ids_dir):
    catalog = read_catalog(spark, long_ids_dir)
    changed_df = catalog.stamps().filter(f"entity != '{FILM}' OR id >= '1'")

    def rebuild_films(spark, _):
        return rebuild_documents(
            catalog, changed_df, [FILM, PERSON, GENRE], FILM
        ).select("id")

    result_df, shuffle_bytes = run_and_measure_shuffle(spark, rebuild_films, None)
    assert_matches_sql(result_df, long_ids_dir, "SELECT id FROM film")
    assert shuffle_bytes / (LINKS * ID_LENGTH) < 0.5


def measure_pagerank_shuffle(spark, edges, iterations):
    """Run PageRank on the edges, check its scores against a NumPy reference, and return the shuffle bytes written."""
    edges_df = stage(create_dataframe(spark, edges, "a long, b long"))
    result_df, shuffle_bytes = run_and_measure_shuffle(
        spark, lambda *_: graphs.page_rank(edges_df, iterations, 0.85), None
    )
    nodes, endpoints, degrees = np.unique(
        np.ravel(edges), return_inverse=True, return_counts=True
    )
    neighbors = endpoints.reshape(-1, 2)[:, ::-1].ravel()
    scores = np.full(len(nodes), 1 / len(nodes))
    for _ in range(iterations):
        scores = 0.15 / len(nodes) + 0.85 * np.bincount(
            endpoints, (scores / degrees)[neighbors]
        )
    actual = result_df.toArrow().sort_by("node").to_pydict()
    assert actual == {
        "node": list(nodes),
        "degree": list(degrees),
        "score": pytest.approx(list(scores), rel=1e-9),
    }
    return shuffle_bytes


def test_pagerank_iteration_shuffles_few_bytes_per_edge(spark):
    rng = Random(3)
    edges = sorted(
        {(rng.randrange(4000), rng.randrange(4000, 8000)) for _ in range(40_000)}
    )
    assert (
        measure_pagerank_shuffle(spark, edges, 3)
        - measure_pagerank_shuffle(spark, edges, 1)
    ) / 2 < 20 * len(edges)


def test_pagerank_aggregates_contributions_in_chunks(spark, monkeypatch, set_conf):
    monkeypatch.setattr(graphs, "SHARES_AT_ONCE", 50)
    set_conf({"spark.sql.execution.arrow.maxRecordsPerBatch": "20"})
    hub_edges = [(2**40, node) for node in range(-1200, 1200)]
    measure_pagerank_shuffle(
        spark, hub_edges + [(node, node + 1) for node in range(-300, 300)], 2
    )
