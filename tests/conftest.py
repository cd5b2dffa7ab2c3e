from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from reelsync.session import build_session
from reelsync.sources.parquet import table_path
from tests.odd_catalog import (
    generate_edge_case_tables,
    build_small_catalog,
    write_tables,
)

TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    # The optimizing JIT compiler is a net loss for many tiny jobs. The Turkish locale exposes case conversion bugs.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Duser.language=tr",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session("local[*]", TEST_SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture
def set_conf(spark: SparkSession) -> Iterator:
    """Override Spark SQL settings for one test."""
    original_conf = {}

    def override_conf(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_on_a_cluster(set_conf) -> None:
    """Disable partition coalescing and automatic broadcast joins, so that small data stays distributed."""
    set_conf(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


def _get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return _get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def small_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("small"), build_small_catalog())


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory: pytest.TempPathFactory, sample_dir: str) -> str:
    """Return a directory containing the sample tables plus all edge-case rows."""
    tables = generate_edge_case_tables()
    for name, rows in tables.items():
        rows += [
            tuple(row.values())
            for row in pq.read_table(table_path(sample_dir, name)).to_pylist()
        ]
    return write_tables(tmp_path_factory.mktemp("mixed"), tables)
