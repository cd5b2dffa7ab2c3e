from __future__ import annotations

import pytest


@pytest.fixture(autouse=True)
def small_batches(set_conf) -> None:
    """Give every task several Arrow batches, so that state carried across batches is tested too."""
    set_conf(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
            "spark.sql.shuffle.partitions": "3",
        }
    )
