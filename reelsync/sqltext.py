"""Load the ``.sql`` files next to the jobs, which define each job's expected output in DuckDB SQL.

The jobs never run them: they are reference queries that the tests compare the Spark results against.
``{{name}}`` in a file is a placeholder for the statement in ``name.sql``.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def expand_subqueries(sql: str) -> str:
    """Replace each ``{{name}}`` placeholder with the named statement as a subquery."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])})", sql
    )


def load_statement(name: str) -> str:
    """Return the statement in ``name.sql`` with all placeholders expanded."""
    return expand_subqueries(_files()[name].read_text(encoding="utf-8"))
