"""Loader for the ``.sql`` files that independently compute the jobs' results in DuckDB SQL.

A file can include another as a subquery with a ``{{name}}`` placeholder.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def sql_files() -> dict[str, Path]:
    """Return the path of every SQL file in the package, keyed by file stem."""
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def result_sql(name: str) -> str:
    """Return the named query with includes expanded. It reads views named after the input tables."""
    template = sql_files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{result_sql(match[1])})", template
    )
