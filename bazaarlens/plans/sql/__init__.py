"""DuckDB reference queries that document each job's expected result and serve as test oracles.

``<job>.sql`` reads the stored tables by name and may use the relations defined in ``shared``.
"""

from __future__ import annotations

import re
from importlib import resources
from importlib.resources.abc import Traversable


def _read_sql_files(sql_dir: Traversable) -> dict[str, str]:
    files = sorted(
        (file for file in sql_dir.iterdir() if file.name.endswith(".sql")), key=str
    )
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8").strip()
        for file in files
    }


def _resolve_dependencies(sql: str, shared_ctes: dict[str, str]) -> dict[str, str]:
    """Return the shared CTEs that ``sql`` uses directly or transitively, in topological order."""
    deps: dict[str, str] = {}
    for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
        if name in shared_ctes:
            deps |= _resolve_dependencies(shared_ctes[name], shared_ctes) | {
                name: shared_ctes[name]
            }
    return deps


def load_statements() -> dict[str, str]:
    """Load the available reference queries as self-contained statements, keyed by job name."""
    sql_dir = resources.files(__name__)
    shared_ctes = _read_sql_files(sql_dir / "shared")

    def prepend_ctes(sql: str) -> str:
        ctes = [
            f"{name} AS (\n{body}\n)"
            for name, body in _resolve_dependencies(sql, shared_ctes).items()
        ]
        return (
            "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{sql}\n)" if ctes else sql
        )

    return {job: prepend_ctes(sql) for job, sql in _read_sql_files(sql_dir).items()}
