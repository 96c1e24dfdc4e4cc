"""Independent DuckDB reference queries that define the expected output of the jobs.

The queries live in the ``sql`` directories next to the jobs and favour clarity over scalability. Each file declares
its dependencies in ``-- uses:`` lines. Raw tables must be registered as views under their own names.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/**/*.sql"))
}


def has_statement(name: str) -> bool:
    return name in _SQL_FILES


def build_job_statement(name: str) -> str:
    """Build the reference query for the job ``name``, including its dependencies."""
    return build_statement(_SQL_FILES[name].read_text())


def build_statement(query: str) -> str:
    """Prepend the transitive dependencies of ``query`` as common table expressions (CTEs)."""
    ctes = [
        f"{name} AS (\n{_SQL_FILES[name].read_text()})"
        for name in dict.fromkeys(_resolve_dependencies(query))
    ]
    return (
        "WITH "
        + ",\n".join([*ctes, f"result AS (\n{query})"])
        + "\nSELECT * FROM result"
    )


def _resolve_dependencies(query: str) -> list[str]:
    direct_deps = [
        name
        for line in re.findall(r"-- uses: (.+)", query)
        for name in line.split(", ")
    ]
    return [
        dep
        for name in direct_deps
        for dep in (*_resolve_dependencies(_SQL_FILES[name].read_text()), name)
    ]
