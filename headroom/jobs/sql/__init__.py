"""Reference implementations in DuckDB SQL for the jobs with exact results.

Each file is a brute-force definition of one relation and may reference raw tables and other files by name. Jobs never
run this SQL; the tests use it to verify the output of the Spark jobs.
"""

from __future__ import annotations

import re
from functools import cache
from importlib import resources


@cache
def definitions() -> dict[str, str]:
    """Return each file's SQL with comment lines removed, keyed by relation name."""
    files = (
        file
        for file in resources.files(__name__).iterdir()
        if file.name.endswith(".sql")
    )
    return {
        file.name.removesuffix(".sql"): re.sub(
            r"(?m)^--.*\n", "", file.read_text(encoding="utf-8")
        )
        for file in files
    }


def statement(name: str) -> str:
    """Build a self-contained query for a relation, with its dependencies as common table expressions (CTEs)."""
    ctes = ",\n".join(
        f"{relation} AS MATERIALIZED (\n{definitions()[relation]})"
        for relation in _resolve_build_order(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


@cache
def _resolve_build_order(name: str) -> tuple[str, ...]:
    dependencies = [
        table
        for table in re.findall(r"(?:FROM|JOIN) (\w+)", definitions()[name])
        if table in definitions()
    ]
    return (
        *dict.fromkeys(
            relation
            for dependency in dependencies
            for relation in _resolve_build_order(dependency)
        ),
        name,
    )
