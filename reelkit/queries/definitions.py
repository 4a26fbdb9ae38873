"""Load the queries' reference SQL definitions and assemble them into DuckDB statements."""

from __future__ import annotations

from graphlib import TopologicalSorter
from pathlib import Path

_USES_PREFIX = "-- uses:"


def definition_files() -> dict[str, Path]:
    """Map each SQL definition's name to its file path."""
    return {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def definition(name: str) -> str:
    """Build the statement for ``<name>.sql``, with its transitive ``-- uses:`` dependencies as CTEs."""
    files = definition_files()
    sql_by_name = {}
    dependencies = {}
    pending = [name]
    while pending:
        current = pending.pop()
        sql_by_name[current] = files[current].read_text(encoding="utf-8")
        lines = (
            line.removeprefix(_USES_PREFIX)
            for line in sql_by_name[current].splitlines()
            if line.startswith(_USES_PREFIX)
        )
        dependencies[current] = [
            dep.strip() for line in lines for dep in line.split(",")
        ]
        pending += [dep for dep in dependencies[current] if dep not in sql_by_name]
    ctes = ",\n".join(
        f"{cte} AS (\n{sql_by_name[cte]})"
        for cte in TopologicalSorter(dependencies).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
