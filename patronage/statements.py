"""DuckDB reference queries that the tests use to verify job results.

Each ``sql/<name>.sql`` in the job packages contains one ``SELECT``. It can reference, by name, the
input tables and any other statements listed as dependencies on its ``-- uses:`` line.
"""

from graphlib import TopologicalSorter
from importlib.resources import files

_PACKAGES = ("patronage.plans", "patronage.streaming")
_USES_PREFIX = "-- uses:"


def duckdb_statements() -> dict[str, str]:
    """Return all statements keyed by name, with their dependencies inlined as CTEs."""
    queries = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in _PACKAGES
        for file in (files(package) / "sql").iterdir()
        if file.name.endswith(".sql")
    }
    return {name: _inline_dependencies(name, queries) for name in sorted(queries)}


def _inline_dependencies(name: str, queries: dict[str, str]) -> str:
    dependencies, pending = {}, [name]
    while pending:
        current = pending.pop()
        first_line = queries[current].partition("\n")[0]
        dependencies[current] = first_line.partition(_USES_PREFIX)[2].split()
        pending += dependencies[current]
    *cte_names, _ = TopologicalSorter(dependencies).static_order()
    ctes = ",\n".join(f"{cte} AS MATERIALIZED (\n{queries[cte]})" for cte in cte_names)
    return (
        f"WITH {ctes}\nSELECT * FROM (\n{queries[name]})"
        if cte_names
        else queries[name]
    )
