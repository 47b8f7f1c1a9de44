"""Reference DuckDB SQL for each query, written for clarity rather than for scale.

A file may start with a ``-- uses: a, b`` directive to reference the results of other files by name.
"""

from __future__ import annotations

from importlib import resources

_USES_DIRECTIVE = "-- uses:"


def names() -> list[str]:
    """Return the sorted names of the queries that have a SQL file."""
    entries = resources.files(__name__).iterdir()
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in entries
        if entry.name.endswith(".sql")
    )


def _load_with_dependencies(name: str) -> dict[str, str]:
    """Load the SQL of a query and its transitive dependencies, keyed by name in topological order."""
    sql = resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    sql_by_name = {}
    if sql.startswith(_USES_DIRECTIVE):
        for dependency in sql.splitlines()[0].removeprefix(_USES_DIRECTIVE).split(","):
            sql_by_name.update(_load_with_dependencies(dependency.strip()))
    return {**sql_by_name, name: sql}


def statement(name: str) -> str:
    """Build a self-contained SQL statement that reads from views named after the input tables."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _load_with_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
