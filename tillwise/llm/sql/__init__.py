"""Reference DuckDB SQL for selected corpus queries, written for clarity rather than scale."""

from importlib import resources


def statement(name: str) -> str:
    """Return the SQL for the named query, which expects views named after the input tables."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
