"""Reference DuckDB queries for the reports expressible in SQL, not optimized for scale."""

from collections.abc import Callable
from importlib import resources


def load_plain_sql(query: Callable) -> str:
    """Read the SQL file named after the given query function."""
    return (resources.files(__package__) / f"{query.__name__}.sql").read_text("utf-8")
