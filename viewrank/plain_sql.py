"""Reference implementations of the exact jobs in plain DuckDB SQL.

The queries define each job's output without regard to scale, so they serve as documentation and
as an independent check. Each is stored next to its job's module as `<job name>.sql`.
"""

from collections.abc import Callable
from importlib import resources
from importlib.resources.abc import Traversable


def _get_sql_file(job: Callable) -> Traversable:
    return resources.files(job.__module__.rpartition(".")[0]) / f"{job.__name__}.sql"


def has_plain_sql(job: Callable) -> bool:
    """Return whether a job has a reference query. Approximate and model-based jobs do not."""
    return _get_sql_file(job).is_file()


def with_shared_ctes(statement: str) -> str:
    """Wrap a statement so it can reference `plays`, `views` and the other shared CTEs."""
    shared_ctes = (
        resources.files("viewrank.plans") / "shared_definitions.sql"
    ).read_text("utf-8")
    return f"{shared_ctes}SELECT * FROM (\n{statement}\n)"


def load_plain_sql(job: Callable) -> str:
    """Load the SQL over the input tables that reproduces a job's output with default arguments."""
    return with_shared_ctes(_get_sql_file(job).read_text("utf-8"))
