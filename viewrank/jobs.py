"""Registry of the library's entry points, by module and by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from viewrank import streaming
from viewrank.plans import (
    audience,
    models,
    publishing,
    quality,
    ranking,
    recommend,
    serving,
    store,
    warehouse,
)
from viewrank.plans.models.context import rank_context_requests
from viewrank.plans.models.search import search_similar_shows
from viewrank.plans.warehouse.commands import edit_table
from viewrank.plans.warehouse.extract import extract_warehouse_table
from viewrank.plans.warehouse.scripts import run_sql_script

JOB_MODULES = (
    ranking,
    publishing,
    serving,
    store,
    warehouse,
    quality,
    audience,
    recommend,
    models,
    streaming,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name) for module in JOB_MODULES for name in module.__all__
}

# Jobs that need more than a data directory: a user's script or commands, a database or a saved model.
TOOLS: dict[str, Callable[..., DataFrame]] = {
    tool.__name__: tool
    for tool in (
        edit_table,
        extract_warehouse_table,
        rank_context_requests,
        run_sql_script,
        search_similar_shows,
    )
}
