"""Extract, load, edit and query the warehouse tables that feed the rankings."""

from viewrank.plans.warehouse.commands import edit_rows_by_condition
from viewrank.plans.warehouse.edits import (
    apply_catalog_commands,
    catalog_edit_impact,
    purge_internal_traffic,
)
from viewrank.plans.warehouse.history import catalog_history
from viewrank.plans.warehouse.loading import daily_plays_table, load_playback_log
from viewrank.plans.warehouse.scripts import sql_script_job, sql_script_ranking

__all__ = [
    "apply_catalog_commands",
    "catalog_edit_impact",
    "catalog_history",
    "daily_plays_table",
    "edit_rows_by_condition",
    "load_playback_log",
    "purge_internal_traffic",
    "sql_script_job",
    "sql_script_ranking",
]
