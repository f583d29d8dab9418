"""Inspect and maintain the key-value store that holds the rankings."""

from viewrank.plans.store.export import export_load_files
from viewrank.plans.store.keyspace import store_stats, store_usage_by_prefix
from viewrank.plans.store.payloads import (
    audit_stored_payloads,
    export_stored_items,
    repair_raw_payloads,
)
from viewrank.plans.store.search import list_store_keys
from viewrank.plans.store.task_results import task_result_report
from viewrank.plans.store.upkeep import expire_unused_rankings, stale_ranking_audit
from viewrank.plans.store.values import (
    delete_store_keys,
    read_store_elements,
    read_store_keys,
)

__all__ = [
    "audit_stored_payloads",
    "delete_store_keys",
    "expire_unused_rankings",
    "export_load_files",
    "export_stored_items",
    "list_store_keys",
    "read_store_elements",
    "read_store_keys",
    "repair_raw_payloads",
    "stale_ranking_audit",
    "store_stats",
    "store_usage_by_prefix",
    "task_result_report",
]
