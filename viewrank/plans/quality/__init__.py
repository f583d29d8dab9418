"""Data quality reports on how dirty data, late arrivals and internal traffic affect rankings."""

from viewrank.plans.quality.catalog import catalog_conflicts, propose_title_fixes
from viewrank.plans.quality.devices import suspect_devices
from viewrank.plans.quality.internal_traffic import (
    internal_device_distance,
    internal_traffic_impact,
    suspect_internal_addresses,
)
from viewrank.plans.quality.log import (
    late_arrival_profile,
    play_filter_funnel,
    repeat_inflation,
    uncatalogued_content,
)
from viewrank.plans.quality.settling import chart_settling

__all__ = [
    "catalog_conflicts",
    "chart_settling",
    "internal_device_distance",
    "internal_traffic_impact",
    "late_arrival_profile",
    "play_filter_funnel",
    "propose_title_fixes",
    "repeat_inflation",
    "suspect_devices",
    "suspect_internal_addresses",
    "uncatalogued_content",
]
