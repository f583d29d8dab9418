"""Audience metrics: totals, sessions, loyalty, households and sketch-based estimates."""

from viewrank.plans.audience.households import household_groups, household_top_shows
from viewrank.plans.audience.loyalty import cumulative_reach, show_retention_cohorts
from viewrank.plans.audience.sessions import peak_concurrent_viewers, session_rollup
from viewrank.plans.audience.sketches import (
    approx_duration_quantiles,
    approx_heavy_content,
    approx_period_viewers,
    approx_top_show_overlap,
)
from viewrank.plans.audience.totals import audience_concentration, audience_cube

__all__ = [
    "approx_duration_quantiles",
    "approx_heavy_content",
    "approx_period_viewers",
    "approx_top_show_overlap",
    "audience_concentration",
    "audience_cube",
    "cumulative_reach",
    "household_groups",
    "household_top_shows",
    "peak_concurrent_viewers",
    "session_rollup",
    "show_retention_cohorts",
]
