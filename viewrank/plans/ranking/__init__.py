"""Rankings of shows by audience: for one period, by week, by day and by hour."""

from viewrank.plans.ranking.hourly import hourly_refresh_history
from viewrank.plans.ranking.momentum import decayed_popularity, trending_shows
from viewrank.plans.ranking.popularity import show_popularity
from viewrank.plans.ranking.rolling import rolling_week_top_shows
from viewrank.plans.ranking.weekly import (
    market_and_global_metrics,
    weekly_rank_movement,
    weekly_top_shows,
)

__all__ = [
    "decayed_popularity",
    "hourly_refresh_history",
    "market_and_global_metrics",
    "rolling_week_top_shows",
    "show_popularity",
    "trending_shows",
    "weekly_rank_movement",
    "weekly_top_shows",
]
