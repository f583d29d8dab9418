"""Recommendations beyond the standard charts, computed from exact viewing counts."""

from viewrank.plans.recommend.lineup import widest_reach_lineup
from viewrank.plans.recommend.markets import (
    local_favourites,
    popularity_backtest,
    similar_markets,
)
from viewrank.plans.recommend.related import (
    also_watched_shows,
    next_show_transitions,
    show_flow_rank,
)
from viewrank.plans.recommend.unseen import unseen_popular_shows

__all__ = [
    "also_watched_shows",
    "local_favourites",
    "next_show_transitions",
    "popularity_backtest",
    "show_flow_rank",
    "similar_markets",
    "unseen_popular_shows",
    "widest_reach_lineup",
]
