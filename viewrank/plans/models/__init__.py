"""Recommendation, forecasting and clustering models, evaluated on a time-based holdout."""

from viewrank.plans.models.context import context_ranker
from viewrank.plans.models.embeddings import show_embeddings
from viewrank.plans.models.forecasts import forecast_show_viewers, predict_device_return
from viewrank.plans.models.personal import personal_recommendations
from viewrank.plans.models.positions import market_from_position
from viewrank.plans.models.search import similar_show_search
from viewrank.plans.models.segments import audience_segments

__all__ = [
    "audience_segments",
    "context_ranker",
    "forecast_show_viewers",
    "market_from_position",
    "personal_recommendations",
    "predict_device_return",
    "show_embeddings",
    "similar_show_search",
]
