"""Validation, serving and demand metrics for recommendation requests."""

from viewrank.plans.serving.context_lists import five_list_response
from viewrank.plans.serving.demand import plan_missing_rankings, request_hit_rate
from viewrank.plans.serving.endpoint import answer_recommend_calls
from viewrank.plans.serving.responses import (
    explain_responses,
    publish_and_serve,
    serve_curated_requests,
)
from viewrank.plans.serving.validation import (
    validate_context_calls,
    validate_curated_calls,
)

__all__ = [
    "answer_recommend_calls",
    "explain_responses",
    "five_list_response",
    "plan_missing_rankings",
    "publish_and_serve",
    "request_hit_rate",
    "serve_curated_requests",
    "validate_context_calls",
    "validate_curated_calls",
]
