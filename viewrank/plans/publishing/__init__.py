"""Queue and run ranking jobs, and publish their results."""

from viewrank.plans.publishing.backfill import (
    backfill_publish,
    backfill_rankings,
    backfill_run_summaries,
)
from viewrank.plans.publishing.dispatch import dispatch_task_calls
from viewrank.plans.publishing.incremental import refresh_touched_weeks
from viewrank.plans.publishing.jobs import job_key_clashes
from viewrank.plans.publishing.refresh import refresh_ranking

__all__ = [
    "backfill_publish",
    "backfill_rankings",
    "backfill_run_summaries",
    "dispatch_task_calls",
    "job_key_clashes",
    "refresh_ranking",
    "refresh_touched_weeks",
]
