"""Structured Streaming jobs. Each run processes the data that arrived since the previous run with
the same `output_dir`. Late-arriving rows are never dropped.
"""

from viewrank.streaming.calls import stream_calls_to_store
from viewrank.streaming.charts import stream_popular_now, stream_weekly_popularity
from viewrank.streaming.conversions import stream_request_to_play
from viewrank.streaming.ingest import stream_ingest_log
from viewrank.streaming.live import stream_live_service
from viewrank.streaming.recent import stream_recently_watched
from viewrank.streaming.service import stream_job_queue, stream_serve_requests
from viewrank.streaming.visits import stream_viewing_visits

__all__ = [
    "stream_calls_to_store",
    "stream_ingest_log",
    "stream_job_queue",
    "stream_live_service",
    "stream_popular_now",
    "stream_recently_watched",
    "stream_request_to_play",
    "stream_serve_requests",
    "stream_viewing_visits",
    "stream_weekly_popularity",
]
