"""Ingest the playback stream into a deduplicated events table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank.functions.times import day_of
from viewrank.operators.audience import count_distinct_ids
from viewrank.plans.warehouse.loading import log_table
from viewrank.sources.files import stream_table
from viewrank.sources.schemas import EVENT_COLUMNS
from viewrank.sources.scratch import new_scratch_path
from viewrank.sources.tables import Table
from viewrank.streaming.runner import MicroBatch, run_stream


def _join_events(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    conditions = [
        F.col(f"rows.{name}").eqNullSafe(F.col(f"others.{name}"))
        for name in EVENT_COLUMNS
    ]
    return left.alias("rows").join(right.alias("others"), conditions, how)


def ingest_events(log: DataFrame, output_dir: str) -> Table:
    """Append the events of a streamed log that are not yet stored, and return their table.

    Events are deduplicated against the table itself, so no second copy of the log is kept as state.
    Duplicates share a start time, so a batch reads only the time ranges it covers, however late.
    """
    events = log_table(log.sparkSession, output_dir)
    play_day = day_of("playback_start")

    def process_batch(batch: MicroBatch) -> None:
        if not batch.is_due(events):
            return
        incoming = batch.rows.groupBy(*EVENT_COLUMNS).agg(
            F.min("loaded_at").alias("loaded_at")
        )
        # Semi-join the stored rows to the batch first, so a small batch avoids shuffling them.
        stored = events.read_near(batch.rows, "playback_start", "playback_start")
        duplicates = _join_events(stored, incoming, "left_semi")
        new_events = _join_events(incoming, duplicates, "left_anti")
        events.append(new_events.withColumn("play_day", play_day), **batch.progress)

    run_stream(log, "ingest", output_dir, process_batch)
    return events


def stream_ingest_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest and deduplicate the playback stream, and return counts by day and event type."""
    log = stream_table(spark, data_dir, "playback_log")
    events = ingest_events(log, output_dir or new_scratch_path(spark, "events")).read()
    keys = ["play_day", "event_type_id"]
    ids = {"devices": "device_id", "sessions": "session_id"}
    totals = count_distinct_ids(
        events.withColumn("event_count", F.lit(1)), keys, ids, ["event_count"]
    )
    return totals.select(*keys, "event_count", *ids)
