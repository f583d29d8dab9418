"""Attribute plays to context requests made on the same device in the preceding 30 minutes.

A stream-stream join would pair every request of a high-volume device with each of its plays.
Instead, both are unioned into one timeline of 30-minute buckets (`cell`). A request's attribution
window covers the rest of its own bucket plus the start of the next, so running totals within each
bucket resolve all requests without a join fan-out.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewrank.functions.columns import nulls_last_key
from viewrank.functions.times import (
    MINUTE,
    time_bucket,
    time_bucket_start,
    day_of,
    seconds,
)
from viewrank.operators.joins import join_lookup
from viewrank.operators.plays import filter_identified_rows
from viewrank.sources.scratch import materialize, new_scratch_path
from viewrank.sources.tables import Table
from viewrank.streaming.inputs import read_counted_rows_feed, read_table_feed
from viewrank.streaming.runner import MicroBatch, Feed, run_stream

ATTRIBUTION_WINDOW_SECONDS = 30 * MINUTE
DEVICE_BUCKET_KEY = ("device_id", "cell")


def _with_time_bucket(events: DataFrame) -> DataFrame:
    return events.withColumn("cell", time_bucket("time", ATTRIBUTION_WINDOW_SECONDS))


def match_requests(requests: DataFrame, plays: DataFrame) -> DataFrame:
    """Add the device's play count and first play in the 30 minutes from each request's `time`."""
    request_times = requests.select(
        "device_id", F.col("time").alias("asked")
    ).distinct()
    window_bounds = F.array(
        "asked", F.col("asked") + seconds(ATTRIBUTION_WINDOW_SECONDS)
    )
    boundary_events = request_times.select(
        "*", F.posexplode(window_bounds).alias("end", "time")
    )
    play_sort_key = nulls_last_key("time", "content_id").alias("play")
    play_events = plays.select("device_id", "time", "plays", play_sort_key)
    timeline = _with_time_bucket(
        boundary_events.unionByName(play_events, allowMissingColumns=True)
    )

    # Plays have a null `asked` and sort first on timestamp ties, so both bounds are inclusive.
    bucket_window = Window.partitionBy(*DEVICE_BUCKET_KEY).rowsBetween(
        Window.unboundedPreceding, 0
    )
    desc_window, asc_window = (
        bucket_window.orderBy(order("time"), "asked") for order in (F.desc, F.asc)
    )

    def aggregate_to_boundary(agg: Column) -> Column:
        return F.when(F.col("end") == 0, agg.over(desc_window)).otherwise(
            agg.over(asc_window)
        )

    matches = (
        timeline.withColumns(
            {
                "plays": aggregate_to_boundary(F.sum("plays")),
                "play": aggregate_to_boundary(F.min("play")),
            }
        )
        .filter(F.col("asked").isNotNull())
        .groupBy("device_id", F.col("asked").alias("time"))
        .agg(
            F.zeroifnull(F.sum("plays")).alias("plays"),
            F.min("play")["time"].alias("first_start"),
            F.min("play")["content_id"].alias("content_id"),
        )
    )
    return join_lookup(
        requests, matches, ["device_id", "time"], spread_by=["request_id"]
    )


def _read_adjacent_buckets(
    timeline: Table, events: DataFrame, offset: int
) -> DataFrame:
    """Read the timeline rows in the device buckets of `events` and those `offset` buckets away."""
    bucket = F.explode(F.array("cell", F.col("cell") + offset)).alias("cell")
    buckets = _with_time_bucket(events).select("device_id", bucket)
    start = time_bucket_start("cell", ATTRIBUTION_WINDOW_SECONDS)
    stored = _with_time_bucket(
        timeline.read_near(
            buckets, start, start + seconds(ATTRIBUTION_WINDOW_SECONDS - 1)
        )
    )
    spread_by = ["time", "request_id"]
    return join_lookup(
        stored, buckets.distinct(), DEVICE_BUCKET_KEY, "left_semi", spread_by=spread_by
    )


def _to_request_events(requests: DataFrame) -> DataFrame:
    return requests.select(
        "device_id", F.col("requested_at").alias("time"), "request_id"
    )


def _to_play_events(rows: DataFrame) -> DataFrame:
    return filter_identified_rows(rows).select(
        "device_id", F.col("playback_start").alias("time"), "content_id"
    )


def stream_conversions(requests: Feed, rows: Feed, output_dir: str) -> Table:
    """Match streamed requests to the play events in `rows`, and return the conversions table.

    Each request's result is written immediately and recomputed when a late play falls near it.
    """
    spark = requests.spark
    timeline = Table(
        spark,
        f"{output_dir}/timeline",
        "device_id string, time timestamp_ntz, request_id bigint, content_id bigint, "
        "plays bigint, day date",
        day_column="day",
        time_column="time",
    )
    conversions = Table(
        spark,
        f"{output_dir}/conversions",
        "request_id bigint, plays bigint, first_start timestamp_ntz, content_id bigint, day date",
        key=("request_id",),
        day_column="day",
    )
    is_request = F.col("request_id").isNotNull()

    def process_batch(batch: MicroBatch) -> None:
        if batch.is_due(timeline):
            play_count = F.count_if(~is_request).alias("plays")
            events = batch.rows.groupBy(*batch.rows.columns).agg(play_count)
            timeline.append(events.withColumn("day", day_of("time")), **batch.progress)
        if batch.is_due(conversions):
            nearby_requests = _read_adjacent_buckets(timeline, batch.rows, -1).filter(
                is_request
            )
            affected = materialize(
                nearby_requests.select("request_id", "device_id", "time", "day")
            )
            plays = _read_adjacent_buckets(timeline, affected, 1).filter(~is_request)
            conversions.upsert(match_requests(affected, plays), **batch.progress)

    run_stream(
        requests.then(_to_request_events).union(rows.then(_to_play_events)),
        "conversions",
        output_dir,
        process_batch,
    )
    return conversions


def stream_request_to_play(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match streamed context requests with the plays that follow within 30 minutes."""
    requests = read_table_feed(spark, data_dir, "context_requests")
    plays = read_counted_rows_feed(spark, data_dir)
    conversions = stream_conversions(
        requests, plays, output_dir or new_scratch_path(spark, "conversions")
    )
    return conversions.read().drop("day")
