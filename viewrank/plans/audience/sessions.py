"""Viewing session aggregates and peak concurrency."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewrank.functions.columns import nulls_last_key
from viewrank.functions.durations import cast_duration
from viewrank.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    time_bucket,
    time_bucket_start,
    microseconds,
)
from viewrank.operators.ranks import top_n
from viewrank.plans.inputs import read_external_plays, read_views

SESSION_START_COLUMNS = ("device_id", "content_id", "dma_id")


def aggregate_sessions(external_plays: DataFrame) -> DataFrame:
    """Return one row per session with its first play's attributes, time range and totals."""
    sessions = (
        external_plays.filter(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(
            F.min(nulls_last_key("playback_start", *SESSION_START_COLUMNS)).alias(
                "opening"
            ),
            F.max("playback_start").alias("last_start"),
            F.count("*").alias("plays"),
            F.count_distinct("device_id").alias("devices"),
            F.count_distinct("content_id").alias("contents"),
            F.sum(cast_duration("playback_seconds"))
            .cast("double")
            .alias("watched_seconds"),
        )
    )
    return sessions.select(
        "session_id",
        *[f"opening.{name}" for name in SESSION_START_COLUMNS],
        F.col("opening.playback_start").alias("first_start"),
        "last_start",
        "plays",
        "devices",
        "contents",
        "watched_seconds",
    )


def _split_views_by_hour(views: DataFrame) -> DataFrame:
    """Split views lasting one second to one day into [`begin`, `end`) intervals at hour boundaries."""
    start = F.col("playback_start")
    hour = F.col("hour")
    stop = start + microseconds(F.floor("playback_seconds") * MICROS_PER_SECOND)
    hours = F.sequence(
        time_bucket(start, HOUR), time_bucket(F.col("stop") - microseconds(1), HOUR)
    )
    return (
        views.filter(F.col("playback_seconds").between(1, DAY))
        .select("show_id", "device_id", start, stop.alias("stop"))
        .withColumn("hour", F.explode(hours))
        .withColumn("begin", F.greatest(start, time_bucket_start(hour, HOUR)))
        .groupBy("show_id", "device_id", "hour", "begin")
        .agg(F.least(F.max("stop"), time_bucket_start(hour + 1, HOUR)).alias("end"))
    )


def compute_peak_concurrency(views: DataFrame) -> DataFrame:
    """Compute each show's peak number of concurrent distinct devices and when it first occurred.

    Views are split at hour boundaries, so each show and hour gets an independent sweep-line count
    starting from zero. A device's overlapping intervals are trimmed first to avoid double counting.
    """
    preceding_window = (
        Window.partitionBy("show_id", "device_id", "hour")
        .orderBy("begin")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    start_event = F.struct(F.col("begin").alias("peak_at"), F.lit(1).alias("change"))
    end_event = F.struct(F.col("end").alias("peak_at"), F.lit(-1).alias("change"))
    cumulative_window = Window.partitionBy("show_id", "hour").orderBy("peak_at")
    concurrency = (
        _split_views_by_hour(views)
        .withColumn("begin", F.greatest("begin", F.max("end").over(preceding_window)))
        .filter(F.col("begin") < F.col("end"))
        .select("show_id", "hour", F.inline(F.array(start_event, end_event)))
        .groupBy("show_id", "hour", "peak_at")
        .agg(F.sum("change").alias("change"))
        .select(
            "show_id",
            F.sum("change").over(cumulative_window).alias("peak_viewers"),
            "peak_at",
        )
    )
    return top_n(concurrency, ["show_id"], [F.desc("peak_viewers"), "peak_at"], 1).drop(
        "rank"
    )


def session_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the playback log into one row per viewing session."""
    return aggregate_sessions(read_external_plays(spark, data_dir))


def peak_concurrent_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each show's peak concurrent viewer count and when it was first reached."""
    return compute_peak_concurrency(read_views(spark, data_dir))
