"""Hourly point-in-time snapshots of the week-to-date global chart."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewrank.functions.columns import floor_divide
from viewrank.functions.payloads import DEFAULT_ITEM_LIMIT
from viewrank.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    micros_between,
    microseconds,
    start_of_day,
)
from viewrank.operators.plays import SHOW_COLUMNS, with_week_start
from viewrank.operators.ranks import ranking_order, top_n
from viewrank.plans.inputs import read_plays

HOURS_PER_WEEK = 168


def build_hourly_chart_history(
    plays: DataFrame, limit: int = DEFAULT_ITEM_LIMIT
) -> DataFrame:
    """Build the chart as of each of a week's 168 hourly refreshes, from the plays loaded by then.

    Each viewer is counted once per show, at the first refresh that includes them, and a running
    sum gives the show's audience. Counts never decrease, so a count outside the top `limit` of
    its hour's updates can never chart later. Those rows are pruned, and the rest are
    forward-filled across hours with no updates.
    """
    load_hour = -floor_divide(
        micros_between("loaded_at", start_of_day("week_start")),
        HOUR * MICROS_PER_SECOND,
    )
    hourly_plays = with_week_start(plays).withColumn(
        "hour", F.greatest(load_hour, F.lit(1))
    )
    show_window = Window.partitionBy("week_start", *SHOW_COLUMNS).orderBy("hour")
    updates = (
        hourly_plays.filter(F.col("hour") <= HOURS_PER_WEEK)
        .groupBy("week_start", *SHOW_COLUMNS, "device_id")
        .agg(F.min("hour").alias("hour"))
        .groupBy("week_start", *SHOW_COLUMNS, "hour")
        .agg(F.count("device_id").alias("new_viewers"))
        .withColumn("viewers", F.sum("new_viewers").over(show_window))
    )
    candidates = top_n(updates, ["week_start", "hour"], ranking_order(), limit)
    forward_filled = candidates.withColumn(
        "last_hour", F.lead("hour", default=HOURS_PER_WEEK + 1).over(show_window) - 1
    ).withColumn("hour", F.explode(F.sequence("hour", "last_hour")))
    refreshed_at = start_of_day("week_start") + microseconds(
        F.col("hour") * (HOUR * MICROS_PER_SECOND)
    )
    return top_n(forward_filled, ["week_start", "hour"], ranking_order(), limit).select(
        "week_start",
        refreshed_at.alias("refreshed_at"),
        "rank",
        *SHOW_COLUMNS,
        "viewers"
    )


def hourly_refresh_history(
    spark: SparkSession, data_dir: str, limit: int = DEFAULT_ITEM_LIMIT
) -> DataFrame:
    """Rebuild the week-to-date global chart as of every hourly refresh."""
    return build_hourly_chart_history(read_plays(spark, data_dir), limit)
