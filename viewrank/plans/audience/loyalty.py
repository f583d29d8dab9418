"""Cumulative reach and cohort retention per show.

All windows run over distinct days or weeks, so their size depends on the date range, not log volume.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewrank.functions.times import day_of, week_of
from viewrank.plans.inputs import read_views


def _get_active_periods(views: DataFrame, period: Column) -> DataFrame:
    """Return each `period` in which a device viewed a show, with the earliest as `first`."""
    active_periods = views.select(
        "show_id", "device_id", period.alias("period")
    ).distinct()
    first_period = F.min("period").over(Window.partitionBy("show_id", "device_id"))
    return active_periods.withColumn("first", first_period)


def compute_cohort_retention(views: DataFrame) -> DataFrame:
    """Compute weekly retention per show, with cohorts defined by the week of first viewing."""
    weeks_later = (F.datediff("period", "first") / 7).cast("int").alias("weeks_later")
    # Every member is active in the cohort's first week, so the maximum count is the cohort size.
    cohort_size = F.max("returning_viewers").over(
        Window.partitionBy("show_id", "cohort_week")
    )
    key_cols = ("show_id", "cohort_week", "weeks_later")
    return (
        _get_active_periods(views, week_of("playback_start"))
        .groupBy("show_id", F.col("first").alias("cohort_week"), weeks_later)
        .agg(F.count("*").alias("returning_viewers"))
        .select(*key_cols, cohort_size.alias("cohort_size"), "returning_viewers")
        .withColumn("retention", F.col("returning_viewers") / F.col("cohort_size"))
    )


def compute_daily_reach(views: DataFrame) -> DataFrame:
    """Compute viewers, new viewers and cumulative reach per show and day."""
    is_new = F.col("period") == F.col("first")
    cumulative_window = Window.partitionBy("show_id").orderBy("play_day")
    return (
        _get_active_periods(views, day_of("playback_start"))
        .groupBy("show_id", F.col("period").alias("play_day"))
        .agg(F.count("*").alias("viewers"), F.count_if(is_new).alias("new_viewers"))
        .withColumn("reach", F.sum("new_viewers").over(cumulative_window))
    )


def show_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per show, the share of each week's first-time viewers who return in later weeks."""
    return compute_cohort_retention(read_views(spark, data_dir))


def cumulative_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each show's daily viewers, first-time viewers and cumulative distinct viewers."""
    return compute_daily_reach(read_views(spark, data_dir))
