"""Data quality reports on playback log rows that are filtered out, duplicated or late."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewrank.functions.columns import floor_divide
from viewrank.functions.durations import cast_duration, seconds_to_minutes
from viewrank.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    day_of,
    micros_between,
    seconds,
    start_of_day,
    week_of,
)
from viewrank.operators.joins import join_lookup
from viewrank.operators.plays import (
    SHOW_COLUMNS,
    filter_event_type,
    is_play,
    join_log,
    flag_internal_traffic,
)
from viewrank.operators.quantiles import compute_exact_quantiles
from viewrank.plans.inputs import VIEWING_TABLES, read_external_plays, read_tables
from viewrank.sources.files import read_table
from viewrank.sources.schemas import EVENT_COLUMNS
from viewrank.sources.scratch import materialize


def compute_filter_funnel(
    log: DataFrame, catalog: DataFrame, excluded_ips: DataFrame
) -> DataFrame:
    """Count log rows per day and outcome: the first filter that excludes them, or 'counted'."""
    catalog_ids = (
        catalog.select("content_id").distinct().withColumn("catalogued", F.lit(True))
    )
    outcome = (
        F.when(~is_play().eqNullSafe(True), "other_event")
        .when(F.col("playback_start").isNull(), "no_start")
        .when(F.col("internal"), "internal")
        .when(F.col("catalogued").isNull(), "uncatalogued")
        .when(F.col("device_id").isNull(), "no_device")
        .otherwise("counted")
    )
    daily_total = F.sum("log_rows").over(Window.partitionBy("play_day"))
    return (
        join_log(
            flag_internal_traffic(log, excluded_ips), catalog_ids, "content_id", "left"
        )
        .groupBy(day_of("playback_start").alias("play_day"), outcome.alias("outcome"))
        .agg(
            F.count("*").alias("log_rows"),
            F.count_distinct("device_id").alias("devices"),
        )
        .withColumn("day_share", F.col("log_rows") / daily_total)
    )


def find_uncatalogued_content(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return audience metrics for each content ID in `plays` that is missing from the catalogue."""
    plays_with_id = plays.filter(F.col("content_id").isNotNull())
    unmatched_plays = join_log(
        plays_with_id, catalog.select("content_id"), "content_id", "left_anti"
    )
    return unmatched_plays.groupBy("content_id").agg(
        F.count("*").alias("plays"),
        F.count_distinct("device_id").alias("viewers"),
        F.min("playback_start").alias("first_play"),
        F.max("playback_start").alias("last_play"),
        seconds_to_minutes(F.sum(cast_duration("playback_seconds"))).alias(
            "duration_minutes"
        ),
    )


def find_shows_inflated_by_duplicates(
    plays: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return raw and deduplicated totals for shows with duplicate events or catalogue rows."""
    duration = cast_duration("playback_seconds")
    deliveries = F.col("deliveries")
    content_totals = (
        plays.groupBy(*EVENT_COLUMNS)
        .agg(F.count("*").alias("deliveries"))
        .groupBy("content_id")
        .agg(
            F.sum(deliveries).alias("delivered"),
            F.count("*").alias("events"),
            F.sum(duration * deliveries).alias("delivered_seconds"),
            F.sum(duration).alias("event_seconds"),
        )
    )
    catalog_counts = catalog.groupBy("content_id", *SHOW_COLUMNS).agg(
        F.count("*").alias("copies")
    )
    raw_seconds = F.sum(F.col("delivered_seconds") * F.col("copies"))
    return (
        join_lookup(
            catalog_counts,
            materialize(content_totals),
            ["content_id"],
            spread_by=SHOW_COLUMNS,
        )
        .groupBy(*SHOW_COLUMNS)
        .agg(
            F.sum(F.col("delivered") * F.col("copies")).alias("raw_plays"),
            F.sum("events").alias("clean_plays"),
            F.zeroifnull(raw_seconds).cast("double").alias("raw_seconds"),
            F.zeroifnull(F.sum("event_seconds")).cast("double").alias("clean_seconds"),
        )
        .filter(F.col("raw_plays") > F.col("clean_plays"))
    )


def summarize_arrival_delays(log: DataFrame, grace_hours: int = 72) -> DataFrame:
    """Summarize load delays per week, counting plays loaded early, after close or after grace."""
    week = week_of("playback_start")
    loaded_at = F.col("loaded_at")
    week_close = start_of_day(F.date_add(week, 7))
    delay_seconds = floor_divide(
        micros_between("playback_start", loaded_at), MICROS_PER_SECOND
    )
    histogram = materialize(
        filter_event_type(log)
        .filter(F.col("playback_start").isNotNull())
        .groupBy(week.alias("week_start"), delay_seconds.alias("delay"))
        .agg(
            F.count("*").alias("plays"),
            F.count_if(loaded_at < F.col("playback_start")).alias("early_plays"),
            F.count_if(loaded_at >= week_close).alias("after_close"),
            F.count_if(loaded_at >= week_close + seconds(grace_hours * HOUR)).alias(
                "after_grace"
            ),
        )
    )
    count_columns = ("plays", "early_plays", "after_close", "after_grace")
    percentiles = {"delay_p50": 50, "delay_p99": 99}
    return (
        histogram.groupBy("week_start")
        .agg(
            *[F.sum(name).alias(name) for name in count_columns],
            F.max("delay").alias("delay_max")
        )
        .join(
            compute_exact_quantiles(
                histogram, ["week_start"], "delay", "plays", percentiles
            ),
            "week_start",
        )
        .select("week_start", *count_columns, *percentiles, "delay_max")
    )


def play_filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many log rows are counted each day and how many each filter drops."""
    return compute_filter_funnel(*read_tables(spark, data_dir, *VIEWING_TABLES))


def uncatalogued_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """List watched content that is missing from the catalogue and so excluded from all rankings."""
    catalog = read_table(spark, data_dir, "show_catalog")
    return find_uncatalogued_content(read_external_plays(spark, data_dir), catalog)


def repeat_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate log and catalogue rows inflate plays and watch time per show."""
    catalog = read_table(spark, data_dir, "show_catalog")
    return find_shows_inflated_by_duplicates(
        read_external_plays(spark, data_dir), catalog
    )


def late_arrival_profile(
    spark: SparkSession, data_dir: str, grace_hours: int = 72
) -> DataFrame:
    """Profile each week's late-arriving plays to determine when its ranking is final."""
    return summarize_arrival_delays(
        read_table(spark, data_dir, "playback_log"), grace_hours
    )
