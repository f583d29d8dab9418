"""Recency-weighted popularity: trending shows and time-decayed scores."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewrank.functions.payloads import DEFAULT_ITEM_LIMIT
from viewrank.functions.times import TimestampLike, day_of, timestamp_literal
from viewrank.operators.audience import count_viewers
from viewrank.operators.plays import explode_markets
from viewrank.operators.ranks import top_n
from viewrank.plans.inputs import read_views

BASELINE_DAYS = 7
# Additive smoothing for the growth ratio, in viewers per day, so tiny audiences do not dominate.
DAMPING_VIEWERS = 5
MIN_TRENDING_VIEWERS = 2


def rank_trending_shows(views: DataFrame, limit: int = DEFAULT_ITEM_LIMIT) -> DataFrame:
    """Rank each day's shows by viewer growth over their daily mean for the previous seven days."""
    baseline_window = (
        Window.partitionBy("show_id")
        .orderBy(F.unix_date("play_day"))
        .rangeBetween(-BASELINE_DAYS, -1)
    )
    damping = BASELINE_DAYS * DAMPING_VIEWERS
    growth = (BASELINE_DAYS * F.col("viewers") + damping) / (
        F.col("prior_viewers") + damping
    )
    trending = (
        count_viewers(views, "show_id", day_of("playback_start").alias("play_day"))
        .withColumn(
            "prior_viewers", F.zeroifnull(F.sum("viewers").over(baseline_window))
        )
        .withColumn("growth", growth)
        .filter((F.col("viewers") >= MIN_TRENDING_VIEWERS) & (F.col("growth") > 1))
    )
    ranked = top_n(trending, ["play_day"], [F.desc("growth"), "show_id"], limit)
    return ranked.select(
        "play_day", "rank", "show_id", "viewers", "prior_viewers", "growth"
    )


def compute_decayed_scores(
    views: DataFrame, as_of: TimestampLike, half_life_days: float = 7
) -> DataFrame:
    """Score shows per market, decaying each viewer's weight by days from last view to `as_of`."""
    as_of_day = day_of(timestamp_literal(as_of))
    play_day = day_of("playback_start")
    weight = F.pow(0.5, F.col("age") / half_life_days)
    return (
        explode_markets(views.filter(play_day <= as_of_day))
        .groupBy("market", "show_id", "device_id")
        .agg(F.min(F.datediff(as_of_day, play_day)).alias("age"))
        .groupBy("market", "show_id")
        .agg(F.count("*").alias("viewers"), F.sum(weight).alias("score"))
    )


def trending_shows(
    spark: SparkSession, data_dir: str, limit: int = DEFAULT_ITEM_LIMIT
) -> DataFrame:
    """List each day's shows with the highest audience growth over the previous seven days."""
    return rank_trending_shows(read_views(spark, data_dir), limit)


def decayed_popularity(
    spark: SparkSession,
    data_dir: str,
    as_of: TimestampLike = "2024-02-11",
    half_life_days: float = 7,
) -> DataFrame:
    """Score shows by exponentially decayed viewer counts, avoiding a reset at each week boundary."""
    return compute_decayed_scores(read_views(spark, data_dir), as_of, half_life_days)
