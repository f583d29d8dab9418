"""Rolling-window charts for every day with at least one play."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank.functions.payloads import DEFAULT_ITEM_LIMIT
from viewrank.functions.times import day_of, end_of_day, start_of_day
from viewrank.operators.audience import (
    METRIC_COLUMNS,
    compute_audience_metrics_by_period,
)
from viewrank.operators.plays import SHOW_COLUMNS, applicable_markets
from viewrank.operators.ranks import ranking_order, top_n
from viewrank.plans.inputs import read_plays
from viewrank.sources.scratch import materialize


def build_rolling_charts(
    plays: DataFrame, days: int = 7, limit: int = DEFAULT_ITEM_LIMIT
) -> DataFrame:
    """Return the top shows per market over the `days` days ending at 23:59:59 on each `end_day`."""
    end_days = (
        plays.select(day_of("playback_start").alias("end_day")).dropna().distinct()
    )
    periods = end_days.select(
        start_of_day(F.date_sub("end_day", days - 1)).alias("period_start"),
        end_of_day("end_day").alias("period_end"),
    )
    market_plays = plays.withColumn("market", applicable_markets())
    metrics = compute_audience_metrics_by_period(
        market_plays, materialize(periods), ["market", *SHOW_COLUMNS]
    )
    ranked = top_n(metrics, ["period_end", "market"], ranking_order(), limit)
    return ranked.select(
        day_of("period_end").alias("end_day"),
        "market",
        "rank",
        *SHOW_COLUMNS,
        *METRIC_COLUMNS
    )


def rolling_week_top_shows(
    spark: SparkSession, data_dir: str, days: int = 7, limit: int = DEFAULT_ITEM_LIMIT
) -> DataFrame:
    """List the top shows of the trailing week for each day, per market and globally."""
    return build_rolling_charts(read_plays(spark, data_dir), days, limit)
