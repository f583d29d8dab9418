"""Monday-to-Sunday charts per market and globally, computed in a single pass over the log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank.functions.payloads import DEFAULT_ITEM_LIMIT
from viewrank.operators.audience import (
    METRIC_COLUMNS,
    compute_audience_metrics_by_market,
    count_viewers,
)
from viewrank.operators.plays import SHOW_COLUMNS, explode_markets, with_week_start
from viewrank.operators.ranks import ranking_order, top_n
from viewrank.plans.inputs import read_plays
from viewrank.sources.scratch import materialize

CHART_KEYS = ("week_start", "market")


def compute_weekly_metrics(plays: DataFrame) -> DataFrame:
    """Compute each show's viewers, sessions and minutes per week and market."""
    metrics = compute_audience_metrics_by_market(
        with_week_start(plays), ["week_start", *SHOW_COLUMNS]
    )
    return metrics.select(*CHART_KEYS, *SHOW_COLUMNS, *METRIC_COLUMNS)


def rank_weekly_metrics(
    metrics: DataFrame, limit: int = DEFAULT_ITEM_LIMIT
) -> DataFrame:
    """Return the top `limit` rows of `compute_weekly_metrics` output per week and market."""
    ranked = top_n(metrics, CHART_KEYS, ranking_order(), limit)
    return ranked.select(*CHART_KEYS, "rank", *SHOW_COLUMNS, *METRIC_COLUMNS)


def build_weekly_charts(plays: DataFrame, limit: int = DEFAULT_ITEM_LIMIT) -> DataFrame:
    """Build the same charts as `rank_weekly_metrics` at lower cost, with viewer counts only."""
    viewer_counts = count_viewers(
        explode_markets(with_week_start(plays)), *CHART_KEYS, *SHOW_COLUMNS
    )
    return top_n(viewer_counts, CHART_KEYS, ranking_order(), limit)


def compute_chart_movement(charts: DataFrame) -> DataFrame:
    """Compute week-over-week rank movement for weeks that have a chart in any market."""
    charts = materialize(charts.select(*CHART_KEYS, *SHOW_COLUMNS, "rank"))
    previous_charts = (
        charts.withColumn("week_start", F.date_add("week_start", 7))
        .withColumnRenamed("rank", "previous_rank")
        .join(charts.select("week_start").distinct(), "week_start", "left_semi")
    )
    rank = F.col("rank")
    previous_rank = F.col("previous_rank")
    movement = (
        F.when(previous_rank.isNull(), "entered")
        .when(rank.isNull(), "left")
        .when(rank < previous_rank, "up")
        .when(rank > previous_rank, "down")
        .otherwise("same")
    )
    return (
        charts.unionByName(previous_charts, allowMissingColumns=True)
        .groupBy(*CHART_KEYS, *SHOW_COLUMNS)
        .agg(F.max(rank).alias("rank"), F.max(previous_rank).alias("previous_rank"))
        .withColumn("movement", movement)
    )


def market_and_global_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each show's weekly viewers, sessions and minutes, per market and globally."""
    return compute_weekly_metrics(read_plays(spark, data_dir))


def weekly_top_shows(
    spark: SparkSession, data_dir: str, limit: int = DEFAULT_ITEM_LIMIT
) -> DataFrame:
    """List each week's most watched shows, per market and globally."""
    return rank_weekly_metrics(
        compute_weekly_metrics(read_plays(spark, data_dir)), limit
    )


def weekly_rank_movement(
    spark: SparkSession, data_dir: str, limit: int = DEFAULT_ITEM_LIMIT
) -> DataFrame:
    """Report whether each show entered, left, rose, fell or held its rank on each weekly chart."""
    return compute_chart_movement(
        build_weekly_charts(read_plays(spark, data_dir), limit)
    )
