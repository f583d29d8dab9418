"""The most watched shows for a single period and market."""

from pyspark.sql import DataFrame, SparkSession

from viewrank.functions.payloads import DEFAULT_ITEM_LIMIT
from viewrank.functions.times import TimestampLike
from viewrank.operators.audience import METRIC_COLUMNS, compute_audience_metrics
from viewrank.operators.plays import SHOW_COLUMNS, filter_market, filter_period
from viewrank.operators.ranks import ranking_order, top_n
from viewrank.plans.inputs import read_plays


def rank_shows(
    plays: DataFrame,
    start: TimestampLike,
    end: TimestampLike,
    dma_id: int | None = None,
    limit: int = DEFAULT_ITEM_LIMIT,
) -> DataFrame:
    """Return the top `limit` shows by distinct viewers between `start` and `end`.

    Both bounds are inclusive, and a date without a time means 00:00:00 on that day. A `dma_id` of
    None or 0 disables the market filter. An unparseable bound or negative limit raises ValueError.
    """
    filtered_plays = filter_market(filter_period(plays, start, end), dma_id)
    ranked = top_n(
        compute_audience_metrics(filtered_plays, SHOW_COLUMNS),
        [],
        ranking_order(),
        limit,
    )
    return ranked.select("show_title", "show_id", *METRIC_COLUMNS, "rank")


def show_popularity(
    spark: SparkSession,
    data_dir: str,
    start: TimestampLike = "2024-01-01 00:00:00",
    end: TimestampLike = "2024-01-07 23:59:59",
    dma_id: int | None = None,
    limit: int = DEFAULT_ITEM_LIMIT,
) -> DataFrame:
    """Rank shows by distinct viewers for one period and market, excluding internal traffic."""
    return rank_shows(read_plays(spark, data_dir), start, end, dma_id, limit)
