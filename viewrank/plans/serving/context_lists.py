"""Responses to device-context requests, with one list of popular shows per item type."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank.functions.columns import collect_ordered
from viewrank.functions.keys import market_token
from viewrank.functions.payloads import DEFAULT_ITEM_LIMIT, ITEM_TYPES
from viewrank.functions.times import week_of
from viewrank.operators.audience import count_viewers
from viewrank.operators.joins import join_lookup
from viewrank.operators.plays import explode_markets, with_week_start
from viewrank.operators.ranks import top_n
from viewrank.plans.inputs import read_plays
from viewrank.plans.ranking.weekly import CHART_KEYS
from viewrank.sources.files import read_table
from viewrank.sources.scratch import materialize

TYPED_SHOW_KEYS = ("item_type", "show_id")


def filter_typed_plays(plays: DataFrame) -> DataFrame:
    """Keep plays with a supported `item_type` and a non-null `show_id`."""
    return plays.filter(
        F.col("item_type").isin(*ITEM_TYPES) & F.col("show_id").isNotNull()
    )


def build_charts_by_type(
    plays: DataFrame, limit: int = DEFAULT_ITEM_LIMIT
) -> DataFrame:
    """Return the most watched shows per week, market and `item_type`."""
    viewer_counts = count_viewers(
        explode_markets(with_week_start(filter_typed_plays(plays))),
        *CHART_KEYS,
        *TYPED_SHOW_KEYS,
    )
    return top_n(
        viewer_counts, [*CHART_KEYS, "item_type"], [F.desc("viewers"), "show_id"], limit
    )


def build_context_lists(
    plays: DataFrame, requests: DataFrame, limit: int = DEFAULT_ITEM_LIMIT
) -> DataFrame:
    """Return the lists for each request's market from the last complete week before the request."""
    pivot_aggs = [
        F.first(
            F.when(F.col("item_type") == item_type, F.col("show_ids")), ignorenulls=True
        ).alias(item_type)
        for item_type in ITEM_TYPES
    ]
    lists = (
        build_charts_by_type(plays, limit)
        .groupBy(*CHART_KEYS, "item_type")
        .agg(collect_ordered("show_id", "rank").alias("show_ids"))
        .groupBy(*CHART_KEYS)
        .agg(*pivot_aggs)
    )
    request_keys = requests.select(
        "request_id",
        F.date_sub(week_of("requested_at"), 7).alias("week_start"),
        market_token("dma_id").alias("market"),
    )
    responses = join_lookup(
        request_keys, materialize(lists), CHART_KEYS, "left", spread_by=["request_id"]
    )
    return responses.select(
        "request_id",
        *[
            F.coalesce(item_type, F.array()).alias(f"{item_type}s")
            for item_type in ITEM_TYPES
        ],
    )


def five_list_response(
    spark: SparkSession, data_dir: str, limit: int = DEFAULT_ITEM_LIMIT
) -> DataFrame:
    """Return the popular channels, shows, VODs, clips and live events for each context request."""
    requests = read_table(spark, data_dir, "context_requests")
    return build_context_lists(
        read_plays(spark, data_dir, TYPED_SHOW_KEYS), requests, limit
    )
