"""Show lineups selected for unique device reach using greedy maximum coverage."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewrank.functions.payloads import DEFAULT_ITEM_LIMIT
from viewrank.operators.joins import join_lookup
from viewrank.operators.plays import explode_markets
from viewrank.operators.ranks import top_n
from viewrank.plans.inputs import read_views
from viewrank.sources.scratch import materialize

VIEWER_KEYS = ("market", "device_id")


def _select_best_show_per_market(audience: DataFrame, pick_number: int) -> DataFrame:
    marginal_gains = audience.groupBy("market", "show_id").agg(
        F.count("*").alias("new_viewers")
    )
    best_shows = top_n(
        marginal_gains, ["market"], [F.desc("new_viewers"), "show_id"], 1
    )
    return best_shows.select(
        "market", F.lit(pick_number).alias("pick"), "show_id", "new_viewers"
    )


def _filter_unreached_viewers(audience: DataFrame, lineups: DataFrame) -> DataFrame:
    joined = join_lookup(
        audience, lineups, ["market", "show_id"], "left", spread_by=["device_id"]
    )
    is_reached = F.count("pick").over(Window.partitionBy(*VIEWER_KEYS)) > 0
    return joined.withColumn("reached", is_reached).filter(~F.col("reached"))


def build_greedy_lineups(
    views: DataFrame, length: int = DEFAULT_ITEM_LIMIT
) -> DataFrame:
    """Greedily select up to `length` shows per market, each adding the most unreached devices.

    Each iteration handles all markets at once. The audience is partitioned by device once, so an
    iteration shuffles only per-show counts. If an executor is lost, the cached partitions are
    recomputed from the materialized copy.
    """
    if length < 1:
        raise ValueError(f"a lineup has at least one show, got {length}")
    distinct_views = materialize(
        explode_markets(views).select(*VIEWER_KEYS, "show_id").distinct()
    )
    audience = (
        distinct_views.repartition(*VIEWER_KEYS)
        .sortWithinPartitions(*VIEWER_KEYS)
        .persist()
    )
    try:
        lineups = materialize(_select_best_show_per_market(audience, 1))
        for pick_number in range(2, length + 1):
            lineups = materialize(
                lineups.union(
                    _select_best_show_per_market(
                        _filter_unreached_viewers(audience, lineups), pick_number
                    )
                )
            )
    finally:
        audience.unpersist()
    cumulative_window = Window.partitionBy("market").orderBy("pick")
    return lineups.withColumn("reach", F.sum("new_viewers").over(cumulative_window))


def widest_reach_lineup(
    spark: SparkSession, data_dir: str, length: int = DEFAULT_ITEM_LIMIT
) -> DataFrame:
    """Greedily select shows to maximize combined device reach, per market and globally."""
    return build_greedy_lineups(read_views(spark, data_dir), length)
