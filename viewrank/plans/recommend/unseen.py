"""Popular shows that a device has not watched yet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank.functions.keys import market_token, normalize_market_id
from viewrank.functions.payloads import DEFAULT_ITEM_LIMIT
from viewrank.functions.times import day_of
from viewrank.operators.audience import count_viewers
from viewrank.operators.joins import join_lookup
from viewrank.operators.plays import explode_markets
from viewrank.operators.ranks import with_row_number, top_n
from viewrank.plans.inputs import read_views
from viewrank.sources.scratch import materialize


def get_seen_shows(views: DataFrame) -> DataFrame:
    """Return the distinct shows watched by each device."""
    return materialize(views.select("device_id", "show_id").distinct())


def build_device_profiles(views: DataFrame, seen_shows: DataFrame) -> DataFrame:
    """Return each device's home `market` and its number of watched shows as `history`.

    The home market is the one with the most viewing days, or 'global' if no market is known.
    """
    active_days = views.groupBy(
        "device_id", normalize_market_id("dma_id").alias("dma_id")
    ).agg(F.count_distinct(day_of("playback_start")).alias("days"))
    home_dmas = top_n(
        active_days,
        ["device_id"],
        [F.col("dma_id").isNull(), F.desc("days"), "dma_id"],
        1,
    )
    seen_counts = seen_shows.groupBy("device_id").agg(F.count("*").alias("history"))
    home_markets = home_dmas.select("device_id", market_token("dma_id").alias("market"))
    return materialize(home_markets.join(seen_counts, "device_id"))


def build_all_time_charts(views: DataFrame) -> DataFrame:
    """Assign every show a `position` by all-time `viewers`, per market and globally."""
    viewer_counts = materialize(
        count_viewers(explode_markets(views), "market", "show_id")
    )
    return materialize(
        with_row_number(
            viewer_counts, ["market"], [F.desc("viewers"), "show_id"], "position"
        )
    )


def select_top_unseen(
    devices: DataFrame, seen_shows: DataFrame, charts: DataFrame, limit: int
) -> DataFrame:
    """Return the top `limit` shows on each device's market chart, excluding its `seen_shows`.

    A device that has seen n shows needs only the first n + `limit` positions, so the cost scales
    with viewing history rather than devices times shows. Seen positions are removed from that
    range before it is exploded into rows.
    """
    max_position = F.col("history") + limit
    candidates = materialize(
        charts.filter(F.col("position") <= devices.agg(F.max(max_position)).scalar())
    )
    device_shows = devices.join(seen_shows, "device_id", "left")
    seen_positions = join_lookup(
        device_shows, candidates, ["market", "show_id"], "left", spread_by=["device_id"]
    )
    unseen_positions = F.slice(
        F.array_except(F.sequence(F.lit(1), max_position), "taken"), 1, limit
    )
    lookup_keys = (
        seen_positions.groupBy("device_id", "market", "history")
        .agg(F.collect_list("position").alias("taken"))
        .select("device_id", "market", F.explode(unseen_positions).alias("position"))
        # Prevent a broadcast: the optimizer underestimates this side as one row per device.
        .hint("merge")
    )
    unseen_shows = join_lookup(
        lookup_keys, candidates, ["market", "position"], spread_by=["device_id"]
    )
    return top_n(unseen_shows, ["device_id"], ["position"], limit)


def recommend_popular_unseen(
    views: DataFrame, limit: int = DEFAULT_ITEM_LIMIT
) -> DataFrame:
    """Return the top shows in each device's home market that it has not watched in any market."""
    seen_shows = get_seen_shows(views)
    recommendations = select_top_unseen(
        build_device_profiles(views, seen_shows),
        seen_shows,
        build_all_time_charts(views),
        limit,
    )
    return recommendations.select("device_id", "rank", "market", "show_id", "viewers")


def unseen_popular_shows(
    spark: SparkSession, data_dir: str, limit: int = DEFAULT_ITEM_LIMIT
) -> DataFrame:
    """Recommend the most popular unseen shows in each device's home market."""
    return recommend_popular_unseen(read_views(spark, data_dir), limit)
