"""Market-level viewing preferences: lift, similarity and a backtest of local and global lists."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank.functions.keys import GLOBAL
from viewrank.functions.payloads import DEFAULT_ITEM_LIMIT
from viewrank.functions.times import week_of
from viewrank.operators.audience import count_viewers
from viewrank.operators.joins import join_lookup
from viewrank.operators.plays import explode_markets
from viewrank.operators.ranks import top_n
from viewrank.operators.similarity import cosine, find_similar_items
from viewrank.plans.inputs import read_views
from viewrank.sources.scratch import materialize

MIN_LOCAL_VIEWERS = 3


def _filter_known_markets(views: DataFrame) -> DataFrame:
    return views.filter(F.col("dma_id") != 0)


def _exact_product(a: str, b: str) -> Column:
    return F.col(a).cast("decimal(19,0)") * F.col(b)


def rank_shows_by_lift(views: DataFrame, limit: int = DEFAULT_ITEM_LIMIT) -> DataFrame:
    """Rank each market's over-indexing shows by lift: local device share over global share."""
    # A null show_id is the all-shows total, so one pass counts devices for all four grouping sets.
    expanded_views = explode_markets(views).withColumn(
        "show_id", F.explode(F.array("show_id", F.lit(None)))
    )
    viewer_counts = materialize(count_viewers(expanded_views, "market", "show_id"))
    is_global = F.col("market") == GLOBAL
    is_total = F.col("show_id").isNull()

    def select_counts(condition: Column, count_name: str, *keys: str) -> DataFrame:
        return viewer_counts.filter(condition).select(
            *keys, F.col("viewers").alias(count_name)
        )

    local_counts = select_counts(
        ~is_global & ~is_total, "market_viewers", "market", "show_id"
    )
    global_counts = select_counts(is_global & ~is_total, "global_viewers", "show_id")
    market_totals = select_counts(~is_global & is_total, "market_devices", "market")
    candidates = local_counts.filter(F.col("market_viewers") >= MIN_LOCAL_VIEWERS).join(
        global_counts, "show_id"
    )
    observed = _exact_product("market_viewers", "all_devices")
    expected = _exact_product("global_viewers", "market_devices")
    # Within a market, this ratio sorts in the same order as lift and preserves exact ties.
    local_share = F.col("market_viewers") / F.col("global_viewers")
    scored = (
        join_lookup(candidates, market_totals, ["market"], spread_by=["show_id"])
        .withColumn(
            "all_devices", select_counts(is_global & is_total, "all_devices").scalar()
        )
        .filter(observed > expected)
        .withColumn("lift", observed.cast("double") / expected.cast("double"))
        .withColumn("dma_id", F.col("market").cast("bigint"))
    )
    sort_order = [local_share.desc(), F.desc("market_viewers"), "show_id"]
    ranked = top_n(scored, ["dma_id"], sort_order, limit)
    return ranked.select(
        "dma_id", "rank", "show_id", "market_viewers", "global_viewers", "lift"
    )


def find_similar_markets(views: DataFrame, limit: int = 5) -> DataFrame:
    """Find each market's nearest neighbours by cosine similarity of per-show viewer counts."""
    viewer_counts = count_viewers(_filter_known_markets(views), "dma_id", "show_id")
    vectors = viewer_counts.toDF("item", "feature", "weight")
    neighbours = find_similar_items(vectors, cosine, limit, decimals=9)
    return neighbours.toDF("dma_id", "rank", "other_dma_id", "shared_shows", "cosine")


def backtest_lists(views: DataFrame, limit: int = DEFAULT_ITEM_LIMIT) -> DataFrame:
    """Compute device hit rates per week and market for the prior week's local and global lists."""
    weekly_views = views.withColumn("week_start", week_of("playback_start"))
    viewer_counts = count_viewers(
        explode_markets(weekly_views), "week_start", "market", "show_id"
    )
    previous_lists = materialize(
        top_n(
            viewer_counts,
            ["week_start", "market"],
            [F.desc("viewers"), "show_id"],
            limit,
        ).select(
            F.date_add("week_start", 7).alias("week_start"),
            F.col("market").try_cast("bigint").alias("dma_id"),
            "show_id",
        )
    )

    def flag_hits(df: DataFrame, listed_shows: DataFrame, flag_name: str) -> DataFrame:
        lookup = listed_shows.withColumn(flag_name, F.lit(True))
        return join_lookup(
            df, lookup, listed_shows.columns, "left", spread_by=["device_id"]
        )

    flagged = flag_hits(
        _filter_known_markets(weekly_views),
        _filter_known_markets(previous_lists),
        "local",
    )
    flagged = flag_hits(
        flagged,
        previous_lists.filter(F.col("dma_id").isNull()).drop("dma_id"),
        "national",
    )
    return (
        flagged.groupBy("week_start", "dma_id", "device_id")
        .agg(F.max("local").alias("local"), F.max("national").alias("national"))
        .groupBy("week_start", "dma_id")
        .agg(
            F.count("*").alias("devices"),
            F.count("local").alias("market_hits"),
            F.count("national").alias("global_hits"),
        )
        .withColumn("market_hit_rate", F.col("market_hits") / F.col("devices"))
        .withColumn("global_hit_rate", F.col("global_hits") / F.col("devices"))
    )


def local_favourites(
    spark: SparkSession, data_dir: str, limit: int = DEFAULT_ITEM_LIMIT
) -> DataFrame:
    """List the shows in each market with the highest lift over their global popularity."""
    return rank_shows_by_lift(read_views(spark, data_dir), limit)


def similar_markets(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """List the markets whose viewing is most similar to each market's, for reuse of their lists."""
    return find_similar_markets(read_views(spark, data_dir), limit)


def popularity_backtest(
    spark: SparkSession, data_dir: str, limit: int = DEFAULT_ITEM_LIMIT
) -> DataFrame:
    """Backtest whether the prior week's local or global list better predicts a market's viewing."""
    return backtest_lists(read_views(spark, data_dir), limit)
