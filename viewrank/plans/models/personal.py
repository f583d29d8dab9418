"""Personalized recommendations from market popularity and item-based collaborative filtering."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewrank.functions.keys import GLOBAL
from viewrank.functions.payloads import DEFAULT_ITEM_LIMIT
from viewrank.functions.times import TimestampLike, timestamp_literal
from viewrank.operators.audience import count_viewers
from viewrank.operators.joins import join_lookup
from viewrank.operators.plays import explode_markets
from viewrank.operators.ranks import with_row_number, top_n
from viewrank.operators.tasks import repartition_by_size
from viewrank.plans.inputs import read_views
from viewrank.plans.models.training import DEFAULT_CUTOFF, write_report
from viewrank.plans.recommend.related import rank_shows_by_jaccard
from viewrank.plans.recommend.unseen import (
    build_device_profiles,
    select_top_unseen,
    get_seen_shows,
)
from viewrank.sources.scratch import materialize, new_scratch_path

# Pseudocounts that shrink a small market's shares towards the global shares, and a
# low-audience show's similarity weights towards 0.
MARKET_PRIOR_VIEWERS = 100
SHOW_PRIOR_VIEWERS = 20
# Weight of a device's viewing history relative to market popularity.
PERSONALIZATION_WEIGHT = 0.5
# Number of top shows per market whose support is joined early for pruning. Does not affect results.
CHART_HEAD = 200


def _build_smoothed_charts(views: DataFrame) -> DataFrame:
    """Assign each market's shows a `position` by `support`, their viewer count plus a `prior`."""
    counts = materialize(count_viewers(explode_markets(views), "market", "show_id"))
    global_counts = counts.filter(F.col("market") == GLOBAL)
    prior = (
        MARKET_PRIOR_VIEWERS
        * F.col("viewers")
        / global_counts.agg(F.sum("viewers")).scalar()
    )
    with_prior = counts.join(
        global_counts.select("show_id", prior.alias("prior")), "show_id"
    )
    with_support = with_prior.withColumn("support", F.col("viewers") + F.col("prior"))
    order = [F.desc("support"), "show_id"]
    return materialize(with_row_number(with_support, ["market"], order, "position"))


def _select_top_shows(charts: DataFrame) -> DataFrame:
    """Return each market's top `CHART_HEAD` shows by `support`, which may be the prior alone."""
    market_top = charts.filter(F.col("position") <= CHART_HEAD)
    positions = F.explode(F.sequence(F.lit(1), F.lit(CHART_HEAD))).alias("position")
    market_positions = market_top.filter(F.col("position") == 1).select(
        "market", positions
    )
    global_top = market_top.filter(F.col("market") == GLOBAL).select(
        "position", "show_id", "prior"
    )
    shows = (
        market_top.select("market", "show_id", "support")
        .union(
            market_positions.join(global_top, "position").select(
                "market", "show_id", "prior"
            )
        )
        .groupBy("market", "show_id")
        .agg(F.max("support").alias("support"))
    )
    return top_n(shows, ["market"], [F.desc("support"), "show_id"], CHART_HEAD).drop(
        "rank"
    )


def _score(support: Column) -> Column:
    share = support / (F.col("total") + MARKET_PRIOR_VIEWERS)
    return share + PERSONALIZATION_WEIGHT * F.col("pull") / F.col("history")


class ItemNeighbourhoodRecommender:
    """An item-neighbourhood recommender on top of each market's smoothed popularity.

    A show's score is a weighted sum of its share of the device's market and its mean similarity
    (`pull`) to the device's watched shows. Each watched show contributes only to its `neighbours`
    most similar shows.
    """

    def __init__(self, views: DataFrame, neighbours: int):
        self.seen = get_seen_shows(views)
        self.devices = build_device_profiles(views, self.seen)
        self.charts = _build_smoothed_charts(views)
        self.global_chart = materialize(self.charts.filter(F.col("market") == GLOBAL))

        similarity = F.col("shared_viewers") / (F.col("viewers") + SHOW_PRIOR_VIEWERS)
        nearest = rank_shows_by_jaccard(self.seen, neighbours).join(
            self.global_chart, "show_id"
        )
        edge = F.struct("other_show_id", similarity.alias("pull"))
        edges = nearest.groupBy("show_id").agg(F.collect_list(edge).alias("links"))
        self.neighbours = materialize(
            edges.select("show_id", "links.other_show_id", "links.pull")
        )

    def popular(self, limit: int) -> DataFrame:
        """Return the popularity baseline: each device's top unseen shows in the global chart."""
        global_devices = self.devices.withColumn("market", F.lit(GLOBAL))
        return select_top_unseen(global_devices, self.seen, self.global_chart, limit)

    def recommend(self, baseline: DataFrame, limit: int) -> DataFrame:
        """Return each device's top `limit` unseen shows, equivalent to scoring every show.

        A show with zero similarity can only qualify if it is among the device's top unseen shows
        in its market's chart or in the global chart. `baseline` supplies the latter.
        """
        market_top = select_top_unseen(self.devices, self.seen, self.charts, limit)
        chart_candidates = market_top.select("device_id", "show_id").union(
            baseline.select("device_id", "show_id")
        )
        scored = self._scored(
            self.contenders(self._candidates(materialize(chart_candidates)), limit)
        )
        ranked = top_n(scored, ["device_id"], [F.desc("score"), "show_id"], limit)
        return ranked.select("device_id", "rank", "show_id", "score")

    def _candidates(self, chart_candidates: DataFrame) -> DataFrame:
        """Combine `chart_candidates` with unseen neighbours of watched shows, summing their `pull`.

        Neighbours are shuffled as one array per watched show. A null `pull` marks the watched
        show itself so that it can be filtered out.
        """
        seen_with_neighbours = join_lookup(
            self.seen, self.neighbours, ["show_id"], "left", spread_by=["device_id"]
        )
        combined = seen_with_neighbours.unionByName(
            chart_candidates.withColumn("own", F.lit(0.0)), allowMissingColumns=True
        )
        self_edge = F.array(
            F.struct(
                F.col("show_id").alias("other_show_id"), F.col("own").alias("pull")
            )
        )
        edges = F.coalesce(
            F.concat(self_edge, F.arrays_zip("other_show_id", "pull")), self_edge
        )
        return (
            repartition_by_size(combined, "device_id", growth=16)
            .select("device_id", F.inline(edges).alias("show_id", "pull"))
            .groupBy("device_id", "show_id")
            .agg(
                F.sum("pull").alias("pull"),
                F.every(F.col("pull").isNotNull()).alias("unseen"),
            )
            .filter("unseen")
            .drop("unseen")
        )

    def contenders(self, candidates: DataFrame, limit: int) -> DataFrame:
        """Join device profiles and prune candidates that cannot reach their device's top `limit`.

        The minimum support among a market's top `CHART_HEAD` shows is an upper bound for all its
        other shows. If `limit` candidates are guaranteed to outscore a show even at that bound,
        its exact support is not needed.
        """
        top_shows = materialize(_select_top_shows(self.charts))
        totals = self.charts.groupBy("market").agg(F.sum("viewers").alias("total"))
        support_bounds = top_shows.groupBy("market").agg(
            F.min("support").alias("ceiling")
        )
        market_stats = materialize(totals.join(support_bounds, "market"))
        rows = candidates.join(self.devices.hint("shuffle_hash"), "device_id")
        for lookup, join_keys in (
            (market_stats, ["market"]),
            (top_shows, ["market", "show_id"]),
        ):
            rows = join_lookup(rows, lookup, join_keys, "left", spread_by=["device_id"])
        lower_bound_window = Window.partitionBy("device_id").orderBy(F.desc("at_least"))
        running_window = lower_bound_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        upper_bound = _score(F.coalesce("support", "ceiling"))
        return (
            rows.withColumn("at_least", _score(F.zeroifnull("support")))
            .withColumn(
                "bar", F.nth_value("at_least", max(limit, 1)).over(running_window)
            )
            .filter(F.col("bar").isNull() | (upper_bound >= F.col("bar")))
            .drop("support", "ceiling", "at_least", "bar")
        )

    def _scored(self, rows: DataFrame) -> DataFrame:
        lookups = {
            ("market", "show_id"): self.charts.select("market", "show_id", "support"),
            ("show_id",): self.global_chart.select("show_id", "prior"),
        }
        for join_keys, lookup in lookups.items():
            rows = join_lookup(
                rows, lookup, join_keys, "left", spread_by=["device_id", "show_id"]
            )
        return rows.withColumn("score", _score(F.coalesce("support", "prior")))

    def hit_rates(
        self, test_views: DataFrame, **recommendations: DataFrame
    ) -> DataFrame:
        """Compute each list's hit rate over known devices that later watched an unseen show."""
        join_keys = ["device_id", "show_id"]
        test_pairs = (
            test_views.select(join_keys)
            .distinct()
            .join(self.seen, join_keys, "left_anti")
        )
        for lookup, key in (
            (self.devices, "device_id"),
            (self.global_chart, "show_id"),
        ):
            test_pairs = join_lookup(
                test_pairs, lookup.select(key), [key], "left_semi", spread_by=join_keys
            )
        for name, recs in recommendations.items():
            test_pairs = test_pairs.join(
                recs.select(*join_keys, F.lit(1).alias(name)), join_keys, "left"
            )
        hits = test_pairs.groupBy("device_id").agg(
            *[F.max(name).alias(name) for name in recommendations]
        )
        rates = [
            F.avg(F.zeroifnull(name)).alias(f"{name}_hit_rate")
            for name in recommendations
        ]
        return hits.agg(F.count("*").alias("test_devices"), *rates)


def personal_recommendations(
    spark: SparkSession,
    data_dir: str,
    cutoff: TimestampLike = DEFAULT_CUTOFF,
    limit: int = DEFAULT_ITEM_LIMIT,
    output_dir: str | None = None,
    neighbours: int = 20,
) -> DataFrame:
    """Recommend unseen shows to every device and report the hit rate against a popularity baseline.

    `neighbours` is the k of the nearest-neighbour model: the number of similar shows kept per show.
    """
    views = read_views(spark, data_dir)
    is_train = F.col("playback_start") < timestamp_literal(cutoff)
    model = ItemNeighbourhoodRecommender(views.filter(is_train), neighbours)
    baseline = materialize(model.popular(limit).select("device_id", "show_id"))
    recommendations = materialize(model.recommend(baseline, limit))
    metrics = model.hit_rates(
        views.filter(~is_train), model=recommendations, popularity=baseline
    )
    write_report(metrics, output_dir or new_scratch_path(spark, "personal"))
    return recommendations
