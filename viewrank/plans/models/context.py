"""Train a model that ranks shows for a request based on its device, market and platform.

The features measure a show's viewing in the weeks before the request, from four signal sources:
all viewers, the platform, the market and the device itself. A logistic regression learns their
weights from earlier requests, labelled with what the device watched in the week of the request.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewrank.functions.keys import normalize_market_id
from viewrank.functions.payloads import DEFAULT_ITEM_LIMIT, ITEM_TYPES
from viewrank.functions.times import TimestampLike, day_of, timestamp_literal, week_of
from viewrank.operators.joins import join_lookup
from viewrank.operators.plays import filter_identified_rows
from viewrank.operators.ranks import top_n
from viewrank.operators.tasks import repartition_by_size
from viewrank.plans.inputs import read_plays
from viewrank.plans.models.positions import (
    is_training_request,
    fit_market_centres,
    market_model_table,
    predict_markets,
)
from viewrank.plans.models.training import (
    DEFAULT_CUTOFF,
    INTERCEPT,
    fit_logistic_weights,
    write_report,
)
from viewrank.plans.serving.context_lists import TYPED_SHOW_KEYS, filter_typed_plays
from viewrank.sources.files import read_table
from viewrank.sources.scratch import materialize, new_scratch_path
from viewrank.sources.tables import Table

# Requests with the same values in these columns get the same recommendations.
CONTEXT_COLUMNS = ("week_start", "platform_id", "dma_id", "device_id")
# The context columns shared by many devices.
NON_DEVICE_CONTEXT_COLUMNS = CONTEXT_COLUMNS[:-1]


class SignalSource(NamedTuple):
    """The join keys and lookback weeks that match viewing history to a request."""

    keys: tuple[str, ...]
    weeks_back: tuple[int, ...]


# Ordered from coarsest to finest; each source adds the next column of `CONTEXT_COLUMNS`.
FEATURE_SOURCES = {
    "everyone": SignalSource((), (1,)),
    "platform": SignalSource(("platform_id",), (1,)),
    "market": SignalSource(("dma_id",), (1,)),
    "device": SignalSource(("device_id",), (1, 2, 3, 4)),
}
# The features plus the label: what the device watched in the week of the request.
SIGNAL_SOURCES = {**FEATURE_SOURCES, "outcome": SignalSource(("device_id",), (0,))}


def _join(
    df: DataFrame, lookup: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    return join_lookup(df, lookup, keys, how, spread_by=df.columns)


class SignalTables:
    """Lookup tables of viewing days by show and request week, one for each of `SIGNAL_SOURCES`."""

    def __init__(self, plays: DataFrame):
        viewing_days = materialize(
            filter_identified_rows(filter_typed_plays(plays))
            .filter(F.col("item_type").isin(*ITEM_TYPES))
            .withColumn("week_start", week_of("playback_start"))
            .groupBy(*CONTEXT_COLUMNS, *TYPED_SHOW_KEYS)
            .agg(F.count_distinct(day_of("playback_start")).alias("days"))
        )
        self.tables = {}
        for name, source in SIGNAL_SOURCES.items():
            request_weeks = F.array(
                *[F.date_add("week_start", 7 * lag) for lag in source.weeks_back]
            )
            df = viewing_days.dropna(subset=self.keys(name))
            if len(source.weeks_back) > 1:
                df = repartition_by_size(
                    df,
                    *source.keys,
                    *TYPED_SHOW_KEYS,
                    growth=2 * len(source.weeks_back),
                )
            self.tables[name] = materialize(
                df.withColumn("week_start", F.explode(request_weeks))
                .groupBy(*self.keys(name), *TYPED_SHOW_KEYS)
                .agg(F.sum("days").alias(name))
            )

    @staticmethod
    def keys(source_name: str) -> list[str]:
        """Return the context columns used as join keys for a source's table."""
        return ["week_start", *SIGNAL_SOURCES[source_name].keys]

    def attach(self, df: DataFrame, source_names: Iterable[str]) -> DataFrame:
        """Left join the named signals onto (context, show) rows, filling missing values with 0."""
        for name in source_names:
            df = _join(
                df, self.tables[name], [*self.keys(name), *TYPED_SHOW_KEYS], "left"
            )
            df = df.withColumn(name, F.zeroifnull(name))
        return df

    def examples(self, contexts: DataFrame, per_source: int) -> DataFrame:
        """Build labelled training examples for each context.

        Candidates are all shows in the device's recent history plus each coarser source's top
        `per_source` shows per item type. Features and the `watched` label use the full tables.

        Identical examples with the same `NON_DEVICE_CONTEXT_COLUMNS` are collapsed into one row
        weighted by `copies`, so a candidate needs only one row for all devices that have not
        watched it.
        """
        contexts = materialize(contexts.select(*CONTEXT_COLUMNS).distinct())
        device_counts = materialize(
            contexts.groupBy(*NON_DEVICE_CONTEXT_COLUMNS).agg(
                F.count("*").alias("offered_to")
            )
        )
        device_sources = ["device", "outcome"]
        pair_keys = [*NON_DEVICE_CONTEXT_COLUMNS, *TYPED_SHOW_KEYS]
        shared_sources = [
            name for name in FEATURE_SOURCES if name not in device_sources
        ]
        candidate_dfs = []
        for name in shared_sources:
            keys = self.keys(name)
            order = [F.desc(name), "show_id"]
            top_shows = top_n(
                self.tables[name], [*keys, "item_type"], order, per_source
            )
            candidate_dfs.append(
                _join(device_counts, materialize(top_shows), keys).select(
                    *pair_keys, "offered_to"
                )
            )
        history, outcomes = (
            _join(contexts, self.tables[name], self.keys(name))
            for name in device_sources
        )
        pair_window = Window.partitionBy(pair_keys)
        device_count = F.col("offered_to")
        non_viewer_count = device_count - F.zeroifnull(
            F.sum("copies").over(pair_window)
        )
        weighted_df = (
            history.unionByName(outcomes, allowMissingColumns=True)
            .groupBy(*CONTEXT_COLUMNS, *TYPED_SHOW_KEYS)
            .agg(*[F.max(name).alias(name) for name in device_sources])
            .groupBy(*pair_keys, *device_sources)
            .agg(F.count("*").alias("copies"))
            .unionByName(
                reduce(DataFrame.union, candidate_dfs).distinct(),
                allowMissingColumns=True,
            )
            .withColumn("offered", F.count(device_count).over(pair_window) > 0)
            .withColumn("copies", F.coalesce("copies", non_viewer_count))
            .fillna(0, device_sources)
            .filter((F.col("offered") | (F.col("device") > 0)) & (F.col("copies") > 0))
        )
        features_df = self.attach(
            weighted_df.select(*pair_keys, *device_sources, "copies"), shared_sources
        )
        return features_df.withColumn("watched", F.col("outcome") > 0)


@dataclass(frozen=True)
class Ranker:
    """A logistic ranking model with an intercept and non-negative weights on log-scaled signals."""

    weights: Mapping[str, float]

    @classmethod
    def fit(cls, examples: DataFrame) -> "Ranker":
        """Fit the model, falling back to equal weights if either label class is missing."""
        sample_weight = F.sum("copies").alias("copies")
        training_df = materialize(
            examples.groupBy(*FEATURE_SOURCES, "watched").agg(sample_weight)
        )
        features = {name: F.log1p(name) for name in FEATURE_SOURCES}
        weights = fit_logistic_weights(
            training_df, features, F.col("watched"), non_negative=True
        )
        return cls(weights or {INTERCEPT: 0.0, **dict.fromkeys(FEATURE_SOURCES, 1.0)})

    def _log_odds(self, source_names: Iterable[str]) -> Column:
        terms = (F.log1p(name) * self.weights[name] for name in source_names)
        return sum(terms, F.lit(self.weights[INTERCEPT]))

    def rank(self, requests: DataFrame, signals: SignalTables, limit: int) -> DataFrame:
        """Return the top `limit` shows per request and item type, matching exhaustive scoring.

        A signal can only increase a score. After adding a source, the finer context's top shows
        therefore either have a signal from that source or are top shows of the coarser context.
        Shows without the new signal keep their log odds, so they need no further lookup.
        """
        keys, sources, top_shows = [], [], None

        def join_top_shows(df: DataFrame) -> DataFrame:
            return _join(
                df.withColumn("context", F.struct(*keys)), top_shows, ["context"]
            )

        for name in filter(self.weights.__contains__, FEATURE_SOURCES):
            finer_keys = list(dict.fromkeys([*keys, *signals.keys(name)]))
            contexts = requests.select(finer_keys).distinct()
            pair_keys = [*finer_keys, *TYPED_SHOW_KEYS]
            shows = _join(contexts, signals.tables[name], signals.keys(name))
            shows = signals.attach(shows, sources)
            sources = [*sources, name]
            group_keys = [*finer_keys, "item_type"]
            order = [F.desc("log_odds"), "show_id"]
            ranked = top_n(
                shows.withColumn("log_odds", self._log_odds(sources)),
                group_keys,
                order,
                limit,
            )
            if top_shows is not None:
                inherited = join_top_shows(contexts).select(*pair_keys, "log_odds")
                candidates = inherited.union(ranked.select(inherited.columns))
                by_show = repartition_by_size(
                    candidates, *finer_keys, growth=4
                ).groupBy(pair_keys)
                deduplicated = by_show.agg(F.max("log_odds").alias("log_odds"))
                ranked = top_n(deduplicated, group_keys, order, limit)
            keys = finer_keys
            context = F.struct(*keys).alias("context")
            top_shows = materialize(
                ranked.select(context, *TYPED_SHOW_KEYS, "rank", "log_odds")
            )
        return join_top_shows(requests).withColumn(
            "score", 1 / (1 + F.exp(-F.col("log_odds")))
        )


# Baseline: rank by market popularity and break ties by global popularity.
MARKET_BASELINE_RANKER = Ranker({INTERCEPT: 0.0, "everyone": 1e-12, "market": 1.0})


def ranker_table(spark: SparkSession, output_dir: str) -> Table:
    """Return the table that stores the ranker's weights in `output_dir`."""
    return Table(spark, f"{output_dir}/context_ranker", "name string, weight double")


def _compute_precision_at_1(signals: SignalTables, **rankings: DataFrame) -> DataFrame:
    """Compute the fraction of top-ranked shows that were watched, for each named ranking."""
    top_ranked_dfs = [
        ranking.filter(F.col("rank") == 1).select(
            *CONTEXT_COLUMNS, *TYPED_SHOW_KEYS, F.lit(name).alias("list")
        )
        for name, ranking in rankings.items()
    ]
    hit = (F.col("outcome") > 0).cast("int")
    precisions = [
        F.avg(F.when(F.col("list") == name, hit)).alias(f"{name}_precision")
        for name in rankings
    ]
    labelled = signals.attach(reduce(DataFrame.union, top_ranked_dfs), ["outcome"])
    return labelled.agg((F.count("*") / len(rankings)).alias("test_lists"), *precisions)


def _with_context(requests: DataFrame, centres: DataFrame) -> DataFrame:
    """Return each request's context columns, imputing a missing market from its coordinates."""
    market = F.coalesce(normalize_market_id("dma_id"), F.col("predicted_dma_id"))
    return materialize(
        predict_markets(requests, centres)
        .withColumns({"dma_id": market, "week_start": week_of("requested_at")})
        .select("request_id", *CONTEXT_COLUMNS)
    )


def _select_recommendation_columns(ranked: DataFrame) -> DataFrame:
    return ranked.select("request_id", "item_type", "rank", "show_id", "score")


def context_ranker(
    spark: SparkSession,
    data_dir: str,
    cutoff: TimestampLike = DEFAULT_CUTOFF,
    limit: int = DEFAULT_ITEM_LIMIT,
    output_dir: str | None = None,
    examples_per_source: int = 10,
) -> DataFrame:
    """Train a model to rank each item type by a request's device, location, market and platform.

    The model is trained on the weeks before `cutoff`, with `examples_per_source` limiting the
    training examples per context, and is saved for `rank_context_requests`. Returns the
    recommendations for the later requests, which form the test set.
    """
    output_dir = output_dir or new_scratch_path(spark, "context")
    raw_requests = read_table(spark, data_dir, "context_requests")
    centres_table = market_model_table(spark, output_dir)
    weights_table = ranker_table(spark, output_dir)
    centres_table.replace(
        fit_market_centres(raw_requests.filter(is_training_request(cutoff)))
    )
    requests = _with_context(raw_requests, centres_table.read())
    signals = SignalTables(read_plays(spark, data_dir, TYPED_SHOW_KEYS))

    is_training = F.col("week_start") < week_of(timestamp_literal(cutoff))
    contexts = requests.filter(is_training).select(*CONTEXT_COLUMNS).distinct()
    ranker = Ranker.fit(signals.examples(contexts, examples_per_source))
    weights_table.replace(
        spark.createDataFrame(list(ranker.weights.items()), weights_table.schema)
    )

    test_df = requests.filter(~is_training)
    ranked = ranker.rank(test_df, signals, limit)
    baseline = MARKET_BASELINE_RANKER.rank(test_df, signals, 1)
    write_report(
        _compute_precision_at_1(signals, model=ranked, popularity=baseline), output_dir
    )
    return _select_recommendation_columns(ranked)


def rank_context_requests(
    spark: SparkSession, data_dir: str, model_dir: str, limit: int = DEFAULT_ITEM_LIMIT
) -> DataFrame:
    """Rank shows for every request with the model that `context_ranker` saved in `model_dir`."""
    weights_table = ranker_table(spark, model_dir)
    if not weights_table.exists():
        raise FileNotFoundError(f"no context ranker in {model_dir}")
    centres = market_model_table(spark, model_dir).read()
    requests = _with_context(read_table(spark, data_dir, "context_requests"), centres)
    signals = SignalTables(read_plays(spark, data_dir, TYPED_SHOW_KEYS))
    return _select_recommendation_columns(
        Ranker(dict(weights_table.read().collect())).rank(requests, signals, limit)
    )
