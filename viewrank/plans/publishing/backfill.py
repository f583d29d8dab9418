"""Backfill a table of ranking jobs in a single pass over the playback log.

Most jobs are reruns, so they are first deduplicated into (period, market) slices. Each slice is
ranked once, up to the largest requested item count, and each job takes its top N from that ranking.
The functions in this module expect jobs as returned by `validate_jobs`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank.functions.keys import NAMESPACE
from viewrank.functions.payloads import published_show_ids
from viewrank.operators.audience import (
    METRIC_COLUMNS,
    PERIOD_COLUMNS,
    compute_audience_metrics_by_period,
    count_distinct_ids_by_period,
)
from viewrank.operators.joins import join_lookup
from viewrank.operators.plays import (
    SHOW_COLUMNS,
    filter_period,
    join_log,
    applicable_markets,
)
from viewrank.operators.ranks import (
    get_window_group_limit_threshold,
    ranking_order,
    position_bucket,
    explode_position_buckets,
    top_n,
)
from viewrank.plans.inputs import read_plays
from viewrank.plans.publishing.jobs import validate_jobs, build_run_summary, run_table
from viewrank.plans.publishing.store import encode_ranking_payloads, ranking_store
from viewrank.sources.files import read_output_or_input, read_table
from viewrank.sources.scratch import materialize, new_scratch_path

SLICE_COLUMNS = (*PERIOD_COLUMNS, "market")


def _filter_runnable_jobs(jobs: DataFrame) -> DataFrame:
    can_match = (F.col("item_count") > 0) & (
        F.col("period_start") <= F.col("period_end")
    )
    return jobs.filter(F.col("valid") & can_match)


def _prepare_slice_inputs(
    plays: DataFrame, jobs: DataFrame
) -> tuple[DataFrame, DataFrame, int]:
    """Return the relevant plays per applicable `market`, the slices and the maximum depth."""
    slices = materialize(
        _filter_runnable_jobs(jobs)
        .groupBy(*SLICE_COLUMNS)
        .agg(F.max("item_count").alias("depth"))
    )
    time_range = F.struct(
        F.min("period_start").alias("start"), F.max("period_end").alias("end")
    )
    overall_range, max_depth = slices.agg(time_range, F.max("depth")).first()
    if max_depth is None:
        return plays.limit(0).withColumn("market", applicable_markets()), slices, 0

    def in_range(col_name: str) -> Column:
        return F.col("playback_start").between(
            F.col(f"{col_name}.start"), F.col(f"{col_name}.end")
        )

    # The overall time range is pushed down to the scan; per-market ranges then reduce the shuffle.
    dma_id = F.col("market").try_cast("bigint").alias("dma_id")
    market_ranges = slices.groupBy(dma_id).agg(time_range.alias("own"))
    global_range = market_ranges.filter(F.col("dma_id").isNull()).select("own").scalar()
    relevant_plays = (
        join_log(filter_period(plays, *overall_range), market_ranges, "dma_id", "left")
        .withColumn("global", global_range)
        .filter(in_range("global") | in_range("own"))
        .withColumn("market", applicable_markets(in_range("global"), in_range("own")))
    )
    return relevant_plays, slices, max_depth


def _rank_to_depth(metrics: DataFrame, slices: DataFrame, max_depth: int) -> DataFrame:
    """Rank each slice to at least its `depth`.

    Slices above the window group limit threshold are ranked separately, so that one large limit
    does not force a full sort of the other slices.
    """
    threshold = get_window_group_limit_threshold(metrics)
    if max_depth <= threshold:
        return top_n(metrics, SLICE_COLUMNS, ranking_order(), max_depth)
    materialized = materialize(metrics)
    deep_slices = slices.filter(F.col("depth") > threshold)

    def rank_subset(how: str, limit: int) -> DataFrame:
        subset = join_lookup(
            materialized, deep_slices, SLICE_COLUMNS, how, spread_by=SHOW_COLUMNS
        )
        return top_n(subset, SLICE_COLUMNS, ranking_order(), limit)

    return rank_subset("left_anti", threshold).unionByName(
        rank_subset("left_semi", max_depth)
    )


def rank_slices(plays: DataFrame, jobs: DataFrame) -> DataFrame:
    """Compute the ranking for every slice requested by a job."""
    relevant_plays, slices, max_depth = _prepare_slice_inputs(plays, jobs)
    metrics = compute_audience_metrics_by_period(
        relevant_plays, slices, ["market", *SHOW_COLUMNS], ranked_by="viewers"
    )
    ranked = _rank_to_depth(metrics, slices, max_depth)
    joined = join_lookup(ranked, slices, SLICE_COLUMNS, spread_by=["rank"])
    return materialize(joined.filter(F.col("rank") <= F.col("depth")).drop("depth"))


def count_slice_shows(plays: DataFrame, jobs: DataFrame) -> DataFrame:
    """Count distinct `shows` per slice. Unlike ranking, this shuffles no device or session ids."""
    relevant_plays, slices, _ = _prepare_slice_inputs(plays, jobs)
    return count_distinct_ids_by_period(
        relevant_plays, slices, ["market"], {"shows": F.struct(*SHOW_COLUMNS)}
    )


def join_job_rankings(jobs: DataFrame, rankings: DataFrame) -> DataFrame:
    """Join each runnable job to the top `item_count` rows of its slice's ranking."""
    job_buckets = _filter_runnable_jobs(jobs).withColumn(
        "page", explode_position_buckets("item_count")
    )
    rank_buckets = rankings.withColumn("page", position_bucket("rank"))
    joined = join_lookup(
        job_buckets, rank_buckets, [*SLICE_COLUMNS, "page"], spread_by=["job_seq"]
    )
    return joined.filter(F.col("rank") <= F.col("item_count")).drop("page")


def select_latest_nonempty_jobs(jobs: DataFrame, rankings: DataFrame) -> DataFrame:
    """Return the latest job with results per key, so an empty run never overwrites a ranking."""
    nonempty_slices = rankings.filter(F.col("rank") == 1).select(*SLICE_COLUMNS)
    nonempty_jobs = join_lookup(
        _filter_runnable_jobs(jobs),
        nonempty_slices,
        SLICE_COLUMNS,
        "left_semi",
        spread_by=["job_seq"],
    )
    return top_n(nonempty_jobs, ["result_key"], [F.desc("job_seq")], 1, "recency").drop(
        "recency"
    )


def summarize_jobs(jobs: DataFrame, show_counts: DataFrame) -> DataFrame:
    """Build one run summary per job from the `shows` count of each non-empty slice."""
    return build_run_summary(
        join_lookup(jobs, show_counts, SLICE_COLUMNS, "left", spread_by=["job_seq"])
    )


def _read_jobs(
    spark: SparkSession, data_dir: str, namespace: str = NAMESPACE
) -> DataFrame:
    return validate_jobs(read_table(spark, data_dir, "ranking_jobs"), namespace)


def backfill_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ranking of every valid queued job."""
    jobs = _read_jobs(spark, data_dir)
    rankings = rank_slices(read_plays(spark, data_dir), jobs)
    return join_job_rankings(jobs, rankings).select(
        "job_seq", "rank", *SHOW_COLUMNS, *METRIC_COLUMNS
    )


def backfill_publish(
    spark: SparkSession,
    data_dir: str,
    namespace: str = NAMESPACE,
    output_dir: str | None = None,
) -> DataFrame:
    """Run all queued jobs, merge their rankings into the store and return the outcome per key."""
    jobs = _read_jobs(spark, data_dir, namespace)
    rankings = rank_slices(read_plays(spark, data_dir), jobs)
    updates = encode_ranking_payloads(
        join_job_rankings(select_latest_nonempty_jobs(jobs, rankings), rankings),
        "job_seq",
        "run_id",
    )
    updates = materialize(updates)

    store = ranking_store(spark, output_dir or new_scratch_path(spark, "backfill"))
    existing = read_output_or_input(store, data_dir, "stored_payloads")
    unchanged = existing.join(updates, "result_key", "left_anti")
    store.replace(updates.unionByName(unchanged, allowMissingColumns=True))

    existed = F.col("existed").isNotNull()
    upserted = F.col("won").isNotNull()
    return (
        store.read()
        .join(
            existing.select("result_key", F.lit(True).alias("existed")),
            "result_key",
            "left",
        )
        .join(
            updates.select("result_key", F.lit(True).alias("won")), "result_key", "left"
        )
        .select(
            "result_key",
            F.when(~upserted, "kept")
            .when(existed, "replaced")
            .otherwise("added")
            .alias("outcome"),
            F.when(upserted, F.col("job_seq")).alias("job_seq"),
            F.when(upserted, published_show_ids("payload")).alias("show_ids"),
        )
    )


def backfill_run_summaries(
    spark: SparkSession,
    data_dir: str,
    namespace: str = NAMESPACE,
    output_dir: str | None = None,
) -> DataFrame:
    """Record each queued job's status, arguments, run id, row count and key in the run table."""
    jobs = _read_jobs(spark, data_dir, namespace)
    show_counts = materialize(count_slice_shows(read_plays(spark, data_dir), jobs))
    runs = run_table(spark, output_dir or new_scratch_path(spark, "backfill"))
    runs.upsert(summarize_jobs(jobs, show_counts))
    return runs.read()
