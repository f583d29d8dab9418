"""Publish rankings from raw task calls: a dispatcher enqueues jobs and a worker consumes them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank.functions.keys import NAMESPACE
from viewrank.functions.payloads import published_show_ids
from viewrank.operators.audience import (
    AUDIENCE_ID_COLUMNS,
    id_count_aggregates,
    convert_seconds_to_minutes,
    stack_ids,
)
from viewrank.operators.joins import join_lookup, join_periods
from viewrank.operators.plays import SHOW_COLUMNS, explode_markets, join_log
from viewrank.operators.ranks import ranking_order, top_n
from viewrank.operators.tasks import repartition_by_size
from viewrank.plans.inputs import read_plays
from viewrank.plans.publishing.backfill import SLICE_COLUMNS
from viewrank.plans.publishing.dispatch import (
    validate_task_calls,
    build_pending_jobs,
    rejected_calls_table,
)
from viewrank.plans.publishing.jobs import validate_jobs, job_table
from viewrank.plans.publishing.store import (
    filter_newer_than_stored,
    publish_results,
    ranking_store,
)
from viewrank.sources.scratch import materialize, new_scratch_path
from viewrank.sources.tables import Table
from viewrank.streaming.inputs import read_table_feed
from viewrank.streaming.runner import MicroBatch, Feed, run_stream_chain, run_stream

# Target number of plays per salt bucket (`lane`) when salting a show's ids.
PLAYS_PER_LANE = 10_000


def dispatch_calls(calls: Feed, output_dir: str) -> None:
    """Enqueue each streamed task call as a job, or record it with its rejection reason."""
    jobs = job_table(calls.spark, output_dir)
    rejected_calls = rejected_calls_table(calls.spark, output_dir)

    def process_batch(batch: MicroBatch) -> None:
        if batch.is_due(jobs):
            jobs.upsert(build_pending_jobs(batch.rows), **batch.progress)
        if batch.is_due(rejected_calls):
            rejected_calls.upsert(
                batch.rows.filter(F.col("status") != "pending"), **batch.progress
            )

    validated_calls = calls.then(lambda df: validate_task_calls(df).distinct())
    run_stream(validated_calls, "dispatch", output_dir, process_batch)


def _join_plays_to_periods(plays: DataFrame, periods: DataFrame) -> DataFrame:
    market_plays = explode_markets(plays)
    spread_by = ["playback_start", "loaded_at"]
    return join_periods(
        market_plays, periods, "playback_start", ["market"], spread_by=spread_by
    )


def _get_latest_nonempty_jobs(jobs: DataFrame, plays: DataFrame) -> DataFrame:
    """Return the latest valid job with a non-empty result per key. Only these need ranking."""
    candidates = jobs.filter(F.col("valid") & (F.col("item_count") > 0))
    slices = _join_plays_to_periods(
        plays, candidates.select(*SLICE_COLUMNS).distinct()
    ).groupBy(*SLICE_COLUMNS)
    first_loads = materialize(slices.agg(F.min("loaded_at").alias("first_load")))
    with_first_load = join_lookup(
        candidates, first_loads, SLICE_COLUMNS, spread_by=["job_seq"]
    )
    non_empty = with_first_load.filter(F.col("first_load") <= F.col("submitted_at"))
    return top_n(non_empty, ["result_key"], [F.desc("job_seq")], 1).drop("rank")


def _salt_play_ids(plays: DataFrame) -> DataFrame:
    """Unpivot play ids and repartition by the salted key `lane`, colocating a show's equal ids."""
    hashed = plays.withColumn("show_hash", F.xxhash64(*SHOW_COLUMNS))
    bucket_count = F.ceil(F.count("*") / PLAYS_PER_LANE).alias("lanes")
    hot_shows = materialize(
        hashed.groupBy("show_hash").agg(bucket_count).filter(F.col("lanes") > 1)
    )
    columns = [
        *SHOW_COLUMNS,
        "show_hash",
        "lanes",
        "dma_id",
        "playback_start",
        "loaded_at",
        "seconds",
    ]
    # Null ids do not affect distinct counts, so they can go to any salt bucket.
    salt_hash = F.xxhash64("id", F.when(F.col("id").isNull(), F.col("playback_start")))
    salted_ids = (
        stack_ids(
            join_log(hashed, hot_shows, "show_hash", "left"),
            columns,
            AUDIENCE_ID_COLUMNS,
        )
        .withColumn("lane", F.hash("show_hash", F.pmod(salt_hash, "lanes")))
        .withColumn("seconds", F.when(F.col("kind") == 0, F.col("seconds")))
    )
    return repartition_by_size(salted_ids.drop("show_hash", "lanes"), "lane", growth=16)


def rank_as_of_submission(jobs: DataFrame, plays: DataFrame) -> DataFrame:
    """Rank shows for each validated job, using only the plays loaded by its submission time.

    Plays are joined to jobs after the shuffle, so the fan-out is aggregated within each partition.
    """
    jobs = materialize(jobs.withColumn("job", F.monotonically_increasing_id()))
    totals = (
        _join_plays_to_periods(
            _salt_play_ids(plays), jobs.select("job", *SLICE_COLUMNS, "submitted_at")
        )
        .filter(F.col("loaded_at") <= F.col("submitted_at"))
        .groupBy("lane", "job", *SHOW_COLUMNS, "kind", "id")
        .agg(F.sum("seconds").alias("seconds"))
        .groupBy("job", *SHOW_COLUMNS)
        .agg(*id_count_aggregates(AUDIENCE_ID_COLUMNS, ["seconds"]))
    )
    (max_item_count,) = jobs.agg(F.zeroifnull(F.max("item_count"))).first()
    ranked = top_n(totals, ["job"], ranking_order(), max_item_count)
    job_metadata = jobs.select("job", "result_key", "job_seq", "run_id", "item_count")
    rankings = join_lookup(ranked, job_metadata, ["job"], spread_by=["rank"]).drop(
        "job"
    )
    return convert_seconds_to_minutes(
        rankings.filter(F.col("rank") <= F.col("item_count"))
    )


def process_queued_calls(
    spark: SparkSession, data_dir: str, output_dir: str, namespace: str
) -> None:
    """Consume the job table, publish rankings and record jobs with invalid date bounds."""
    store = ranking_store(spark, output_dir)
    queue = job_table(spark, output_dir)
    failed_jobs = Table(spark, f"{output_dir}/failed_jobs", queue.schema, queue.key)

    def process_batch(batch: MicroBatch) -> None:
        submit_times = batch.rows.groupBy("job_seq").agg(
            F.min("submitted_at").alias("submitted_at")
        )
        jobs = materialize(
            validate_jobs(batch.rows, namespace).join(submit_times, "job_seq")
        )
        if batch.is_due(failed_jobs):
            failed_jobs.upsert(jobs.filter(~F.col("valid")), **batch.progress)
        if batch.is_due(store):
            plays = read_plays(spark, data_dir)
            latest_jobs = filter_newer_than_stored(
                store, materialize(_get_latest_nonempty_jobs(jobs, plays))
            )
            publish_results(
                store, rank_as_of_submission(latest_jobs, plays), **batch.progress
            )

    run_stream(
        read_table_feed(spark, output_dir, "ranking_jobs"),
        "call_worker",
        output_dir,
        process_batch,
    )


def stream_calls_to_store(
    spark: SparkSession,
    data_dir: str,
    namespace: str = NAMESPACE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish rankings for incoming task calls, using the log as of each call's submission."""
    output_dir = output_dir or new_scratch_path(spark, "calls")
    queue = job_table(spark, output_dir)
    if not queue.exists():
        queue.replace(queue.read())
    run_stream_chain(
        spark,
        lambda: dispatch_calls(
            read_table_feed(spark, data_dir, "api_calls"), output_dir
        ),
        lambda: process_queued_calls(spark, data_dir, output_dir, namespace),
    )
    rankings = (
        ranking_store(spark, output_dir).read().filter(F.col("job_seq").isNotNull())
    )
    show_ids = published_show_ids("payload").alias("show_ids")
    return rankings.select("result_key", F.col("job_seq").alias("call_id"), show_ids)
