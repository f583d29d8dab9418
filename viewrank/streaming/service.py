"""Streaming worker and reader: run ranking jobs and serve requests as they arrive."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank.functions.keys import NAMESPACE
from viewrank.functions.payloads import ITEM_FIELDS, published_show_ids
from viewrank.plans.inputs import read_plays
from viewrank.plans.publishing.backfill import (
    SLICE_COLUMNS,
    join_job_rankings,
    rank_slices,
    summarize_jobs,
    select_latest_nonempty_jobs,
)
from viewrank.plans.publishing.jobs import validate_jobs, run_table
from viewrank.plans.publishing.store import (
    filter_newer_than_stored,
    publish_results,
    ranking_store,
)
from viewrank.plans.serving.responses import recommend
from viewrank.sources.files import read_table
from viewrank.sources.scratch import materialize, new_scratch_path
from viewrank.sources.tables import Table
from viewrank.streaming.inputs import read_table_feed
from viewrank.streaming.runner import MicroBatch, Feed, run_stream


def serve_requests(
    requests: Feed,
    load_payloads: Callable[[], DataFrame],
    output_dir: str,
    namespace: str = NAMESPACE,
) -> Table:
    """Serve each batch of requests from the current payloads and return the response table."""
    item_ddl = ",".join(f"{name}:string" for name in ITEM_FIELDS)
    schema = f"request_id bigint, status string, result_key string, items array<struct<{item_ddl}>>"
    responses = Table(requests.spark, f"{output_dir}/responses", schema)

    def append_responses(batch: MicroBatch) -> None:
        if batch.is_due(responses):
            responses.append(
                recommend(batch.rows, load_payloads(), namespace), **batch.progress
            )

    run_stream(requests, "responses", output_dir, append_responses)
    return responses


def process_jobs(
    jobs: Feed,
    load_plays: Callable[[], DataFrame],
    output_dir: str,
    namespace: str = NAMESPACE,
) -> Table:
    """Run each streamed job once, record it in the run table, and return the ranking store.

    Plays are reloaded for every batch. The store tracks which job wrote each ranking, so a job
    that arrives after a newer one for the same key is recorded but publishes nothing.
    """
    spark = jobs.spark
    store = ranking_store(spark, output_dir)
    runs = run_table(spark, output_dir)

    def process_batch(batch: MicroBatch) -> None:
        # The run table is committed last, so a replay finds the same pending jobs.
        if not batch.is_due(runs):
            return
        processed_jobs = runs.read(among=batch.rows.select("job_seq"))
        pending_jobs = materialize(
            validate_jobs(batch.rows, namespace).join(
                processed_jobs, "job_seq", "left_anti"
            )
        )
        rankings = rank_slices(load_plays(), pending_jobs)
        if batch.is_due(store):
            jobs_to_publish = filter_newer_than_stored(
                store, materialize(select_latest_nonempty_jobs(pending_jobs, rankings))
            )
            publish_results(
                store, join_job_rankings(jobs_to_publish, rankings), **batch.progress
            )
        show_counts = rankings.groupBy(*SLICE_COLUMNS).agg(F.count("*").alias("shows"))
        runs.upsert(summarize_jobs(pending_jobs, show_counts), **batch.progress)

    run_stream(jobs, "job_queue", output_dir, process_batch)
    return store


def stream_serve_requests(
    spark: SparkSession,
    data_dir: str,
    namespace: str = NAMESPACE,
    output_dir: str | None = None,
) -> DataFrame:
    """Serve each streamed recommendation request exactly once from the stored rankings."""
    requests = read_table_feed(spark, data_dir, "curated_requests")
    load_payloads = partial(read_table, spark, data_dir, "stored_payloads")
    output_dir = output_dir or new_scratch_path(spark, "responses")
    responses = serve_requests(requests, load_payloads, output_dir, namespace).read()
    item_ids = F.col("items.id").alias("item_ids")
    return responses.select("request_id", "status", "result_key", item_ids)


def stream_job_queue(
    spark: SparkSession,
    data_dir: str,
    namespace: str = NAMESPACE,
    output_dir: str | None = None,
) -> DataFrame:
    """Run ranking jobs as they arrive and return the final ranking for each result key."""
    jobs = read_table_feed(spark, data_dir, "ranking_jobs")
    output_dir = output_dir or new_scratch_path(spark, "job-queue")
    store = process_jobs(
        jobs, partial(read_plays, spark, data_dir), output_dir, namespace
    )
    show_ids = published_show_ids("payload").alias("show_ids")
    job_results = store.read().filter(F.col("job_seq").isNotNull())
    return job_results.select("result_key", "job_seq", "run_id", show_ids)
