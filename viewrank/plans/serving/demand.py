"""Request hit rates for the payload store, and backfill jobs for missing rankings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank.functions.keys import NAMESPACE, market_token, parse_key
from viewrank.functions.payloads import DEFAULT_ITEM_LIMIT
from viewrank.functions.times import day_of
from viewrank.operators.ranks import with_row_number
from viewrank.plans.inputs import read_tables
from viewrank.plans.publishing.jobs import JOB_ARGUMENTS, job_table
from viewrank.plans.serving.requests import filter_accepted_requests
from viewrank.sources.scratch import materialize, new_scratch_path

# Run ID prefix that identifies jobs queued by `plan_missing_rankings`.
PLANNED_RUN_PREFIX = "missing-"


def hit_rates(
    requests: DataFrame, payloads: DataFrame, namespace: str = NAMESPACE
) -> DataFrame:
    """Compute hit rates per day and market; a stored key is a hit regardless of its payload."""
    day = day_of("requested_at")
    market = market_token("dma_id")
    stored_keys = payloads.select("result_key", F.lit(True).alias("stored"))
    hits = F.sum(F.when(F.col("stored"), F.col("asked")).otherwise(0))
    return (
        filter_accepted_requests(requests, namespace)
        .groupBy(day.alias("request_day"), market.alias("market"), "result_key")
        .agg(F.count("*").alias("asked"))
        .join(stored_keys, "result_key", "left")
        .groupBy("request_day", "market")
        .agg(
            F.sum("asked").alias("requests"),
            hits.alias("hits"),
            (hits / F.sum("asked")).alias("hit_rate"),
            F.count_if(F.col("stored").isNull()).alias("missed_keys"),
        )
    )


def find_missing_rankings(
    requests: DataFrame, payloads: DataFrame, namespace: str = NAMESPACE
) -> DataFrame:
    """Return job arguments for missing keys with a valid period, prioritized by request count."""
    missing_keys = (
        filter_accepted_requests(requests, namespace)
        .groupBy("result_key")
        .agg(
            F.count("*").alias("requests"),
            F.greatest(F.max("item_limit"), F.lit(DEFAULT_ITEM_LIMIT)).alias(
                "item_count"
            ),
            F.max("requested_at").alias("last_requested_at"),
        )
        .join(payloads, "result_key", "left_anti")
        .select("*", parse_key("result_key", namespace))
    )
    job_args = missing_keys.filter(F.col("period_start") <= F.col("period_end")).select(
        "result_key",
        F.concat(F.col("period_start").cast("string"), F.lit(" 00:00:00")).alias(
            "start_date"
        ),
        F.concat(F.col("period_end").cast("string"), F.lit(" 23:59:59")).alias(
            "end_date"
        ),
        F.col("market").try_cast("bigint").alias("dma_id"),
        "item_count",
        "requests",
        "last_requested_at",
    )
    return with_row_number(
        materialize(job_args), [], [F.desc("requests"), "result_key"], "priority"
    )


def request_hit_rate(
    spark: SparkSession, data_dir: str, namespace: str = NAMESPACE
) -> DataFrame:
    """Measure how many requests match a stored list, per day and market."""
    requests, payloads = read_tables(
        spark, data_dir, "curated_requests", "stored_payloads"
    )
    return hit_rates(requests, payloads, namespace)


def plan_missing_rankings(
    spark: SparkSession,
    data_dir: str,
    namespace: str = NAMESPACE,
    output_dir: str | None = None,
) -> DataFrame:
    """Queue backfill jobs for lists that were requested but not stored, most requested first.

    The new jobs replace the previous plan in the job table and are queued after all other jobs.
    """
    requests, payloads = read_tables(
        spark, data_dir, "curated_requests", "stored_payloads"
    )
    plan = find_missing_rankings(requests, payloads, namespace)
    queue = job_table(spark, output_dir or new_scratch_path(spark, "missing"))
    other_jobs = queue.read().filter(~F.col("run_id").startswith(PLANNED_RUN_PREFIX))
    planned_jobs = plan.select(
        (
            other_jobs.agg(F.zeroifnull(F.max("job_seq"))).scalar() + F.col("priority")
        ).alias("job_seq"),
        F.concat(F.lit(PLANNED_RUN_PREFIX), F.md5("result_key")).alias("run_id"),
        F.col("last_requested_at").alias("submitted_at"),
        *JOB_ARGUMENTS,
    )
    queue.replace(other_jobs.unionByName(planned_jobs))
    return plan.select("result_key", "priority", *JOB_ARGUMENTS, "requests")
