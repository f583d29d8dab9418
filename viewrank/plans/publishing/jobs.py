"""Ranking job validation, result keys and run summaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank.functions.keys import NAMESPACE, market_token, result_key
from viewrank.functions.times import parse_bound
from viewrank.sources.files import read_table
from viewrank.sources.schemas import schema_ddl
from viewrank.sources.tables import Table

JOB_ARGUMENTS = ("start_date", "end_date", "dma_id", "item_count")


def job_table(spark: SparkSession, output_dir: str) -> Table:
    """Return the table of queued jobs under `output_dir`, using the backfill input schema."""
    return Table(
        spark,
        f"{output_dir}/ranking_jobs",
        schema_ddl("ranking_jobs"),
        key=("job_seq",),
    )


def run_table(spark: SparkSession, output_dir: str) -> Table:
    """Return the table of run summaries under `output_dir`."""
    schema = (
        "job_seq bigint, run_id string, status string, "
        "args struct<start_date:string,end_date:string,dma_id:bigint,item_count:int>, "
        "rows_count bigint, result_key string"
    )
    return Table(
        spark, f"{output_dir}/runs", schema, key=("job_seq", "run_id", "result_key")
    )


def validate_jobs(jobs: DataFrame, namespace: str = NAMESPACE) -> DataFrame:
    """Deduplicate jobs and add `period_start`, `period_end`, `market`, `result_key` and `valid`.

    A valid job has two parseable date bounds and a non-negative item count. Reversed bounds are
    valid but match no plays.
    """
    is_valid = (
        F.col("period_start").isNotNull()
        & F.col("period_end").isNotNull()
        & F.coalesce(F.col("item_count") >= 0, F.lit(False))
    )
    derived_cols = {
        "period_start": parse_bound("start_date"),
        "period_end": parse_bound("end_date"),
        "market": market_token("dma_id"),
        "result_key": result_key("start_date", "end_date", "dma_id", namespace),
    }
    deduplicated = jobs.select("job_seq", "run_id", *JOB_ARGUMENTS).distinct()
    return deduplicated.withColumns(derived_cols).withColumn("valid", is_valid)


def build_run_summary(jobs: DataFrame) -> DataFrame:
    """Build run summaries from validated jobs whose `shows` column counts the rows found."""
    rows_count = F.least(F.zeroifnull("shows"), F.col("item_count")).cast("bigint")
    return jobs.select(
        "job_seq",
        "run_id",
        F.when(F.col("valid"), "success").otherwise("failed").alias("status"),
        F.struct(*JOB_ARGUMENTS).alias("args"),
        F.when(F.col("valid"), rows_count).alias("rows_count"),
        F.when(F.col("valid"), F.col("result_key")).alias("result_key"),
    )


def find_key_collisions(jobs: DataFrame) -> DataFrame:
    """Find result keys shared by validated jobs that differ in time of day or item count."""
    variants = (
        jobs.filter(F.col("result_key").isNotNull())
        .groupBy("result_key", "start_date", "end_date", "item_count")
        .agg(F.count("*").alias("jobs"), F.max("job_seq").alias("job_seq"))
    )
    last_is_shorter = F.coalesce(
        F.col("last_item_count") < F.col("max_item_count"), F.lit(False)
    )
    return (
        variants.groupBy("result_key")
        .agg(
            F.sum("jobs").alias("jobs"),
            F.count("*").alias("variants"),
            F.max("job_seq").alias("last_job_seq"),
            F.max_by("item_count", "job_seq").alias("last_item_count"),
            F.max("item_count").alias("max_item_count"),
        )
        .filter(F.col("variants") > 1)
        .withColumn("last_is_shorter", last_is_shorter)
    )


def job_key_clashes(
    spark: SparkSession, data_dir: str, namespace: str = NAMESPACE
) -> DataFrame:
    """Find jobs that overwrite each other because a key omits time of day and item count."""
    return find_key_collisions(
        validate_jobs(read_table(spark, data_dir, "ranking_jobs"), namespace)
    )
