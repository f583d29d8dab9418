"""Parse raw task endpoint calls into typed ranking jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank.functions.json_values import as_integer, as_string, is_absent_or_null
from viewrank.functions.payloads import DEFAULT_ITEM_LIMIT
from viewrank.operators.calls import filter_calls_by_path_prefix, with_parsed_body
from viewrank.plans.publishing.jobs import JOB_ARGUMENTS, job_table
from viewrank.sources.files import read_table
from viewrank.sources.schemas import schema_ddl
from viewrank.sources.scratch import materialize, new_scratch_path
from viewrank.sources.tables import Table

# The task endpoint and its only supported worker.
TASK_PATH = "/api/scheduler/run/"
RANKING_WORKER = "workers.curated_content_popularity"


def validate_task_calls(calls: DataFrame) -> DataFrame:
    """Return task calls with `worker_name`, `status` and, for pending calls, parsed arguments.

    Arguments are not coerced: a quoted id or an unknown field causes the call to be rejected.
    Date bounds only need to be strings here; they are parsed when the job runs.
    """
    fields = F.col("members")
    item_count = as_integer(fields["item_count"]).try_cast("int")
    parsed = with_parsed_body(
        filter_calls_by_path_prefix(calls, TASK_PATH, "worker_name")
    ).withColumns(
        {
            "start_date": as_string(fields["start_date"]),
            "end_date": as_string(fields["end_date"]),
            "dma_id": as_integer(fields["dma_id"]),
            "item_count": F.when(
                F.map_contains_key(fields, "item_count"), item_count
            ).otherwise(DEFAULT_ITEM_LIMIT),
        }
    )
    unknown_fields = F.array_except(F.map_keys(fields), F.lit(list(JOB_ARGUMENTS)))
    has_valid_args = (
        F.col("start_date").isNotNull()
        & F.col("end_date").isNotNull()
        & (F.col("dma_id").isNotNull() | is_absent_or_null(fields["dma_id"]))
        & (F.col("item_count") >= 0)
        & (F.size(unknown_fields) == 0)
    )
    status = (
        F.when(fields.isNull(), "invalid_body")
        .when(F.col("worker_name") != RANKING_WORKER, "unknown_worker")
        .when(has_valid_args, "pending")
        .otherwise("bad_arguments")
    )
    pending_args = {
        name: F.when(F.col("status") == "pending", F.col(name))
        for name in JOB_ARGUMENTS
    }
    return parsed.withColumn("status", status).withColumns(pending_args).drop("members")


def build_pending_jobs(validated_calls: DataFrame) -> DataFrame:
    """Convert accepted calls to jobs. Run ids derive from call ids, so reruns are idempotent."""
    return validated_calls.filter(F.col("status") == "pending").select(
        F.col("call_id").alias("job_seq"),
        F.concat(F.lit("call-"), "call_id").alias("run_id"),
        F.col("received_at").alias("submitted_at"),
        *JOB_ARGUMENTS,
    )


def rejected_calls_table(spark: SparkSession, output_dir: str) -> Table:
    """Return the table of rejected task calls, with bodies and statuses, under `output_dir`."""
    schema = f"{schema_ddl('api_calls')}, status string"
    return Table(spark, f"{output_dir}/refused_calls", schema, key=("call_id",))


def dispatch_task_calls(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Queue valid task calls as ranking jobs and write the rest to the rejected calls table."""
    output_dir = output_dir or new_scratch_path(spark, "dispatch")
    validated = materialize(
        validate_task_calls(read_table(spark, data_dir, "api_calls"))
    )
    job_table(spark, output_dir).upsert(build_pending_jobs(validated))
    rejected_calls_table(spark, output_dir).upsert(
        validated.filter(F.col("status") != "pending")
    )
    return validated.select("call_id", "worker_name", "status", *JOB_ARGUMENTS)
