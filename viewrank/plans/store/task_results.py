"""Summarize the task result records in the store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank.functions.json_values import as_integer, as_string, member
from viewrank.functions.keys import NAMESPACE
from viewrank.functions.times import parse_day
from viewrank.operators.documents import with_parsed_json
from viewrank.sources.files import read_table


def summarize_task_results(entries: DataFrame, namespace: str = NAMESPACE) -> DataFrame:
    """Count runs, ranked rows and empty runs by day, status and error type.

    A record that is not a JSON object with a string status counts as 'UNREADABLE', and its other
    fields are ignored.
    """
    is_task_result = F.col("store_key").startswith(f"{namespace}:task-result:")
    records = with_parsed_json(
        entries.filter(is_task_result & (F.col("kind") == "string")), "entry_value"
    )
    with_status = records.withColumn(
        "status", as_string(member(F.col("document"), "status"))
    )
    record = F.when(F.col("status").isNotNull(), F.col("document"))
    runs = with_status.select(
        parse_day(F.substring(as_string(member(record, "date_done")), 1, 10)).alias(
            "done_day"
        ),
        F.coalesce("status", F.lit("UNREADABLE")).alias("status"),
        as_string(member(record, "result.exc_type")).alias("error_type"),
        as_integer(member(record, "result.rows_count")).alias("rows_count"),
    )
    return runs.groupBy("done_day", "status", "error_type").agg(
        F.count("*").alias("runs"),
        F.zeroifnull(F.sum("rows_count")).alias("rows_ranked"),
        F.count_if(F.col("rows_count") == 0).alias("empty_runs"),
    )


def task_result_report(
    spark: SparkSession, data_dir: str, namespace: str = NAMESPACE
) -> DataFrame:
    """Summarize stored task results: successes, failures by error type and empty runs."""
    return summarize_task_results(
        read_table(spark, data_dir, "store_entries"), namespace
    )
