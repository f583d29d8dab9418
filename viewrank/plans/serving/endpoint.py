"""End-to-end recommendation endpoint logic, from raw API calls to status codes and items."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank.functions.keys import NAMESPACE
from viewrank.plans.inputs import read_tables
from viewrank.plans.serving.responses import recommend
from viewrank.plans.serving.validation import (
    CURATED_FIELDS,
    parse_context_calls,
    parse_curated_calls,
)
from viewrank.sources.scratch import materialize


def build_call_responses(
    calls: DataFrame, payloads: DataFrame, namespace: str = NAMESPACE
) -> DataFrame:
    """Build a response per recommendation call: 422 for a bad body, 400 for a bad type, else 200."""
    parsed_calls = parse_curated_calls(calls).unionByName(
        parse_context_calls(calls).select("call_id", "status"), allowMissingColumns=True
    )
    requests = parsed_calls.select(
        F.col("call_id").alias("request_id"),
        F.col("received_at").alias("requested_at"),
        F.when(F.col("status") == "ok", F.col("content_type")).alias("content_type"),
        F.col("status").alias("outcome"),
        *[field.column for field in CURATED_FIELDS],
    )
    outcome = F.col("outcome")
    http_status = (
        F.when(outcome == "ok", 200)
        .when(outcome.startswith("invalid_"), 422)
        .otherwise(400)
    )
    return recommend(materialize(requests), payloads, namespace).select(
        F.col("request_id").alias("call_id"),
        outcome.alias("status"),
        http_status.alias("http_status"),
        "result_key",
        "items",
    )


def answer_recommend_calls(
    spark: SparkSession, data_dir: str, namespace: str = NAMESPACE
) -> DataFrame:
    """Replay raw recommendation calls against the payload store and return the responses."""
    return build_call_responses(
        *read_tables(spark, data_dir, "api_calls", "stored_payloads"), namespace
    )
