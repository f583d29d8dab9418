"""Serve batches of recommendation requests from stored rankings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank.functions.keys import NAMESPACE
from viewrank.functions.payloads import slice_items
from viewrank.operators.documents import decode_payloads
from viewrank.operators.joins import join_lookup
from viewrank.plans.inputs import read_plays, read_tables
from viewrank.plans.publishing.store import (
    publish_results,
    ranking_store,
    with_week_key,
)
from viewrank.plans.ranking.weekly import rank_weekly_metrics, compute_weekly_metrics
from viewrank.plans.serving.requests import filter_accepted_requests, resolve_requests
from viewrank.sources.files import read_table
from viewrank.sources.scratch import new_scratch_path


def lookup_results(
    requests: DataFrame, payloads: DataFrame, namespace: str
) -> DataFrame:
    """Resolve requests and join them to their decoded payloads.

    Adds `stored`, `elements` and `first_bad`, which are null if the key is not found. Only
    requested payloads are decoded, once per distinct key.
    """
    requested_keys = (
        filter_accepted_requests(requests, namespace).select("result_key").distinct()
    )
    requested_payloads = payloads.join(requested_keys, "result_key", "left_semi")
    # The optimizer only sees the compressed size, which is a fraction of the decoded size.
    (payload_bytes,) = payloads.agg(
        F.zeroifnull(F.sum(F.octet_length("payload")))
    ).first()
    decoded = decode_payloads(requested_payloads)
    rankings = decoded.select(
        "result_key", F.lit(True).alias("stored"), "elements", "first_bad"
    )
    resolved = resolve_requests(requests, namespace)
    return join_lookup(
        resolved,
        rankings,
        ["result_key"],
        "left",
        spread_by=["request_id"],
        lookup_bytes=payload_bytes,
    )


def _served_items() -> Column:
    return slice_items(F.col("elements.item"), "first_bad", "item_limit")


def recommend(
    requests: DataFrame, payloads: DataFrame, namespace: str = NAMESPACE
) -> DataFrame:
    """Add the response columns `status`, `result_key` and `items` to each request.

    `items` is empty if the request is rejected, the key is missing, the payload is not a JSON array
    or any element within the request's limit is invalid. Market requests never fall back to the
    global ranking.
    """
    results = lookup_results(requests, payloads, namespace)
    return results.withColumn("items", _served_items()).drop(
        "stored", "elements", "first_bad"
    )


def diagnose_responses(
    requests: DataFrame, payloads: DataFrame, namespace: str = NAMESPACE
) -> DataFrame:
    """Return each request's `served` item count and, if it is zero, the first matching `reason`."""
    reason = (
        F.when(F.col("served") > 0, "served")
        .when(F.col("status") != "ok", F.col("status"))
        .when(F.col("stored").isNull(), "no_such_key")
        .when(F.col("elements").isNull(), "not_a_list")
        .when(F.size("elements") == 0, "empty_list")
        .when(F.col("item_limit") < 0, "negative_limit")
        .otherwise("bad_item")
    )
    results = lookup_results(requests, payloads, namespace)
    with_counts = results.withColumn("served", F.size(_served_items()))
    return with_counts.select(
        "request_id", "result_key", "served", reason.alias("reason"), "first_bad"
    )


def serve_curated_requests(
    spark: SparkSession, data_dir: str, namespace: str = NAMESPACE
) -> DataFrame:
    """Serve all recommendation requests from the stored rankings."""
    requests, payloads = read_tables(
        spark, data_dir, "curated_requests", "stored_payloads"
    )
    responses = recommend(requests, payloads, namespace)
    return responses.select("request_id", "status", "result_key", "items")


def explain_responses(
    spark: SparkSession, data_dir: str, namespace: str = NAMESPACE
) -> DataFrame:
    """Report the reason for each response, since empty responses are indistinguishable."""
    requests, payloads = read_tables(
        spark, data_dir, "curated_requests", "stored_payloads"
    )
    return diagnose_responses(requests, payloads, namespace)


def publish_and_serve(
    spark: SparkSession,
    data_dir: str,
    namespace: str = NAMESPACE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the weekly rankings for all markets, then serve the curated requests from them."""
    store = ranking_store(spark, output_dir or new_scratch_path(spark, "service"))
    charts = rank_weekly_metrics(compute_weekly_metrics(read_plays(spark, data_dir)))
    publish_results(store, with_week_key(charts, namespace))
    responses = recommend(
        read_table(spark, data_dir, "curated_requests"), store.read(), namespace
    )
    show_ids = F.col("items.id").try_cast("array<bigint>").alias("show_ids")
    return responses.filter(F.col("status") == "ok").select(
        "request_id", "result_key", show_ids
    )
