"""Detect stale rankings and expire unused ones, since keys have no TTL or automatic refresh."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank.functions.columns import collect_ordered
from viewrank.functions.keys import NAMESPACE, parse_key
from viewrank.functions.payloads import DEFAULT_ITEM_LIMIT
from viewrank.functions.times import TimestampLike, end_of_day, timestamp_literal
from viewrank.operators.documents import decode_payloads
from viewrank.plans.inputs import read_plays
from viewrank.plans.publishing.store import ranking_store, with_week_key
from viewrank.plans.ranking.weekly import CHART_KEYS, build_weekly_charts
from viewrank.plans.serving.requests import filter_accepted_requests
from viewrank.sources.files import read_output_or_input, read_table
from viewrank.sources.scratch import materialize, new_scratch_path


def check_ranking_freshness(
    plays: DataFrame, payloads: DataFrame, namespace: str = NAMESPACE
) -> DataFrame:
    """Label the stored ranking 'missing', 'current' or 'stale' per week and market with plays."""
    expected_ids = collect_ordered(F.col("show_id").cast("string"), "rank").alias(
        "fresh"
    )
    expected = with_week_key(
        build_weekly_charts(plays).groupBy(*CHART_KEYS).agg(expected_ids), namespace
    )
    stored_ids = F.coalesce(
        F.slice("elements.item.id", 1, DEFAULT_ITEM_LIMIT), F.array()
    )
    joined = decode_payloads(expected.join(payloads, "result_key", "left"))
    state = (
        F.when(F.col("payload").isNull(), "missing")
        .when(F.col("fresh") == stored_ids, "current")
        .otherwise("stale")
    )
    overlap_count = F.size(F.array_compact(F.array_intersect("fresh", stored_ids)))
    return joined.select(
        *CHART_KEYS, state.alias("state"), overlap_count.alias("shared_shows")
    )


def find_expired_rankings(
    payloads: DataFrame,
    requests: DataFrame,
    cutoff: TimestampLike,
    namespace: str = NAMESPACE,
) -> DataFrame:
    """Return rankings whose period ended before `cutoff`, with no accepted requests since `cutoff`.

    Keys that do not parse as a date range and market in this namespace never expire.
    """
    recent_requests = filter_accepted_requests(
        requests.filter(F.col("requested_at") >= timestamp_literal(cutoff)), namespace
    )
    payload_bytes = F.octet_length("payload").cast("bigint").alias("payload_bytes")
    return (
        payloads.select("result_key", parse_key("result_key", namespace), payload_bytes)
        .filter(
            F.col("period_start").isNotNull()
            & (end_of_day("period_end") < timestamp_literal(cutoff))
        )
        .join(
            recent_requests.select("result_key").distinct(), "result_key", "left_anti"
        )
    )


def stale_ranking_audit(
    spark: SparkSession, data_dir: str, namespace: str = NAMESPACE
) -> DataFrame:
    """Compare the stored weekly rankings with rankings recomputed from the playback log."""
    payloads = read_table(spark, data_dir, "stored_payloads")
    return check_ranking_freshness(read_plays(spark, data_dir), payloads, namespace)


def expire_unused_rankings(
    spark: SparkSession,
    data_dir: str,
    cutoff: TimestampLike = "2024-01-15 00:00:00",
    namespace: str = NAMESPACE,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the store without unused rankings for past periods and return the expired rankings."""
    store = ranking_store(spark, output_dir or new_scratch_path(spark, "expiry"))
    payloads = read_output_or_input(store, data_dir, "stored_payloads")
    requests = read_table(spark, data_dir, "curated_requests")
    expired = materialize(find_expired_rankings(payloads, requests, cutoff, namespace))
    store.replace(payloads.join(expired, "result_key", "left_anti"))
    return expired
