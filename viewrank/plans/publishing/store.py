"""The ranking store: one JSON payload per result key, overwritten in full on each update."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank.functions.keys import NAMESPACE, parse_key, week_key
from viewrank.functions.payloads import encode_payload, decode_published_items
from viewrank.operators.audience import METRIC_COLUMNS
from viewrank.sources.tables import Table


def ranking_store(spark: SparkSession, output_dir: str) -> Table:
    """Return the ranking store under `output_dir`.

    `job_seq` and `run_id` identify the job, if any, that produced each payload.
    """
    schema = "result_key string, payload string, job_seq bigint, run_id string"
    return Table(spark, f"{output_dir}/stored_payloads", schema, key=("result_key",))


def seed_store(store: Table, payloads: DataFrame) -> None:
    """Initialize the store with existing payloads. Do nothing if the store already exists."""
    if not store.exists():
        store.replace(payloads)


def encode_ranking_payloads(rankings: DataFrame, *metadata_cols: str) -> DataFrame:
    """Aggregate ranking rows into one payload per `result_key`. Empty rankings produce no row."""
    return rankings.groupBy("result_key", *metadata_cols).agg(
        encode_payload().alias("payload")
    )


def publish_results(store: Table, rankings: DataFrame, **progress: Any) -> None:
    """Upsert the payload for every `result_key` in `rankings`, leaving other keys unchanged."""
    metadata_cols = [name for name in ("job_seq", "run_id") if name in rankings.columns]
    store.upsert(encode_ranking_payloads(rankings, *metadata_cols), **progress)


def filter_newer_than_stored(store: Table, jobs: DataFrame) -> DataFrame:
    """Filter out jobs whose `result_key` already holds a payload from the same or a later job."""
    stored = store.read(among=jobs.select("result_key"))
    stored_seqs = stored.select("result_key", F.col("job_seq").alias("stored_seq"))
    is_newer = F.col("stored_seq").isNull() | (F.col("job_seq") > F.col("stored_seq"))
    return (
        jobs.join(stored_seqs, "result_key", "left").filter(is_newer).drop("stored_seq")
    )


def read_result(store: Table, keys: Sequence[str]) -> DataFrame:
    """Read the raw payloads for `keys`. Missing keys produce no row."""
    return (
        store.read()
        .filter(F.col("result_key").isin(list(keys)))
        .select("result_key", "payload")
    )


def with_week_key(rankings: DataFrame, namespace: str = NAMESPACE) -> DataFrame:
    """Add the `result_key` derived from each row's `week_start` and `market`."""
    return rankings.withColumn(
        "result_key", week_key("week_start", "market", namespace)
    )


def decode_weekly_lists(payloads: DataFrame, namespace: str = NAMESPACE) -> DataFrame:
    """Decode published weekly payloads back into ranking rows."""
    parsed = payloads.select(parse_key("result_key", namespace), "payload")
    exploded = parsed.select(
        "*", F.posexplode(decode_published_items("payload")).alias("at", "item")
    )
    return exploded.select(
        F.col("period_start").alias("week_start"),
        "market",
        (F.col("at") + 1).alias("rank"),
        F.col("item.id").cast("bigint").alias("show_id"),
        F.col("item.title").alias("show_title"),
        *[f"item.{name}" for name in METRIC_COLUMNS],
    )
