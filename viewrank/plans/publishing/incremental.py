"""Incrementally refresh weekly rankings by recomputing only the weeks with newly loaded rows."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank.functions.keys import NAMESPACE
from viewrank.functions.times import TimestampLike, timestamp_literal, to_datetime
from viewrank.operators.plays import with_week_start, filter_days
from viewrank.plans.inputs import read_plays
from viewrank.plans.publishing.store import (
    decode_weekly_lists,
    publish_results,
    ranking_store,
    with_week_key,
)
from viewrank.plans.ranking.weekly import rank_weekly_metrics, compute_weekly_metrics
from viewrank.sources.scratch import new_scratch_path
from viewrank.sources.tables import Table

# Run id recorded on rankings published by the incremental refresh.
REFRESH_RUN_ID = "weekly-refresh"


def republish_weeks(
    plays: DataFrame,
    store: Table,
    loaded_before: TimestampLike | None = None,
    namespace: str = NAMESPACE,
) -> list[date]:
    """Republish the weeks that have unprocessed plays and return their start dates (Mondays).

    The rankings and the load-time watermark are committed atomically. The watermark is inclusive,
    in case rows with that timestamp were still loading. This cannot double-count, because each
    week is recomputed from all of its plays. Rows loaded at or after `loaded_before` are deferred.
    """
    loaded_at = F.col("loaded_at")
    watermark = store.progress("unread_from")
    if loaded_before is not None:
        plays = plays.filter(loaded_at < timestamp_literal(loaded_before))
    new_plays = plays
    if watermark is not None:
        new_plays = plays.filter(
            loaded_at >= timestamp_literal(datetime.fromisoformat(watermark))
        )
    # Safe to collect: one row per calendar week, regardless of log size.
    latest_loads = dict(
        with_week_start(new_plays).groupBy("week_start").agg(F.max(loaded_at)).collect()
    )
    if not latest_loads:
        return []

    weeks = sorted(latest_loads)
    metrics = compute_weekly_metrics(filter_days(plays, weeks, length=7))
    rankings = rank_weekly_metrics(metrics).withColumn("run_id", F.lit(REFRESH_RUN_ID))
    next_watermark = (
        max(latest_loads.values())
        if loaded_before is None
        else to_datetime(loaded_before)
    )
    publish_results(
        store,
        with_week_key(rankings, namespace),
        unread_from=next_watermark.isoformat(),
    )
    return weeks


def refresh_touched_weeks(
    spark: SparkSession,
    data_dir: str,
    new_from: TimestampLike = "2024-02-10 00:00:00",
    namespace: str = NAMESPACE,
    output_dir: str | None = None,
) -> DataFrame:
    """Republish the weeks affected by newly loaded plays and return their rankings.

    A store with no watermark is first bootstrapped from the rows loaded before `new_from`.
    """
    plays = read_plays(spark, data_dir)
    store = ranking_store(spark, output_dir or new_scratch_path(spark, "weekly"))
    if store.progress("unread_from") is None:
        republish_weeks(plays, store, new_from, namespace)
    weeks = republish_weeks(plays, store, namespace=namespace)
    refreshed = store.read().filter(F.col("run_id") == REFRESH_RUN_ID)
    return decode_weekly_lists(refreshed, namespace).filter(
        F.col("week_start").isin(weeks)
    )
