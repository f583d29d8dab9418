"""Incrementally update charts as plays arrive, including arbitrarily late ones.

Audience metrics never decrease, so it is enough to re-rank the previous chart together with the
updated totals: no other show can have moved up.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank.functions.columns import collect_ordered
from viewrank.functions.keys import NAMESPACE
from viewrank.functions.payloads import DEFAULT_ITEM_LIMIT
from viewrank.functions.times import (
    MINUTE,
    time_bucket,
    time_bucket_start,
    day_of,
    seconds,
)
from viewrank.operators.audience import AUDIENCE_ID_COLUMNS, convert_seconds_to_minutes
from viewrank.operators.plays import (
    SHOW_COLUMNS,
    with_week_start,
    applicable_markets,
    to_plays,
    to_views,
)
from viewrank.operators.ranks import top_n
from viewrank.plans.publishing.store import (
    decode_weekly_lists,
    encode_ranking_payloads,
    ranking_store,
    with_week_key,
)
from viewrank.plans.ranking.weekly import CHART_KEYS, rank_weekly_metrics
from viewrank.sources.scratch import materialize, new_scratch_path
from viewrank.sources.tables import Table
from viewrank.streaming.counts import RunningCounts
from viewrank.streaming.inputs import read_viewing_feed
from viewrank.streaming.runner import MicroBatch, Feed, run_stream

# "Popular now" uses one-hour windows that slide every 15 minutes.
SLIDE_SECONDS = 15 * MINUTE
SLIDES_PER_WINDOW = 4


def _upsert_rows(
    existing: DataFrame, updates: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Upsert `updates` into `existing` by `key`, treating null keys as equal."""
    combined = existing.withColumn("age", F.lit(1)).unionByName(
        updates.withColumn("age", F.lit(0))
    )
    return top_n(combined, key, ["age"], 1, "version").drop("age", "version")


def stream_weekly_charts(
    plays: Feed,
    output_dir: str,
    limit: int = DEFAULT_ITEM_LIMIT,
    namespace: str = NAMESPACE,
) -> Table:
    """Publish the weekly charts affected by a feed of plays, and return their table.

    Other jobs may overwrite a key in the store, so the stream keeps its own copy as state.
    """
    store = ranking_store(plays.spark, output_dir)
    charts = replace(store, path=f"{output_dir}/weekly_charts")
    group_schema = "week_start date, market string, show_id bigint, show_title string"
    counts = RunningCounts(
        plays.spark, charts.path, group_schema, AUDIENCE_ID_COLUMNS, ["seconds"]
    )

    def process_batch(batch: MicroBatch) -> None:
        def publish(updates: DataFrame) -> None:
            keys = with_week_key(
                updates.select(*CHART_KEYS).distinct(), namespace
            ).select("result_key")
            stored = decode_weekly_lists(charts.read(among=keys), namespace)
            totals = _upsert_rows(
                stored.drop("rank"),
                convert_seconds_to_minutes(updates),
                [*CHART_KEYS, *SHOW_COLUMNS],
            )
            payloads = materialize(
                encode_ranking_payloads(
                    with_week_key(rank_weekly_metrics(totals, limit), namespace)
                )
            )
            for table in filter(batch.is_due, (store, charts)):
                table.upsert(payloads, **batch.progress)

        counts.advance(
            batch, batch.rows.withColumn("market", applicable_markets()), publish
        )

    columns = [
        "week_start",
        "dma_id",
        *SHOW_COLUMNS,
        *AUDIENCE_ID_COLUMNS.values(),
        "seconds",
    ]
    weekly_plays = plays.then(lambda df: with_week_start(df).select(columns))
    run_stream(weekly_plays, "weekly_charts", output_dir, process_batch)
    return charts


def _assign_sliding_windows(views: DataFrame) -> DataFrame:
    """Emit one row per view and window start `day`, with that day's starts in `window_start`."""
    last_start = time_bucket_start(
        time_bucket("playback_start", SLIDE_SECONDS), SLIDE_SECONDS
    )
    starts = [
        F.col("last") - seconds(offset * SLIDE_SECONDS)
        for offset in range(SLIDES_PER_WINDOW)
    ]
    starts_on_day = F.filter(
        F.array(*starts), lambda start: day_of(start) == F.col("day")
    )
    return (
        views.withColumn("last", last_start)
        .withColumn("day", F.explode(F.array_distinct(F.array(*map(day_of, starts)))))
        .withColumn("window_start", starts_on_day)
    )


def follow_popular_now(views: Feed, output_dir: str, limit: int = 5) -> Table:
    """Maintain the top `shows` per sliding window from a feed of views, and return their table."""
    schema = (
        "window_start timestamp_ntz, shows array<struct<show_id:bigint,viewers:bigint>>"
    )
    charts = Table(
        views.spark, f"{output_dir}/popular_now", schema, key=("window_start",)
    )
    group_schema = "day date, window_start timestamp_ntz, show_id bigint"
    counts = RunningCounts(
        views.spark, charts.path, group_schema, {"viewers": "device_id"}
    )

    def process_batch(batch: MicroBatch) -> None:
        def publish(updates: DataFrame) -> None:
            if not batch.is_due(charts):
                return
            stored = charts.read(among=updates.select("window_start"))
            existing = stored.select("window_start", F.inline("shows"))
            totals = _upsert_rows(
                existing, updates.drop("day"), ["window_start", "show_id"]
            )
            ranked = top_n(
                totals, ["window_start"], [F.desc("viewers"), "show_id"], limit
            )
            shows = collect_ordered(F.struct("show_id", "viewers"), "rank").alias(
                "shows"
            )
            charts.upsert(ranked.groupBy("window_start").agg(shows), **batch.progress)

        counts.advance(batch, _assign_sliding_windows(batch.rows), publish)

    projected_views = views.then(
        lambda df: df.select("device_id", "show_id", "playback_start")
    )
    run_stream(projected_views, "popular_now", output_dir, process_batch)
    return charts


def stream_weekly_popularity(
    spark: SparkSession,
    data_dir: str,
    namespace: str = NAMESPACE,
    output_dir: str | None = None,
) -> DataFrame:
    """Update the per-market and global weekly top ten as plays arrive."""
    plays = read_viewing_feed(
        spark, data_dir, to_plays, unused=["platform_id", "loaded_at"]
    )
    output_dir = output_dir or new_scratch_path(spark, "weekly-stream")
    charts = stream_weekly_charts(plays, output_dir, namespace=namespace)
    return decode_weekly_lists(charts.read(), namespace)


def stream_popular_now(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the top five shows by viewers over one-hour windows that slide every 15 minutes."""
    unused = ["session_id", "playback_seconds", "dma_id", "platform_id", "loaded_at"]
    views = read_viewing_feed(spark, data_dir, to_views, unused)
    charts = follow_popular_now(
        views, output_dir or new_scratch_path(spark, "popular-now")
    )
    exploded = charts.read().select(
        "window_start", F.posexplode("shows").alias("at", "show")
    )
    return exploded.select("window_start", (F.col("at") + 1).alias("rank"), "show.*")
