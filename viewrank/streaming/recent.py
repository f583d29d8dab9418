"""Track each device's most recently watched shows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank.functions.columns import collect_ordered
from viewrank.operators.plays import to_views
from viewrank.operators.ranks import top_n
from viewrank.sources.scratch import new_scratch_path
from viewrank.sources.tables import Table
from viewrank.streaming.inputs import read_viewing_feed
from viewrank.streaming.runner import MicroBatch, Feed, run_stream


def stream_recent_shows(views: Feed, output_dir: str, max_shows: int = 5) -> Table:
    """Maintain one row of recent `shows` per device from a stream of views and return the table.

    No other per-device state is needed: a show evicted from the list can only re-enter through a
    newer view.
    """
    schema = "device_id string, shows array<struct<show_id:bigint,playback_start:timestamp_ntz>>"
    recent_shows = Table(
        views.spark, f"{output_dir}/recent_shows", schema, key=("device_id",)
    )

    def upsert_batch(batch: MicroBatch) -> None:
        if not batch.is_due(recent_shows):
            return
        stored_shows = recent_shows.read(among=batch.rows.select("device_id"))
        latest_views = (
            batch.rows.unionByName(stored_shows.select("device_id", F.inline("shows")))
            .groupBy("device_id", "show_id")
            .agg(F.max("playback_start").alias("playback_start"))
        )
        ranked = top_n(
            latest_views,
            ["device_id"],
            [F.desc("playback_start"), "show_id"],
            max_shows,
        )
        shows = collect_ordered(F.struct("show_id", "playback_start"), "rank").alias(
            "shows"
        )
        recent_shows.upsert(ranked.groupBy("device_id").agg(shows), **batch.progress)

    projected_views = views.then(
        lambda df: df.select("device_id", "show_id", "playback_start")
    )
    run_stream(projected_views, "recent_shows", output_dir, upsert_batch)
    return recent_shows


def stream_recently_watched(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each device's five most recently watched shows as plays arrive."""
    views = read_viewing_feed(spark, data_dir, to_views)
    recent_shows = stream_recent_shows(
        views, output_dir or new_scratch_path(spark, "recent")
    )
    return recent_shows.read().select(
        "device_id",
        F.col("shows.show_id").alias("show_ids"),
        F.array_max("shows.playback_start").alias("last_start"),
    )
