"""Sessionize each device's plays into visits, with at most 30 minutes between consecutive starts.

Spark's session windows are finalized by the watermark, but here an arbitrarily late play can still
merge two visits. State is therefore kept in a table with one row per visit and content ID,
partitioned by day, and each batch reads only the partitions near its plays. New plays are
pre-aggregated into 30-minute buckets. All plays in a bucket belong to the same visit, so even the
busiest device has at most 48 buckets per day to sort.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewrank.functions.times import DAY, MINUTE, time_bucket, day_of, seconds
from viewrank.operators.joins import join_lookup
from viewrank.operators.plays import filter_identified_rows
from viewrank.sources.scratch import materialize, new_scratch_path
from viewrank.sources.tables import Table
from viewrank.streaming.inputs import read_counted_rows_feed
from viewrank.streaming.runner import (
    MicroBatch,
    Feed,
    collect_distinct_days,
    run_stream,
)

GAP_SECONDS = 30 * MINUTE
VISIT_KEY = ("device_id", "first_start", "filed_day")
# A segment is a stored visit or a time bucket of new plays; `cell` is the bucket it starts in.
SEGMENT_KEY = ("device_id", "cell", "is_new")


def _visit_table(
    spark: SparkSession, path: str, extra_column: str, *extra_keys: str
) -> Table:
    schema = (
        "device_id string, first_start timestamp_ntz, last_start timestamp_ntz, plays bigint, "
        f"{extra_column} bigint, filed_day date"
    )
    return Table(
        spark, path, schema, key=(*VISIT_KEY, *extra_keys), day_column="filed_day"
    )


def _build_visit_struct(first_start: Column, last_start: Column) -> Column:
    """Build a visit struct. The partition day is its start date, or null if it exceeds 24 hours."""
    partition_day = F.when(
        last_start - first_start <= seconds(DAY), day_of(first_start)
    ).alias("filed_day")
    return F.struct(
        first_start.alias("first_start"), last_start.alias("last_start"), partition_day
    )


def _build_visit_segments(plays: DataFrame, state: Table) -> DataFrame:
    """Return one row per content ID for each new play bucket and each candidate stored visit."""
    start = F.col("playback_start")
    gap = seconds(GAP_SECONDS)
    new_segments = plays.groupBy(
        "device_id", time_bucket(start, GAP_SECONDS).alias("cell"), "content_id"
    ).agg(
        F.min(start).alias("first_start"),
        F.max(start).alias("last_start"),
        F.count("*").alias("plays"),
        F.lit(True).alias("is_new"),
    )
    candidate_days = F.explode(
        F.sequence(day_of(start - gap - seconds(DAY)), day_of(start + gap))
    )
    stored_visits = state.read(
        [None, *collect_distinct_days(plays, candidate_days)],
        among=plays.select("device_id"),
    )
    segment_columns = {
        "cell": time_bucket("first_start", GAP_SECONDS),
        "is_new": F.lit(False),
    }
    return new_segments.unionByName(
        stored_visits.withColumns(segment_columns), allowMissingColumns=True
    )


def _with_merged_visit(segments: DataFrame) -> DataFrame:
    """Add the merged `visit` to each segment row, keeping only visits that contain a new play."""
    device_window = Window.partitionBy("device_id").orderBy("first_start", "is_new")
    previous_max_start = F.max("last_start").over(
        device_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    visit_window = Window.partitionBy("device_id", "number")
    visit = _build_visit_struct(
        F.min("first_start").over(visit_window), F.max("last_start").over(visit_window)
    )
    segment_visits = (
        segments.groupBy(*SEGMENT_KEY)
        .agg(
            F.min("first_start").alias("first_start"),
            F.max("last_start").alias("last_start"),
        )
        .withColumn(
            "opens", F.col("first_start") - previous_max_start > seconds(GAP_SECONDS)
        )
        .withColumn("number", F.count_if("opens").over(device_window))
        .withColumns({"visit": visit, "changed": F.max("is_new").over(visit_window)})
        .filter("changed")
        .select(*SEGMENT_KEY, "visit")
    )
    return join_lookup(segments, segment_visits, SEGMENT_KEY, spread_by=["content_id"])


def stream_visits(feed: Feed, output_dir: str) -> Table:
    """Incrementally sessionize a stream of counted rows and return the visits table."""
    spark = feed.spark
    visits = _visit_table(spark, f"{output_dir}/visits", "contents")
    state = _visit_table(
        spark, f"{output_dir}/visit_contents", "content_id", "content_id"
    )
    total_plays = F.sum("plays").alias("plays")
    is_key_unchanged = F.struct(*VISIT_KEY[1:]) == F.col("visit").dropFields(
        "last_start"
    )

    def upsert_batch(batch: MicroBatch) -> None:
        # The state table is committed last, so a replay merges the same segments again.
        if not batch.is_due(state):
            return
        segments = materialize(
            _with_merged_visit(materialize(_build_visit_segments(batch.rows, state)))
        )
        obsolete_keys = segments.filter(~F.col("is_new") & ~is_key_unchanged).select(
            *state.key
        )
        merged = segments.select("device_id", "visit.*", "content_id", "plays")
        content_totals = merged.groupBy(*state.key, "last_start").agg(total_plays)
        if batch.is_due(visits):
            visit_totals = content_totals.groupBy(*VISIT_KEY, "last_start").agg(
                total_plays, F.count("content_id").alias("contents")
            )
            visits.upsert(
                visit_totals,
                obsolete_keys.select(*VISIT_KEY).distinct(),
                **batch.progress,
            )
        state.upsert(content_totals, obsolete_keys, **batch.progress)

    columns = ("device_id", "playback_start", "content_id")
    play_starts = feed.then(lambda df: filter_identified_rows(df).select(*columns))
    run_stream(play_starts, "visits", output_dir, upsert_batch)
    return visits


def stream_viewing_visits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group each device's streamed plays into visits that end after 30 minutes without a play."""
    feed = read_counted_rows_feed(spark, data_dir)
    return (
        stream_visits(feed, output_dir or new_scratch_path(spark, "visits"))
        .read()
        .drop("filed_day")
    )
