"""Estimates from mergeable, bounded-size sketches, for metrics too expensive to compute exactly."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank.functions.durations import is_finite
from viewrank.functions.times import TimestampLike, day_of, timestamp_literal, week_of
from viewrank.operators.audience import count_viewers
from viewrank.operators.joins import join_lookup
from viewrank.plans.inputs import read_external_plays, read_plays, read_views
from viewrank.sources.scratch import new_scratch_path
from viewrank.sources.tables import Table

# Device sketches hold up to 2 ** 14 entries, for a standard error of about 0.8%.
SKETCH_BITS = 14
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# Frequent-items sketch capacity, as a multiple of the maximum possible number of heavy hitters.
TRACKED_ITEMS_PER_HEAVY_HITTER = 50
# Maximum number of shows whose sketches are collected into one row for pairwise comparison.
MAX_COMPARED_SHOWS = 200


def _device_hash() -> Column:
    # Hash the id because sketches ignore the empty string, which is a valid device id.
    return F.xxhash64("device_id")


def sketch_table(spark: SparkSession, output_dir: str) -> Table:
    """Return the table of daily viewer sketches under `output_dir`."""
    schema = "show_id bigint, play_day date, devices binary"
    return Table(spark, f"{output_dir}/viewer_sketches", schema)


def build_daily_sketches(views: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of devices per show and day. Merging sketches is idempotent."""
    sketch = F.hll_sketch_agg(_device_hash(), SKETCH_BITS).alias("devices")
    return views.groupBy("show_id", day_of("playback_start").alias("play_day")).agg(
        sketch
    )


def _merged_estimate() -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg("devices")).alias("approx_viewers")


def estimate_period_viewers(
    sketches: DataFrame, first_day: TimestampLike, last_day: TimestampLike
) -> DataFrame:
    """Estimate each show's distinct viewers over an inclusive date range from daily sketches."""
    in_period = F.col("play_day").between(
        day_of(timestamp_literal(first_day)), day_of(timestamp_literal(last_day))
    )
    return sketches.filter(in_period).groupBy("show_id").agg(_merged_estimate())


def estimate_trailing_viewers(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate each show's viewers over the trailing `days` days, for every day with a sketch."""
    end_days = sketches.select(F.col("play_day").alias("end_day")).distinct()
    window_end = F.explode(F.sequence("play_day", F.date_add("play_day", days - 1)))
    windowed_sketches = sketches.withColumn("end_day", window_end)
    estimates = windowed_sketches.groupBy("end_day", "show_id").agg(_merged_estimate())
    return join_lookup(
        estimates, end_days, ["end_day"], "left_semi", spread_by=["show_id"]
    )


def estimate_duration_quantiles(plays: DataFrame) -> DataFrame:
    """Count each show's plays with a finite, positive duration and estimate its p50, p90 and p99."""
    duration = F.col("playback_seconds")
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = F.percentile_approx(
        duration, list(quantiles.values()), QUANTILE_ACCURACY
    )
    return (
        plays.filter(
            F.col("show_id").isNotNull() & is_finite(duration) & (duration > 0)
        )
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
        .groupBy("show_id")
        .agg(
            F.count("*").alias("plays"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        )
    )


def find_heavy_hitters(
    external_plays: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Find all content with at least `min_share` of a week's plays, and none with under half that.

    Each task keeps one frequent-items sketch per week, and only the sketches are shuffled.
    """
    max_heavy_hitters = int(2 / min_share) + 1
    max_tracked = max_heavy_hitters * TRACKED_ITEMS_PER_HEAVY_HITTER
    top_k = F.call_function(
        "approx_top_k",
        F.col("content_id"),
        F.lit(max_heavy_hitters),
        F.lit(max_tracked),
    )
    return (
        external_plays.dropna(subset=["content_id", "playback_start"])
        .groupBy(week_of("playback_start").alias("week_start"))
        .agg(top_k.alias("top"), F.count("*").alias("week_plays"))
        .select(
            "week_start",
            F.inline("top").alias("content_id", "approx_plays"),
            "week_plays",
        )
        .filter(F.col("approx_plays") >= 0.75 * min_share * F.col("week_plays"))
    )


def estimate_top_show_overlap(views: DataFrame, num_shows: int = 50) -> DataFrame:
    """Estimate audience intersection and union sizes for each pair of the top `num_shows` shows."""
    if not 0 <= num_shows <= MAX_COMPARED_SHOWS:
        raise ValueError(
            f"at most {MAX_COMPARED_SHOWS} shows can be compared, got {num_shows}"
        )
    top_shows = (
        count_viewers(views, "show_id")
        .orderBy(F.desc("viewers"), "show_id")
        .limit(num_shows)
    )
    collected_sketches = (
        views.join(F.broadcast(top_shows), "show_id", "left_semi")
        .groupBy("show_id")
        .agg(F.theta_sketch_agg(_device_hash(), SKETCH_BITS).alias("devices"))
        .agg(
            F.sort_array(F.collect_list(F.struct("show_id", "devices"))).alias("shows")
        )
    )

    def estimate_overlap(a: Column, b: Column) -> Column:
        intersection = F.theta_intersection(a["devices"], b["devices"])
        union = F.theta_union(a["devices"], b["devices"], SKETCH_BITS)
        return F.struct(
            a["show_id"].alias("show_a"),
            b["show_id"].alias("show_b"),
            F.theta_sketch_estimate(intersection).alias("approx_shared"),
            F.theta_sketch_estimate(union).alias("approx_combined"),
        )

    def compare_with_remaining(show: Column, index: Column) -> Column:
        return F.transform(
            F.slice("shows", index + 2, num_shows),
            lambda other: estimate_overlap(show, other),
        )

    return collected_sketches.select(
        F.inline(F.flatten(F.transform("shows", compare_with_remaining)))
    )


def approx_period_viewers(
    spark: SparkSession, data_dir: str, days: int = 7, output_dir: str | None = None
) -> DataFrame:
    """Write daily viewer sketches and use them to estimate viewers for each trailing window."""
    table = sketch_table(spark, output_dir or new_scratch_path(spark, "sketches"))
    table.replace(build_daily_sketches(read_views(spark, data_dir)))
    return estimate_trailing_viewers(table.read(), days)


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of play duration for each show."""
    return estimate_duration_quantiles(read_plays(spark, data_dir, ["show_id"]))


def approx_heavy_content(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find each week's most played content using approximate counts."""
    return find_heavy_hitters(read_external_plays(spark, data_dir), min_share)


def approx_top_show_overlap(
    spark: SparkSession, data_dir: str, num_shows: int = 50
) -> DataFrame:
    """Estimate pairwise audience overlap between the most watched shows."""
    return estimate_top_show_overlap(read_views(spark, data_dir), num_shows)
