"""Stability of weekly charts as late-arriving plays are loaded after the week closes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewrank.functions.columns import collect_ordered
from viewrank.functions.payloads import DEFAULT_ITEM_LIMIT
from viewrank.functions.times import HOUR, seconds, start_of_day
from viewrank.operators.plays import SHOW_COLUMNS, explode_markets, with_week_start
from viewrank.operators.ranks import ranking_order, top_n
from viewrank.plans.inputs import read_plays
from viewrank.plans.ranking.weekly import CHART_KEYS

WAITING_HOURS = (0, 6, 24, 72, 168)


def _build_chart_snapshots(
    plays: DataFrame, wait_hours: Sequence[int], limit: int
) -> DataFrame:
    """Snapshot each chart's `shows` at each `hours_waited` cutoff; null marks the final chart."""
    week_close = start_of_day(F.date_add("week_start", 7))
    loaded_by_cutoff = {
        hours: F.col("loaded_at") <= week_close + seconds(hours * HOUR)
        for hours in wait_hours
    }
    snapshot_aggs = [
        F.struct(
            F.lit(hours).cast("int").alias("hours_waited"),
            F.count(F.when(is_loaded, F.col("device_id"))).alias("viewers"),
            F.max(is_loaded).alias("known"),
        )
        for hours, is_loaded in {**loaded_by_cutoff, None: F.lit(True)}.items()
    ]
    viewer_counts = (
        explode_markets(with_week_start(plays))
        .groupBy(*CHART_KEYS, *SHOW_COLUMNS, "device_id")
        .agg(F.min("loaded_at").alias("loaded_at"))
        .groupBy(*CHART_KEYS, *SHOW_COLUMNS)
        .agg(F.array(*snapshot_aggs).alias("standings"))
        .select(*CHART_KEYS, *SHOW_COLUMNS, F.inline("standings"))
        .filter("known")
    )
    ranked = top_n(viewer_counts, [*CHART_KEYS, "hours_waited"], ranking_order(), limit)
    shows = collect_ordered(F.struct(*SHOW_COLUMNS), "rank").alias("shows")
    return ranked.groupBy(*CHART_KEYS, "hours_waited").agg(shows)


def measure_chart_stability(
    plays: DataFrame,
    wait_hours: Sequence[int] = WAITING_HOURS,
    limit: int = DEFAULT_ITEM_LIMIT,
) -> DataFrame:
    """Count charts per week and cutoff: in total, with their final shows, and in final order."""
    hours_waited = F.col("hours_waited")
    shows = F.col("shows")
    final_shows = F.col("final")
    final_snapshot = F.max(F.when(hours_waited.isNull(), shows)).over(
        Window.partitionBy(*CHART_KEYS)
    )
    # Replicate the final chart for every cutoff so that charts with no plays yet are still counted.
    cutoffs = F.when(hours_waited.isNull(), F.lit(list(wait_hours))).otherwise(
        F.array(hours_waited)
    )
    has_same_shows = F.sort_array(shows) == F.sort_array(final_shows)
    return (
        _build_chart_snapshots(plays, wait_hours, limit)
        .withColumn("final", final_snapshot)
        .withColumn("wait", F.explode(cutoffs))
        .groupBy("week_start", "wait")
        .agg(
            F.count_if(hours_waited.isNull()).alias("lists"),
            F.count_if(hours_waited.isNotNull() & has_same_shows).alias("same_shows"),
            F.count_if(hours_waited.isNotNull() & (shows == final_shows)).alias(
                "same_order"
            ),
        )
        .withColumnRenamed("wait", "hours_waited")
    )


def chart_settling(
    spark: SparkSession, data_dir: str, limit: int = DEFAULT_ITEM_LIMIT
) -> DataFrame:
    """Count the weekly charts that were already final at each cutoff after the week closed."""
    return measure_chart_stability(read_plays(spark, data_dir), limit=limit)
