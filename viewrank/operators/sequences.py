"""Show-to-show transitions in each device's viewing history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewrank.functions.times import HOUR, time_bucket, seconds

# Views that start further apart than this are separate sessions and do not count as a transition.
MAX_GAP_SECONDS = 2 * HOUR


def count_transitions(views: DataFrame, max_gap: int = MAX_GAP_SECONDS) -> DataFrame:
    """Count direct transitions (`moves`) from each `show_id` to a different `next_show_id`.

    Views are partitioned by device and hour to avoid skew from placeholder ids shared by many
    devices. A second window links the hours using only each hour's first and last view.
    """
    order_by = ("playback_start", "show_id")
    next_view = F.lead(F.struct(*order_by))
    hour_window = Window.partitionBy("device_id", "hour").orderBy(*order_by)
    is_interior = (F.row_number().over(hour_window) > 1) & next_view.over(
        hour_window
    ).isNotNull()
    # Interior views stay partitioned by hour; first and last views share a null `inside_hour`.
    cross_hour_window = Window.partitionBy("device_id", "inside_hour").orderBy(
        *order_by
    )
    return (
        views.select("device_id", *order_by)
        .distinct()
        .withColumn("hour", time_bucket("playback_start", HOUR))
        .withColumns(
            {
                "next": next_view.over(hour_window),
                "inside_hour": F.when(is_interior, F.col("hour")),
            }
        )
        .withColumn("next", F.coalesce("next", next_view.over(cross_hour_window)))
        .filter(F.col("next.show_id") != F.col("show_id"))
        .filter(
            F.col("next.playback_start") - F.col("playback_start") <= seconds(max_gap)
        )
        .groupBy("show_id", F.col("next.show_id").alias("next_show_id"))
        .agg(F.count("*").alias("moves"))
    )
