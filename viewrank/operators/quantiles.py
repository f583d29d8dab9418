"""Exact quantiles of integer values in groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewrank.functions.columns import floor_divide

# Width of the value range covered by one window partition.
BAND_WIDTH = 65_536


def compute_exact_quantiles(
    histogram: DataFrame,
    group_cols: Sequence[str],
    value: str,
    weight: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Return, per group, the smallest value whose cumulative weight reaches each of `percentiles`.

    `histogram` has one row per non-null group and value. The cumulative sum is computed across
    bands of values and then within each band, so no task has to hold all of a group's values.
    """
    banded = histogram.withColumn("band", floor_divide(value, BAND_WIDTH))
    group_window = Window.partitionBy(*group_cols)
    band_totals = (
        banded.groupBy(*group_cols, "band")
        .agg(F.sum(weight).alias("size"))
        .withColumn(
            "below", F.sum("size").over(group_window.orderBy("band")) - F.col("size")
        )
        .withColumn("total", F.sum("size").over(group_window))
    )
    band_window = Window.partitionBy(*group_cols, "band").orderBy(value)
    cumulative_weight = F.col("below") + F.sum(weight).over(band_window)
    quantiles = [
        F.min(
            F.when(F.col("reached") * 100 >= F.col("total") * percentile, F.col(value))
        ).alias(name)
        for name, percentile in percentiles.items()
    ]
    running_totals = banded.join(band_totals, [*group_cols, "band"]).withColumn(
        "reached", cumulative_weight
    )
    return running_totals.groupBy(*group_cols).agg(*quantiles)
