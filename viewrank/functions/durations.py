"""Watch time expressions. Durations are summed as decimals so partitioning cannot affect totals."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from viewrank.functions.columns import ColumnOrName, column


def is_finite(value: ColumnOrName) -> Column:
    """Check whether a value is finite: false for NaN and +/-infinity, null for null input."""
    return F.abs(value) < float("inf")


def cast_duration(seconds: ColumnOrName) -> Column:
    """Cast seconds to decimal(32,6), returning null for NaN, infinity or magnitudes >= 1e26."""
    return column(seconds).try_cast("decimal(32,6)")


def seconds_to_minutes(seconds: ColumnOrName) -> Column:
    """Convert decimal seconds to minutes, rounded to one decimal place (half away from zero).

    Spark rounds a high-precision decimal quotient to six places, so dividing first would round
    twice. Rounding to a multiple of six seconds first makes the division exact.
    """
    seconds = column(seconds)
    adjusted_seconds = seconds + F.when(seconds < 0, -3).otherwise(3)
    return ((adjusted_seconds - adjusted_seconds % 6) / 60).cast("double")
