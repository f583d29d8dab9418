"""Shared helpers for building column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so `select` or `withColumn` evaluates it once per row.

    Spark inlines a projected expression into every downstream filter that references it. It cannot
    inline generator output, so the expression is wrapped in a single-row generator.
    """
    return F.explode(F.array(expr))


def floor_divide(value: ColumnOrName, divisor: Column | int) -> Column:
    """Divide integers, rounding toward negative infinity. Exact over the full 64-bit range."""
    value, divisor = column(value), F.lit(divisor)
    return F.call_function("div", value - F.pmod(value, divisor), divisor)


def nulls_last_key(*column_names: str) -> Column:
    """Build a struct sort key that orders ascending with nulls last, for use with `min`."""
    fields = []
    for name in column_names:
        fields += [F.col(name).isNull().alias(f"no_{name}"), F.col(name)]
    return F.struct(*fields)


def collect_ordered(value: ColumnOrName, *order_by: ColumnOrName) -> Column:
    """Aggregate a group's values into an array sorted ascending by `order_by`, keeping nulls."""
    keys = [column(key).alias(f"key_{index}") for index, key in enumerate(order_by)]
    return F.sort_array(F.collect_list(F.struct(*keys, column(value).alias("value"))))[
        "value"
    ]
