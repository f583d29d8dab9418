"""Ranking within groups, without sorting an entire group in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewrank.functions.columns import ColumnOrName, column
from viewrank.sources.scratch import materialize


def ranking_order(viewers_col: str = "viewers") -> list[Column]:
    """Return the ranking sort order, breaking ties by id and title for deterministic results."""
    return [
        F.desc(viewers_col),
        F.asc_nulls_last("show_id"),
        F.asc_nulls_last("show_title"),
    ]


def position_bucket(position: ColumnOrName) -> Column:
    """Return a position's logarithmic bucket: 1 for 1-10, 2 for 11-100, and so on."""
    return F.length((column(position) - 1).cast("string"))


def explode_position_buckets(limit: ColumnOrName) -> Column:
    """Explode the buckets covering the first `limit` positions, for use in `withColumn`.

    Adding the bucket to the join key avoids matching many small top-N requests against every row
    of a long ranking.
    """
    return F.explode(F.sequence(F.lit(1), position_bucket(limit)))


def get_window_group_limit_threshold(df: DataFrame) -> int:
    """Return the largest rank limit that Spark applies map-side before a window's shuffle."""
    return int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )


def _range_partition(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Range-partition, sort and materialize `df`. `stretch` identifies a (partition, group) pair."""
    return materialize(
        df.repartitionByRange(*group_cols, *order_by)
        .sortWithinPartitions(*group_cols, *order_by)
        .withColumn(
            "stretch", F.struct(F.spark_partition_id().alias("range"), *group_cols)
        )
        .withColumn("serial", F.monotonically_increasing_id())
    )


def _sum_preceding_partitions(value_col: str) -> Column:
    preceding_window = (
        Window.partitionBy(F.col("stretch").withField("range", F.lit(0)))
        .orderBy("stretch.range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.zeroifnull(F.sum(value_col).over(preceding_window))


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number within each group as `output_col`, for groups of any size.

    Rows are range-partitioned, sorted and materialized to fix the partition boundaries. A row's
    number is its position in its own partition plus its group's row count in preceding partitions.
    """
    partitioned = _range_partition(df, group_cols, order_by)
    offset = _sum_preceding_partitions("size") + 1 - F.col("first_serial")
    offsets = (
        partitioned.groupBy("stretch")
        .agg(F.count("*").alias("size"), F.min("serial").alias("first_serial"))
        .select("stretch", offset.alias("shift"))
    )
    numbered = partitioned.join(offsets, "stretch").withColumn(
        output_col, F.col("serial") + F.col("shift")
    )
    return numbered.drop("stretch", "serial", "shift")


def with_running_counts(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    conditions: Mapping[str, Column],
) -> DataFrame:
    """Add a per-group running count for each named condition, including the current row.

    As in `with_row_number`, each task processes only one range partition of a large group.
    """
    indicators = {
        name: condition.eqNullSafe(True).cast("long")
        for name, condition in conditions.items()
    }
    partitioned = _range_partition(df.withColumns(indicators), group_cols, order_by)
    offsets = F.struct(
        *[_sum_preceding_partitions(name).alias(name) for name in indicators]
    )
    totals = partitioned.groupBy("stretch").agg(
        *[F.sum(name).alias(name) for name in indicators]
    )
    joined = partitioned.join(
        totals.select("stretch", offsets.alias("carried")), "stretch"
    )
    partition_window = Window.partitionBy("stretch").orderBy("serial")
    counts = {
        name: F.col("carried")[name] + F.sum(name).over(partition_window)
        for name in indicators
    }
    return joined.withColumns(counts).drop("stretch", "serial", "carried")


def top_n(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    output_col: str = "rank",
) -> DataFrame:
    """Keep the first `limit` rows of each group, with their 1-based rank as `output_col`.

    Spark applies small limits before the shuffle, so each task emits at most `limit` rows per
    group. Larger limits fall back to `with_row_number`.
    """
    if isinstance(limit, bool) or not isinstance(limit, int) or limit < 0:
        raise ValueError(f"a limit is an integer of at least 0, got {limit!r}")
    if limit > get_window_group_limit_threshold(df):
        numbered = with_row_number(df, group_cols, order_by, output_col).filter(
            F.col(output_col) <= limit
        )
        return numbered.withColumn(output_col, F.col(output_col).cast("int"))
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(F.col(output_col) <= limit)
