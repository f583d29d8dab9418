"""Repartitioning ahead of steps with high row fan-out.

Adaptive query execution (AQE) sizes partitions by input bytes and ignores fan-out. Here the
partition count follows the estimated expanded size, keeping partitions similar in size at any scale.
"""

from math import ceil

from pyspark.sql import DataFrame

# Target bytes per task, measured as stored input size times the growth factor.
BYTES_PER_TASK = 16 * 2**20
# The size Spark reports for a source without size statistics.
_UNKNOWN_SIZE = 2**63 - 1


def estimate_partition_count(rows: DataFrame, growth: int) -> int:
    """Estimate the partitions needed for `growth` times the size of the source tables of `rows`."""
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sources = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    input_bytes = sum(
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    )
    if input_bytes >= _UNKNOWN_SIZE:
        return shuffle_partitions
    min_partitions = min(shuffle_partitions, spark.sparkContext.defaultParallelism)
    return max(min_partitions, ceil(input_bytes * growth / BYTES_PER_TASK))


def repartition_by_size(
    rows: DataFrame, *keys: str, growth: int, sized_by: DataFrame | None = None
) -> DataFrame:
    """Repartition by `keys` into `estimate_partition_count` partitions.

    Grouping by `keys` or a superset then needs no further shuffle. Materialized DataFrames lose
    their source lineage, so pass the original input as `sized_by` to estimate from it instead.
    """
    return rows.repartition(
        estimate_partition_count(rows if sized_by is None else sized_by, growth), *keys
    )
