"""Skew-tolerant joins between a large table and a smaller lookup table."""

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    time_bucket,
    micros_between,
    timestamp_literal,
)
from viewrank.operators.tasks import repartition_by_size

# Limits for replicating a salted lookup: the number of copies and the replicated bytes per task.
MAX_SALTS = 256
COPIED_BYTES_PER_TASK = 2**20

# Bin widths in seconds for `join_periods`, starting at one day and growing 64x per level.
_FAN_OUT = 64
_BIN_WIDTHS = tuple(DAY * _FAN_OUT**level for level in range(4))
# Approximate on-disk size of one (period, bin) row, since lookups are sized by on-disk bytes.
_BYTES_PER_BIN = 16
# Approximate size of the range join output relative to the stored input.
_PAIR_GROWTH = 4


def _estimate_size_bytes(rows: DataFrame) -> int:
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?[0-9]+)([kmgtp]?)b?", setting).groups()
    return int(amount) * 1024 ** " kmgtp".index(unit or " ")


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    lookup_bytes: int | None = None,
) -> DataFrame:
    """Equi-join `facts` to `lookup` on `keys` (inner, left, left_semi or left_anti).

    The lookup size is `lookup_bytes` if provided, otherwise the optimizer's estimate. A lookup
    within `spark.sql.autoBroadcastJoinThreshold` is broadcast to avoid shuffling the facts.

    Otherwise, the facts are salted with a hash of `spread_by` and the lookup is replicated per
    salt, with its size limiting the number of salts. Salts are deterministic across task retries.
    Salting also gives both sides a shuffle that no adjacent operator reuses. Adaptive query
    execution needs this to split partitions that remain skewed, for example by duplicate rows.
    """
    spark = lookup.sparkSession
    size_bytes = _estimate_size_bytes(lookup) if lookup_bytes is None else lookup_bytes
    if size_bytes <= _get_broadcast_threshold(spark):
        return facts.join(F.broadcast(lookup), list(keys), how)

    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_salts = max(
        1,
        min(
            num_partitions,
            MAX_SALTS,
            num_partitions * COPIED_BYTES_PER_TASK // max(size_bytes, 1),
        ),
    )
    if num_salts > 1:
        # The optimizer ignores replication, and would broadcast the lookup after column pruning.
        lookup = lookup.hint("merge")
        if not facts.isStreaming and _estimate_size_bytes(
            facts
        ) <= _get_broadcast_threshold(spark):
            # The fact table is too small to overload a task, regardless of key skew.
            num_salts = 1
    salted_facts = facts.withColumn(
        "salt", F.pmod(F.xxhash64(*spread_by), F.lit(num_salts)).cast("int")
    )
    replicated_lookup = lookup.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    return salted_facts.join(replicated_lookup, [*keys, "salt"], how).drop("salt")


def _bin_width(length: Column) -> Column:
    def choose_width(acc: Column, width: int) -> Column:
        return F.when(length < width * _FAN_OUT * MICROS_PER_SECOND, width).otherwise(
            acc
        )

    return reduce(choose_width, reversed(_BIN_WIDTHS[:-1]), F.lit(_BIN_WIDTHS[-1]))


def join_periods(
    rows: DataFrame,
    periods: DataFrame,
    time_col: str,
    keys: Sequence[str] = (),
    *,
    spread_by: Sequence[str],
    gather_by: Sequence[str] = (),
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Range-join each row to every period that matches on `keys` and contains its `time_col`.

    Periods run from `period_start` to `period_end`, inclusive, and may overlap. Each is exploded
    into the few bins it covers, using a bin width suited to its length, and each row probes one bin
    per width in use. The result is an equi-join in which a century-long period needs no more
    entries than a two-month one.

    If `gather_by` is set, the output is partitioned by those columns, with the partition count
    scaled to the input size. Grouping by a superset of them then needs no shuffle, regardless of
    the join strategy. For `sized_by`, see `repartition_by_size`.
    """
    start = F.col("period_start")
    end = F.col("period_end")
    width = F.col("width")
    binned_periods = (
        periods.filter(start <= end)
        .withColumn("width", _bin_width(micros_between(start, end)))
        .withColumn(
            "cell",
            F.explode(F.sequence(time_bucket(start, width), time_bucket(end, width))),
        )
    )
    # The optimizer's size estimate does not account for exploding periods into bins.
    counts_by_width = dict(binned_periods.groupBy("width").count().collect())
    size_bytes = sum(counts_by_width.values()) * _BYTES_PER_BIN
    bin_widths = F.lit(sorted(counts_by_width)).cast("array<bigint>")
    # A broadcast join preserves partitioning, so repartition before the join fans out the rows.
    can_broadcast = size_bytes <= _get_broadcast_threshold(periods.sparkSession)
    if gather_by and can_broadcast:
        rows = repartition_by_size(
            rows, *gather_by, growth=_PAIR_GROWTH, sized_by=sized_by
        )
    probes = rows.withColumn("width", F.explode(bin_widths)).withColumn(
        "cell", time_bucket(time_col, width)
    )
    join_keys = [*keys, "width", "cell"]
    joined = join_lookup(
        probes, binned_periods, join_keys, spread_by=spread_by, lookup_bytes=size_bytes
    )
    joined = joined.filter(F.col(time_col).between(start, end)).drop("width", "cell")
    if gather_by and not can_broadcast:
        joined = repartition_by_size(
            joined, *gather_by, growth=_PAIR_GROWTH, sized_by=sized_by
        )
    return joined


def _power_of_two_bin(time_col: str, default_micros: int | None = None) -> Column:
    """Return the bin index of a timestamp, using bins of 2 ** `scale` microseconds."""
    micros = F.coalesce(
        micros_between(timestamp_literal("1970-01-01"), time_col), F.lit(default_micros)
    )
    return F.call_function("shiftright", micros, F.col("scale"))


def join_point_in_time(
    rows: DataFrame,
    versions: DataFrame,
    time_col: str,
    key: str,
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Join each row to the versions of its `key` that are valid at `time_col`.

    A version is valid over [`valid_from`, `valid_to`), where a null bound means unbounded. Null
    timestamps and reversed bounds never match. Each version is assigned to at most two bins, using
    a bin width suited to its length, and each row probes only the widths used by its key. This
    avoids joining a hot key's rows to all of its versions, however often they change.
    """
    start = F.col("valid_from")
    end = F.col("valid_to")
    event_time = F.col(time_col)
    # Unbounded versions use the coarsest scale, where the bin depends only on the timestamp's sign.
    scale = F.least(4 * F.length(F.hex(micros_between(start, end))), F.lit(63))
    bins = F.sequence(
        _power_of_two_bin("valid_from", -1), _power_of_two_bin("valid_to", 0)
    )
    versions_with_scale = versions.filter(
        F.coalesce(start < end, F.lit(True))
    ).withColumn("scale", scale)
    scales_by_key = versions_with_scale.select(key, "scale").distinct()
    probes = join_lookup(
        rows.filter(event_time.isNotNull()), scales_by_key, [key], spread_by=spread_by
    )
    joined = join_lookup(
        probes.withColumn("cell", _power_of_two_bin(time_col)),
        versions_with_scale.withColumn("cell", F.explode(bins)),
        [key, "scale", "cell"],
        spread_by=spread_by,
        lookup_bytes=2 * _estimate_size_bytes(versions_with_scale),
    )
    is_effective = (start.isNull() | (start <= event_time)) & (
        end.isNull() | (event_time < end)
    )
    return joined.filter(is_effective).drop("scale", "cell")
