"""Exact distinct counts per group, optionally over overlapping time periods."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from viewrank.functions.columns import ColumnOrName
from viewrank.functions.durations import seconds_to_minutes
from viewrank.functions.keys import GLOBAL
from viewrank.functions.times import day_of, microseconds, start_of_day
from viewrank.operators.joins import join_lookup, join_periods
from viewrank.operators.ranks import get_window_group_limit_threshold, top_n
from viewrank.operators.tasks import repartition_by_size
from viewrank.sources.scratch import materialize

AUDIENCE_ID_COLUMNS = {"viewers": "device_id", "sessions": "session_id"}
METRIC_COLUMNS = ("viewers", "sessions", "duration_minutes")
PERIOD_COLUMNS = ("period_start", "period_end")

IdColumns = Mapping[str, ColumnOrName]


def stack_ids(
    df: DataFrame, passthrough_cols: Sequence[str], id_cols: IdColumns
) -> DataFrame:
    """Unpivot `id_cols` into `kind` (the column's index) and `id`, keeping `passthrough_cols`."""
    return df.select(
        *passthrough_cols, F.posexplode(F.array(*id_cols.values())).alias("kind", "id")
    )


def _aggregate_by_id(
    stacked: DataFrame, keys: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    if not sum_cols:
        return stacked.distinct()
    totals = [
        F.sum(F.when(F.col("kind") == 0, F.col(name))).alias(name) for name in sum_cols
    ]
    return stacked.groupBy(*keys, "kind", "id").agg(*totals)


def deduplicate_ids(
    df: DataFrame, keys: Sequence[str], id_cols: IdColumns, sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group, `kind` and `id`, summing `sum_cols` for the first kind only.

    The shuffle key includes the ID, so a skewed group is distributed across all tasks. Partial
    aggregation combines duplicates before the shuffle.
    """
    return _aggregate_by_id(stack_ids(df, [*keys, *sum_cols], id_cols), keys, sum_cols)


def id_count_aggregates(
    id_cols: IdColumns, sum_cols: Sequence[str] = ()
) -> list[Column]:
    """Build aggregates for `deduplicate_ids` output: non-null ID counts per kind, and sums."""
    counts = [
        F.count(F.when(F.col("kind") == kind, F.col("id"))).alias(name)
        for kind, name in enumerate(id_cols)
    ]
    return counts + [F.sum(name).alias(name) for name in sum_cols]


def count_distinct_ids(
    df: DataFrame, keys: Sequence[str], id_cols: IdColumns, sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Count distinct non-null values in each of `id_cols` and sum each of `sum_cols`, per group."""
    return (
        deduplicate_ids(df, keys, id_cols, sum_cols)
        .groupBy(*keys)
        .agg(*id_count_aggregates(id_cols, sum_cols))
    )


def count_viewers(
    df: DataFrame, *keys: ColumnOrName, name: str = "viewers"
) -> DataFrame:
    """Count distinct non-null device IDs per group."""
    return df.groupBy(*keys).agg(F.count_distinct("device_id").alias(name))


def convert_seconds_to_minutes(totals: DataFrame) -> DataFrame:
    """Replace the aggregated `seconds` column with `duration_minutes`."""
    return totals.withColumn("duration_minutes", seconds_to_minutes("seconds")).drop(
        "seconds"
    )


def compute_audience_metrics(plays: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute `viewers`, `sessions` and `duration_minutes` per group of plays."""
    return convert_seconds_to_minutes(
        count_distinct_ids(plays, keys, AUDIENCE_ID_COLUMNS, ["seconds"])
    )


def compute_audience_metrics_by_market(
    plays: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute audience metrics per group and `market`, including a 'global' rollup.

    Each ID is shuffled once per group with its set of markets, which is exploded after the shuffle.
    Seconds are additive per market, so they are aggregated under the market as a third ID kind.
    """
    id_cols = {**AUDIENCE_ID_COLUMNS, "markets": F.col("dma_id").cast("string")}
    markets = (
        F.collect_set(F.nullifzero("dma_id")).cast("array<string>").alias("markets")
    )
    seconds = F.sum(
        F.when(F.col("kind") == len(AUDIENCE_ID_COLUMNS), F.col("seconds"))
    ).alias("seconds")
    return convert_seconds_to_minutes(
        stack_ids(plays, [*keys, "dma_id", "seconds"], id_cols)
        .groupBy("id", "kind", *keys)
        .agg(markets, seconds)
        .withColumn("market", F.explode(F.array_prepend("markets", GLOBAL)))
        .groupBy(*keys, "market")
        .agg(*id_count_aggregates(AUDIENCE_ID_COLUMNS, ["seconds"]))
    )


def _with_time_bucket(df: DataFrame, periods: DataFrame) -> DataFrame:
    """Add the time bucket `step`: the latest midnight or period boundary <= `playback_start`.

    No period starts or ends inside a bucket, so all rows in a bucket belong to the same periods.
    """
    boundaries = F.explode(
        F.array("period_start", F.col("period_end") + microseconds(1))
    )
    boundaries_by_day = (
        periods.select(boundaries.alias("edge"))
        .groupBy(day_of("edge").alias("day"))
        .agg(F.collect_set("edge").alias("edges"))
    )
    with_day = df.withColumn("day", day_of("playback_start"))
    joined = join_lookup(
        with_day, boundaries_by_day, ["day"], "left", spread_by=["playback_start"]
    )
    latest_boundary = F.array_max(
        F.filter("edges", lambda boundary: boundary <= F.col("playback_start"))
    )
    return joined.withColumn("step", F.coalesce(latest_boundary, start_of_day("day")))


def _count_if_first_seen_since(start_col: str, count_col: str) -> Column:
    """Return `count_col`, or 0 if the row's IDs were already seen at or after `start_col`."""
    is_first = F.col("last_seen").isNull() | (F.col("last_seen") < F.col(start_col))
    return F.when(is_first, F.col(count_col)).otherwise(0)


def _with_count_upper_bound(
    bucket_counts: DataFrame, keys: Sequence[str], count_col: str
) -> DataFrame:
    """Add `ceiling`, the group's all-time distinct count and an upper bound for any period."""
    new_id_count = F.when(F.col("last_seen").isNull(), F.col(count_col)).otherwise(0)
    return bucket_counts.withColumn(
        "ceiling", F.sum(new_id_count).over(Window.partitionBy(*keys))
    )


def _compute_top_k_lower_bounds(
    bucket_counts: DataFrame,
    periods: DataFrame,
    keys: Sequence[str],
    join_keys: Sequence[str],
    count_col: str,
) -> DataFrame:
    """Compute `floor`, a lower bound on the count needed to rank in each period's top `depth`.

    The bound is a count that `depth` groups reach in a single time bucket of the period, or 0.
    """
    bucket_totals = bucket_counts.groupBy(*keys, "step").agg(
        F.sum(_count_if_first_seen_since("step", count_col)).alias("floor")
    )
    top_groups = top_n(
        bucket_totals,
        [*join_keys, "step"],
        [F.desc("floor")],
        get_window_group_limit_threshold(bucket_totals),
        "depth",
    )
    candidate_bounds = join_periods(
        top_groups, periods, "step", [*join_keys, "depth"], spread_by=["step"]
    )
    return (
        candidate_bounds.unionByName(periods, allowMissingColumns=True)
        .groupBy(*PERIOD_COLUMNS, *join_keys)
        .agg(F.zeroifnull(F.max("floor")).alias("floor"))
    )


def count_distinct_ids_by_period(
    df: DataFrame,
    periods: DataFrame,
    keys: Sequence[str],
    id_cols: IdColumns,
    sum_cols: Sequence[str] = (),
    ranked_by: str | None = None,
) -> DataFrame:
    """Compute `count_distinct_ids` over the rows that start in each period, bounds inclusive.

    `periods` must be distinct, with whole-second bounds `period_start` and `period_end`. If it also
    contains some of the `keys`, each period applies only to matching groups. An array key assigns
    its row to one group per element, and is exploded only after deduplication.

    An ID is counted exactly once per period, in the time bucket where it has no previous occurrence
    since the period start. Counts by (bucket, previous bucket) are therefore additive, and periods
    are joined to these pre-aggregated counts. The input's shuffle volume does not depend on how
    many periods contain each row.

    For top-k rankings, set `ranked_by` to a name in `id_cols` and provide k as `depth` in
    `periods`. A group is pruned from a period if `depth` other groups are guaranteed to have higher
    counts. The top `depth` groups, including ties, are retained with exact counts.
    """
    bucketed = _with_time_bucket(
        df.filter(F.col("playback_start").isNotNull()), periods
    )
    # IDs rarely repeat within a time bucket, so partial aggregation during the scan or join would
    # buffer nearly all of a task's input.
    stacked = stack_ids(bucketed, [*keys, "step", *sum_cols], id_cols)
    stacked = repartition_by_size(stacked, "id", "kind", "step", *keys, growth=2)
    deduplicated = _aggregate_by_id(stacked, [*keys, "step"], sum_cols)
    array_keys = [key for key in keys if isinstance(df.schema[key].dataType, ArrayType)]
    deduplicated = repartition_by_size(
        deduplicated,
        "id",
        "kind",
        *[key for key in keys if key not in array_keys],
        growth=2
    )
    for key in array_keys:
        deduplicated = deduplicated.withColumn(key, F.explode(key))
    id_window = Window.partitionBy("id", "kind", *keys).orderBy("step")
    bucket_counts = (
        deduplicated.withColumn("last_seen", F.lag("step").over(id_window))
        .groupBy(*keys, "step", "last_seen")
        .agg(*id_count_aggregates(id_cols, sum_cols))
    )
    join_keys = [name for name in keys if name in periods.columns]
    bounds = periods.select(*PERIOD_COLUMNS, *join_keys)
    if ranked_by:
        bucket_counts = materialize(
            _with_count_upper_bound(bucket_counts, keys, ranked_by)
        )
        ranking_periods = periods.select(*PERIOD_COLUMNS, *join_keys, "depth")
        bounds = materialize(
            _compute_top_k_lower_bounds(
                bucket_counts, ranking_periods, keys, join_keys, ranked_by
            )
        )
    # A group has at most one row per pair of buckets, so one task can aggregate all its periods.
    joined = join_periods(
        bucket_counts,
        bounds,
        "step",
        join_keys,
        spread_by=[*keys, "step"],
        gather_by=keys,
        sized_by=df,
    )
    if ranked_by:
        joined = joined.filter(F.col("ceiling") >= F.col("floor"))
    counts = [
        F.sum(_count_if_first_seen_since("period_start", name)).alias(name)
        for name in id_cols
    ]
    return joined.groupBy(*PERIOD_COLUMNS, *keys).agg(
        *counts, *[F.sum(name).alias(name) for name in sum_cols]
    )


def compute_audience_metrics_by_period(
    plays: DataFrame,
    periods: DataFrame,
    keys: Sequence[str],
    ranked_by: str | None = None,
) -> DataFrame:
    """Compute audience metrics over overlapping periods; see `count_distinct_ids_by_period`."""
    totals = count_distinct_ids_by_period(
        plays, periods, keys, AUDIENCE_ID_COLUMNS, ["seconds"], ranked_by
    )
    return convert_seconds_to_minutes(totals)
