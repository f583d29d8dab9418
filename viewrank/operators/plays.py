"""Filters and joins that derive the jobs' three base datasets from the playback log.

external plays   play events, excluding internal traffic
plays            external plays joined to the catalogue
views            external plays with a device and start time, one row per show of their content
"""

from collections.abc import Collection, Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewrank.functions.durations import cast_duration
from viewrank.functions.keys import GLOBAL
from viewrank.functions.times import (
    TimestampLike,
    day_of,
    end_of_day,
    timestamp_literal,
    week_of,
)
from viewrank.operators.joins import join_lookup

# The event type counted in rankings.
PLAY_EVENT = 1000
# Rankings are keyed by id and title, so a show catalogued under two titles produces two rows.
SHOW_COLUMNS = ("show_id", "show_title")


def is_play(event_type: int = PLAY_EVENT) -> Column:
    """Return whether a log row has the event type counted in rankings."""
    return F.col("event_type_id") == event_type


def filter_event_type(log: DataFrame, event_type: int = PLAY_EVENT) -> DataFrame:
    """Keep rows with the given event type."""
    return log.filter(is_play(event_type))


def _play_day(df: DataFrame) -> Column:
    """Return the `play_day` partition column if present, otherwise the date of `playback_start`."""
    return F.col("play_day") if "play_day" in df.columns else day_of("playback_start")


def filter_period(df: DataFrame, start: TimestampLike, end: TimestampLike) -> DataFrame:
    """Keep rows that start between `start` and `end`, inclusive. Durations are not clipped."""
    start_ts = timestamp_literal(start)
    end_ts = timestamp_literal(end)
    in_date_range = _play_day(df).between(day_of(start_ts), day_of(end_ts))
    return df.filter(F.col("playback_start").between(start_ts, end_ts) & in_date_range)


def filter_days(
    df: DataFrame, days: Collection[date | None], length: int = 1
) -> DataFrame:
    """Keep rows that start in a `length`-day period beginning on any of `days`.

    Include None in `days` to keep rows with a null date.
    """
    day = _play_day(df)
    start_days = [start for start in days if start is not None]
    include_nulls = F.lit(None in days)
    conditions = [F.date_sub(day, offset).isin(start_days) for offset in range(length)]
    return df.filter(reduce(or_, conditions, day.isNull() & include_nulls))


def filter_market(df: DataFrame, dma_id: int | None) -> DataFrame:
    """Keep rows in the given market, or all rows if `dma_id` is None or 0."""
    if dma_id is not None and (isinstance(dma_id, bool) or not isinstance(dma_id, int)):
        raise ValueError(f"a market is an integer or None, got {dma_id!r}")
    return df.filter(F.col("dma_id") == dma_id) if dma_id else df


def join_log(
    log: DataFrame, lookup: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join the log to a lookup table, handling skew from a dominant channel or gateway."""
    return join_lookup(
        log, lookup, [join_key], how, spread_by=["device_id", "playback_start"]
    )


def _select_excluded_ips(excluded_ips: DataFrame) -> DataFrame:
    return excluded_ips.select(F.col("ip_address").alias("device_ip")).dropna()


def exclude_internal_traffic(log: DataFrame, excluded_ips: DataFrame) -> DataFrame:
    """Drop rows whose IP address is in `excluded_ips`. Rows with a null IP are kept."""
    return join_log(log, _select_excluded_ips(excluded_ips), "device_ip", "left_anti")


def flag_internal_traffic(log: DataFrame, excluded_ips: DataFrame) -> DataFrame:
    """Add an `internal` flag indicating whether the row's IP address is in `excluded_ips`."""
    internal_ips = (
        _select_excluded_ips(excluded_ips)
        .distinct()
        .withColumn("internal", F.lit(True))
    )
    joined = join_log(log, internal_ips, "device_ip", "left")
    return joined.withColumn("internal", F.col("internal").isNotNull())


def join_catalog(
    log: DataFrame, catalog: DataFrame, columns: Sequence[str] = SHOW_COLUMNS
) -> DataFrame:
    """Join the catalogue `columns` to the log on `content_id`, dropping unmatched rows.

    Duplicate catalogue rows are collapsed into a weight to avoid join fan-out: `copies` is their
    count, and `seconds` is the finite watch time multiplied by `copies`.
    """
    entries = catalog.groupBy("content_id", *columns).agg(F.count("*").alias("copies"))
    joined = join_log(log, entries, "content_id")
    return joined.withColumn(
        "seconds", cast_duration("playback_seconds") * F.col("copies")
    )


def filter_external_plays(log: DataFrame, excluded_ips: DataFrame) -> DataFrame:
    """Keep play events that are not internal traffic, whether or not their content is catalogued."""
    return exclude_internal_traffic(filter_event_type(log), excluded_ips)


def to_plays(
    log: DataFrame,
    catalog: DataFrame,
    excluded_ips: DataFrame,
    columns: Sequence[str] = SHOW_COLUMNS,
) -> DataFrame:
    """Return external plays with their catalogue `columns`, `copies` and `seconds`."""
    return join_catalog(filter_external_plays(log, excluded_ips), catalog, columns)


def filter_identified_rows(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null `device_id` and `playback_start`."""
    return df.filter(
        F.col("device_id").isNotNull() & F.col("playback_start").isNotNull()
    )


def to_views(log: DataFrame, catalog: DataFrame, excluded_ips: DataFrame) -> DataFrame:
    """Return external plays with a device and start time, one row per `show_id` of their content."""
    shows = (
        catalog.filter(F.col("show_id").isNotNull())
        .select("content_id", "show_id")
        .distinct()
    )
    return join_log(
        filter_identified_rows(filter_external_plays(log, excluded_ips)),
        shows,
        "content_id",
    )


def with_week_start(df: DataFrame) -> DataFrame:
    """Add `week_start` and keep rows in the ranking week, Monday 00:00:00 to Sunday 23:59:59.

    Rows that start a fraction of a second after Sunday 23:59:59 fall in no week and are dropped.
    """
    weekly = df.withColumn("week_start", week_of("playback_start"))
    return weekly.filter(
        F.col("playback_start") <= end_of_day(F.date_add("week_start", 6))
    )


def applicable_markets(
    include_global: Column | bool = True, include_local: Column | bool = True
) -> Column:
    """Return an array of a row's markets: 'global' and its local market (if any), each if enabled.

    Global metrics must be computed from the rows, because a device may appear in several markets.
    """
    global_market = F.lit(GLOBAL)
    local_market = F.col("dma_id").cast("string")
    include_global = F.lit(include_global)
    include_local = (F.col("dma_id") != 0) & F.lit(include_local)
    return (
        F.when(include_global & include_local, F.array(global_market, local_market))
        .when(include_global, F.array(global_market))
        .when(include_local, F.array(local_market))
    )


def explode_markets(df: DataFrame) -> DataFrame:
    """Explode each row into one row per `market` in `applicable_markets`."""
    return df.withColumn("market", F.explode(applicable_markets()))
