"""The keys under which rankings are stored: NAMESPACE:popularity:curated:START:END:MARKET."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from viewrank.functions.columns import ColumnOrName, column
from viewrank.functions.times import parse_day, week_of

NAMESPACE = "recommender"
GLOBAL = "global"


def _key_prefix(namespace: str) -> str:
    return f"{namespace}:popularity:curated:"


def normalize_market_id(dma_id: ColumnOrName) -> Column:
    """Normalize a market ID of 0 to null, since both mean no market."""
    dma_id = column(dma_id)
    return F.when(dma_id != 0, dma_id)


def market_token(dma_id: ColumnOrName) -> Column:
    """Return the market ID as a string, or 'global' if there is no market."""
    return F.coalesce(normalize_market_id(dma_id).cast("string"), F.lit(GLOBAL))


def date_token(bound: ColumnOrName) -> Column:
    """Truncate a period bound at its first space, without validating it as a date."""
    return F.substring_index(bound, " ", 1)


def _build_key(start: Column, end: Column, market: Column, namespace: str) -> Column:
    return F.concat(
        F.lit(_key_prefix(namespace)), start, F.lit(":"), end, F.lit(":"), market
    )


def result_key(
    start: ColumnOrName,
    end: ColumnOrName,
    dma_id: ColumnOrName,
    namespace: str = NAMESPACE,
) -> Column:
    """Build the key for a period and market, or return null if either bound is null."""
    return _build_key(
        date_token(start), date_token(end), market_token(dma_id), namespace
    )


def week_key(
    monday: ColumnOrName, market: ColumnOrName, namespace: str = NAMESPACE
) -> Column:
    """Build the key for a Monday-to-Sunday week and a market token."""
    sunday = F.date_add(monday, 6)
    return _build_key(
        column(monday).cast("string"), sunday.cast("string"), column(market), namespace
    )


def parse_key(key: ColumnOrName, namespace: str = NAMESPACE) -> Column:
    """Parse a key into `period_start`, `period_end` and `market` columns for use in `select`.

    Components that cannot be parsed are null.
    """
    pattern = (
        rf"\A{re.escape(_key_prefix(namespace))}([^:]*):([^:]*):({GLOBAL}|-?[0-9]+)\z"
    )
    start, end, market = (F.regexp_extract(key, pattern, group) for group in (1, 2, 3))
    parts = F.struct(
        parse_day(start).alias("period_start"),
        parse_day(end).alias("period_end"),
        F.nullif(market, F.lit("")).alias("market"),
    )
    return F.inline(F.array(parts))


def default_week_start(start: ColumnOrName, as_of: ColumnOrName) -> Column:
    """Return `start`, defaulting to Monday 00:00:00 of the `as_of` week if null or empty."""
    monday = week_of(as_of).cast("string")
    return F.coalesce(
        F.nullif(column(start), F.lit("")), F.concat(monday, F.lit(" 00:00:00"))
    )


def default_week_end(end: ColumnOrName, as_of: ColumnOrName) -> Column:
    """Return `end`, defaulting to Sunday 23:59:59 of the `as_of` week if null or empty."""
    sunday = F.date_add(week_of(as_of), 6).cast("string")
    return F.coalesce(
        F.nullif(column(end), F.lit("")), F.concat(sunday, F.lit(" 23:59:59"))
    )
