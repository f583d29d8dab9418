"""Date and time arithmetic on TIMESTAMP_NTZ values. Results are independent of the session time zone."""

import re
from datetime import date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

from viewrank.functions.columns import ColumnOrName, column, floor_divide

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

TimestampLike = str | date | datetime

# A period bound is a date, optionally followed by a space or T and a time of day.
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_BOUND_PATTERN = _DATE_PATTERN + r"([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"


def to_datetime(value: TimestampLike) -> datetime:
    """Convert a value to a naive datetime. A date without a time maps to 00:00:00."""
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            raise ValueError(f"the log's clock has no time zone, but {value!r} has one")
        return value
    if isinstance(value, date):
        return datetime.combine(value, time())
    if not isinstance(value, str) or not re.fullmatch(_BOUND_PATTERN, value):
        raise ValueError(f"expected YYYY-MM-DD or YYYY-MM-DD HH:MM:SS, got {value!r}")
    return datetime.fromisoformat(value)


def timestamp_literal(value: TimestampLike) -> Column:
    """Convert a value to a TIMESTAMP_NTZ literal."""
    return F.lit(to_datetime(value).isoformat()).cast("timestamp_ntz")


def parse_bound(text: ColumnOrName) -> Column:
    """Parse a period bound as a timestamp, returning null unless it is a valid date or datetime."""
    text = column(text)
    return F.when(text.rlike(rf"\A{_BOUND_PATTERN}\z"), text.try_cast("timestamp_ntz"))


def parse_day(text: ColumnOrName) -> Column:
    """Parse a date in strict YYYY-MM-DD format, returning null if it is invalid."""
    text = column(text)
    return F.when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def seconds(amount: int) -> Column:
    """Return an interval of `amount` seconds."""
    return microseconds(amount * MICROS_PER_SECOND)


def microseconds(amount: Column | int) -> Column:
    """Return an interval of `amount` microseconds."""
    return F.expr("INTERVAL '0.000001' SECOND") * amount


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the microseconds from `start` to `end`, negative if `end` is earlier."""
    return F.call_function("div", column(end) - column(start), microseconds(1))


def day_of(timestamp: ColumnOrName) -> Column:
    """Return the date of a timestamp."""
    return column(timestamp).cast("date")


def week_of(timestamp: ColumnOrName) -> Column:
    """Return the Monday on or before a timestamp's date."""
    return F.trunc(day_of(timestamp), "week")


def start_of_day(day: ColumnOrName) -> Column:
    """Return 00:00:00 on the given date."""
    return column(day).cast("timestamp_ntz")


def end_of_day(day: ColumnOrName) -> Column:
    """Return 23:59:59 on the given date, the inclusive upper bound used by ranking periods."""
    return start_of_day(day) + seconds(DAY - 1)


def time_bucket(timestamp: ColumnOrName, width_seconds: Column | int) -> Column:
    """Return the index of the fixed-width, epoch-aligned time bucket containing a timestamp."""
    return floor_divide(
        micros_between(timestamp_literal("1970-01-01"), timestamp),
        width_seconds * MICROS_PER_SECOND,
    )


def time_bucket_start(bucket: ColumnOrName, width_seconds: int) -> Column:
    """Return the start timestamp for a bucket index produced by `time_bucket`."""
    return timestamp_literal("1970-01-01") + microseconds(
        column(bucket) * (width_seconds * MICROS_PER_SECOND)
    )
