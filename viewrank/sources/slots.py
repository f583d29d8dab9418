"""Ten-minute time slots for data skipping within a daily partition.

Spark does not push TIMESTAMP_NTZ predicates down to the Parquet reader. Files are therefore sorted
by slot number, whose min/max statistics let the reader skip row groups and pages.
"""

from collections.abc import Iterable
from datetime import date, timedelta
from functools import reduce
from heapq import nlargest
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewrank.functions.columns import ColumnOrName
from viewrank.functions.times import MINUTE, time_bucket

SLOT_COLUMN = "time_slot"
SLOT_SECONDS = 10 * MINUTE
# Maximum number of gaps a slot filter skips. Any remaining, smaller gaps are scanned.
MAX_SKIPPED_GAPS = 63


def to_time_slot(timestamp: ColumnOrName) -> Column:
    """Return the slot number for a timestamp."""
    return time_bucket(timestamp, SLOT_SECONDS)


def slot_to_date(slot: int | None) -> date | None:
    """Return a slot's date, or None for the null slot of a row with no timestamp."""
    return (
        None
        if slot is None
        else date(1970, 1, 1) + timedelta(seconds=slot * SLOT_SECONDS)
    )


def collect_affected_slots(
    rows: DataFrame, start: ColumnOrName, end: ColumnOrName
) -> list[int | None]:
    """Collect the distinct slots covered by any row's inclusive `start` to `end` range.

    The result size is bounded by the time span, regardless of the row count.
    """
    slots = F.explode_outer(F.sequence(to_time_slot(start), to_time_slot(end)))
    return [slot for (slot,) in rows.select(slots).distinct().collect()]


def build_slot_filter(slots: Iterable[int | None]) -> Column:
    """Build a predicate matching `slots` and null slots. It may also match slots in between."""
    sorted_slots = sorted(slot for slot in slots if slot is not None)
    gaps = [(low, high) for low, high in pairwise(sorted_slots) if high > low + 1]
    skipped_gaps = sorted(
        nlargest(MAX_SKIPPED_GAPS, gaps, key=lambda gap: gap[1] - gap[0])
    )
    range_starts = sorted_slots[:1] + [high for _, high in skipped_gaps]
    range_ends = [low for low, _ in skipped_gaps] + sorted_slots[-1:]
    return reduce(
        or_,
        map(F.col(SLOT_COLUMN).between, range_starts, range_ends),
        F.col(SLOT_COLUMN).isNull(),
    )
