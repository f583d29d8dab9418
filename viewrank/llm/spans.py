"""Helpers for document spans: zero-based, half-open structs of `start` and `stop`."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewrank.llm.corpus import ROW_KEY

SPANS_TYPE = "array<struct<start:bigint,stop:bigint>>"


def merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent (`start`, `stop`) rows into sorted `spans` per `ROW_KEY`."""
    window = Window.partitionBy(*ROW_KEY).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans_df.select(*ROW_KEY, "start", "stop")
        .distinct()
        .withColumn("opens", F.col("start") > prev_max_stop)
        .withColumn("run", F.count_if("opens").over(window))
        .groupBy(*ROW_KEY, "run")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("stop").alias("stop")).alias(
                "span"
            )
        )
        .groupBy(*ROW_KEY)
        .agg(F.sort_array(F.collect_list("span")).cast(SPANS_TYPE).alias("spans"))
    )


def spans_or_empty(spans_col: str) -> Column:
    """Return the spans column with nulls replaced by empty arrays."""
    return F.coalesce(spans_col, F.array().cast(SPANS_TYPE))


def total_span_length(spans_col: str) -> Column:
    """Sum the span lengths. Spans must not overlap."""
    return F.aggregate(
        spans_col,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["stop"] - span["start"],
    )


def span_gaps(spans_col: str, length: Column) -> Column:
    """Return the ranges of [0, `length`) not covered by the spans, which must be sorted.

    Each gap is a struct of a one-based `first` position and a `size`.
    """
    starts = F.concat(F.array(F.lit(0)), F.col(spans_col)["stop"])
    stops = F.concat(F.col(spans_col)["start"], F.array(length))
    return F.zip_with(
        starts,
        stops,
        lambda start, stop: F.struct(
            (start + 1).cast("int").alias("first"),
            (stop - start).cast("int").alias("size"),
        ),
    )
