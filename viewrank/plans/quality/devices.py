"""Detect anomalous device ids, such as placeholders shared by many players and test devices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank.functions.keys import normalize_market_id
from viewrank.functions.times import day_of
from viewrank.operators.audience import count_distinct_ids
from viewrank.operators.plays import filter_identified_rows
from viewrank.plans.inputs import read_external_plays


def find_anomalous_devices(
    plays: DataFrame, max_markets: int, max_contents: int, min_days: int
) -> DataFrame:
    """Find devices that exceed the distinct market or content limit on at least `min_days` days."""
    dated_plays = filter_identified_rows(plays).withColumns(
        {"day": day_of("playback_start"), "plays": F.lit(1)}
    )
    id_cols = {"markets": normalize_market_id("dma_id"), "contents": "content_id"}
    is_anomalous = (F.col("markets") > max_markets) | (F.col("contents") > max_contents)
    return (
        count_distinct_ids(dated_plays, ["device_id", "day"], id_cols, ["plays"])
        .groupBy("device_id")
        .agg(
            F.sum("plays").alias("plays"),
            F.count("*").alias("active_days"),
            F.count_if(is_anomalous).alias("implausible_days"),
            F.max("markets").alias("most_markets"),
            F.max("contents").alias("most_contents"),
        )
        .filter(F.col("implausible_days") >= min_days)
    )


def suspect_devices(
    spark: SparkSession,
    data_dir: str,
    max_markets: int = 2,
    max_contents: int = 12,
    min_days: int = 2,
) -> DataFrame:
    """Find device ids with too many markets or content items per day to be a single viewer."""
    plays = read_external_plays(spark, data_dir)
    return find_anomalous_devices(plays, max_markets, max_contents, min_days)
