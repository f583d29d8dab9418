"""Readers that load the common job inputs from a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from viewrank.operators.plays import (
    SHOW_COLUMNS,
    filter_external_plays,
    to_plays,
    to_views,
)
from viewrank.sources.files import read_table

VIEWING_TABLES = ("playback_log", "show_catalog", "excluded_ips")


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read the named input tables and return them in the given order."""
    return [read_table(spark, data_dir, table) for table in tables]


def read_external_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read play events, excluding internal traffic."""
    return filter_external_plays(
        *read_tables(spark, data_dir, "playback_log", "excluded_ips")
    )


def read_plays(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = SHOW_COLUMNS
) -> DataFrame:
    """Read external plays joined with the given catalogue `columns`."""
    return to_plays(*read_tables(spark, data_dir, *VIEWING_TABLES), columns)


def read_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read external plays that have a device ID and a start time, one row per play and show."""
    return to_views(*read_tables(spark, data_dir, *VIEWING_TABLES))
