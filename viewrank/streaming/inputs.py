"""Read tables as incremental feeds, from either plain files or another job's output."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from viewrank.operators.plays import filter_external_plays, filter_event_type
from viewrank.plans.inputs import read_tables
from viewrank.sources.files import (
    conform_to_schema,
    resolve_table,
    read_table,
    stream_table,
)
from viewrank.sources.tables import Table
from viewrank.streaming.runner import Feed


def read_table_feed(spark: SparkSession, data_dir: str, table: str) -> Feed:
    """Return a feed of the rows added to a table by each new file or commit."""
    source = resolve_table(spark, data_dir, table)
    if isinstance(source, Table):
        return Feed(source.stream_commits()).then(
            lambda commits: conform_to_schema(source.added_by(commits), table)
        )
    return Feed(stream_table(spark, data_dir, table))


def read_viewing_feed(
    spark: SparkSession,
    data_dir: str,
    join_fn: Callable[..., DataFrame],
    unused: Sequence[str] = (),
) -> Feed:
    """Apply `to_plays` or `to_views` to new log rows, re-reading the lookup tables for each batch.

    Non-play events and the log's `unused` columns are dropped before a batch is stored.
    """
    feed = read_table_feed(spark, data_dir, "playback_log")
    return feed.narrow(lambda log: filter_event_type(log).drop(*unused)).then(
        lambda log: join_fn(
            log, *read_tables(spark, data_dir, "show_catalog", "excluded_ips")
        )
    )


def read_counted_rows_feed(spark: SparkSession, data_dir: str) -> Feed:
    """Return a feed of new play events, excluding traffic from internal IPs."""
    return read_table_feed(spark, data_dir, "playback_log").then(
        lambda log: filter_external_plays(
            log, read_table(spark, data_dir, "excluded_ips")
        )
    )
