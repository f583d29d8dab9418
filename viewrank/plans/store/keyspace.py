"""Long-format view of the store, with one row per string, hash field, element or member."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank.functions.columns import ColumnOrName, column
from viewrank.operators.joins import join_lookup
from viewrank.plans.inputs import read_tables

SCORE_BYTES = 8


def join_keys(store: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Join store rows to `keys` on `store_key`, handling skew from large collections."""
    salt_columns = ["field_name", "list_index", "entry_value"]
    return join_lookup(store, keys, ["store_key"], how, spread_by=salt_columns)


def merge_store_rows(entries: DataFrame, payloads: DataFrame) -> DataFrame:
    """Merge ranking payloads into the entries as strings, overriding entries with the same key."""
    payload_entries = payloads.select(
        F.col("result_key").alias("store_key"),
        F.lit("string").alias("kind"),
        F.col("payload").alias("entry_value"),
    )
    other_entries = join_keys(entries, payload_entries.select("store_key"), "left_anti")
    return other_entries.unionByName(payload_entries, allowMissingColumns=True)


def read_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the entries and payloads in `data_dir` and combine them with `merge_store_rows`."""
    return merge_store_rows(
        *read_tables(spark, data_dir, "store_entries", "stored_payloads")
    )


def _key_bytes() -> Column:
    """Aggregate a key's size in bytes: its UTF-8 name (once), fields and values, plus scores."""
    content_bytes = (
        F.zeroifnull(F.sum(F.octet_length("field_name")))
        + F.zeroifnull(F.sum(F.octet_length("entry_value")))
        + F.count("score") * SCORE_BYTES
    )
    return (F.octet_length("store_key") + content_bytes).alias("bytes")


def bytes_to_mib(size: ColumnOrName) -> Column:
    """Convert bytes to MiB, rounding half to even at two decimal places."""
    return F.bround(column(size) / 2**20, 2)


def measure_store(store: DataFrame) -> DataFrame:
    """Return one row with the key count and total size, or zeros if the store is empty."""
    key_sizes = store.groupBy("store_key").agg(_key_bytes())
    totals = key_sizes.agg(
        F.count("*").alias("key_count"),
        F.zeroifnull(F.sum("bytes")).alias("size_bytes"),
    )
    return totals.withColumn("size_mib", bytes_to_mib("size_bytes"))


def summarize_usage_by_prefix(store: DataFrame) -> DataFrame:
    """Return the key count, entry count, size and largest key per key prefix and kind.

    The prefix is the text before the first colon.
    """
    key = F.col("store_key")
    prefix = F.when(key.contains(":"), F.substring_index(key, ":", 1)).otherwise("")
    key_sizes = store.groupBy(key, "kind").agg(
        F.count("*").alias("entries"), _key_bytes()
    )
    return key_sizes.groupBy(prefix.alias("prefix"), "kind").agg(
        F.count("*").alias("key_count"),
        F.sum("entries").alias("entries"),
        F.sum("bytes").alias("size_bytes"),
        F.min_by(key, F.struct(-F.col("bytes"), key)).alias("largest_key"),
        F.max("bytes").alias("largest_bytes"),
    )


def store_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the store's key count and total size."""
    return measure_store(read_store(spark, data_dir))


def store_usage_by_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report storage usage and the largest key for each key prefix and kind."""
    return summarize_usage_by_prefix(read_store(spark, data_dir))
