"""Search store keys by glob pattern in batch."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank.functions.globs import glob_to_regex, literal_prefix
from viewrank.operators.joins import join_lookup
from viewrank.operators.ranks import (
    get_window_group_limit_threshold,
    with_row_number,
    position_bucket,
    explode_position_buckets,
    top_n,
)
from viewrank.plans.store.keyspace import read_store
from viewrank.sources.files import read_table
from viewrank.sources.scratch import materialize

# Maximum limit a search may specify. A search without a limit returns all matches.
MAX_KEY_LIMIT = 10_000
# A pattern is joined only to keys that share its literal prefix, truncated to one of these lengths.
PREFIX_LENGTHS = (48, 32, 16, 8, 4, 2, 0)


def _prefixes(text: Column) -> list[Column]:
    """Return a prefix for each of `PREFIX_LENGTHS`, longest first; null if `text` is too short."""
    return [
        F.when(F.length(text) >= n, F.substring(text, 1, n)) for n in PREFIX_LENGTHS
    ]


def filter_keys_glob(keys: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return all (`pattern`, `store_key`) pairs where the glob matches the entire key."""
    key = F.col("store_key")
    prefix = literal_prefix("pattern")
    # Most patterns are a literal prefix followed by `*`, which needs no regex.
    is_prefix_pattern = F.col("pattern") == F.concat(prefix, F.lit("*"))
    compiled = patterns.select(
        "pattern",
        prefix.alias("start"),
        F.when(~is_prefix_pattern, glob_to_regex("pattern")).alias("regex"),
        F.coalesce(*_prefixes(prefix)).alias("anchor"),
    )
    key_prefixes = keys.withColumn("anchor", F.explode(F.array(*_prefixes(key))))
    is_match = key.startswith(F.col("start")) & (
        F.col("regex").isNull() | F.rlike(key, F.col("regex"))
    )
    candidates = join_lookup(
        key_prefixes, compiled, ["anchor"], spread_by=["store_key"]
    )
    return candidates.filter(is_match).select("pattern", "store_key")


def list_keys(store: DataFrame, commands: DataFrame) -> DataFrame:
    """Return the sorted matching keys for each distinct 'list' command, up to its limit.

    A null or empty pattern matches all keys. A limit outside 1 to `MAX_KEY_LIMIT` returns no rows.
    """
    limit = F.col("key_limit")
    searches = materialize(
        commands.filter(F.col("verb") == "list")
        .filter(limit.isNull() | limit.between(1, MAX_KEY_LIMIT))
        .groupBy("key_text", "key_limit")
        .agg(F.min("command_id").alias("search_id"))
        .withColumn("pattern", F.coalesce(F.nullif("key_text", F.lit("")), F.lit("*")))
    )
    keys = materialize(store.select("store_key").distinct())

    def find_matches(search_batch: DataFrame) -> DataFrame:
        return filter_keys_glob(keys, search_batch.select("pattern").distinct())

    def build_results(search_batch: DataFrame, ranked_matches: DataFrame) -> DataFrame:
        effective_limit = F.coalesce(limit, F.lit(2**63 - 1))
        bucketed_searches = search_batch.withColumn(
            "page", explode_position_buckets(effective_limit)
        )
        bucketed_matches = ranked_matches.withColumn(
            "page", position_bucket("position")
        )
        joined = join_lookup(
            bucketed_matches,
            bucketed_searches,
            ["pattern", "page"],
            spread_by=["store_key"],
        )
        limited = joined.filter(F.col("position") <= effective_limit)
        return limited.select(
            "search_id", F.col("position").cast("bigint"), "store_key"
        )

    # Apply small limits before the shuffle so that listing, say, 25 keys avoids a full store sort.
    threshold = get_window_group_limit_threshold(keys)
    small_searches = searches.filter(limit <= threshold)
    large_searches = searches.filter(limit.isNull() | (limit > threshold))
    top_matches = top_n(
        find_matches(small_searches), ["pattern"], ["store_key"], threshold, "position"
    )
    all_matches = with_row_number(
        materialize(find_matches(large_searches)),
        ["pattern"],
        ["store_key"],
        "position",
    )
    return build_results(small_searches, top_matches).unionByName(
        build_results(large_searches, all_matches)
    )


def list_store_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the keys that match the requested glob patterns, sorted and optionally limited."""
    return list_keys(
        read_store(spark, data_dir), read_table(spark, data_dir, "key_commands")
    )
