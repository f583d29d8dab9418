"""Measure how internal traffic would affect rankings and find gaps in the IP exclusion list."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank.functions.columns import nulls_last_key
from viewrank.functions.payloads import DEFAULT_ITEM_LIMIT
from viewrank.operators.addresses import (
    aggregate_ip_usage,
    filter_external_ips,
    group_devices_by_shared_ip,
)
from viewrank.operators.graphs import compute_hop_distances
from viewrank.operators.joins import join_lookup
from viewrank.operators.plays import (
    SHOW_COLUMNS,
    with_week_start,
    filter_event_type,
    join_catalog,
    flag_internal_traffic,
)
from viewrank.operators.ranks import ranking_order, top_n
from viewrank.plans.inputs import VIEWING_TABLES, read_tables
from viewrank.sources.scratch import materialize


def _rank_sort_key(viewers_col: str) -> Column:
    """Build a sort key where smaller values mean a better rank by `viewers_col`."""
    return F.struct(
        (-F.col(viewers_col)).alias("fewer"),
        nulls_last_key(*SHOW_COLUMNS).alias("show"),
    )


def compare_charts(
    log: DataFrame,
    catalog: DataFrame,
    excluded_ips: DataFrame,
    limit: int = DEFAULT_ITEM_LIMIT,
) -> DataFrame:
    """Return weekly global ranks with and without internal traffic for shows in either top N.

    A show may place far lower in the other ranking. Ranks are computed by counting the shows that
    sort at or before it, avoiding a full sort per week; a week has at most 2 * `limit` top shows.
    """
    plays = with_week_start(
        join_catalog(
            flag_internal_traffic(filter_event_type(log), excluded_ips), catalog
        )
    )
    show_metrics = materialize(
        plays.groupBy("week_start", *SHOW_COLUMNS, "device_id")
        .agg(F.max(~F.col("internal")).alias("public"))
        .groupBy("week_start", *SHOW_COLUMNS)
        .agg(
            F.count("device_id").alias("viewers_all"),
            F.count(F.when(F.col("public"), F.col("device_id"))).alias(
                "viewers_public"
            ),
            F.max("public").alias("public"),
        )
    )
    rankings = [
        top_n(show_metrics, ["week_start"], ranking_order("viewers_all"), limit),
        top_n(
            show_metrics.filter("public"),
            ["week_start"],
            ranking_order("viewers_public"),
            limit,
        ),
    ]
    top_shows = materialize(
        rankings[0].unionByName(rankings[1]).drop("rank").distinct()
    )
    sort_keys = show_metrics.select(
        "week_start",
        _rank_sort_key("viewers_all").alias("rival_all"),
        F.when(F.col("public"), _rank_sort_key("viewers_public")).alias("rival_public"),
    )
    rank_all = F.count_if(F.col("rival_all") <= _rank_sort_key("viewers_all"))
    rank_public = F.count_if(F.col("rival_public") <= _rank_sort_key("viewers_public"))
    return (
        join_lookup(sort_keys, top_shows, ["week_start"], spread_by=["rival_all"])
        .groupBy("week_start", *SHOW_COLUMNS, "viewers_all", "viewers_public")
        .agg(
            rank_all.cast("int").alias("rank_all"),
            F.when(F.max("public"), rank_public).cast("int").alias("rank_public"),
        )
    )


def find_suspected_internal_ips(
    ip_usage: DataFrame, min_devices: int = 2, min_share: float = 0.5
) -> DataFrame:
    """Find non-excluded IPs where enough of the devices were also seen on an excluded IP."""
    internal_devices = (
        ip_usage.filter("internal")
        .select("device_id", F.lit(True).alias("staff"))
        .distinct()
    )
    flagged_usage = join_lookup(
        filter_external_ips(ip_usage),
        internal_devices,
        ["device_id"],
        "left",
        spread_by=["device_ip"],
    )
    return (
        flagged_usage.groupBy("device_ip")
        .agg(
            F.count("*").alias("devices"),
            F.count("staff").alias("internal_devices"),
            (F.count("staff") / F.count("*")).alias("internal_share"),
            F.sum("log_rows").alias("log_rows"),
        )
        .filter(
            (F.col("internal_devices") >= min_devices)
            & (F.col("internal_share") >= min_share)
        )
    )


def compute_hops_from_internal_devices(ip_usage: DataFrame) -> DataFrame:
    """Return hop counts and external plays for devices linked to internal ones by shared IPs."""
    source_nodes = ip_usage.filter("internal").select(F.col("device_id").alias("node"))
    distances = compute_hop_distances(
        group_devices_by_shared_ip(ip_usage), source_nodes
    ).withColumnRenamed("node", "device_id")
    public_plays = F.sum(F.when(F.col("internal"), 0).otherwise(F.col("plays"))).alias(
        "public_plays"
    )
    return distances.join(ip_usage.groupBy("device_id").agg(public_plays), "device_id")


def internal_traffic_impact(
    spark: SparkSession, data_dir: str, limit: int = DEFAULT_ITEM_LIMIT
) -> DataFrame:
    """Report how each weekly global ranking would change if internal traffic were included."""
    return compare_charts(*read_tables(spark, data_dir, *VIEWING_TABLES), limit)


def suspect_internal_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest IPs used mostly by internal devices as additions to the exclusion list."""
    ip_usage = aggregate_ip_usage(
        *read_tables(spark, data_dir, "playback_log", "excluded_ips")
    )
    return find_suspected_internal_ips(ip_usage)


def internal_device_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace internal devices via shared household IPs to find plays the exclusion list misses."""
    ip_usage = aggregate_ip_usage(
        *read_tables(spark, data_dir, "playback_log", "excluded_ips")
    )
    return compute_hops_from_internal_devices(ip_usage)
