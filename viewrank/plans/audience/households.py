"""Households: groups of devices linked by shared home IP addresses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank.functions.payloads import DEFAULT_ITEM_LIMIT
from viewrank.operators.addresses import (
    MAX_HOUSEHOLD_DEVICES,
    aggregate_ip_usage,
    group_devices_by_shared_ip,
)
from viewrank.operators.graphs import connected_components, build_star_edges
from viewrank.operators.joins import join_lookup
from viewrank.operators.plays import with_week_start, to_views
from viewrank.operators.ranks import top_n
from viewrank.plans.inputs import VIEWING_TABLES, read_tables
from viewrank.sources.scratch import materialize


def group_households(
    ip_usage: DataFrame, max_devices: int = MAX_HOUSEHOLD_DEVICES
) -> DataFrame:
    """Return each device with its household's id (the smallest device id in it) and size."""
    edges = build_star_edges(group_devices_by_shared_ip(ip_usage, max_devices))
    components = connected_components(edges).withColumnRenamed("node", "device_id")
    households = components.groupBy("component").agg(
        F.min("device_id").alias("household_id"), F.count("*").alias("household_size")
    )
    members = join_lookup(
        components, households, ["component"], spread_by=["device_id"]
    )
    devices = ip_usage.select("device_id").distinct()
    return devices.join(members, "device_id", "left").select(
        "device_id",
        F.coalesce("household_id", "device_id").alias("household_id"),
        F.coalesce("household_size", F.lit(1)).alias("household_size"),
    )


def rank_by_households(
    views: DataFrame, households: DataFrame, limit: int = DEFAULT_ITEM_LIMIT
) -> DataFrame:
    """Return each week's top shows by distinct `households`, with the device count as `viewers`."""
    viewers = (
        with_week_start(views).select("week_start", "show_id", "device_id").distinct()
    )
    counts = (
        join_lookup(
            viewers, households, ["device_id"], spread_by=["week_start", "show_id"]
        )
        .groupBy("week_start", "show_id")
        .agg(
            F.count_distinct("household_id").alias("households"),
            F.count("*").alias("viewers"),
        )
    )
    ranked = top_n(counts, ["week_start"], [F.desc("households"), "show_id"], limit)
    return ranked.select("week_start", "rank", "show_id", "households", "viewers")


def household_groups(
    spark: SparkSession, data_dir: str, max_devices: int = MAX_HOUSEHOLD_DEVICES
) -> DataFrame:
    """Group devices into households for household-level audience measurement."""
    ip_usage = aggregate_ip_usage(
        *read_tables(spark, data_dir, "playback_log", "excluded_ips")
    )
    return group_households(ip_usage, max_devices)


def household_top_shows(
    spark: SparkSession, data_dir: str, limit: int = DEFAULT_ITEM_LIMIT
) -> DataFrame:
    """Rank each week's shows by household reach, counting multi-device households once."""
    log, catalog, excluded_ips = read_tables(spark, data_dir, *VIEWING_TABLES)
    households = materialize(group_households(aggregate_ip_usage(log, excluded_ips)))
    return rank_by_households(to_views(log, catalog, excluded_ips), households, limit)
