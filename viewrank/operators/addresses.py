"""Aggregate IP usage per device and group devices into households by shared IP."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewrank.operators.plays import is_play, flag_internal_traffic
from viewrank.operators.ranks import top_n
from viewrank.sources.scratch import materialize

# An IP with more devices than this is treated as a gateway or office rather than a household.
MAX_HOUSEHOLD_DEVICES = 10


def aggregate_ip_usage(log: DataFrame, excluded_ips: DataFrame) -> DataFrame:
    """Return `internal`, `log_rows` and `plays` per device and IP, including null IPs."""
    return materialize(
        flag_internal_traffic(log.filter(F.col("device_id").isNotNull()), excluded_ips)
        .groupBy("device_id", "device_ip", "internal")
        .agg(F.count("*").alias("log_rows"), F.count_if(is_play()).alias("plays"))
    )


def filter_external_ips(ip_usage: DataFrame) -> DataFrame:
    """Keep the usage rows whose IP is non-null and not flagged as internal."""
    return ip_usage.filter(F.col("device_ip").isNotNull() & ~F.col("internal"))


def group_devices_by_shared_ip(
    ip_usage: DataFrame, max_devices: int = MAX_HOUSEHOLD_DEVICES
) -> DataFrame:
    """Return the sorted device IDs (`members`) of each external IP with 2 to `max_devices` devices.

    Each IP is capped at `max_devices + 1` rows, which is enough to detect that it exceeds the limit
    and avoids collecting every device behind a gateway.
    """
    capped_usage = top_n(
        filter_external_ips(ip_usage), ["device_ip"], ["device_id"], max_devices + 1
    )
    return (
        capped_usage.groupBy("device_ip")
        .agg(F.sort_array(F.collect_list("device_id")).alias("members"))
        .filter(F.size("members").between(2, max_devices))
        .select("members")
    )
