"""Build a SparkSession with the default configuration that the jobs are tuned for."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    # Broadcasting a catalog of this size is far cheaper than shuffling the playback log.
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    # Split skewed join partitions even if the next aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods, so wide validations run faster when split up.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, applying `DEFAULT_SPARK_CONF` for keys that are not already set."""
    builder = SparkSession.builder.appName("viewrank").config(
        "spark.ui.enabled", "false"
    )
    if master:
        builder = builder.master(master)
    spark = builder.config(map=dict(settings or {})).getOrCreate()
    existing_conf = spark.conf.getAll
    for key, value in DEFAULT_SPARK_CONF.items():
        if key not in existing_conf:
            spark.conf.set(key, value)
    return spark
