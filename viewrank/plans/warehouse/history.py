"""Catalog history: validity intervals for content-to-show links (SCD Type 2)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank.functions.times import TimestampLike, timestamp_literal
from viewrank.operators.joins import join_lookup, join_point_in_time
from viewrank.operators.ranks import with_running_counts
from viewrank.plans.inputs import read_external_plays, read_tables
from viewrank.sources.scratch import materialize, new_scratch_path
from viewrank.sources.tables import Table

LINK_KEYS = ("content_id", "show_id")


def history_table(spark: SparkSession, output_dir: str) -> Table:
    """Return the table of content-to-show validity intervals in `output_dir`."""
    schema = (
        "content_id bigint, show_id bigint, from_seq bigint, to_seq bigint, "
        "valid_from timestamp_ntz, valid_to timestamp_ntz"
    )
    return Table(spark, f"{output_dir}/catalog_history", schema)


def _version_edits(catalog: DataFrame, commands: DataFrame) -> DataFrame:
    """Union the initial catalog with the commands and assign version numbers per content ID.

    Initial links become inserts with a null `command_seq`, so they sort first. Each update or
    delete increments `era` (the version), and each delete increments `life` (the lifecycle).
    """
    verb = F.col("verb")
    initial_inserts = (
        catalog.select(*LINK_KEYS).distinct().withColumn("verb", F.lit("insert"))
    )
    edits = (
        commands.select(*LINK_KEYS, "verb", "command_seq", "issued_at")
        .unionByName(initial_inserts, allowMissingColumns=True)
        .filter(
            F.col("content_id").isNotNull() & verb.isin("insert", "update", "delete")
        )
    )
    boundaries = {"era": verb != "insert", "life": verb == "delete"}
    return materialize(
        with_running_counts(
            edits, ["content_id"], ["command_seq", "show_id"], boundaries
        )
    )


def _get_active_links_by_version(edits: DataFrame) -> DataFrame:
    """Return one row per active link and `era`, with the first edit that set it as `cause`."""
    verb = F.col("verb")
    inserts_by_lifecycle = edits.filter(verb == "insert").groupBy("content_id", "life")
    first_versions = inserts_by_lifecycle.agg(F.min("era").alias("first_era"))
    joined = join_lookup(
        edits,
        first_versions,
        ["content_id", "life"],
        spread_by=["command_seq", "show_id"],
    )
    is_matched_update = (verb == "update") & (F.col("first_era") < F.col("era"))
    return materialize(
        joined.filter(
            F.col("show_id").isNotNull() & ((verb == "insert") | is_matched_update)
        )
        .groupBy(*LINK_KEYS, "era")
        .agg(F.min(F.struct("command_seq", "issued_at", "verb")).alias("cause"))
    )


def build_link_intervals(catalog: DataFrame, commands: DataFrame) -> DataFrame:
    """Return one row per contiguous interval in which a content ID is linked to a show.

    `from_seq` and `valid_from` come from the opening command, and are null for an initial link.
    `to_seq` and `valid_to` come from the closing command, and are null for a current link.

    Commands are not replayed sequentially, so one content ID can be processed by many tasks. Each
    version (`era`) closes all links of the previous one, except a link that its update sets again.
    """
    edits = _version_edits(catalog, commands)
    active_links = _get_active_links_by_version(edits)
    previous_links = active_links.select(
        *LINK_KEYS, (F.col("era") + 1).alias("era"), F.lit(True).alias("held_before")
    )
    starts_interval = F.col("held_before").isNull() | (F.col("cause.verb") == "insert")
    flagged_links = active_links.join(previous_links, [*LINK_KEYS, "era"], "left")
    intervals = (
        with_running_counts(
            flagged_links, LINK_KEYS, ["era"], {"spell": starts_interval}
        )
        .groupBy(*LINK_KEYS, "spell")
        .agg(F.min("cause").alias("cause"), (F.max("era") + 1).alias("era"))
    )
    closing_edits = edits.filter(F.col("verb") != "insert").drop("show_id")
    return intervals.join(closing_edits, ["content_id", "era"], "left").select(
        *LINK_KEYS,
        F.col("cause.command_seq").alias("from_seq"),
        F.col("command_seq").alias("to_seq"),
        F.col("cause.issued_at").alias("valid_from"),
        F.col("issued_at").alias("valid_to"),
    )


def get_links_as_of(intervals: DataFrame, as_of: TimestampLike) -> DataFrame:
    """Return the distinct links that were valid at `as_of`."""
    start = F.col("valid_from")
    end = F.col("valid_to")
    as_of_ts = timestamp_literal(as_of)
    is_active = (start.isNull() | (start <= as_of_ts)) & (
        end.isNull() | (as_of_ts < end)
    )
    return intervals.filter(is_active).select(*LINK_KEYS).distinct()


def attribute_plays_to_intervals(intervals: DataFrame, plays: DataFrame) -> DataFrame:
    """Add `plays` and `viewers` counts to each interval, for the plays that started within it."""
    log = plays.select("content_id", "device_id", "playback_start")
    spread_by = ["device_id", "playback_start"]
    play_counts = (
        join_point_in_time(
            log, intervals, "playback_start", "content_id", spread_by=spread_by
        )
        .groupBy(intervals.columns)
        .agg(
            F.count("*").alias("plays"), F.count_distinct("device_id").alias("viewers")
        )
    )
    metrics = [F.zeroifnull(F.max(name)).alias(name) for name in ("plays", "viewers")]
    combined = play_counts.unionByName(intervals, allowMissingColumns=True)
    return combined.groupBy(intervals.columns).agg(*metrics)


def catalog_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the catalog link history and attribute each play to its show at playback time."""
    table = history_table(spark, output_dir or new_scratch_path(spark, "history"))
    table.replace(
        build_link_intervals(
            *read_tables(spark, data_dir, "show_catalog", "catalog_commands")
        )
    )
    return attribute_plays_to_intervals(
        table.read(), read_external_plays(spark, data_dir)
    )
