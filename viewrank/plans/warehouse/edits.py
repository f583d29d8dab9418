"""Bulk inserts, updates and deletes on the catalog and the playback log."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank.functions.times import day_of
from viewrank.operators.joins import join_lookup
from viewrank.operators.plays import (
    exclude_internal_traffic,
    join_log,
    flag_internal_traffic,
)
from viewrank.plans.inputs import read_external_plays, read_tables
from viewrank.plans.warehouse.extract import count_copies
from viewrank.sources.schemas import schema_ddl
from viewrank.sources.scratch import materialize, new_scratch_path
from viewrank.sources.tables import Table

EDITED_COLUMNS = ("show_id", "show_title", "item_type")


def update_rows(table: Table, condition: Column, values: Mapping[str, Any]) -> None:
    """Update rows matching `condition` with literals or expressions over the original row."""
    updates = {
        name: F.when(condition, value).otherwise(F.col(name))
        for name, value in values.items()
    }
    table.replace(table.read().withColumns(updates))


def delete_rows(table: Table, condition: Column) -> None:
    """Delete rows matching `condition`. As in SQL, rows where it evaluates to null are kept."""
    table.replace(table.read().filter(~condition.eqNullSafe(True)))


def edit_catalog(catalog: DataFrame, commands: DataFrame) -> DataFrame:
    """Return the catalog as if the commands had been applied in `command_seq` order.

    Commands are aggregated to one row per `content_id` rather than replayed. A row is dropped if
    it predates the last delete for its `content_id`, and takes the values of the last update if it
    predates that update.
    """
    verb = F.col("verb")
    seq = F.col("command_seq")
    insert_seq = F.col("born")
    update_seq = F.when(verb == "update", seq)
    latest_changes = commands.groupBy("content_id").agg(
        F.max(F.when(verb == "delete", seq)).alias("deleted"),
        F.max(update_seq).alias("updated"),
        F.max_by(F.struct(*EDITED_COLUMNS), update_seq).alias("update"),
    )
    inserted = commands.filter(verb == "insert").select(
        *catalog.columns, seq.alias("born")
    )
    all_rows = catalog.unionByName(inserted, allowMissingColumns=True)

    def is_affected_by(seq_column: str) -> Column:
        return F.col(seq_column).isNotNull() & (
            insert_seq.isNull() | (insert_seq < F.col(seq_column))
        )

    updated_columns = [
        F.when(is_affected_by("updated"), F.col(f"update.{name}"))
        .otherwise(F.col(name))
        .alias(name)
        for name in EDITED_COLUMNS
    ]
    joined = join_lookup(
        all_rows,
        latest_changes,
        ["content_id"],
        "left",
        spread_by=["born", *EDITED_COLUMNS],
    )
    return joined.filter(~is_affected_by("deleted")).select(
        "content_id", *updated_columns
    )


def apply_commands(
    table: Table, initial_catalog: DataFrame, commands: DataFrame
) -> None:
    """Apply pending commands to a catalog table, creating it from `initial_catalog` if needed.

    The table stores the last applied `command_seq` as a high-water mark. Commands at or below it
    are skipped.
    """
    applied_seq = table.progress("applied_through")
    pending = (
        commands
        if applied_seq is None
        else commands.filter(F.col("command_seq") > applied_seq)
    )
    (latest_seq,) = pending.agg(F.max("command_seq")).first()
    if not table.exists():
        table.replace(
            edit_catalog(initial_catalog, pending), applied_through=latest_seq
        )
    elif latest_seq is not None:
        table.replace(edit_catalog(table.read(), pending), applied_through=latest_seq)


def compute_audience_changes(
    plays: DataFrame, old_catalog: DataFrame, new_catalog: DataFrame
) -> DataFrame:
    """Return the shows whose viewer count in `plays` differs between two catalogs.

    Only shows that gain or lose content can change, so only their rows are shuffled.
    """
    in_before = F.col("in_before")
    in_after = F.col("in_after")
    mappings = materialize(
        old_catalog.select("content_id", "show_id", F.lit(True).alias("old"))
        .unionByName(
            new_catalog.select("content_id", "show_id", F.lit(False).alias("old"))
        )
        .dropna()
        .groupBy("content_id", "show_id")
        .agg(F.max("old").alias("in_before"), F.max(~F.col("old")).alias("in_after"))
    )
    changed_shows = mappings.filter(in_before != in_after).select("show_id").distinct()
    affected_mappings = join_lookup(
        mappings, changed_shows, ["show_id"], "left_semi", spread_by=["content_id"]
    )
    return (
        join_log(
            plays.filter(F.col("device_id").isNotNull()),
            affected_mappings,
            "content_id",
        )
        .groupBy("show_id", "device_id")
        .agg(F.max(in_before).alias("in_before"), F.max(in_after).alias("in_after"))
        .groupBy("show_id")
        .agg(
            F.count_if(in_before).alias("viewers_before"),
            F.count_if(in_after).alias("viewers_after"),
        )
        .filter(F.col("viewers_before") != F.col("viewers_after"))
    )


def catalog_table(spark: SparkSession, output_dir: str) -> Table:
    """Return the edited catalog table in `output_dir`."""
    return Table(spark, f"{output_dir}/show_catalog", schema_ddl("show_catalog"))


def purged_log_table(spark: SparkSession, output_dir: str) -> Table:
    """Return the table in `output_dir` that holds the playback log without internal traffic."""
    return Table(spark, f"{output_dir}/playback_log", schema_ddl("playback_log"))


def purge_log(table: Table, log: DataFrame, excluded_ips: DataFrame) -> DataFrame:
    """Write the log without internal traffic to `table` and report row counts by load date."""
    table.replace(exclude_internal_traffic(log, excluded_ips))
    loaded_day = day_of("loaded_at").alias("loaded_day")
    counts_after = (
        table.read().groupBy(loaded_day).agg(F.count("*").alias("rows_after"))
    )
    return (
        flag_internal_traffic(log, excluded_ips)
        .groupBy(loaded_day)
        .agg(
            F.count("*").alias("rows_before"),
            F.count_if("internal").alias("rows_deleted"),
        )
        .join(counts_after, "loaded_day", "left")
        .fillna(0, ["rows_after"])
    )


def apply_catalog_commands(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the pending inserts, updates and deletes to the catalog and write the result."""
    table = catalog_table(spark, output_dir or new_scratch_path(spark, "catalog"))
    apply_commands(
        table, *read_tables(spark, data_dir, "show_catalog", "catalog_commands")
    )
    return count_copies(table.read())


def catalog_edit_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shows whose viewer counts would change after the pending catalog edits."""
    catalog, commands = read_tables(spark, data_dir, "show_catalog", "catalog_commands")
    plays = read_external_plays(spark, data_dir)
    return compute_audience_changes(plays, catalog, edit_catalog(catalog, commands))


def purge_internal_traffic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the playback log without rows from internal IP addresses and count the deleted rows."""
    table = purged_log_table(spark, output_dir or new_scratch_path(spark, "purge"))
    return purge_log(
        table, *read_tables(spark, data_dir, "playback_log", "excluded_ips")
    )
