"""Update and delete rows in any table using user-supplied SQL predicates."""

import json
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank.functions.times import TimestampLike, day_of, to_datetime
from viewrank.sources.files import resolve_table, read_as_stored
from viewrank.sources.scratch import new_scratch_path
from viewrank.sources.tables import Table


@dataclass(frozen=True)
class Command:
    """An `update` (setting `values`) or `delete` of the rows matching `where`.

    `where` and `values` hold SQL expressions evaluated against the original row. `parameters` are
    bound to their `:name` markers.
    """

    verb: str
    where: str
    values: Mapping[str, str] = field(default_factory=dict)
    parameters: Mapping[str, Any] = field(default_factory=dict)

    def __post_init__(self):
        if self.verb != ("update" if self.values else "delete"):
            raise ValueError(
                f"a command is an update with values or a delete without: {self}"
            )

    def apply(self, df: DataFrame) -> DataFrame:
        """Apply this command to `df`, preserving its columns and types."""
        if unknown_columns := sorted(set(self.values) - set(df.columns)):
            raise ValueError(f"no such columns to update: {', '.join(unknown_columns)}")
        predicate = f"({self.where}\n) IS TRUE"
        select_exprs = [
            (
                f"IF({predicate}, CAST(({self.values[name]}\n) AS {dtype}), `{name}`) AS `{name}`"
                if name in self.values
                else f"`{name}`"
            )
            for name, dtype in df.dtypes
        ]
        row_filter = "TRUE" if self.values else f"NOT ({predicate})"
        statement = f"SELECT {_escape_braces(', '.join(select_exprs))} FROM {{rows}} WHERE {_escape_braces(row_filter)}"
        return df.sparkSession.sql(statement, dict(self.parameters) or None, rows=df)


def _escape_braces(text: str) -> str:
    return text.replace("{", "{{").replace("}", "}}")


def run_commands(
    spark: SparkSession,
    data_dir: str,
    table: str,
    commands: Iterable[Command],
    output_dir: str,
) -> DataFrame:
    """Apply all commands to a table, write the result in one atomic commit and read it back."""
    source = resolve_table(spark, data_dir, table)
    df = read_as_stored(spark, data_dir, table)
    source_table = (
        source if isinstance(source, Table) else Table(spark, source, df.schema.toDDL())
    )
    for command in commands:
        df = command.apply(df)
    target_table = replace(source_table, path=f"{output_dir}/{table}")
    target_table.replace(df)
    return target_table.read()


def edit_table(
    spark: SparkSession, data_dir: str, table: str, commands_file: str, output_dir: str
) -> DataFrame:
    """Apply the updates and deletes from a file to any table and write the result.

    The file is a JSON array of objects with the fields `verb`, `where`, `values` and `parameters`.
    """
    commands = [
        Command(**spec) for spec in json.loads(Path(commands_file).read_bytes())
    ]
    return run_commands(spark, data_dir, table, commands, output_dir)


def edit_rows_by_condition(
    spark: SparkSession,
    data_dir: str,
    keep_from: TimestampLike = "2023-12-25",
    output_dir: str | None = None,
) -> DataFrame:
    """Clean the playback log and summarize it by day and market.

    Corrects start times later than the load time (clock skew), sets market 0 to null, and deletes
    rows that start before `keep_from` or have a negative duration.
    """
    commands = [
        Command(
            "update",
            "playback_start > loaded_at",
            {"playback_start": "loaded_at", "playback_seconds": "NULL"},
        ),
        Command("update", "dma_id = 0", {"dma_id": "NULL"}),
        Command(
            "delete",
            "playback_start < CAST(:keep_from AS TIMESTAMP_NTZ) OR playback_seconds < 0",
            parameters={"keep_from": to_datetime(keep_from).isoformat()},
        ),
    ]
    if "play_day" in read_as_stored(spark, data_dir, "playback_log").columns:
        commands.append(Command("update", "TRUE", {"play_day": "playback_start"}))
    output_dir = output_dir or new_scratch_path(spark, "edit")
    cleaned_log = run_commands(spark, data_dir, "playback_log", commands, output_dir)
    return cleaned_log.groupBy(
        day_of("playback_start").alias("play_day"), "dma_id"
    ).agg(
        F.count("*").alias("log_rows"),
        F.count("playback_seconds").alias("timed_rows"),
        F.count_distinct("device_id").alias("devices"),
        F.max("playback_start").alias("last_start"),
    )
