"""Load playback files into a log table partitioned by day, and maintain the valid plays table."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank.functions.durations import cast_duration
from viewrank.functions.times import TimestampLike, day_of, to_datetime
from viewrank.operators.audience import (
    AUDIENCE_ID_COLUMNS,
    count_distinct_ids,
    convert_seconds_to_minutes,
)
from viewrank.operators.plays import filter_days
from viewrank.plans.inputs import read_plays
from viewrank.sources.files import (
    conform_to_schema,
    group_files_by_schema,
    resolve_parquet_path,
    read_files,
)
from viewrank.sources.schemas import schema_ddl
from viewrank.sources.scratch import new_scratch_path
from viewrank.sources.tables import Table

ACCEPTED = "accepted"
DATED_LOG_SCHEMA = f"{schema_ddl('playback_log')}, play_day date"


def log_table(spark: SparkSession, output_dir: str) -> Table:
    """Return the playback log table in `output_dir`, partitioned by day and clustered by time."""
    layout = {"day_column": "play_day", "time_column": "playback_start"}
    return Table(spark, f"{output_dir}/playback_log", DATED_LOG_SCHEMA, **layout)


def row_status() -> Column:
    """Return the rejection reason for a log row that no ranking can use, otherwise 'accepted'.

    Late-arriving and duplicate rows are accepted.
    """
    seconds = F.col("playback_seconds")
    return (
        F.when(F.col("playback_start").isNull(), "no_start")
        .when(F.col("event_type_id").isNull(), "no_event_type")
        .when(F.col("content_id").isNull(), "no_content")
        .when(F.isnan(seconds) | (F.abs(seconds) == float("inf")), "bad_duration")
        .otherwise(ACCEPTED)
    )


@dataclass(frozen=True)
class LogLoader:
    """Loads each Parquet file exactly once into the log and quarantine tables in `output_dir`.

    New readable files are first recorded in a ledger under a load ID. Both tables commit their
    rows with that ID, so the next load can resume an interrupted one.
    """

    spark: SparkSession
    output_dir: str

    @property
    def log(self) -> Table:
        """The table of accepted rows."""
        return log_table(self.spark, self.output_dir)

    @property
    def quarantine(self) -> Table:
        """The table of rejected rows, with the rejection reason in `status`."""
        schema = f"{DATED_LOG_SCHEMA}, status string"
        return Table(self.spark, f"{self.output_dir}/quarantine", schema)

    @property
    def ledger(self) -> Table:
        """The table of registered files and their load IDs."""
        return Table(
            self.spark, f"{self.output_dir}/loaded_files", "file string, load bigint"
        )

    def load(self, path: str) -> None:
        """Incrementally load new files from a file path, directory or glob.

        Unreadable files and files with missing columns raise ValueError after the rest are loaded.
        """
        self._finish_last_load()
        input_files = (
            self.spark.read.schema(schema_ddl("playback_log"))
            .parquet(path)
            .inputFiles()
        )
        new_files_df = self._as_rows(input_files).join(
            self.ledger.read(), "file", "left_anti"
        )
        valid_groups, errors = [], []
        for files in self._by_layout(new_files_df):
            if reason := self._refusal(files):
                errors.append(f"{len(files)} like {files[0]}: {reason}")
            else:
                valid_groups.append(files)
        if valid_groups:
            load_id = self.ledger.progress("load", 0) + 1
            ledger_entries = self._as_rows(
                [file for files in valid_groups for file in files]
            )
            self.ledger.append(
                ledger_entries.withColumn("load", F.lit(load_id)), load=load_id
            )
            self._write(self._read(valid_groups), load_id)
        if errors:
            raise ValueError(f"refused files: {'; '.join(errors)}")

    def _as_rows(self, files: list[str]) -> DataFrame:
        return self.spark.createDataFrame([(file,) for file in files], "file string")

    def _by_layout(self, files_df: DataFrame) -> list[list[str]]:
        return group_files_by_schema(
            self.spark, [row.file for row in files_df.collect()]
        )

    def _refusal(self, files: list[str]) -> str | None:
        """Return the validation error for files that share a schema, or None if there is none.

        Any required casts are checked with a no-op write.
        """
        try:
            raw_df = read_files(self.spark, files)
            conformed_df = conform_to_schema(raw_df, "playback_log")
            if not set(conformed_df.dtypes) <= set(raw_df.dtypes):
                conformed_df.write.format("noop").mode("append").save()
        except (ValueError, PySparkException, Py4JJavaError) as exc:
            return str(exc).partition("\n")[0]
        return None

    def _read(self, file_groups: list[list[str]]) -> DataFrame:
        dfs = [
            conform_to_schema(read_files(self.spark, files), "playback_log")
            for files in file_groups
        ]
        df = reduce(DataFrame.union, dfs)
        return df.withColumns(
            {"play_day": day_of("playback_start"), "status": row_status()}
        )

    def _behind(self, load_id: int) -> list[tuple[Table, Column]]:
        is_accepted = F.col("status") == ACCEPTED
        targets = [(self.log, is_accepted), (self.quarantine, ~is_accepted)]
        return [
            (table, predicate)
            for table, predicate in targets
            if table.progress("load", 0) < load_id
        ]

    def _write(self, df: DataFrame, load_id: int) -> None:
        for table, predicate in self._behind(load_id):
            table.append(df.filter(predicate), load=load_id)

    def _finish_last_load(self) -> None:
        load_id = self.ledger.progress("load", 0)
        if self._behind(load_id):
            ledger_entries = self.ledger.read().filter(F.col("load") == load_id)
            self._write(self._read(self._by_layout(ledger_entries)), load_id)


def plays_table(spark: SparkSession, output_dir: str) -> Table:
    """Return the plays table in `output_dir`, partitioned by playback day."""
    schema = f"{DATED_LOG_SCHEMA}, show_id bigint, show_title string"
    return Table(spark, f"{output_dir}/plays", schema, day_column="play_day")


def rebuild_plays(
    table: Table, plays: DataFrame, days: Collection[date | None] | None = None
) -> None:
    """Overwrite the table, or only the `days` partitions, with one row per play and catalog row."""
    exploded_df = plays.withColumn("play_day", day_of("playback_start")).withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    )
    if days is None:
        table.replace(exploded_df)
    else:
        table.replace_days(filter_days(exploded_df, days), days)


def read_stored_plays(
    table: Table, days: Collection[date | None] | None = None
) -> DataFrame:
    """Read stored plays with the columns that rankings expect, so no further joins are needed."""
    weights = {"copies": F.lit(1), "seconds": cast_duration("playback_seconds")}
    return table.read(days).withColumns(weights)


def load_playback_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load new playback files, quarantine invalid rows, and count rows by load date and status."""
    loader = LogLoader(spark, output_dir or new_scratch_path(spark, "log"))
    loader.load(resolve_parquet_path(spark, data_dir, "playback_log"))
    accepted_df = loader.log.read().withColumn("status", F.lit(ACCEPTED))
    return (
        accepted_df.unionByName(loader.quarantine.read())
        .groupBy(day_of("loaded_at").alias("loaded_day"), "status")
        .agg(
            F.count("*").alias("log_rows"),
            F.count_distinct("play_day").alias("play_days"),
        )
    )


def daily_plays_table(
    spark: SparkSession,
    data_dir: str,
    days: Collection[TimestampLike] | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Rebuild the valid plays table, or only the given `days`, and return daily totals."""
    table = plays_table(spark, output_dir or new_scratch_path(spark, "plays"))
    target_days = None if days is None else [to_datetime(day).date() for day in days]
    rebuild_plays(table, read_plays(spark, data_dir), target_days)
    id_columns = {**AUDIENCE_ID_COLUMNS, "shows": F.col("show_id").cast("string")}
    totals = convert_seconds_to_minutes(
        count_distinct_ids(
            read_stored_plays(table), ["play_day"], id_columns, ["copies", "seconds"]
        )
    )
    return totals.select(
        "play_day", F.col("copies").alias("plays"), *id_columns, "duration_minutes"
    )
