"""Parquet output tables that commit data atomically with a job's progress marker.

Plain Parquet overwrites delete before they write, so a job that fails halfway loses the table.
Here every write goes to a new folder, and a small numbered commit file lists the active folders:

    PATH/data/write=0000000002-5f0c91ab/play_day=2024-01-08/part-....parquet
    PATH/commits/0000000002.json

Nothing is ever deleted or overwritten, and all commit files must be retained. Concurrent writers
are not supported.
"""

import json
import logging
import uuid
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from viewrank.functions.columns import ColumnOrName
from viewrank.operators.joins import join_lookup
from viewrank.sources.folders import Folder
from viewrank.sources.slots import (
    SLOT_COLUMN,
    slot_to_date,
    build_slot_filter,
    to_time_slot,
    collect_affected_slots,
)

logger = logging.getLogger(__name__)

# Readers open every write, so a table or partition with more writes than this is compacted.
MAX_UNMERGED_WRITES = 32

Days = Collection[date | None]


@dataclass(frozen=True)
class _Commit:
    number: int = 0
    folders: list[str] = field(default_factory=list)
    progress: dict[str, Any] = field(default_factory=dict)
    layout: dict[str, Any] = field(default_factory=dict)
    added: list[str] = field(default_factory=list)


def _commit_filename(number: int) -> str:
    return f"{number:010d}.json"


def _read_latest_commit(spark: SparkSession, path: str) -> _Commit:
    """Read the latest commit. Numbers have no gaps, so a binary search avoids a full listing."""
    commits_dir = Folder(spark, f"{path}/commits")
    upper_bound = 1

    def is_missing(number: int) -> bool:
        return not commits_dir.holds(_commit_filename(number))

    while not is_missing(upper_bound):
        upper_bound *= 2
    latest = (
        bisect_left(range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing)
        - 1
    )
    if latest:
        return _Commit(**json.loads(commits_dir.read_text(_commit_filename(latest))))
    if commits_dir.names():
        raise RuntimeError(f"{commits_dir.path} has lost its first commit files")
    return _Commit()


def _count_writes(folders: Iterable[str]) -> int:
    return len({folder.split("/")[0] for folder in folders})


def _parse_partition_date(folder: str) -> date | None:
    """Parse a folder's partition date; None for the null partition or an unpartitioned table."""
    day = folder.partition("/")[2].partition("=")[2]
    return (
        None if day in ("", "__HIVE_DEFAULT_PARTITION__") else date.fromisoformat(day)
    )


def _build_partition_filter(days: Days) -> Callable[[str], bool]:
    selected_days = set(days)
    return lambda folder: _parse_partition_date(folder) in selected_days


def _select_folders_to_compact(folders: Iterable[str]) -> list[str]:
    """Select the most recent folders of each partition that has too many writes.

    Selection stops before a folder that spans far more commits than the newer ones combined, so
    each row is rewritten only a logarithmic number of times.
    """
    folders_by_day, selected = defaultdict(list), []
    for folder in sorted(folders):
        folders_by_day[_parse_partition_date(folder)].append(folder)
    for day_folders in folders_by_day.values():
        if len(day_folders) > MAX_UNMERGED_WRITES:
            bounds = [
                0,
                *(
                    int(name.removeprefix("write=").split("-")[0])
                    for name in day_folders
                ),
            ]
            start = len(day_folders) - 2
            while start and bounds[start] - bounds[start - 1] <= 2 * (
                bounds[-1] - bounds[start]
            ):
                start -= 1
            selected += day_folders[start:]
    return selected


@dataclass(frozen=True)
class Table:
    """A table with a DDL `schema`, optionally unique by `key` and partitioned by `day_column`.

    If both are set, a key must always map to the same partition. Write methods match columns by
    name and fill missing columns with null. Their keyword arguments are JSON values that are merged
    into `progress` in the same commit as the rows.

    To support `read_near`, an unkeyed table may set the `time_column` its partition date comes from.
    With `rebalance` off, rows are written without a shuffle, one file per task and date partition.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str] = ()
    day_column: str | None = None
    time_column: str | None = None
    rebalance: bool = True

    @classmethod
    def find(cls, spark: SparkSession, path: str) -> "Table | None":
        """Return the table committed at `path`, or None if there is none."""
        layout = _read_latest_commit(spark, path).layout
        return cls(spark, path, **layout) if layout else None

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._latest().number > 0

    def progress(self, name: str, default: Any = None) -> Any:
        """Return the progress value last committed under `name`."""
        return self._latest().progress.get(name, default)

    def read(
        self, days: Days | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read a snapshot, optionally limited to `days`. Later commits do not change the result.

        If given, `among` filters the rows with a null-safe semi join on its columns. In a keyed
        table those must be key columns, as the filter is applied before the writes are merged.
        """
        folders = self._latest().folders
        return self._read(
            (
                folders
                if days is None
                else [*filter(_build_partition_filter(days), folders)]
            ),
            among,
        )

    def read_near(
        self, rows: DataFrame, start: ColumnOrName, end: ColumnOrName
    ) -> DataFrame:
        """Read a superset of the stored rows in the [`start`, `end`] time range of any of `rows`.

        Null bounds select rows with a null time. Other partitions and most other times are pruned.
        """
        slots = collect_affected_slots(rows, start, end)
        partition_filter = _build_partition_filter(
            [slot_to_date(slot) for slot in slots]
        )
        return self._read(
            [*filter(partition_filter, self._latest().folders)],
            near=build_slot_filter(slots),
        )

    def stream_commits(self) -> DataFrame:
        """Return a stream with one row per commit, for use with `added_by`."""
        return self.spark.readStream.text(f"{self.path}/commits")

    def added_by(self, commits: DataFrame) -> DataFrame:
        """Read the rows that `commits` appended, upserted or initialized the table with."""
        entries = [_Commit(**json.loads(text)) for (text,) in commits.toLocalIterator()]
        return self._read([folder for commit in entries for folder in commit.added])

    def append(self, rows: DataFrame, **progress: Any) -> None:
        """Append rows to an unkeyed table."""
        commit = self._commit(self._typed(rows), progress)
        if to_compact := _select_folders_to_compact(commit.folders):
            self._commit(
                self._read(to_compact), {}, replaces=set(to_compact).__contains__
            )

    def upsert(
        self, rows: DataFrame, remove: DataFrame | None = None, **progress: Any
    ) -> None:
        """Upsert `rows` and delete the keys in `remove`. Keys must be unique across both inputs."""
        changes = self._typed(rows)
        if remove is not None:
            tombstones = remove.withColumn("removed", F.lit(True))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        commit = self._commit(changes, progress)
        writes_by_day = Counter(map(_parse_partition_date, commit.folders))
        if to_compact := [
            day for day, count in writes_by_day.items() if count > MAX_UNMERGED_WRITES
        ]:
            self.compact(to_compact)

    def replace(self, rows: DataFrame, **progress: Any) -> None:
        """Overwrite the table with `rows`, which may be derived from the table itself."""
        self._commit(self._typed(rows), progress, replaces=lambda folder: True)

    def replace_days(self, rows: DataFrame, days: Days, **progress: Any) -> None:
        """Overwrite the partitions for `days` with `rows`. Those without new rows become empty."""
        self._commit(self._typed(rows), progress, _build_partition_filter(days), days)

    def compact(self, days: Days | None = None) -> None:
        """Rewrite the current rows as a single write, optionally limited to `days`."""
        if days is None:
            self.replace(self.read())
        else:
            self.replace_days(self.read(days), days)

    def unused_folders(self) -> list[str]:
        """List superseded and orphaned folders. They may be deleted while no job uses the table."""
        active = set(self._latest().folders)
        data_dir = Folder(self.spark, f"{self.path}/data")
        stored = [
            folder
            for write_dir in data_dir.names()
            for folder in self._folders_of(write_dir)
        ]
        return [
            f"{data_dir.path}/{folder}" for folder in stored if folder not in active
        ]

    def _read(
        self,
        folders: list[str],
        among: DataFrame | None = None,
        near: Column | None = None,
    ) -> DataFrame:
        if not folders:
            return self.spark.range(0).select(
                [
                    F.lit(None).cast(column.dataType).alias(column.name)
                    for column in self._fields()
                ]
            )
        slot_ddl = "" if near is None else f", {SLOT_COLUMN} bigint"
        rows = (
            self.spark.read.schema(
                f"{self.schema}, removed boolean, write string{slot_ddl}"
            )
            .option("basePath", f"{self.path}/data")
            .parquet(*[f"{self.path}/data/{folder}" for folder in folders])
        )
        if near is not None:
            rows = rows.filter(near)
        if among is not None:
            join_key = F.struct(*among.columns).alias("wanted")
            keys = among.select(join_key).distinct()
            spread_by = [*self.key, "wanted"]
            rows = rows.select("*", join_key)
            rows = join_lookup(rows, keys, ["wanted"], "left_semi", spread_by=spread_by)
        if self.key and _count_writes(folders) > 1:
            newest_first = Window.partitionBy(*self.key).orderBy(F.desc("write"))
            rows = rows.withColumn("age", F.row_number().over(newest_first)).filter(
                "age = 1"
            )
        if self.key:
            rows = rows.filter(F.col("removed").isNull())
        return rows.select(self._fields().names)

    def _folders_of(self, write_dir: str) -> list[str]:
        if not self.day_column:
            return [write_dir]
        return [
            f"{write_dir}/{day}"
            for day in Folder(self.spark, f"{self.path}/data/{write_dir}").names()
        ]

    def _fields(self) -> StructType:
        return StructType.fromDDL(self.schema)

    def _typed(self, rows: DataFrame) -> DataFrame:
        return rows.to(self._fields())

    def _layout(self) -> dict[str, Any]:
        return {
            "schema": self.schema,
            "key": list(self.key),
            "day_column": self.day_column,
        }

    def _latest(self) -> _Commit:
        commit = _read_latest_commit(self.spark, self.path)
        if commit.layout and commit.layout != self._layout():
            raise ValueError(f"{self.path} holds a different table: {commit.layout}")
        return commit

    def _commit(
        self,
        rows: DataFrame,
        progress: dict[str, Any],
        replaces: Callable[[str], bool] | None = None,
        days: Days | None = None,
    ) -> _Commit:
        previous = self._latest()
        number = previous.number + 1
        write_dir = f"write={number:010d}-{uuid.uuid4().hex[:8]}"
        writer = rows.write
        if self.day_column:
            # Rebalancing writes a small partition as one file and splits a large one across tasks.
            rows = rows.hint("rebalance", self.day_column) if self.rebalance else rows
            if self.time_column:
                with_slot = rows.withColumn(SLOT_COLUMN, to_time_slot(self.time_column))
                rows = with_slot.sortWithinPartitions(self.day_column, SLOT_COLUMN)
            writer = rows.write.partitionBy(self.day_column)
        writer.parquet(f"{self.path}/data/{write_dir}")

        written = self._folders_of(write_dir)
        if days is not None and not all(map(_build_partition_filter(days), written)):
            raise ValueError(
                f"rows for {self.path} lie outside the days that they replace"
            )
        retained = [
            folder for folder in previous.folders if not (replaces and replaces(folder))
        ]
        added = [] if replaces and previous.number else written
        commit = _Commit(
            number,
            retained + written,
            previous.progress | progress,
            self._layout(),
            added,
        )
        commits_dir = Folder(self.spark, f"{self.path}/commits")
        commits_dir.create_text(_commit_filename(number), json.dumps(asdict(commit)))
        logger.info("commit %d of %s", number, self.path)
        return commit
