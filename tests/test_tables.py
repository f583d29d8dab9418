"""Tests for output tables and scratch storage, including crash recovery and cleanup safety."""

from dataclasses import replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import make_dataframe, make_catalog_rows, write_tables
from tests.comparison import assert_same_rows
from tests.sessions import crash_before_commit, session_settings
from viewrank.functions.times import MINUTE, time_bucket_start, day_of
from viewrank.plans.warehouse.edits import catalog_table
from viewrank.sources import slots, tables
from viewrank.sources.files import read_table, stream_table
from viewrank.sources.folders import Folder
from viewrank.sources.scratch import materialize, scratch_scope, get_scratch_root
from viewrank.sources.tables import Table

MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)


@pytest.fixture
def keyed(spark, output_dir):
    return Table(spark, f"{output_dir}/keyed", "name string, value int", key=["name"])


def make_table_df(table, *rows):
    return table.spark.createDataFrame(list(rows), table.schema)


def test_new_table_is_empty_with_declared_schema(keyed):
    assert not keyed.exists()
    assert keyed.read().dtypes == [("name", "string"), ("value", "int")]
    assert keyed.read().isEmpty()


def test_compaction_preserves_upserts_and_deletes(keyed, monkeypatch):
    monkeypatch.setattr(tables, "MAX_UNMERGED_WRITES", 2)
    keyed.upsert(make_table_df(keyed, ("a", 1), ("b", 1), ("c", 1), (None, 1)), step=1)
    snapshot_df = keyed.read()
    keyed.upsert(
        make_table_df(keyed, (None, 2)),
        remove=make_table_df(keyed, ("a", 0), ("b", 0)).drop("value"),
    )
    assert_same_rows(keyed.read(), [("c", 1), (None, 2)])
    keyed.upsert(make_table_df(keyed, ("a", 3)))

    assert_same_rows(keyed.read(), [("a", 3), ("c", 1), (None, 2)])
    assert len(keyed.unused_folders()) == 3
    assert keyed.progress("step") == 1
    assert snapshot_df.count() == 4


def test_compacts_only_partitions_over_write_threshold(spark, output_dir, monkeypatch):
    monkeypatch.setattr(tables, "MAX_UNMERGED_WRITES", 1)
    table = Table(
        spark, output_dir, "name string, value int, day date", ["name"], "day"
    )
    table.upsert(make_table_df(table, ("a", 1, MONDAY), ("b", 1, TUESDAY)))
    monday_files = table.read([MONDAY]).inputFiles()
    table.upsert(make_table_df(table, ("b", 2, TUESDAY)))
    assert_same_rows(table.read(), [("a", 1, MONDAY), ("b", 2, TUESDAY)])
    assert table.read([MONDAY]).inputFiles() == monday_files
    assert len(table.read([TUESDAY]).inputFiles()) == 1


def test_key_filter_is_applied_before_merging_writes(keyed, capsys):
    keyed.upsert(make_table_df(keyed, ("a", 1), ("b", 1), (None, 1)))
    keyed.upsert(make_table_df(keyed, ("a", 2)))
    filtered_df = keyed.read(
        among=make_table_df(keyed, ("a", 0), (None, 0)).select("name")
    )
    filtered_df.explain()
    plan = capsys.readouterr().out
    assert plan.index("LeftSemi") > plan.rindex("Window")
    assert_same_rows(filtered_df, [("a", 2), (None, 1)])


@pytest.mark.parametrize("day_column", [None, "day"])
def test_repeated_appends_keep_active_directories_bounded(
    spark, output_dir, monkeypatch, day_column
):
    monkeypatch.setattr(tables, "MAX_UNMERGED_WRITES", 3)
    table = Table(spark, output_dir, "value int, day date", day_column=day_column)
    for value in range(10):
        table.append(spark.sql(f"SELECT {value} AS value, DATE '{MONDAY}' AS day"))
        assert len({Path(file).parent for file in table.read().inputFiles()}) <= 3
    expected = [(value, MONDAY) for value in range(10)]
    assert_same_rows(table.read(), expected)
    assert_same_rows(table.added_by(spark.read.text(f"{output_dir}/commits")), expected)


def test_progress_reflects_latest_commit(keyed):
    for step in range(9):
        keyed.upsert(keyed.read().limit(0), step=step)
        assert keyed.progress("step") == step


def test_interrupted_write_leaves_rows_and_progress_unchanged(keyed):
    keyed.replace(make_table_df(keyed, ("a", 1)), step=1)
    with crash_before_commit("keyed"):
        keyed.replace(make_table_df(keyed, ("b", 2)), step=2)
    assert_same_rows(keyed.read(), [("a", 1)])
    assert keyed.progress("step") == 1
    keyed.upsert(make_table_df(keyed, ("c", 3)))
    assert_same_rows(keyed.read(), [("a", 1), ("c", 3)])


def test_replace_days_clears_partitions_without_new_rows(spark, output_dir):
    table = Table(spark, output_dir, "value int, day date", day_column="day")
    table.append(make_table_df(table, (1, MONDAY), (2, TUESDAY), (3, None)))
    table.replace_days(make_table_df(table, (4, None)), [MONDAY, None])
    table.compact([TUESDAY])
    assert_same_rows(table.read(), [(2, TUESDAY), (4, None)])
    assert_same_rows(table.read([None, MONDAY]), [(4, None)])
    assert len(table.unused_folders()) == 3
    with pytest.raises(ValueError, match="outside the days"):
        table.replace_days(make_table_df(table, (5, TUESDAY)), [MONDAY])


def test_skewed_partition_is_written_by_multiple_tasks(spark, output_dir):
    table = Table(spark, output_dir, "id bigint, day date", day_column="day")
    day_expr = f"if(id = 0, DATE '{MONDAY}', DATE '{TUESDAY}') AS day"
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k"}
    ):
        table.append(spark.range(40_000, numPartitions=8).selectExpr("id", day_expr))
    assert len(table.read([MONDAY]).inputFiles()) == 1
    assert len(table.read([TUESDAY]).inputFiles()) >= 4


def test_read_fails_when_first_commit_is_missing(spark, keyed):
    Folder(spark, f"{keyed.path}/commits").create_text("0000000002.json", "{}")
    with pytest.raises(RuntimeError, match="lost its first"):
        keyed.read()


def test_rejects_path_reuse_with_different_table_definition(spark, keyed):
    keyed.replace(make_table_df(keyed))
    with pytest.raises(ValueError, match="different table"):
        Table(spark, keyed.path, "other string").read()


def test_commit_file_is_never_overwritten(spark, output_dir):
    folder = Folder(spark, output_dir)
    folder.create_text("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.create_text("1.json", "second")
    assert (folder.names(), folder.read_text("1.json")) == (["1.json"], "first")


def test_output_dir_listed_first_overrides_input(spark, tmp_path, output_dir):
    data_dir = write_tables(
        tmp_path, show_catalog=make_catalog_rows(1), excluded_ips=[("office",)]
    )
    catalog_table(spark, output_dir).replace(
        make_dataframe(spark, "show_catalog", make_catalog_rows(2))
    )
    search_path = f"{output_dir},{data_dir}"
    assert_same_rows(
        read_table(spark, search_path, "show_catalog"), make_catalog_rows(2)
    )
    assert_same_rows(read_table(spark, search_path, "excluded_ips"), [("office",)])
    with pytest.raises(FileNotFoundError):
        read_table(spark, output_dir, "excluded_ips")
    with pytest.raises(ValueError, match="superseded"):
        stream_table(spark, search_path, "show_catalog")


def test_scratch_scope_deletes_only_its_own_materializations(spark):
    def get_storage_dir(df):
        return Path(urlparse(df.inputFiles()[0]).path).parent

    outer_dir = get_storage_dir(materialize(spark.range(3)))
    with scratch_scope():
        inner_dir = get_storage_dir(materialize(spark.range(3)))
        assert inner_dir.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert outer_dir.exists() and not inner_dir.exists()


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))


@pytest.fixture
def timed(spark, output_dir):
    schema = "minute bigint, time timestamp_ntz, day date"
    return Table(spark, output_dir, schema, day_column="day", time_column="time")


def make_minutes_df(spark, minutes):
    minutes_df = spark.range(1).select(F.explode(F.lit(list(minutes))).alias("minute"))
    times_df = minutes_df.withColumn(
        "time", time_bucket_start(F.col("minute").cast("bigint"), MINUTE)
    )
    return times_df.withColumn("day", day_of("time"))


def read_nearby_minutes(table, *minutes):
    nearby_df = table.read_near(make_minutes_df(table.spark, minutes), "time", "time")
    assert nearby_df.columns == ["minute", "time", "day"]
    return {row.minute for row in nearby_df.collect()}


def test_read_near_prunes_time_slots_in_sorted_files(spark, timed, monkeypatch):
    timed.append(make_minutes_df(spark, [*range(200, -50, -5), None]))
    (first_day_file,) = Path(timed.path).glob("data/*/day=1970-01-01/*.parquet")
    stored_slots = pq.ParquetFile(first_day_file).read()[slots.SLOT_COLUMN].to_pylist()
    assert stored_slots == sorted(stored_slots)
    assert read_nearby_minutes(timed, -1, 10, 39, 200) == {-10, -5, 10, 15, 30, 35, 200}
    assert read_nearby_minutes(timed, None, 5000) == {None}
    monkeypatch.setattr(slots, "MAX_SKIPPED_GAPS", 1)
    assert read_nearby_minutes(timed, 10, 39, 200) == {10, 15, 20, 25, 30, 35, 200}


def test_read_near_includes_rows_written_without_time_slots(spark, timed):
    replace(timed, time_column=None).append(make_minutes_df(spark, [0, 100]))
    timed.append(make_minutes_df(spark, [1, 101]))
    assert read_nearby_minutes(timed, 5) == {0, 100, 1}
