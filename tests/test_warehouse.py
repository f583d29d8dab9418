"""Tests for SQL scripts and warehouse reads, loads and edits."""

import re
import uuid
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.awkward import generate_edge_case_tables
from tests.builders import (
    make_arrow_table,
    make_dataframe,
    make_play,
    make_catalog_rows,
    write_tables,
)
from tests.comparison import (
    query_duckdb,
    assert_equals_sql,
    assert_job_equals_sql,
    assert_same_rows,
)
from tests.sessions import crash_before_commit
from viewrank.plain_sql import load_plain_sql
from viewrank.plans.publishing import backfill_rankings, refresh_touched_weeks
from viewrank.plans.ranking.popularity import rank_shows, show_popularity
from viewrank.plans.warehouse import (
    daily_plays_table,
    load_playback_log,
    purge_internal_traffic,
)
from viewrank.plans.warehouse.edits import (
    apply_commands,
    catalog_table,
    delete_rows,
    update_rows,
)
from viewrank.plans.warehouse.loading import LogLoader, plays_table, read_stored_plays
from viewrank.plans.warehouse.scripts import (
    split_statements,
    sql_query,
    sql_script_ranking,
)
from viewrank.sources.files import read_table


def test_script_runs_in_order_and_binds_parameters(spark):
    script = """
        CREATE OR REPLACE TEMP VIEW `odd;name` AS SELECT 'it\\'s; one' AS word; -- isn't; split
        ; /* nor; this */ ;
        SELECT word, :value FROM `odd;name`; -- done
    """
    # Simulate a SQL injection attempt.
    value = "'; DROP VIEW x; --"
    assert_same_rows(sql_query(spark, script, {"value": value}), [("it's; one", value)])
    assert_same_rows(sql_query(spark, [" ", "SELECT ? + ?", ""], (1, 2)), [(3,)])


def test_failed_statement_aborts_script(spark):
    with pytest.raises(Exception, match="guard"):
        sql_query(spark, "SELECT raise_error('guard'); SELECT 1")


def test_blocks_and_nested_comments_are_not_split(spark):
    block = """BEGIN
        DECLARE n INT DEFAULT 1;
        IF n = 1 THEN SET n = CASE WHEN n > 0 THEN 2 END; END IF;
        BEGIN SELECT n; END;
    END"""
    commented = "SELECT 1 /* a /* b; */ c; */ AS begin"
    assert split_statements(f"{commented}; {block}; SELECT 3;") == [
        commented,
        block,
        "SELECT 3",
    ]
    assert_same_rows(sql_query(spark, f"{commented}; {block}"), [(2,)])


def test_script_job_restores_existing_temp_views(spark, tiny_dir):
    spark.range(7).createOrReplaceTempView("show_catalog")
    assert not sql_script_ranking(spark, tiny_dir).isEmpty()
    assert spark.table("show_catalog").count() == 7
    spark.catalog.dropTempView("show_catalog")


def test_parameters_bind_only_to_last_statement(spark):
    with pytest.raises(AnalysisException, match="UNBOUND_SQL_PARAMETER"):
        sql_query(spark, "SELECT :value; SELECT :value", {"value": 1})


@pytest.mark.parametrize(
    "script", ["", " ; ;", [], "CREATE OR REPLACE TEMP VIEW one AS SELECT 1"]
)
def test_script_without_result_set_returns_no_rows(spark, script):
    assert sql_query(spark, script).collect() == []


def _replay_commands(catalog, commands):
    for _, _, operation, content_id, *values in sorted(commands):
        if operation == "insert":
            catalog = [*catalog, (content_id, *values)]
        elif operation == "update" and content_id is not None:
            catalog = [
                (content_id, *values) if row[0] == content_id else row
                for row in catalog
            ]
        elif operation == "delete" and content_id is not None:
            catalog = [row for row in catalog if row[0] != content_id]
    return catalog


def test_apply_commands_matches_sequential_replay_across_restarts(spark, output_dir):
    tables = generate_edge_case_tables(seed=11)
    catalog_df, commands_df = (
        make_dataframe(spark, name, tables[name])
        for name in ("show_catalog", "catalog_commands")
    )
    table = catalog_table(spark, output_dir)
    apply_commands(table, catalog_df, commands_df.filter("command_seq < 0"))
    with crash_before_commit("show_catalog"):
        apply_commands(table, catalog_df, commands_df)
    for _ in range(2):
        apply_commands(table, catalog_df, commands_df)
    assert_same_rows(
        table.read(),
        _replay_commands(tables["show_catalog"], tables["catalog_commands"]),
    )


def test_updates_and_deletes_skip_rows_with_null_condition(spark, output_dir):
    table = catalog_table(spark, output_dir)
    table.append(
        make_dataframe(
            spark, "show_catalog", [*make_catalog_rows(1, 2), (3, None, "x", None)]
        )
    )
    show_id = F.col("show_id")
    update_rows(table, show_id == 1, {"show_id": show_id + 10, "show_title": None})
    delete_rows(table, show_id < 5)
    assert_same_rows(table.read(), [(1, 11, None, "show"), (3, None, "x", None)])


def test_purge_preserves_other_rows_and_is_idempotent(spark, awkward_dir, output_dir):
    purge_internal_traffic(spark, awkward_dir, output_dir)
    expected = query_duckdb(
        awkward_dir,
        "FROM playback_log ANTI JOIN excluded_ips ON device_ip = ip_address",
    )
    assert_same_rows(read_table(spark, output_dir, "playback_log"), expected)
    rerun_df = purge_internal_traffic(spark, f"{output_dir},{awkward_dir}", output_dir)
    assert {row.rows_deleted for row in rerun_df.collect()} == {0}


def test_interrupted_load_resumes_without_duplicates(spark, tmp_path, output_dir):
    log_rows = generate_edge_case_tables()["playback_log"]
    data_dir = write_tables(tmp_path / "drop zone 100%", playback_log=log_rows[:500])
    with crash_before_commit("quarantine"):
        load_playback_log(spark, data_dir, output_dir)
    write_tables(data_dir, playback_log=log_rows[500:])
    for _ in range(2):
        assert_job_equals_sql(spark, load_playback_log, data_dir, output_dir=output_dir)

    loader = LogLoader(spark, output_dir)
    written_df = loader.log.read().union(loader.quarantine.read().drop("status"))
    assert_same_rows(written_df.drop("play_day"), log_rows)
    assert list(Path(loader.log.path).glob("data/*/play_day=2024-01-07"))


def test_load_accepts_integer_and_string_durations(spark, tmp_path, output_dir):
    loader = LogLoader(spark, output_dir)
    for name, durations in {"whole": [7], "text": ["1.5", None, "NaN", "soon"]}.items():
        arrow_table = make_arrow_table(
            "playback_log", [make_play("a", 1, "2024-01-01")] * len(durations)
        )
        field_index = arrow_table.schema.get_field_index("playback_seconds")
        retyped_table = arrow_table.set_column(
            field_index, "playback_seconds", pa.array(durations)
        )
        pq.write_table(retyped_table, tmp_path / f"{name} [1].parquet")
    pq.write_table(
        make_arrow_table("playback_log", [make_play("a", 1, "2024-01-01")]),
        tmp_path / "double",
    )
    loader.load(str(tmp_path))
    loaded_df = loader.log.read().select("playback_seconds")
    assert_same_rows(loaded_df, [(7.0,), (1.5,), (None,), (60.0,)])
    assert_same_rows(loader.quarantine.read().select("status"), [("bad_duration",)] * 2)


def test_rejects_file_with_missing_column_without_blocking_later_loads(
    spark, tmp_path, output_dir
):
    arrow_table = make_arrow_table("playback_log", [make_play("a", 1, "2024-01-01")])
    loader = LogLoader(spark, output_dir)
    pq.write_table(arrow_table.drop_columns("dma_id"), tmp_path / "short")
    pq.write_table(arrow_table, tmp_path / "whole")
    with pytest.raises(ValueError, match="dma_id"):
        loader.load(str(tmp_path / "short"))
    loader.load(str(tmp_path / "whole"))
    assert loader.log.read().count() == 1


@pytest.mark.parametrize("name", ["0 first", "z last"])
def test_missing_column_in_any_file_raises_but_valid_files_load(
    spark, tmp_path, output_dir, name
):
    log_rows = [make_play("a", 1, "2024-01-01")]
    data_dir = write_tables(
        write_tables(tmp_path, playback_log=log_rows), playback_log=log_rows
    )
    incomplete_table = make_arrow_table("playback_log", log_rows).drop_columns(
        "device_ip"
    )
    pq.write_table(incomplete_table, tmp_path / "playback_log.parquet" / name)
    with pytest.raises(ValueError, match="device_ip"):
        show_popularity(spark, data_dir)
    for expected_count in (2, 3):
        with pytest.raises(ValueError, match="1 like .*device_ip"):
            load_playback_log(spark, data_dir, output_dir)
        assert LogLoader(spark, output_dir).log.read().count() == expected_count
        write_tables(data_dir, playback_log=log_rows)


def test_partial_rebuild_preserves_other_partitions(spark, tmp_path, output_dir):
    days = ["2024-01-01", "2024-01-02", "2024-01-03"]
    log_rows = [make_play("a", 1, day, device_ip=f"home {day}") for day in days]
    data_dir = write_tables(
        tmp_path, playback_log=log_rows, show_catalog=make_catalog_rows(1)
    )
    daily_plays_table(spark, data_dir, output_dir=output_dir)
    write_tables(data_dir, playback_log=log_rows, excluded_ips=[(f"home {days[2]}",)])
    totals_df = daily_plays_table(spark, data_dir, days[1:], output_dir).select(
        "play_day", "plays"
    )
    assert_same_rows(totals_df, [(date(2024, 1, 1), 1), (date(2024, 1, 2), 2)])


def test_ranking_from_stored_plays_matches_raw_log(spark, awkward_dir, output_dir):
    daily_plays_table(spark, awkward_dir, output_dir=output_dir)
    period = ("2024-01-01 00:30:00", "2024-01-14")
    ranking_df = rank_shows(read_stored_plays(plays_table(spark, output_dir)), *period)
    assert_same_rows(ranking_df, show_popularity(spark, awkward_dir, *period))


def test_jobs_prune_log_partitions_by_day(spark, awkward_dir, output_dir, capsys):
    log_df = read_table(spark, awkward_dir, "playback_log")
    LogLoader(spark, output_dir).log.append(
        log_df.withColumn("play_day", F.to_date("playback_start"))
    )
    search_path = f"{output_dir},{awkward_dir}"
    for job in (show_popularity, backfill_rankings, refresh_touched_weeks):
        assert_equals_sql(job(spark, search_path), load_plain_sql(job), awkward_dir)
    show_popularity(spark, search_path).explain("formatted")
    assert re.search(
        r"PartitionFilters: .*>= 2024-01-01.*<= 2024-01-07", capsys.readouterr().out
    )
