"""Check physical plan properties that only matter at scales too large to benchmark in tests."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.sessions import session_settings
from viewrank.jobs import JOBS


@pytest.fixture
def plans_of(spark, tiny_dir, capsys, monkeypatch):
    """Return a function that captures the physical plans of a job's writes and result as text."""
    original_parquet = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        writer._df.explain()
        original_parquet(writer, path)

    def capture_plans(name):
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            JOBS[name](spark, tiny_dir).explain()
        return capsys.readouterr().out

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return capture_plans


def find_log_scans(plans):
    return re.findall(r"FileScan parquet .*playback_log.*", plans)


def test_ranking_uses_predicate_pushdown_and_column_pruning(plans_of):
    plans = plans_of("refresh_ranking")
    (scan,) = find_log_scans(plans)
    pushed_filters = scan.partition("PushedFilters")[2]
    assert (
        "EqualTo(event_type_id,1000)" in pushed_filters
        and "EqualTo(dma_id,501)" in pushed_filters
    )
    assert "GreaterThanOrEqual(playback_start" in pushed_filters
    assert "LessThanOrEqual(playback_start" in pushed_filters
    assert "loaded_at" not in scan and "platform_id" not in scan
    assert "TakeOrderedAndProject" in plans


@pytest.mark.parametrize(
    "name",
    [
        "weekly_top_shows",
        "hourly_refresh_history",
        "backfill_publish",
        "five_list_response",
        "internal_traffic_impact",
        "peak_concurrent_viewers",
        "next_show_transitions",
    ],
)
def test_scans_log_once_and_applies_top_n_before_shuffle(plans_of, name):
    plans = plans_of(name)
    assert len(find_log_scans(plans)) == 1
    assert re.search(r"WindowGroupLimit .* Partial", plans)
    assert not re.search("Cartesian|NestedLoop|EvalPython", plans)


@pytest.mark.parametrize(
    "name", ["backfill_rankings", "serve_curated_requests", "list_store_keys"]
)
def test_no_broadcast_above_size_threshold(spark, plans_of, name):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1b"}):
        assert not re.search("Broadcast|Cartesian", plans_of(name))
