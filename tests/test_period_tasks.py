"""Task counts for the per-period ID and sum aggregations scale with input size."""

import re

import pytest

from tests.builders import make_job_row, make_play, make_catalog_rows, write_tables
from tests.recording import recorded_writes
from tests.sessions import session_settings
from viewrank.operators import tasks
from viewrank.plans.publishing import backfill_rankings
from viewrank.streaming import stream_job_queue


@pytest.fixture
def data_dir(tmp_path):
    log = [
        make_play("a", 1, "2024-01-01 10:00", dma_id=501),
        make_play("a", 1, "2024-01-01 10:00", dma_id=501),
        make_play("a", 1, "2024-01-02 10:00", dma_id=502),
        make_play(None, 1, "2024-01-02 11:00", dma_id=501),
        make_play("a", 2, "2024-01-01 12:00", dma_id=501),
        make_play("b", 2, "2024-01-02 12:00", dma_id=502),
    ]
    jobs = [
        make_job_row(1, "2024-01-01", "2024-01-03"),
        make_job_row(2, "2024-01-02", "2024-01-03", 501),
    ]
    return write_tables(
        tmp_path,
        playback_log=log,
        show_catalog=make_catalog_rows(1, 2),
        ranking_jobs=jobs,
    )


@pytest.fixture(params=["10m", "-1"], ids=["broadcast", "shuffled"])
def writes(request, spark, monkeypatch):
    """Record writes under each join strategy, lowering the task size to force many tasks."""
    monkeypatch.setattr(tasks, "BYTES_PER_TASK", 1_000)
    settings = {"spark.sql.autoBroadcastJoinThreshold": request.param}
    with session_settings(spark, settings), recorded_writes() as recorded:
        yield recorded


def get_aggregation_task_count(writes, *keys):
    """Return the explicit task count of the partial sum by `keys`, or 0 if Spark chooses it."""
    partial_sum_pattern = rf"Aggregate\(keys?=\[[^]]*{'#[^]]*'.join(keys)}#[^]]*\], functions=\[partial_sum"
    (child_plan,) = [
        part
        for write in writes
        for part in re.split(partial_sum_pattern, write.plan)[1:]
    ]
    num_partitions, shuffle_origin = re.search(
        r"Exchange hashpartitioning\(.*, (\d+)\), (\w+)", child_plan
    ).groups()
    return int(num_partitions) if shuffle_origin == "REPARTITION_BY_NUM" else 0


def assert_tasks_scale_with_input(spark, writes):
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert (
        get_aggregation_task_count(writes, "period_start", "show_id")
        > shuffle_partitions
    )
    assert get_aggregation_task_count(writes, "step", "kind", "id") > shuffle_partitions


def test_backfill_aggregation_tasks_scale_with_input(spark, data_dir, writes):
    assert sorted(backfill_rankings(spark, data_dir).collect()) == [
        (1, 1, 2, "Show 2", 2, 2, 2.0),
        (1, 2, 1, "Show 1", 1, 1, 4.0),
        (2, 1, 1, "Show 1", 0, 0, 1.0),
    ]
    assert_tasks_scale_with_input(spark, writes)


def test_job_stream_aggregation_tasks_scale_with_input(spark, data_dir, writes):
    rankings_df = stream_job_queue(spark, data_dir).select("job_seq", "show_ids")
    assert sorted(rankings_df.collect()) == [(1, [2, 1]), (2, [1])]
    assert_tasks_scale_with_input(spark, writes)
