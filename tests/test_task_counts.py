"""Tests that fan-out stages scale task count, rather than task size, with the input."""

import re

import pytest

from tests.recording import collect_job_plans
from viewrank.jobs import JOBS
from viewrank.operators import tasks

# (job name, first partition key of the shuffle that precedes the fan-out)
FAN_OUT_STEPS = [
    ("backfill_publish", "market"),
    ("backfill_rankings", "market"),
    ("stream_job_queue", "market"),
    ("audience_cube", "kind"),
]


@pytest.mark.parametrize(("name", "key"), FAN_OUT_STEPS)
def test_task_count_can_exceed_shuffle_partitions(
    spark, tiny_dir, monkeypatch, name, key
):
    monkeypatch.setattr(tasks, "BYTES_PER_TASK", 20_000)
    plans = collect_job_plans(JOBS[name], spark, tiny_dir)
    (num_partitions,) = re.findall(
        rf"hashpartitioning\({key}#.*, (\d+)\), REPARTITION_BY_NUM", plans
    )
    assert int(num_partitions) > int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_partition_count_scales_with_input_size_and_growth(
    spark, tiny_dir, monkeypatch
):
    monkeypatch.setattr(tasks, "BYTES_PER_TASK", 1)
    log_df = spark.read.parquet(f"{tiny_dir}/playback_log.parquet")
    assert tasks.estimate_partition_count(
        log_df.union(log_df), growth=3
    ) == 6 * tasks.estimate_partition_count(log_df, growth=1)
