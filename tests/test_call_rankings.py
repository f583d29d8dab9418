"""Test ranking as of each job's submission time, without shuffling each play once per job."""

import re

from pyspark.sql import functions as F

from tests.builders import (
    parse_timestamp,
    make_dataframe,
    make_job_row,
    make_play,
    make_catalog_rows,
    write_tables,
)
from tests.comparison import assert_same_rows
from tests.recording import get_physical_plan
from viewrank.plans.inputs import read_plays
from viewrank.plans.publishing.jobs import validate_jobs
from viewrank.streaming import calls


def test_skewed_show_has_exact_counts_across_salt_buckets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(calls, "PLAYS_PER_LANE", 2, raising=False)
    log = [
        make_play(device, 1, f"2024-01-0{day}")
        for device in [*"abcd", None]
        for day in (1, 2)
    ]
    log += [
        make_play("e", 1, "2024-01-02", loaded_at=parse_timestamp("2024-01-05")),
        make_play("a", 2, "2024-01-02"),
    ]
    plays_df = read_plays(
        spark,
        write_tables(tmp_path, playback_log=log, show_catalog=make_catalog_rows(1, 2)),
    )
    queue_df = make_dataframe(
        spark,
        "ranking_jobs",
        [make_job_row(day, "2024-01-01", "2024-01-02") for day in (4, 5)],
    )
    submitted_at = F.make_date(F.lit(2024), F.lit(1), "job_seq").cast("timestamp_ntz")
    jobs_df = validate_jobs(queue_df).withColumn("submitted_at", submitted_at)

    ranked_df = calls.rank_as_of_submission(jobs_df, plays_df)
    assert not re.search(
        r"Exchange hashpartitioning\(.*job.*kind#", get_physical_plan(ranked_df)
    )
    metrics_df = ranked_df.select(
        "job_seq", "rank", "show_id", "viewers", "sessions", "duration_minutes"
    )
    top_ranked_rows = [(4, 1, 1, 4, 4, 10.0), (5, 1, 1, 5, 5, 11.0)]
    assert_same_rows(
        metrics_df, [*top_ranked_rows, (4, 2, 2, 1, 1, 1.0), (5, 2, 2, 1, 1, 1.0)]
    )
