"""Shows that cannot make a period's top N are pruned before aggregation without changing results."""

import pytest

from tests.builders import make_job_row, make_play, make_catalog_rows, write_tables
from tests.sessions import session_settings
from viewrank.operators.ranks import top_n
from viewrank.plans.publishing import backfill, backfill_rankings
from viewrank.streaming import stream_job_queue


def make_plays(show, day, devices, dma_id=501):
    return [
        make_play(device, show, f"2024-01-0{day} 10:00", dma_id=dma_id)
        for device in devices
    ]


@pytest.mark.parametrize("threshold", ["10m", "-1"], ids=["broadcast", "shuffled"])
def test_long_tail_is_pruned_before_ranking(spark, tmp_path, monkeypatch, threshold):
    long_tail = [row for show in range(4, 40) for row in make_plays(show, 2, "a")]
    log = [
        *make_plays(3, 1, "abc"),
        *make_plays(2, 1, "ab"),
        *make_plays(1, 2, "ab"),
        *long_tail,
    ]
    jobs = [make_job_row(1, "2024-01-01", "2024-01-05", item_count=2)]
    catalog = make_catalog_rows(*range(1, 40))
    data_dir = write_tables(
        tmp_path, playback_log=log, show_catalog=catalog, ranking_jobs=jobs
    )
    candidate_ids = []

    def record_and_rank(df, *args):
        if "show_id" in df.columns:
            candidate_ids.extend(row.show_id for row in df.collect())
        return top_n(df, *args)

    monkeypatch.setattr(backfill, "top_n", record_and_rank)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert [
            row.show_ids for row in stream_job_queue(spark, data_dir).collect()
        ] == [[3, 1]]
    assert sorted(candidate_ids) == [1, 2, 3]


def test_pruning_keeps_every_top_n_show(spark, tmp_path):
    multi_market_plays = [*make_plays(1, 1, "ab"), *make_plays(1, 1, "ab", dma_id=502)]
    daily_plays = [
        *make_plays(2, 1, "a"),
        *make_plays(2, 2, "b"),
        *make_plays(2, 3, "c"),
    ]
    late_spike_plays = make_plays(3, 6, "abcde")
    null_device_plays = make_plays(4, 2, [None])
    log = [*multi_market_plays, *daily_plays, *late_spike_plays, *null_device_plays]
    jobs = [
        make_job_row(1, "2024-01-01", "2024-01-05", item_count=1),
        make_job_row(2, "2024-01-01", "2024-01-06 09:59:59", item_count=1),
        make_job_row(3, "2024-01-01", "2024-01-06 10:00:00", item_count=1),
        make_job_row(4, "2024-01-01", "2024-01-05", 501, item_count=3),
        make_job_row(5, "2024-01-01", "2024-01-05", 502, item_count=1),
    ]
    catalog = make_catalog_rows(1, 2, 3, 4)
    data_dir = write_tables(
        tmp_path, playback_log=log, show_catalog=catalog, ranking_jobs=jobs
    )
    rankings_df = backfill_rankings(spark, data_dir).select(
        "job_seq", "rank", "show_id", "viewers"
    )
    assert sorted(rankings_df.collect()) == [
        (1, 1, 2, 3),
        (2, 1, 2, 3),
        (3, 1, 3, 5),
        (4, 1, 2, 3),
        (4, 2, 1, 2),
        (4, 3, 4, 0),
        (5, 1, 1, 2),
    ]
