"""Tests that sketch estimates stay within their error bounds of the exact values."""

from bisect import bisect_left, bisect_right
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.comparison import query_duckdb
from viewrank.functions.times import timestamp_literal
from viewrank.plans import audience
from viewrank.plans.audience import sketches


@pytest.fixture(params=["awkward_dir", "small_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def crowd(spark):
    """Return plays whose device and content cardinality far exceeds a sketch's exact capacity."""
    row_id = F.col("id")
    return spark.range(600_000).select(
        (row_id % 400_000).cast("string").alias("device_id"),
        (row_id >= 300_000).cast("bigint").alias("show_id"),
        F.when(row_id % 200 == 0, -1)
        .when(row_id % 500 == 1, -2)
        .otherwise(row_id)
        .alias("content_id"),
        timestamp_literal("2024-01-03").alias("playback_start"),
    )


def test_rolling_viewer_counts_within_error_bounds(spark, data_dir):
    query = """
        SELECT (end_day, show_id), count(DISTINCT device_id)
        FROM (SELECT DISTINCT play_day AS end_day FROM views)
        JOIN views ON end_day - play_day BETWEEN 0 AND 6
        GROUP BY end_day, show_id
    """
    exact = dict(query_duckdb(data_dir, query))
    rows = audience.approx_period_viewers(spark, data_dir).collect()
    assert {row[:2]: row.approx_viewers for row in rows} == pytest.approx(
        exact, rel=0.05, abs=1
    )


def test_duration_quantiles_within_error_bounds(spark, data_dir):
    query = """
        SELECT show_id, list(playback_seconds ORDER BY playback_seconds)
        FROM plays
        WHERE show_id IS NOT NULL AND isfinite(playback_seconds) AND playback_seconds > 0
        GROUP BY show_id
    """
    durations_by_show = dict(query_duckdb(data_dir, query))
    rows = audience.approx_duration_quantiles(spark, data_dir).collect()
    assert {row.show_id: row.plays for row in rows} == {
        k: len(v) for k, v in durations_by_show.items()
    }
    for show_id, play_count, *estimates in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = bisect_left(durations_by_show[show_id], estimate) + 1
            max_rank = bisect_right(durations_by_show[show_id], estimate)
            tolerance = 0.01 * play_count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * play_count
                <= max_rank + tolerance
            )


def test_heavy_hitters_within_error_bounds(spark, data_dir):
    query = """
        SELECT week_start, content_id, count(*), sum(count(*)) OVER (PARTITION BY week_start)
        FROM counted_rows
        WHERE week_start IS NOT NULL AND content_id IS NOT NULL
        GROUP BY week_start, content_id
    """
    heavy_hitters = {
        row[:2]: row for row in audience.approx_heavy_content(spark, data_dir).collect()
    }
    for week_start, content_id, play_count, week_total in query_duckdb(data_dir, query):
        if row := heavy_hitters.pop((week_start, content_id), None):
            assert row.week_plays == week_total and play_count >= 0.0025 * week_total
            assert abs(row.approx_plays - play_count) <= 0.0025 * week_total
        else:
            assert play_count < 0.005 * week_total
    assert not heavy_hitters


def test_top_show_overlap_within_error_bounds(spark, data_dir):
    query = """
        SELECT show_id, list(DISTINCT device_id) AS devices
        FROM views GROUP BY show_id ORDER BY len(devices) DESC, show_id LIMIT 50
    """
    devices_by_show = {
        show_id: set(ids) for show_id, ids in query_duckdb(data_dir, query)
    }
    rows = audience.approx_top_show_overlap(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == list(
        combinations(sorted(devices_by_show), 2)
    )
    for show_a, show_b, approx_intersection, approx_union in rows:
        union_size = len(devices_by_show[show_a] | devices_by_show[show_b])
        exact = (len(devices_by_show[show_a] & devices_by_show[show_b]), union_size)
        assert (approx_intersection, approx_union) == pytest.approx(
            exact, abs=0.05 * union_size + 2
        )


def test_sketches_stay_compact_and_accurate_at_high_cardinality(crowd):
    daily_df = sketches.build_daily_sketches(crowd)
    assert all(len(row.devices) < 20_000 for row in daily_df.collect())
    estimates_df = sketches.estimate_period_viewers(
        daily_df.union(daily_df), "2024-01-01", "2024-01-03"
    )
    assert dict(estimates_df.collect()) == pytest.approx(
        {0: 300_000, 1: 300_000}, rel=0.05
    )

    (overlap,) = sketches.estimate_top_show_overlap(crowd).collect()
    assert overlap[2:] == pytest.approx((200_000, 400_000), abs=20_000)
    (heavy_hitter,) = sketches.find_heavy_hitters(crowd).collect()
    assert heavy_hitter.content_id == -1 and heavy_hitter.approx_plays == pytest.approx(
        3000, abs=1500
    )
