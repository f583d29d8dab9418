"""Tests for the ranking rules, using datasets small enough to verify by hand."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from tests.builders import (
    parse_timestamp,
    make_dataframe,
    make_play,
    make_catalog_rows,
    write_tables,
)
from tests.comparison import assert_same_rows
from viewrank.functions.durations import seconds_to_minutes
from viewrank.plans.ranking import (
    hourly_refresh_history,
    rolling_week_top_shows,
    show_popularity,
    weekly_top_shows,
)
from viewrank.sources.files import conform_to_schema

WEEK_END = "2024-01-07 23:59:59"


@pytest.fixture(scope="module")
def edge_dir(tmp_path_factory):
    events = [
        ("d1", "s1", 10, 1000, "2024-01-01 00:00:00", 60.0, "ip-1", 123),
        ("d1", "s1", 11, 1000, "2024-01-02 12:00:00", 30.0, "ip-1", 123),
        ("d1", "s2", 10, 1000, "2024-01-03 12:00:00", 30.0, "ip-1", 999),
        ("d2", "s3", 10, 1000, WEEK_END, 15.0, None, 123),
        ("d3", "s4", 10, 1000, f"{WEEK_END}.5", 600.0, "ip-3", 123),
        ("d4", "s5", 10, 1000, "2024-01-02 12:00:00", 600.0, "ip-x", 123),
        ("d5", "s6", 10, 1001, "2024-01-02 12:00:00", 600.0, "ip-5", 123),
        ("d6", "s7", 99, 1000, "2024-01-02 12:00:00", 600.0, "ip-6", 123),
        ("d7", "s8", 20, 1000, "2024-01-04 12:00:00", 90.0, "ip-7", None),
        ("d8", "s9", 30, 1000, "2024-01-05 12:00:00", None, "ip-8", 999),
        ("d8", "s9", 30, 1000, "2024-01-05 12:00:00", float("nan"), "ip-8", 999),
        (None, None, 40, 1000, "2024-01-06 12:00:00", 3.0, "ip-9", 0),
    ]
    catalog_rows = [
        (10, 1, "Alpha"),
        (11, 1, "Alpha"),
        (20, 2, "Beta"),
        (20, 2, "Beta"),
    ]
    catalog_rows += [(30, 3, "Gamma"), (40, 4, "Delta")]
    return write_tables(
        tmp_path_factory.mktemp("edges"),
        playback_log=[
            (*row[:4], parse_timestamp(row[4]), *row[5:], None, parse_timestamp(row[4]))
            for row in events
        ],
        show_catalog=[(*row, "show") for row in catalog_rows],
        excluded_ips=[("ip-x",), ("ip-x",), (None,)],
    )


ALPHA = ("Alpha", 1, 2, 3, 2.3)
BETA = ("Beta", 2, 1, 1, 3.0)
GAMMA = ("Gamma", 3, 1, 1, None)


@pytest.mark.parametrize(
    ("end", "dma_id", "limit", "expected"),
    [
        (WEEK_END, None, 10, [ALPHA, BETA, GAMMA, ("Delta", 4, 0, 0, 0.1)]),
        (WEEK_END, 0, 2, [ALPHA, BETA]),
        (WEEK_END, 123, 10, [("Alpha", 1, 2, 2, 1.8)]),
        (WEEK_END, 999, 5000, [("Alpha", 1, 1, 1, 0.5), GAMMA]),
        ("2024-01-07", None, 1, [("Alpha", 1, 1, 2, 2.0)]),
        (WEEK_END, 555, 10, []),
        (WEEK_END, None, 0, []),
        ("2023-12-31 00:00:00", None, 10, []),
    ],
)
def test_ranking_matches_hand_computed_results(
    spark, edge_dir, end, dma_id, limit, expected
):
    ranking_df = show_popularity(spark, edge_dir, date(2024, 1, 1), end, dma_id, limit)
    assert_same_rows(ranking_df, [(*row, rank) for rank, row in enumerate(expected, 1)])


@pytest.mark.parametrize(
    "arguments",
    [
        {"start": "last monday"},
        {"start": None},
        {"end": "2024-02-30"},
        # Synthetic SQL injection attempt.
        {"end": "2024-01-07' OR '1'='1"},
        {"end": datetime(2024, 1, 7, tzinfo=UTC)},
        {"dma_id": "501 OR true"},
        {"limit": None},
        {"limit": -1},
    ],
)
def test_rejects_invalid_arguments(spark, edge_dir, arguments):
    with pytest.raises(ValueError):
        show_popularity(spark, edge_dir, **arguments)


def test_missing_column_raises_error(spark):
    with pytest.raises(ValueError, match="device_ip"):
        conform_to_schema(
            make_dataframe(spark, "playback_log", []).drop("device_ip"), "playback_log"
        )


def test_minutes_round_once_with_halves_away_from_zero(spark):
    cases = {
        "2.999999": 0.0,
        "3": 0.1,
        "-3": -0.1,
        "-2.999999": 0.0,
        "135": 2.3,
        "6E+20": 1e19,
    }
    totals_df = spark.createDataFrame(
        [(Decimal(seconds),) for seconds in cases], "total decimal(38,6)"
    )
    assert [
        row[0] for row in totals_df.select(seconds_to_minutes("total")).collect()
    ] == [*cases.values()]


@pytest.mark.parametrize(("market", "dma_id"), [("global", None), ("501", 501)])
def test_weekly_ranking_matches_single_run(spark, awkward_dir, market, dma_id):
    single_run_df = show_popularity(spark, awkward_dir, dma_id=dma_id)
    weekly_df = weekly_top_shows(spark, awkward_dir)
    matches_week_and_market = (weekly_df.week_start == date(2024, 1, 1)) & (
        weekly_df.market == market
    )
    assert_same_rows(
        weekly_df.filter(matches_week_and_market).select(single_run_df.columns),
        single_run_df,
    )


def test_last_fractional_second_of_day_counts_only_in_later_rolling_windows(
    spark, tmp_path
):
    plays = [
        make_play("a", 1, "2024-01-01 23:59:59.5"),
        make_play("b", 1, "2024-01-07 10:00"),
        make_play("b", 1, "2024-01-08 10:00"),
    ]
    data_dir = write_tables(
        tmp_path, playback_log=plays, show_catalog=make_catalog_rows(1)
    )
    columns = ("end_day", "viewers", "duration_minutes")
    rankings_df = rolling_week_top_shows(spark, data_dir).select(*columns)
    assert_same_rows(
        rankings_df, [(date(2024, 1, 7), 2, 2.0), (date(2024, 1, 8), 1, 2.0)]
    )


def test_hourly_refresh_includes_only_rows_loaded_at_or_before_cutoff(spark, tmp_path):
    plays = [
        make_play(
            "a", 1, "2024-01-02", loaded_at=parse_timestamp("2024-01-07 23:00:00")
        ),
        make_play(
            "b",
            1,
            "2024-01-02",
            loaded_at=parse_timestamp("2024-01-07 23:00:00.000001"),
        ),
        make_play(
            "c", 1, "2024-01-02", loaded_at=parse_timestamp("2024-01-08 00:00:01")
        ),
    ]
    data_dir = write_tables(
        tmp_path, playback_log=plays, show_catalog=make_catalog_rows(1)
    )
    history_df = hourly_refresh_history(spark, data_dir).select(
        "refreshed_at", "viewers"
    )
    assert_same_rows(
        history_df,
        [
            (parse_timestamp("2024-01-07 23:00"), 1),
            (parse_timestamp("2024-01-08 00:00"), 2),
        ],
    )
