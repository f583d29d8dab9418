"""Check reports against hand-calculated results for a synthetic dataset of seven devices.

Devices a and b share a home IP with the internal devices s and t, and b and c share a cafe IP.
The catalog has a duplicate row for content 1, so its minutes are counted twice.
"""

from datetime import date
from math import sqrt

import pytest

from tests.builders import (
    KEY_PREFIX,
    parse_timestamp,
    make_job_row,
    make_play,
    write_tables,
)
from tests.comparison import assert_same_rows
from tests.sessions import run_concurrently, get_selected_names
from viewrank.jobs import JOBS

FIRST, SECOND = date(2024, 1, 1), date(2024, 1, 8)
EVENING = "2024-01-01 20:00"
WEEK_LATER = "2024-01-08 20:00"
FIRST_KEY = f"{KEY_PREFIX}2024-01-01:2024-01-07:global"
RUN_RECORDS = [
    '{"status":"SUCCESS","date_done":"2024-01-01T20:00:00","result":{"rows_count":7}}',
    '{"status":"SUCCESS","date_done":"2024-01-01","result":{"rows_count":0}}',
    '{"status":"FAILURE","date_done":"2024-02-30","result":{"exc_type":"Timeout"}}',
    '{"status":"SUCC',
]


def _make_context_request(request_id, device_id, requested_at, dma_id):
    return {
        "request_id": request_id,
        "requested_at": parse_timestamp(requested_at),
        "device_id": device_id,
        "dma_id": dma_id,
    }


TABLES = {
    "playback_log": [
        make_play("a", 1, EVENING, dma_id=501, device_ip="home"),
        make_play("a", 2, "2024-01-01 21:00", dma_id=501, device_ip="home"),
        make_play("b", 1, "2024-01-01 20:00:30", dma_id=501, device_ip="home"),
        make_play("b", 2, "2024-01-01 22:00:31", dma_id=502, device_ip="cafe"),
        make_play("c", 1, "2024-01-01 20:01", dma_id=501, device_ip="cafe"),
        make_play("c", 1, "2024-01-01 23:00", dma_id=502, playback_seconds=None),
        make_play(
            "d",
            2,
            "2024-01-01 21:00:59",
            dma_id=0,
            loaded_at=parse_timestamp("2024-01-11"),
        ),
        make_play("a", 1, WEEK_LATER, dma_id=502),
        make_play(
            "d",
            3,
            WEEK_LATER,
            dma_id=502,
            loaded_at=parse_timestamp("2024-01-08 19:59"),
        ),
        make_play("e", 3, WEEK_LATER),
        *[make_play(device, 3, WEEK_LATER, device_ip="office") for device in "st"],
        *[
            make_play(device, None, WEEK_LATER, device_ip="home", event_type_id=7)
            for device in "st"
        ],
    ],
    "show_catalog": [
        (1, 1, "One", "show"),
        (1, 1, "One", "show"),
        (2, 2, "Two", "channel"),
        (3, 3, "Three", "vod"),
        (4, 4, "Four", "clip"),
        (4, 5, None, "clip"),
        (5, 4, "four", "clip"),
    ],
    "excluded_ips": [("office",)],
    "catalog_commands": [
        (1, parse_timestamp(EVENING), "update", 1, 2, "Two", "show"),
        (3, parse_timestamp(EVENING), "insert", 3, 3, "Back", "vod"),
        (2, parse_timestamp(EVENING), "delete", 3, None, None, None),
        (4, parse_timestamp(EVENING), "delete", 4, None, None, None),
        (5, parse_timestamp(EVENING), "update", 4, 9, "Too late", "clip"),
    ],
    "ranking_jobs": [
        make_job_row(1, "2024-01-01 00:00:00", "2024-01-07 23:59:59"),
        *[make_job_row(2, "2024-01-01", "2024-01-07", 0, 3)] * 2,
        make_job_row(3, "2024-01-01", "2024-01-07", 501),
    ],
    "curated_requests": [
        (1, parse_timestamp(EVENING), "curated", None, None, None, None),
        (2, parse_timestamp(EVENING), "curated", "2024-01-02", None, 0, None),
        (3, parse_timestamp(EVENING), "curated", None, None, 501, None),
        (4, parse_timestamp(EVENING), "trending", None, None, None, None),
    ],
    "context_requests": [
        _make_context_request(1, "a", "2024-01-08 19:30", 502),
        _make_context_request(2, "z", "2024-01-15", 0),
        _make_context_request(3, "a", "2024-01-15", 501),
    ],
    "stored_payloads": [
        (FIRST_KEY, '[{"id":"1","title":"A","type":"vod"},{"id":2,"title":"B"}]')
    ],
    "store_entries": [
        (f"recommender:task-result:{index}", "string", None, None, record, None)
        for index, record in enumerate(RUN_RECORDS)
    ],
}

EXPECTED_RANKINGS = [
    (FIRST, "global", 1, 1, "One", 3, 3, 6.0),
    (FIRST, "global", 2, 2, "Two", 3, 3, 3.0),
    (FIRST, "501", 1, 1, "One", 3, 3, 6.0),
    (FIRST, "501", 2, 2, "Two", 1, 1, 1.0),
    (FIRST, "502", 1, 1, "One", 1, 1, None),
    (FIRST, "502", 2, 2, "Two", 1, 1, 1.0),
    (SECOND, "global", 1, 3, "Three", 2, 2, 2.0),
    (SECOND, "global", 2, 1, "One", 1, 1, 2.0),
    (SECOND, "502", 1, 1, "One", 1, 1, 2.0),
    (SECOND, "502", 2, 3, "Three", 1, 1, 1.0),
]
# (grouping ID, week, market, plays, viewers). Platform is null in every row.
EXPECTED_CUBE = [
    (0, FIRST, 501, 4, 3),
    (0, FIRST, 502, 2, 2),
    (0, FIRST, 0, 1, 1),
    (0, SECOND, 502, 2, 2),
    (0, SECOND, None, 1, 1),
    (2, FIRST, None, 7, 4),
    (2, SECOND, None, 3, 3),
    (4, None, 501, 4, 3),
    (4, None, 502, 4, 4),
    (4, None, 0, 1, 1),
    (4, None, None, 1, 1),
    (6, None, None, 10, 5),
]

EXPECTED = {
    "weekly_top_shows": EXPECTED_RANKINGS,
    "rolling_week_top_shows": EXPECTED_RANKINGS,
    "market_and_global_metrics": [
        (week, market, *rest) for week, market, _, *rest in EXPECTED_RANKINGS
    ],
    "audience_cube": [
        (grouping_id + platform_bit, week, market, None, plays, viewers, viewers)
        for grouping_id, week, market, plays, viewers in EXPECTED_CUBE
        for platform_bit in (0, 1)
    ],
    "audience_concentration": [
        (FIRST, 2, 0.4, 1.0, 2, 0.0),
        (SECOND, 2, 0.4, 1.0, 2, 1 / 6),
    ],
    "trending_shows": [
        (FIRST, 1, 1, 3, 0, 56 / 35),
        (FIRST, 2, 2, 3, 0, 56 / 35),
        (SECOND, 1, 3, 2, 0, 49 / 35),
    ],
    "also_watched_shows": [(1, 1, 2, 2, 0.5), (2, 1, 1, 2, 0.5)],
    "local_favourites": [(501, 1, 1, 3, 3, 5 / 3)],
    # The market vectors are (3, 1, 0) and (2, 1, 1).
    "similar_markets": [(501, 1, 502, 2, 7 / sqrt(60)), (502, 1, 501, 2, 7 / sqrt(60))],
    "unseen_popular_shows": [
        ("c", 1, "501", 2, 1),
        ("d", 1, "502", 1, 2),
        ("e", 1, "global", 1, 3),
        ("e", 2, "global", 2, 3),
    ],
    "popularity_backtest": [
        (FIRST, 501, 3, 0, 0, 0.0, 0.0),
        (FIRST, 502, 2, 0, 0, 0.0, 0.0),
        (SECOND, 502, 2, 1, 1, 0.5, 0.5),
    ],
    "show_retention_cohorts": [
        (1, FIRST, 0, 3, 3, 1.0),
        (1, FIRST, 1, 3, 1, 1 / 3),
        (2, FIRST, 0, 3, 3, 1.0),
        (3, SECOND, 0, 2, 2, 1.0),
    ],
    # Device b switches shows one second too late to count as a transition.
    "next_show_transitions": [(1, 1, 2, 1, 1.0)],
    # Device a stops show 1 exactly when c starts it, so their plays do not overlap.
    "peak_concurrent_viewers": [
        (1, 2, parse_timestamp("2024-01-01 20:00:30")),
        (2, 2, parse_timestamp("2024-01-01 21:00:59")),
        (3, 2, parse_timestamp(WEEK_LATER)),
    ],
    "session_rollup": [
        (
            "a",
            "a",
            1,
            501,
            parse_timestamp(EVENING),
            parse_timestamp(WEEK_LATER),
            3,
            1,
            2,
            180.0,
        ),
        (
            "b",
            "b",
            1,
            501,
            parse_timestamp("2024-01-01 20:00:30"),
            parse_timestamp("2024-01-01 22:00:31"),
            2,
            1,
            2,
            120.0,
        ),
        (
            "c",
            "c",
            1,
            501,
            parse_timestamp("2024-01-01 20:01"),
            parse_timestamp("2024-01-01 23:00"),
            2,
            1,
            1,
            60.0,
        ),
        (
            "d",
            "d",
            2,
            0,
            parse_timestamp("2024-01-01 21:00:59"),
            parse_timestamp(WEEK_LATER),
            2,
            1,
            2,
            120.0,
        ),
        (
            "e",
            "e",
            3,
            None,
            parse_timestamp(WEEK_LATER),
            parse_timestamp(WEEK_LATER),
            1,
            1,
            1,
            60.0,
        ),
    ],
    "household_groups": [
        *[(device, "a", 5) for device in "abcst"],
        ("d", "d", 1),
        ("e", "e", 1),
    ],
    "internal_device_distance": [
        ("s", 0, 0),
        ("t", 0, 0),
        ("a", 1, 3),
        ("b", 1, 2),
        ("c", 2, 2),
    ],
    "suspect_internal_addresses": [("home", 4, 2, 0.5, 5)],
    "internal_traffic_impact": [
        (FIRST, 1, "One", 3, 3, 1, 1),
        (FIRST, 2, "Two", 3, 3, 2, 2),
        (SECOND, 3, "Three", 4, 2, 1, 1),
        (SECOND, 1, "One", 1, 1, 2, 2),
    ],
    # A delay of 9d 2h 59m 1s: the row arrives exactly at the end of the grace period.
    "late_arrival_profile": [
        (FIRST, 7, 0, 1, 1, 0, 788_341, 788_341),
        (SECOND, 5, 1, 0, 0, 0, 0, 0),
    ],
    "repeat_inflation": [(1, "One", 10, 5, 480.0, 240.0)],
    "catalog_conflicts": [
        ("repeated_row", 1, 1),
        ("several_shows", 4, 2),
        ("several_titles", 4, 2),
        ("unservable", 4, 1),
    ],
    "apply_catalog_commands": [
        (1, 2, "Two", "show", 2),
        (2, 2, "Two", "channel", 1),
        (3, 3, "Back", "vod", 1),
        (5, 4, "four", "clip", 1),
    ],
    "catalog_edit_impact": [(1, 3, 0), (2, 3, 4)],
    "edit_rows_by_condition": [
        (FIRST, 501, 4, 4, 3, parse_timestamp("2024-01-01 21:00")),
        (FIRST, 502, 2, 1, 2, parse_timestamp("2024-01-01 23:00")),
        (FIRST, None, 1, 1, 1, parse_timestamp("2024-01-01 21:00:59")),
        (SECOND, 502, 2, 1, 2, parse_timestamp(WEEK_LATER)),
        (SECOND, None, 5, 5, 3, parse_timestamp(WEEK_LATER)),
    ],
    "five_list_response": [
        (1, [2], [1], [], [], []),
        (2, [], [1], [3], [], []),
        (3, [], [], [], [], []),
    ],
    "stream_request_to_play": [
        (1, 1, parse_timestamp(WEEK_LATER), 1),
        (2, 0, None, None),
        (3, 0, None, None),
    ],
    "job_key_clashes": [(FIRST_KEY, 2, 2, 2, 3, 10, True)],
    "request_hit_rate": [(FIRST, "global", 2, 1, 0.5, 1), (FIRST, "501", 1, 0, 0.0, 1)],
    "export_stored_items": [
        (FIRST_KEY, 1, True, "1", "A", "vod", None, None),
        (FIRST_KEY, 2, False, None, "B", None, None, None),
    ],
    "task_result_report": [
        (FIRST, "SUCCESS", None, 2, 7, 1),
        (None, "FAILURE", "Timeout", 1, 0, 0),
        (None, "UNREADABLE", None, 1, 0, 0),
    ],
}


@pytest.fixture(scope="module")
def town_results(spark, request, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("town"), **TABLES)
    return run_concurrently(
        lambda name: JOBS[name](spark, data_dir).collect(), get_selected_names(request)
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_job_matches_hand_calculated_results(name, town_results):
    assert_same_rows(town_results[name].result(), EXPECTED[name])
