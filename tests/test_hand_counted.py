"""Test jobs against hand-computed results on two weeks of synthetic viewing data."""

from datetime import date, timedelta

import pytest

from tests.builders import (
    KEY_PREFIX,
    parse_timestamp,
    make_job_row,
    make_play,
    make_catalog_rows,
    write_tables,
)
from tests.comparison import assert_same_rows
from tests.sessions import run_concurrently, get_selected_names
from viewrank.jobs import JOBS

FIRST_SUNDAY = date(2024, 2, 4)
SECOND_SUNDAY = date(2024, 2, 11)
FIRST_WEEK = date(2024, 1, 29)
SECOND_WEEK = date(2024, 2, 5)
EARLY = "2024-02-04 20:00"
LATE = "2024-02-11 20:00"

LOG = [
    make_play("a", 1, EARLY, dma_id=501),
    make_play("a", 1, EARLY, dma_id=501),
    make_play("b", 1, EARLY),
    make_play("b", 2, EARLY),
    make_play("b", 2, LATE),
    make_play("c", 2, LATE),
    make_play("a", 3, LATE),
    make_play("staff", 3, LATE, device_ip="office"),
    make_play("c", 9, LATE),
    make_play("c", 1, LATE, event_type_id=7),
]
REQUESTS = [
    (1, parse_timestamp(EARLY), "curated", None, None, None, None),
    (2, parse_timestamp(LATE), "curated", "", "", 0, 1),
    (
        3,
        parse_timestamp(LATE),
        "curated",
        "2024-01-29 00:00:00",
        "2024-02-04 23:59:59",
        501,
        0,
    ),
    (4, parse_timestamp(LATE), "curated", None, None, 501, None),
    (5, parse_timestamp(LATE), "Curated", None, None, None, None),
]


def _expand_to_sliding_windows(start, *ranked_rows):
    return [
        (parse_timestamp(start) - timedelta(minutes=15 * n), *row)
        for n in range(4)
        for row in ranked_rows
    ]


EXPECTED = {
    "publish_and_serve": [
        (1, f"{KEY_PREFIX}2024-01-29:2024-02-04:global", [1, 2]),
        (2, f"{KEY_PREFIX}2024-02-05:2024-02-11:global", [2]),
        (3, f"{KEY_PREFIX}2024-01-29:2024-02-04:501", [1]),
        (4, f"{KEY_PREFIX}2024-02-05:2024-02-11:501", []),
    ],
    # Bytes per key: "k" + "[]" = 3 (the payload shadows the list under the same key);
    # "h" + "f" + "é" + "g" = 5; "z" + "m" + an 8-byte score = 10.
    "store_stats": [(3, 18, 0.0)],
    "backfill_rankings": [
        (1, 1, 1, "Show 1", 2, 2, 3.0),
        (1, 2, 2, "Show 2", 2, 2, 3.0),
        (2, 1, 1, "Show 1", 1, 1, 2.0),
    ],
    "weekly_rank_movement": [
        (FIRST_WEEK, "global", 1, "Show 1", 1, None, "entered"),
        (FIRST_WEEK, "global", 2, "Show 2", 2, None, "entered"),
        (FIRST_WEEK, "501", 1, "Show 1", 1, None, "entered"),
        (SECOND_WEEK, "global", 2, "Show 2", 1, 2, "up"),
        (SECOND_WEEK, "global", 3, "Show 3", 2, None, "entered"),
        (SECOND_WEEK, "global", 1, "Show 1", None, 1, "left"),
        (SECOND_WEEK, "501", 1, "Show 1", None, 1, "left"),
    ],
    "decayed_popularity": [
        ("global", 1, 2, 1.0),
        ("global", 2, 2, 2.0),
        ("global", 3, 1, 1.0),
        ("501", 1, 1, 0.5),
    ],
    "play_filter_funnel": [
        (FIRST_SUNDAY, "counted", 4, 2, 1.0),
        (SECOND_SUNDAY, "counted", 3, 3, 3 / 6),
        (SECOND_SUNDAY, "internal", 1, 1, 1 / 6),
        (SECOND_SUNDAY, "uncatalogued", 1, 1, 1 / 6),
        (SECOND_SUNDAY, "other_event", 1, 1, 1 / 6),
    ],
    "uncatalogued_content": [
        (9, 1, 1, parse_timestamp(LATE), parse_timestamp(LATE), 1.0)
    ],
    "cumulative_reach": [
        (1, FIRST_SUNDAY, 2, 2, 2),
        (2, FIRST_SUNDAY, 1, 1, 1),
        (2, SECOND_SUNDAY, 2, 1, 2),
        (3, SECOND_SUNDAY, 1, 1, 1),
    ],
    "widest_reach_lineup": [
        ("global", 1, 1, 2, 2),
        ("global", 2, 2, 1, 3),
        ("501", 1, 1, 1, 1),
    ],
    "stream_recently_watched": [
        ("a", [3, 1], parse_timestamp(LATE)),
        ("b", [2, 1], parse_timestamp(LATE)),
        ("c", [2], parse_timestamp(LATE)),
    ],
    "stream_popular_now": [
        *_expand_to_sliding_windows(EARLY, (1, 1, 2), (2, 2, 1)),
        *_expand_to_sliding_windows(LATE, (1, 2, 2), (2, 3, 1)),
    ],
    "stream_ingest_log": [
        (FIRST_SUNDAY, 1000, 3, 2, 2),
        (SECOND_SUNDAY, 1000, 5, 4, 4),
        (SECOND_SUNDAY, 7, 1, 1, 1),
    ],
}


@pytest.fixture(scope="module")
def results(spark, request, tmp_path_factory):
    data_dir = write_tables(
        tmp_path_factory.mktemp("fortnight"),
        playback_log=LOG,
        show_catalog=make_catalog_rows(1, 2, 3),
        excluded_ips=[("office",)],
        curated_requests=REQUESTS,
        ranking_jobs=[
            make_job_row(1, "2024-02-01", "2024-02-12", item_count=2),
            make_job_row(2, "2024-02-04T20:00:00", "2024-02-04 20:00:00", 501),
            make_job_row(3, "2024-02-05", "2024-02-11"),
        ],
        stored_payloads=[("k", "[]")],
        store_entries=[
            ("k", "list", None, 0, "hidden", None),
            ("h", "hash", "f", None, "é", None),
            ("h", "hash", "g", None, None, None),
            ("z", "zset", None, None, "m", 1.5),
        ],
    )
    return run_concurrently(
        lambda name: JOBS[name](spark, data_dir).collect(), get_selected_names(request)
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_job_matches_hand_computed_rows(name, results):
    assert_same_rows(results[name].result(), EXPECTED[name])
