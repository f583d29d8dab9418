"""Synthetic input tables with many nulls, ties, duplicates, hot keys and boundary timestamps.

All addresses, IDs and titles are fictional, and the malformed JSON is intentional.
"""

import json
from datetime import datetime, timedelta
from random import Random

from tests.builders import KEY_PREFIX, parse_timestamp

DEVICES = [
    None,
    "",
    " a",
    "a",
    "A",
    "\uff5e",
    "\U0001f4fa",
    *[f"d{n}" for n in range(45)],
]
IP_ADDRESSES = [
    None,
    "",
    "office",
    " office",
    "annex",
    *[f"home{n}" for n in range(150)],
]
MARKETS = [None, 0, -4, 501, 501, 502, 503, 1000]
TITLES = [
    None,
    "",
    "News",
    "news",
    "News ",
    'Say "hi"\n{',
    "Caf\u00e9",
    "Cafe\u0301",
    "\U0001f4fa",
]
ITEM_TYPES = [None, "channel", "show", "show", "vod", "clip", "live_event", "Show"]
DURATIONS = [
    None,
    float("nan"),
    float("inf"),
    -1.0,
    0.0,
    -0.0,
    0.5,
    1.0,
    3.0,
    900.0,
    1800.9,
    86400.0,
]
DAYS = ["1969-12-28", "1970-01-01", "2024-03-10"] + [
    f"2024-{day}"
    for day in "01-01 01-07 01-08 01-14 01-15 01-28 02-04 02-05 02-11".split()
]
TIMES = "00:00:00 00:00:00.5 00:30:00 01:00:00.000001 02:30:00 04:30:00 23:45:00 23:59:59 23:59:59.5"
PERIOD_BOUNDS = [
    *[
        None,
        "",
        "2024-02-30",
        "2024-01-07 24:00:00",
        " 2024-01-01",
        "2024-1-1",
        "x' OR '1'='1",
    ],
    *[
        "2024-01-01",
        "2024-01-01 00:00:00",
        "2024-01-01T00:30:00",
        "1900-01-01",
        "2024-01-08",
    ],
    *[
        "2024-01-07",
        "2024-01-07 23:59:59",
        "2024-01-07 02:30:00",
        "2024-01-14",
        "2999-12-31",
    ],
]
TEXTS = [None, "", "a", "B", "\uff5e", "\U0001f4fa"]


def _random_timestamp(rng: Random) -> datetime:
    return parse_timestamp(f"{rng.choice(DAYS)} {rng.choice(TIMES.split())}")


def _skewed_choice(rng: Random, hot_key, other_keys: list):
    return hot_key if rng.random() < 1 / 3 else rng.choice(other_keys)


def _random_playback_log(rng: Random) -> list[tuple]:
    rows = []
    for _ in range(900):
        start = _random_timestamp(rng)
        load_delay = timedelta(
            seconds=rng.choice([-0.5, 0, 1, 1800, 3600, 259_200, 3_000_000])
        )
        device_id = _skewed_choice(rng, "placeholder", DEVICES)
        event = (
            device_id,
            _skewed_choice(rng, "", [None, *[f"s{n}" for n in range(200)]]),
            _skewed_choice(rng, 1, [None, *range(45)]),
            rng.choice([1000] * 8 + [1001, None]),
            None if rng.random() < 0.03 else start,
            rng.choice(DURATIONS),
            _skewed_choice(rng, "gateway", IP_ADDRESSES),
            777 if device_id in DEVICES[-5:] else rng.choice(MARKETS),
            rng.choice([None, 0, 1]),
        )
        for offset_days in rng.choice([[0]] * 8 + [[0, 0], [0, 9]]):
            rows.append((*event, start + load_delay + timedelta(days=offset_days)))
    rng.shuffle(rows)
    return rows


def _random_catalog_row(rng: Random) -> tuple:
    show_id = rng.choice([None, *range(-1, 22)])
    title = rng.choice(TITLES) if rng.random() < 0.4 else f"Show {show_id}"
    return rng.choice([None, *range(40)]), show_id, title, rng.choice(ITEM_TYPES)


def _random_payload_item(rng: Random):
    item = {
        "id": str(rng.randrange(20)),
        "title": rng.choice(TITLES[1:]),
        "type": "show",
    }
    invalid_fields = [
        {"id": 7},
        {"type": "Show"},
        {"title": None},
        {"image_url": 1},
        {"description": []},
    ]
    if rng.random() < 0.05:
        return rng.choice(
            [None, 3, [item], *[{**item, **field} for field in invalid_fields]]
        )
    extra_fields = [{}, {"description": None}, {"image_url": "u", "x": {"id": 1}}]
    return {**item, **rng.choice(extra_fields)}


def _random_payload(rng: Random) -> str:
    metrics = {"viewers": 5.0, "sessions": 6, "duration_minutes": 7}
    raw_item = {"show_id": 3, "show_title": 'a "}{', **metrics}
    repairable = json.dumps([raw_item, {**raw_item, "x": {"y": {}}}])
    edge_cases = ["", "[]", "null", "{}", "[{", "[] []", "['a']", repairable]
    if rng.random() < 0.35:
        return rng.choice(
            [*edge_cases, json.dumps([raw_item, {**raw_item, "id": None}])]
        )
    return json.dumps(
        [_random_payload_item(rng) for _ in range(rng.choice([1, 3, 10, 14]))]
    )


def _random_api_call(rng: Random) -> tuple[str, str | None]:
    values = [None, True, 0, 1, -1, 503.0, 2.5, "7", "+7", "yes", "", "2024-01-01", [1]]
    values += [2**31, 2**63]
    path, fields = rng.choice(
        [
            (
                "/api/v1/recommend/",
                {"start_date": "x", "end_date": None, "dma_id": 5, "items": 3},
            ),
            (
                "/api/v1/recommend",
                {"deviceidentifier": "", "islocalized": "NO", "latitude": "1.5"},
            ),
            (
                "/api/scheduler/run/",
                {"start_date": "", "end_date": "", "dma_id": 5, "item_count": 0},
            ),
        ]
    )
    if path.endswith("/"):
        valid_suffix = (
            "curated" if "recommend" in path else "workers.curated_content_popularity"
        )
        path += rng.choice(
            [valid_suffix] * 6 + [valid_suffix.upper(), f"{valid_suffix}/", ""]
        )
    fields[rng.choice([*fields, "dmaid", "clientplatformid"])] = rng.choice(values)
    body = json.dumps(
        {name: value for name, value in fields.items() if rng.random() < 0.9}
    )
    invalid_bodies = [
        None,
        "",
        "null",
        body[:-1],
        f"{body}x",
        f"[{body}]",
        body.replace('"', "'"),
    ]
    return path, rng.choice(invalid_bodies) if rng.random() < 0.15 else body


def _random_task_record(rng: Random) -> str | None:
    record = {
        "status": rng.choice(["SUCCESS", "FAILURE", None, 1]),
        "date_done": rng.choice(
            [None, "2024-01-05T10:00:00", "2024-02-30", "2024-01-06"]
        ),
        "result": rng.choice(
            [
                None,
                {"rows_count": 0},
                {"rows_count": 4},
                {"rows_count": 4.0},
                {"exc_type": "Oops"},
            ]
        ),
    }
    return rng.choice([json.dumps(record)] * 6 + [None, "{", "[]"])


def _valid_task_calls() -> list[tuple]:
    """Generate API calls that the worker can execute, many of which share a result key."""
    rng, calls = Random(0), []
    for call_id in range(600, 660):
        body = {
            "start_date": rng.choice(
                ["1969-01-01", "2024-01-01", "2024-01-01T00:30:00"]
            ),
            "end_date": rng.choice(["2024-01-07", "2024-01-07 23:59:59", "2024-02-30"]),
            "dma_id": rng.choice([None, 0, 501]),
            "item_count": rng.choice([0, 2, 10]),
        }
        path = "/api/scheduler/run/workers.curated_content_popularity"
        calls.append((call_id, _random_timestamp(rng), path, json.dumps(body)))
    return calls


def _random_store_tables(rng: Random) -> dict[str, list[tuple]]:
    periods = [
        "2024-01-01:2024-01-07",
        "2024-01-08:2024-01-14",
        "2024-01-15:2024-01-21",
    ]
    periods += [
        "2024-02-30:2024-01-07",
        "2024-01-01T00:30:00:2024-01-07",
        "2024-01-01:2024-01-15",
    ]
    markets = ["global", "501", "502", "503", "-4", "north"]
    result_keys = [
        f"{KEY_PREFIX}{period}:{market}" for period in periods for market in markets
    ]
    entry_keys = [
        "",
        "a",
        "a:1",
        "a:2",
        "A:*",
        "b[1]",
        "b\\",
        "x_y:\U0001f4fa",
        "x\ny",
        result_keys[0],
    ]
    entries = [
        (
            _skewed_choice(rng, "queue:big", entry_keys),
            rng.choice(["string", "hash", "list", "set", "zset", "stream"]),
            rng.choice(TEXTS),
            rng.choice([None, 0, 1, 2]),
            rng.choice(TEXTS),
            rng.choice([None, -1.5, 2.0, 1e300]),
        )
        for _ in range(60)
    ]
    entries += [(f"only:{row[1]}", *row[1:]) for row in entries]
    entries += [
        (
            f"recommender:task-result:{n}",
            "string",
            None,
            None,
            _random_task_record(rng),
            None,
        )
        for n in range(60)
    ]
    lookup_keys = [
        None,
        "absent",
        *result_keys[:3],
        *sorted({row[0] for row in entries[:120]}),
    ]
    patterns = [None, "", *r"* a* ?:[1-2] [^a]* b\[1] b[1 x_y:? x?y *:global".split()]
    commands = [("get", key, None) for key in lookup_keys]
    commands += [("delete", rng.choice(lookup_keys), None) for _ in range(25)]
    commands += [
        ("list", rng.choice(patterns), rng.choice([None, 0, 1, 2, 50, 10_000, 10_001]))
        for _ in range(60)
    ]
    return {
        "stored_payloads": [
            (key, _random_payload(rng)) for key in [*result_keys, "other:key"]
        ],
        "store_entries": list(dict.fromkeys(entries)),
        "key_commands": [
            (-n, _random_timestamp(rng), *command) for n, command in enumerate(commands)
        ],
    }


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate edge-case rows for every input table, keyed by table name."""
    rng = Random(seed)
    choice = rng.choice
    catalog = [_random_catalog_row(rng) for _ in range(70)] + [
        (1, 1, "Show 1", "channel")
    ]
    item_counts = [None, -1, 0, 1, 3, 10, 10, 12, 2**31 - 1]
    jobs = [
        (seq, f"run-{seq}", _random_timestamp(rng))
        + (
            choice(PERIOD_BOUNDS[:12]),
            choice(PERIOD_BOUNDS[5:]),
            choice(MARKETS),
            choice(item_counts),
        )
        for seq in rng.sample(range(-50, 200), 250)
    ]
    operations = ["insert", "update", "delete", "UPDATE"]
    request_types = ["curated"] * 8 + [None, "", "Curated"]
    date_bounds = [None] * 30 + PERIOD_BOUNDS
    coordinates = [None, 0.0, 0.0, 10.0, 11.5, -60.0, 90.0, 91.0, float("nan")]
    return {
        "playback_log": _random_playback_log(rng),
        "show_catalog": catalog + catalog[-8:],
        "excluded_ips": [
            ("office",),
            ("office",),
            ("",),
            (None,),
            ("home1",),
            ("HOME2",),
        ],
        "catalog_commands": [
            (seq, _random_timestamp(rng), choice(operations), *_random_catalog_row(rng))
            for seq in rng.sample(range(-40, 40), 80)
        ],
        "ranking_jobs": jobs + jobs[:20],
        "curated_requests": [
            (
                n,
                _random_timestamp(rng),
                choice(request_types),
                choice(date_bounds),
                choice(date_bounds),
                choice(MARKETS),
                choice(item_counts),
            )
            for n in range(400)
        ],
        "context_requests": [
            (
                n,
                _random_timestamp(rng),
                _skewed_choice(rng, "placeholder", DEVICES[1:]),
                rng.random() < 0.9,
            )
            + (
                choice(coordinates),
                choice(coordinates),
                choice(MARKETS),
                choice([None, 0, 1]),
            )
            for n in range(250)
        ],
        "api_calls": [
            (n, _random_timestamp(rng), *_random_api_call(rng)) for n in range(600)
        ]
        + _valid_task_calls(),
        **_random_store_tables(rng),
    }
