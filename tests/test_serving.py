"""Tests for result keys, slicing and validation. All test data is synthetic, often invalid by design."""

import json

from tests.builders import KEY_PREFIX, parse_timestamp, make_dataframe
from tests.comparison import assert_same_rows
from viewrank.operators.documents import with_parsed_json
from viewrank.plans.publishing.dispatch import (
    RANKING_WORKER,
    TASK_PATH,
    validate_task_calls,
)
from viewrank.plans.serving.endpoint import build_call_responses
from viewrank.plans.serving.requests import resolve_requests
from viewrank.plans.serving.responses import recommend
from viewrank.plans.serving.validation import parse_context_calls, parse_curated_calls

VALID_ITEM_JSON = '{"id":"1","title":"A","type":"show"}'
WEDNESDAY = parse_timestamp("2025-01-01 12:00")


def make_api_calls(spark, path, bodies):
    return make_dataframe(
        spark,
        "api_calls",
        [(n, WEDNESDAY, path, body) for n, body in enumerate(bodies)],
    )


def with_call_ids(outcomes):
    return [(n, *outcome) for n, outcome in enumerate(outcomes)]


def test_missing_date_bounds_default_to_request_week(spark):
    cases = {
        ("curated", None, "", None): ("ok", "2024-12-30:2025-01-05:global"),
        ("curated", "2024-01-01 08:00:00", None, 0): (
            "ok",
            "2024-01-01:2025-01-05:global",
        ),
        ("curated", "2024-01-01T08:00:00", "x", 123): (
            "ok",
            "2024-01-01T08:00:00:x:123",
        ),
        ("curated", " 2024-01-01", None, -1): ("ok", ":2025-01-05:-1"),
        ("Curated", None, None, None): ("unsupported_type", None),
        ("", None, None, None): ("missing_type", None),
    }
    rows = [(n, WEDNESDAY, *request, None) for n, request in enumerate(cases)]
    resolved_df = resolve_requests(make_dataframe(spark, "curated_requests", rows))
    expected = with_call_ids(
        (status, key and KEY_PREFIX + key) for status, key in cases.values()
    )
    assert_same_rows(resolved_df.select("request_id", "status", "result_key"), expected)


def test_items_are_sliced_then_served_only_if_all_valid(spark):
    cases = {
        (f"[{VALID_ITEM_JSON},{VALID_ITEM_JSON},{VALID_ITEM_JSON}]", 2): 2,
        (f"[{VALID_ITEM_JSON},{VALID_ITEM_JSON},{VALID_ITEM_JSON}]", None): 3,
        (f"[{VALID_ITEM_JSON},{VALID_ITEM_JSON},{VALID_ITEM_JSON}]", -1): 0,
        (f"[{VALID_ITEM_JSON},{VALID_ITEM_JSON},{VALID_ITEM_JSON}]", 2**31 - 1): 3,
        (f"[{','.join([VALID_ITEM_JSON] * 11)}]", 0): 10,
        (f'[{VALID_ITEM_JSON},{{"id":"2"}}]', 2): 0,
        (f'[{VALID_ITEM_JSON},{{"id":"2"}}]', 1): 1,
        (f"[{VALID_ITEM_JSON},null]", 10): 0,
        (json.dumps([VALID_ITEM_JSON]), 10): 0,
        ('[{"id":1,"title":"A","type":"show"}]', 10): 0,
        ('[{"id":1,"id":"1","title":"A","type":"show"}]', 10): 1,
        ('[{"ID":"1","title":"A","type":"show"}]', 10): 0,
        ('[{"id":"1","title":"A","type":"movie"}]', 10): 0,
        (
            '[{"id":"1","title":"A","type":"show","description":null,"viewers":4}]',
            10,
        ): 1,
        ('[{"show_title":"A","show_id":1,"viewers":4}]', 10): 0,
        (VALID_ITEM_JSON, 10): 0,
        (f"[{VALID_ITEM_JSON}] and more", 10): 0,
        ("[]", 10): 0,
    }
    requests = [
        (n, WEDNESDAY, "curated", "s", "e", n + 1, case[1])
        for n, case in enumerate(cases)
    ]
    payloads = [(f"{KEY_PREFIX}s:e:{n + 1}", case[0]) for n, case in enumerate(cases)]
    responses_df = recommend(
        make_dataframe(spark, "curated_requests", requests),
        make_dataframe(spark, "stored_payloads", payloads),
    )
    assert_same_rows(
        responses_df.selectExpr("request_id", "size(items)"), enumerate(cases.values())
    )


def test_strict_json_parsing_matches_standard_library(spark):
    def is_valid_json(text):
        try:
            json.loads(text, parse_constant=int)
        except ValueError:
            return False
        return True

    valid_json = '{"a": [1, -0.5e3, "x\\"\\u00e9", null], "a": true}'
    texts = [
        "",
        " ",
        "1,2",
        "1],[2",
        "1]",
        "NaN",
        "[Infinity]",
        "01",
        "+1",
        "1.",
        ".5",
        "[1,]",
    ]
    texts += [
        "{'a':1}",
        '"\n"',
        '"\\x"',
        "\ufeff1",
        "1 // why",
        " \t1\r\n",
        "1e999",
        "9" * 500,
    ]
    texts += [valid_json[:n] + valid_json[n + 1 :] for n in range(len(valid_json) + 1)]
    texts += [valid_json + suffix for suffix in ("]", "}", ",", ',"x"]', valid_json)]
    parsed_df = with_parsed_json(
        spark.createDataFrame([(text,) for text in texts], "body string"), "body"
    )
    actual_df = parsed_df.selectExpr("body", "document IS NOT NULL")
    assert_same_rows(actual_df, [(text, is_valid_json(text)) for text in texts])


def test_curated_calls_coerce_only_integral_values(spark):
    invalid_dma_result = ("invalid_fields", ["dma_id"], None, None)
    cases = {
        "{}": ("ok", [], None, 10),
        '{"items": null, "DMA_ID": []}': ("ok", [], None, None),
        '{"dma_id": 503.0, "items": "+007"}': ("ok", [], 503, 7),
        '{"dma_id": 5e2, "items": -0.0}': ("ok", [], 500, 0),
        '{"dma_id": "x", "dma_id": 9223372036854775807}': ("ok", [], 2**63 - 1, 10),
        '{"dma_id": 9007199254740993.0}': ("ok", [], 2**53 + 1, 10),
        f'{{"dma_id": "{"0" * 60}5"}}': ("ok", [], 5, 10),
        '{"dma_id": 9223372036854775808}': invalid_dma_result,
        '{"dma_id": 503.00000000000000000001}': invalid_dma_result,
        '{"dma_id": 1e999}': invalid_dma_result,
        '{"dma_id": true}': invalid_dma_result,
        '{"dma_id": "5.0"}': invalid_dma_result,
        '{"dma_id": "5\\n"}': invalid_dma_result,
        '{"dma_id": "\u0665"}': invalid_dma_result,
        '{"start_date": 1, "items": {}}': (
            "invalid_fields",
            ["items", "start_date"],
            None,
            None,
        ),
        '"{}"': ("invalid_body", [], None, None),
    }
    parsed_df = parse_curated_calls(
        make_api_calls(spark, "/api/v1/recommend/curated", cases)
    )
    actual_df = parsed_df.select(
        "call_id", "status", "bad_fields", "dma_id", "item_limit"
    )
    assert_same_rows(actual_df, with_call_ids(cases.values()))


def test_context_calls_require_device_id_and_localized_flag(spark):
    cases = {
        '"islocalized": "oN", "latitude": "-.5"': ([], True, -0.5),
        '"islocalized": 0.0, "latitude": 4e1': ([], False, 40.0),
        '"islocalized": 2, "latitude": "1e3"': (
            ["islocalized", "latitude"],
            None,
            None,
        ),
        '"islocalized": " yes", "latitude": "NaN"': (
            ["islocalized", "latitude"],
            None,
            None,
        ),
        '"islocalized": true, "latitude": false': (["latitude"], None, None),
        '"deviceidentifier": null': (["deviceidentifier", "islocalized"], None, None),
    }
    bodies = [f'{{"deviceidentifier": "tv", {fields}}}' for fields in cases]
    parsed_df = parse_context_calls(make_api_calls(spark, "/api/v1/recommend", bodies))
    actual_df = parsed_df.select("call_id", "bad_fields", "is_localized", "latitude")
    assert_same_rows(actual_df, with_call_ids(cases.values()))


def test_task_calls_do_not_coerce_types(spark):
    cases = {
        '"dma_id": null': ("pending", 10),
        '"item_count": -1, "item_count": 2147483647': ("pending", 2**31 - 1),
        '"item_count": 2147483648': ("bad_arguments", None),
        '"item_count": null': ("bad_arguments", None),
        '"item_count": 5.0': ("bad_arguments", None),
        '"dma_id": 5e2': ("bad_arguments", None),
        '"dma_id": "501"': ("bad_arguments", None),
        '"extra": null': ("bad_arguments", None),
    }
    bodies = [f'{{"start_date": "", "end_date": "soon", {fields}}}' for fields in cases]
    validated_df = validate_task_calls(
        make_api_calls(spark, TASK_PATH + RANKING_WORKER, bodies)
    )
    assert_same_rows(
        validated_df.select("call_id", "status", "item_count"),
        with_call_ids(cases.values()),
    )


def test_raw_calls_return_expected_status_codes_and_items(spark):
    key = f"{KEY_PREFIX}2024-12-30:2025-01-05:global"
    cases = {
        ("/curated", "{}"): ("ok", 200, key, 10),
        ("/curated", '{"items": "2", "start_date": ""}'): ("ok", 200, key, 2),
        ("/curated", '{"items": 9000000000}'): ("ok", 200, key, 12),
        ("/curated", '{"items": -9000000000}'): ("ok", 200, key, 0),
        ("/curated", '{"dma_id": 7}'): ("ok", 200, key.replace("global", "7"), 0),
        ("/curated", '{"items": "ten"}'): ("invalid_fields", 422, None, 0),
        ("/trending", None): ("invalid_body", 422, None, 0),
        ("/trending", "{}"): ("unsupported_type", 400, None, 0),
        ("", '{"deviceidentifier": "tv", "islocalized": true}'): (
            "missing_type",
            400,
            None,
            0,
        ),
        ("", "{}"): ("invalid_fields", 422, None, 0),
    }
    rows = [
        (n, WEDNESDAY, f"/api/v1/recommend{suffix}", body)
        for n, (suffix, body) in enumerate(cases)
    ]
    responses_df = build_call_responses(
        make_dataframe(
            spark, "api_calls", [*rows, (-1, WEDNESDAY, "/api/health/", None)]
        ),
        make_dataframe(
            spark, "stored_payloads", [(key, f"[{','.join([VALID_ITEM_JSON] * 12)}]")]
        ),
    )
    actual_df = responses_df.selectExpr(
        "call_id", "status", "http_status", "result_key", "size(items)"
    )
    assert_same_rows(actual_df, with_call_ids(cases.values()))
