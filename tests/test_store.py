"""Tests for inspecting and maintaining the key-value store."""

import json
from fnmatch import fnmatchcase
from itertools import product
from pathlib import Path

from tests.builders import parse_timestamp, make_dataframe, write_tables
from tests.comparison import query_duckdb, assert_same_rows
from viewrank.plans.store import (
    audit_stored_payloads,
    delete_store_keys,
    expire_unused_rankings,
    export_load_files,
    repair_raw_payloads,
)
from viewrank.plans.store.keyspace import bytes_to_mib, read_store
from viewrank.plans.store.search import filter_keys_glob, list_keys
from viewrank.plans.store.values import read_values
from viewrank.sources.files import read_table


def match_keys(spark, patterns, keys):
    return filter_keys_glob(
        spark.createDataFrame([(key,) for key in keys], "store_key string"),
        spark.createDataFrame([(pattern,) for pattern in patterns], "pattern string"),
    )


def test_glob_filter_matches_fnmatch(spark):
    keys = [
        "".join(key)
        for length in range(4)
        for key in product("ab.\n\U0001f4fa", repeat=length)
    ]
    tokens = ["", "a", ".", "*", "?", "[a-b]", "[^a]", "\U0001f4fa"]
    patterns = {"".join(pattern) for pattern in product(tokens, repeat=3)}
    expected = [
        (p, key)
        for p in patterns
        for key in keys
        if fnmatchcase(key, p.replace("^", "!"))
    ]
    assert_same_rows(match_keys(spark, patterns, keys), expected)


def test_glob_escapes_and_character_class_edge_cases(spark):
    long_key = "a" * 200
    keys = ["*", "[", "]", "-", "^", "&", "b", "\\", "a[b", "a_%", "(a|b)+$", long_key]
    cases = {
        "\\*": ["*"],
        "\\b": ["b"],
        "\\": ["\\"],
        "[": ["["],
        "a[b": ["a[b"],
        "a_%": ["a_%"],
        "(a|b)+$": ["(a|b)+$"],
        "[\\][]": ["]", "["],
        "[b-]": ["b", "-"],
        "[a\\-c]": ["-"],
        "[c-a]": ["b"],
        "[*^&&]": ["*", "^", "&"],
        "[]": [],
        f"{long_key}*": [long_key],
        "*a" * 40 + "b": [],
    }
    expected = [(pattern, key) for pattern, matches in cases.items() for key in matches]
    assert_same_rows(match_keys(spark, cases, keys), expected)


def test_list_keys_sorts_before_applying_limit(spark):
    keys = [f"key:{n}" for n in range(1500)]
    store_df = make_dataframe(
        spark, "store_entries", [{"store_key": key} for key in reversed(keys)]
    )
    limits = [5, 1200, None, 0, 10_001]
    commands = [
        (n, parse_timestamp("2024-01-01"), "list", "key:*", limit)
        for n, limit in enumerate(limits)
    ]
    expected = [
        (n, position, key)
        for n, limit in enumerate(limits[:3])
        for position, key in enumerate(sorted(keys)[:limit], 1)
    ]
    assert_same_rows(
        list_keys(store_df, make_dataframe(spark, "key_commands", commands)), expected
    )


def test_read_values_structures_output_by_value_type(spark):
    entries = [
        ("s", "string", None, None, "val", None),
        ("h", "hash", "field", None, "value", None),
        ("l", "list", None, 1, "a", None),
        ("l", "list", None, 0, "b", None),
        ("m", "set", None, 0, "b", None),
        ("m", "set", None, 1, "b", None),
        ("m", "set", None, 2, "a", None),
        ("z", "zset", None, None, "a", 2.0),
        ("z", "zset", None, None, "b", 1.0),
        ("u", "unknown", None, None, "hidden", None),
    ]
    keys_df = spark.createDataFrame([(key,) for key in "shlmzu?"], "store_key string")
    expected = [
        ("s", "string", "val", None, None, None),
        ("h", "hash", None, [("field", "value")], None, None),
        ("l", "list", None, None, ["b", "a"], None),
        ("m", "set", None, None, ["a", "b"], None),
        ("z", "zset", None, None, None, [("b", 1.0), ("a", 2.0)]),
        ("u", "unknown", None, None, None, None),
        ("?", "none", None, None, None, None),
    ]
    assert_same_rows(
        read_values(make_dataframe(spark, "store_entries", entries), keys_df), expected
    )


def test_bytes_to_mib_rounds_half_to_even(spark):
    sizes_df = spark.createDataFrame(
        [(2_621_440,), (131_072,), (393_216,)], "size long"
    )
    assert_same_rows(sizes_df.select(bytes_to_mib("size")), [(2.5,), (0.12,), (0.38,)])


def test_delete_removes_only_requested_keys(spark, awkward_dir, output_dir):
    delete_store_keys(spark, awkward_dir, output_dir)
    remaining_rows_query = """
        SELECT * EXCLUDE (row_bytes)
        FROM store_rows ANTI JOIN key_commands ON verb = 'delete' AND key_text = store_key
    """
    assert_same_rows(
        read_store(spark, output_dir), query_duckdb(awkward_dir, remaining_rows_query)
    )
    rerun_df = delete_store_keys(spark, awkward_dir, output_dir)
    assert {row.status for row in rerun_df.collect()} == {"not_found"}


def test_expiry_preserves_unexpired_payloads(spark, awkward_dir, output_dir):
    expired_rows = expire_unused_rankings(
        spark, awkward_dir, output_dir=output_dir
    ).collect()
    expired_keys = {row.result_key for row in expired_rows}
    expected = [
        row
        for row in query_duckdb(awkward_dir, "FROM stored_payloads")
        if row[0] not in expired_keys
    ]
    assert expired_keys
    assert_same_rows(read_table(spark, output_dir, "stored_payloads"), expected)


def test_repair_only_adds_id_title_and_type(spark, tmp_path, output_dir):
    row = '{"x": {"y": [{}]}, "show_id": -7, "show_title": "a \\"}{\\\\", '
    row += '"n": 0.10000000000000000001}'
    # Synthetic payloads that resemble raw ranking rows but do not qualify for repair.
    unrepairable = {"empty": "[]", "mixed": f"[{row}, 1]", "cut": f"[{row}"}
    unrepairable["float"] = '[{"show_id": 1.0, "show_title": ""}]'
    payloads = {"raw": f" [{row},\n{row}]", **unrepairable}
    data_dir = write_tables(tmp_path, stored_payloads=payloads.items())
    assert repair_raw_payloads(spark, data_dir, output_dir).count() == 2

    written_payloads = dict(read_table(spark, output_dir, "stored_payloads").collect())
    expected_item = {
        **json.loads(row, parse_float=str),
        "id": "-7",
        "title": 'a "}{\\',
        "type": "show",
    }
    assert json.loads(written_payloads.pop("raw"), parse_float=str) == [
        expected_item,
        expected_item,
    ]
    assert written_payloads == unrepairable
    assert (
        audit_stored_payloads(spark, output_dir).filter("verdict = 'ok'").count() == 1
    )
    assert repair_raw_payloads(spark, output_dir).isEmpty()


def test_repair_overwrites_existing_title_and_type(spark, tmp_path, output_dir):
    # Synthetic raw row with both fields (one with an escaped key) and a nested field of the same name.
    raw = '[{"typ\\u0065":["movie",1], "show_id":1,"x":{"type":2},"show_title":"A","title":null}]'
    repair_raw_payloads(
        spark, write_tables(tmp_path, stored_payloads=[("k", raw)]), output_dir
    )
    assert read_table(spark, output_dir, "stored_payloads").first().payload == (
        '[{"id":"1","title":"A","type":"show", "show_id":1,"x":{"type":2},"show_title":"A"}]'
    )
    assert audit_stored_payloads(spark, output_dir).first().verdict == "ok"


def test_load_files_preserve_payloads_byte_for_byte(spark, tmp_path, output_dir):
    payloads = [
        ("plain", "[]"),
        ("", ""),
        ("caf\u00e9 \U0001f4fa", '[\r\n"$3\r\n"]\r\n'),
    ]
    export_load_files(
        spark, write_tables(tmp_path, stored_payloads=payloads), output_dir
    )

    def read_bulk_string(file):
        data = file.read(int(file.readline().removeprefix(b"$")))
        assert file.readline() == b"\r\n"
        return data.decode()

    commands = []
    for path in Path(output_dir).glob("load_files/*/part-*"):
        with path.open("rb") as file:
            while arg_count := file.readline().removeprefix(b"*"):
                commands.append([read_bulk_string(file) for _ in range(int(arg_count))])
    assert_same_rows(commands, [("SET", *row) for row in payloads])
