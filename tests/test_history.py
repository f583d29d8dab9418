"""Test catalog link history (SCD Type 2) and its running counts and point-in-time join."""

from datetime import timedelta
from itertools import accumulate
from random import Random

from pyspark.sql import functions as F

from tests.builders import parse_timestamp, make_play, make_catalog_rows, write_tables
from tests.comparison import assert_job_equals_sql, assert_same_rows
from tests.sessions import as_if_large
from viewrank.operators.joins import join_point_in_time
from viewrank.operators.ranks import with_running_counts
from viewrank.plans.warehouse.history import (
    catalog_history,
    history_table,
    get_links_as_of,
)


def nth_day(day_number):
    return parse_timestamp("2024-01-01") + timedelta(day_number - 1)


def make_command(seq, operation, content_id, show_id=None, issued=None):
    return seq, issued or nth_day(seq), operation, content_id, show_id, None, None


def test_running_counts_accumulate_across_range_partitions(spark):
    rows = [(None if n < 90 else "small", n) for n in range(100)]
    with as_if_large(spark):
        numbers_df = spark.createDataFrame(rows, "name string, n long")
        counts_df = with_running_counts(
            numbers_df, ["name"], ["n"], {"thirds": F.col("n") % 3 == 0}
        )
        actual = [row.thirds for row in counts_df.orderBy("n").collect()]
    expected_by_group = (
        accumulate(n % 3 == 0 for n in group) for group in (range(90), range(90, 100))
    )
    assert actual == [count for group in expected_by_group for count in group]


def test_point_in_time_join_handles_validity_intervals_of_any_length(spark):
    rng = Random(3)
    offsets = [
        sign * rng.randrange(10**digits) for digits in range(16) for sign in (1, -1)
    ]
    times = [
        None,
        None,
        *(parse_timestamp("1970-01-01") + timedelta(microseconds=n) for n in offsets),
    ]
    rows = [(key, time) for key in (1, 2, 3) for time in times]
    versions = [(rng.choice((1, 2)), *rng.choices(times, k=2)) for _ in range(300)]
    expected = [
        (key, time, start, end)
        for key, time in rows
        for version_key, start, end in versions
        if key == version_key
        and time
        and (not start or start <= time)
        and (not end or time < end)
    ]
    with as_if_large(spark):
        facts_df = spark.createDataFrame(rows, "key long, time timestamp_ntz")
        schema = "key long, valid_from timestamp_ntz, valid_to timestamp_ntz"
        versions_df = spark.createDataFrame(versions, schema)
        assert_same_rows(
            join_point_in_time(
                facts_df, versions_df, "time", "key", spread_by=["time"]
            ),
            expected,
        )


def test_plays_are_attributed_to_shows_linked_at_play_time(spark, tmp_path, output_dir):
    commands = [
        make_command(2, "update", 1, 1),
        make_command(3, "insert", 1, 7),
        make_command(4, "update", 1, 7),
        make_command(5, "delete", 1),
        make_command(6, "update", 1, 8),
        make_command(7, "insert", 1, None),
        make_command(8, "update", 1, 1),
    ]
    days_by_device = {"a": (1, 3, 4), "b": (3, 5), None: (2,)}
    log = [
        make_play(device, 1, str(nth_day(n)))
        for device, days in days_by_device.items()
        for n in days
    ]
    data_dir = write_tables(
        tmp_path,
        playback_log=log,
        show_catalog=make_catalog_rows(1),
        catalog_commands=commands,
    )
    expected = [
        (1, 1, None, 4, None, nth_day(4), 4, 2),
        (1, 7, 3, 5, nth_day(3), nth_day(5), 3, 2),
        (1, 1, 8, None, nth_day(8), None, 0, 0),
    ]
    assert_same_rows(catalog_history(spark, data_dir, output_dir), expected)
    history_df = history_table(spark, output_dir).read()
    assert_same_rows(get_links_as_of(history_df, nth_day(3)), [(1, 1), (1, 7)])
    assert_same_rows(get_links_as_of(history_df, nth_day(6)), [])


def test_history_of_frequently_updated_content_matches_command_replay(spark, tmp_path):
    rng = Random(4)
    operations = ["insert", "update", "update", "delete", "rename"]
    content_ids = [1, 1, 1, 2, 3, None]
    command_args = (
        [*map(rng.choice, (operations, content_ids, [1, 2, 3, None]))]
        for _ in range(300)
    )
    commands = [
        make_command(seq, *args, issued=nth_day(rng.randint(1, 9)))
        for seq, args in enumerate(command_args, -20)
    ]
    log = [
        make_play(f"d{n % 7}", rng.choice(content_ids), str(nth_day(n % 10)))
        for n in range(100)
    ]
    data_dir = write_tables(
        tmp_path,
        playback_log=log,
        show_catalog=make_catalog_rows(1, 1, 2),
        catalog_commands=commands,
    )
    with as_if_large(spark):
        assert assert_job_equals_sql(spark, catalog_history, data_dir) > 30
