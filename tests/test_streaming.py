"""Tests that streaming jobs match their batch SQL regardless of batching, arrival order or crashes."""

import json
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.awkward import generate_edge_case_tables
from tests.builders import (
    KEY_PREFIX,
    make_arrow_table,
    parse_timestamp,
    make_job_row,
    make_play,
    make_catalog_rows,
    write_tables,
)
from tests.comparison import assert_job_equals_sql, assert_same_rows
from tests.sessions import run_concurrently, get_selected_names, session_settings
from viewrank import streaming
from viewrank.jobs import JOBS
from viewrank.operators import joins
from viewrank.operators.plays import to_plays
from viewrank.plans.publishing import dispatch_task_calls, refresh_ranking
from viewrank.plans.publishing.jobs import run_table
from viewrank.plans.publishing.store import (
    decode_weekly_lists,
    ranking_store,
    read_result,
)
from viewrank.sources.files import read_table, stream_table
from viewrank.sources.folders import Folder
from viewrank.sources.tables import Table
from viewrank.streaming.inputs import read_viewing_feed
from viewrank.streaming.runner import INTERVAL_SETTING, MicroBatch, Feed, run_stream
from viewrank.streaming.service import serve_requests

STREAMED_TABLES = ("playback_log", "curated_requests", "context_requests")
QUEUE_TABLES_BY_JOB = {
    "stream_job_queue": ["ranking_jobs"],
    "stream_calls_to_store": ["api_calls"],
}


@pytest.fixture(scope="module")
def crashes_survived(spark, request, tmp_path_factory):
    """Run each stream on three batches, injecting one crash after each table's commit in the second."""
    tables = generate_edge_case_tables()
    original_create_text = Folder.create_text
    crashed_paths = set()

    def commit_and_crash(folder, name, text):
        original_create_text(folder, name, text)
        if name == "0000000002.json":
            crashed_paths.add(folder.path)
            raise OSError("made-up crash")

    def verify_crash_recovery(job_name):
        data_dir = job_dirs[job_name] / "data"
        output_dir = str(job_dirs[job_name] / "output")
        streamed_tables = QUEUE_TABLES_BY_JOB.get(job_name, STREAMED_TABLES)
        write_tables(
            data_dir,
            **{t: rows for t, rows in tables.items() if t not in streamed_tables},
        )
        for batch_index in range(3):
            write_tables(
                data_dir,
                **{table: tables[table][batch_index::3] for table in streamed_tables},
            )
            while True:
                try:
                    assert_job_equals_sql(
                        spark, JOBS[job_name], str(data_dir), output_dir=output_dir
                    )
                    break
                except Exception as exc:
                    if "made-up crash" not in str(exc):
                        raise
        return sum(path.startswith(output_dir) for path in list(crashed_paths))

    job_dirs = {
        name: tmp_path_factory.mktemp(name) for name in get_selected_names(request)
    }
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "create_text", commit_and_crash)
        return run_concurrently(verify_crash_recovery, job_dirs)


def test_single_run_processes_backlog_in_multiple_micro_batches(
    spark, tmp_path, output_dir
):
    for device_id in "abc":
        data_dir = write_tables(
            tmp_path, playback_log=[make_play(device_id, 1, "2024-01-01")]
        )
    batch_sizes = []
    for _ in range(2):
        log_stream = stream_table(spark, data_dir, "playback_log", bytes_per_batch=1)
        run_stream(
            log_stream,
            "sizes",
            output_dir,
            lambda batch: batch_sizes.append(batch.rows.count()),
        )
    assert batch_sizes == [1, 1, 1]


def test_stream_with_trigger_interval_waits_for_new_files(spark, tmp_path, output_dir):
    landing_dir = tmp_path / "playback_log.parquet"
    batch_sizes = []
    landing_dir.mkdir()
    log_stream = stream_table(spark, str(tmp_path), "playback_log")
    with session_settings(
        spark, {INTERVAL_SETTING: "1 second"}
    ), ThreadPoolExecutor() as pool:
        future = pool.submit(
            run_stream,
            log_stream,
            "sizes",
            output_dir,
            lambda batch: batch_sizes.append(batch.rows.count()),
        )
        for size in (1, 2):
            staged_file = tmp_path / f"{size}.parquet"
            pq.write_table(
                make_arrow_table("playback_log", [make_play("a", 1, None)] * size),
                staged_file,
            )
            (landing_dir / staged_file.name).hardlink_to(staged_file)
            deadline = time.monotonic() + 60
            while (
                len(batch_sizes) < size
                and not future.done()
                and time.monotonic() < deadline
            ):
                time.sleep(0.1)
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
    future.result()
    assert batch_sizes == [1, 2]


def test_weekly_rankings_stay_correct_after_external_store_write(
    spark, tmp_path, output_dir
):
    plays = [make_play("a", content_id, "2024-01-02") for content_id in (1, 2, 3)]
    data_dir = write_tables(
        tmp_path, playback_log=plays, show_catalog=make_catalog_rows(1, 2, 3)
    )
    streaming.stream_weekly_popularity(spark, data_dir, output_dir=output_dir)
    refresh_ranking(
        spark, data_dir, "2024-01-01", "2024-01-07", None, 1, output_dir=output_dir
    )
    write_tables(data_dir, playback_log=[make_play("b", 3, "2024-01-02")])
    streaming.stream_weekly_popularity(spark, data_dir, output_dir=output_dir)
    key = f"{KEY_PREFIX}2024-01-01:2024-01-07:global"
    published_df = decode_weekly_lists(
        read_result(ranking_store(spark, output_dir), [key])
    )
    assert_same_rows(published_df.select("rank", "show_id"), [(1, 3), (2, 1), (3, 2)])


def test_table_rejects_batches_from_different_checkpoint(spark, output_dir):
    table = Table(spark, output_dir, "id bigint")
    df = spark.range(1)
    table.append(df, **MicroBatch(df, "ids", "lost", 0).progress)
    assert MicroBatch(df, "another stream", "new", 0).is_due(table)
    with pytest.raises(RuntimeError, match="another checkpoint"):
        MicroBatch(df, "ids", "new", 0).is_due(table)


def test_late_arriving_play_merges_two_visits(spark, tmp_path, output_dir):
    first = "2024-01-01 23:30"
    middle = "2024-01-02 00:00"
    last = "2024-01-02 00:30"
    after_gap = "2024-01-02 01:00:00.000001"
    plays = [
        make_play("a", 1, first),
        make_play("a", 1, last),
        make_play("a", None, after_gap),
    ]
    data_dir = write_tables(tmp_path, playback_log=plays)
    assert streaming.stream_viewing_visits(spark, data_dir, output_dir).count() == 3
    write_tables(data_dir, playback_log=[make_play("a", 2, middle)])
    expected = [
        ("a", parse_timestamp(first), parse_timestamp(last), 3, 2),
        ("a", parse_timestamp(after_gap), parse_timestamp(after_gap), 1, 0),
    ]
    assert_same_rows(
        streaming.stream_viewing_visits(spark, data_dir, output_dir), expected
    )


def test_visit_extends_across_multiple_days_and_batches(spark, tmp_path, output_dir):
    start_times = [
        parse_timestamp("2024-01-01 23:45") + timedelta(minutes=30 * n)
        for n in range(300)
    ]
    for batch_times in (
        start_times[:49],
        start_times[49:50],
        start_times[50:299],
        start_times[299:],
    ):
        plays = [
            make_play("placeholder", start.hour, str(start)) for start in batch_times
        ]
        visits_df = streaming.stream_viewing_visits(
            spark, write_tables(tmp_path, playback_log=plays), output_dir
        )
    assert_same_rows(
        visits_df, [("placeholder", start_times[0], start_times[-1], 300, 24)]
    )


def test_out_of_order_job_is_recorded_without_overwriting_newer_result(
    spark, tmp_path, output_dir
):
    week = ("2024-01-01", "2024-01-07")
    data_dir = write_tables(
        tmp_path,
        playback_log=[make_play("a", 1, "2024-01-02"), make_play("a", 2, "2024-01-02")],
        show_catalog=make_catalog_rows(1, 2),
        ranking_jobs=[
            make_job_row(5, *week, item_count=1),
            make_job_row(6, "soon", None),
        ],
    )
    streaming.stream_job_queue(spark, data_dir, output_dir=output_dir)
    write_tables(
        data_dir, ranking_jobs=[make_job_row(4, *week), make_job_row(6, "soon", None)]
    )
    rankings_df = streaming.stream_job_queue(spark, data_dir, output_dir=output_dir)
    assert_same_rows(rankings_df.drop("result_key"), [(5, "run-5", [1])])
    runs_df = (
        run_table(spark, output_dir).read().select("job_seq", "status", "rows_count")
    )
    assert_same_rows(
        runs_df, [(4, "success", 2), (5, "success", 1), (6, "failed", None)]
    )


def test_skewed_join_key_is_split_across_tasks_regardless_of_catalog_size(
    spark, tmp_path, output_dir, monkeypatch
):
    monkeypatch.setattr(joins, "COPIED_BYTES_PER_TASK", 0)
    for part in range(6):
        plays = [
            make_play(f"{part}-{n}", 1, "2024-01-02", device_ip=f"{part}.{n}")
            for n in range(2000)
        ]
        data_dir = write_tables(
            tmp_path, playback_log=plays, show_catalog=make_catalog_rows(part)
        )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100",
    }
    partition_counts = []
    with session_settings(spark, settings):
        plays_feed = read_viewing_feed(spark, data_dir, to_plays)
        counts_feed = plays_feed.then(
            lambda df: df.groupBy(F.spark_partition_id()).count()
        )
        run_stream(
            counts_feed,
            "loads",
            output_dir,
            lambda batch: partition_counts.extend(batch.rows.collect()),
        )
    assert (
        sum(count for _, count in partition_counts) == 12_000
        and max(count for _, count in partition_counts) < 6000
    )


def test_ranking_published_between_batches_is_served_in_next_batch(
    spark, tmp_path, output_dir
):
    for request_id in (1, 2):
        request_row = {
            "request_id": request_id,
            "requested_at": parse_timestamp("2024-01-03"),
            "content_type": "curated",
        }
        data_dir = write_tables(tmp_path, curated_requests=[request_row])
    late_payloads = [
        (
            f"{KEY_PREFIX}2024-01-01:2024-01-07:global",
            '[{"id":"1","title":"A","type":"show"}]',
        )
    ]

    def read_then_publish():
        payloads_df = read_table(spark, data_dir, "stored_payloads")
        write_tables(data_dir, stored_payloads=late_payloads)
        return payloads_df

    requests_feed = Feed(
        stream_table(spark, data_dir, "curated_requests", bytes_per_batch=1)
    )
    responses_df = serve_requests(requests_feed, read_then_publish, output_dir).read()
    assert_same_rows(responses_df.select("items.id"), [([],), (["1"],)])


def _make_task_call(call_id, received_at, start="2024-01-01", **task_args):
    body = json.dumps({"start_date": start, "end_date": "2024-01-07", **task_args})
    return (
        call_id,
        parse_timestamp(received_at),
        "/api/scheduler/run/workers.curated_content_popularity",
        body,
    )


def test_streams_consume_upstream_job_tables(spark, tmp_path, output_dir):
    input_dirs = (
        f"{output_dir},{write_tables(tmp_path, show_catalog=make_catalog_rows(1, 2))}"
    )
    for call_id, device_ids in ((1, "aa"), (2, "ab")):
        plays = [
            make_play(device_id, call_id, "2024-01-02") for device_id in device_ids
        ]
        write_tables(
            tmp_path,
            playback_log=plays,
            api_calls=[_make_task_call(call_id, "2024-01-09")],
        )
        streaming.stream_ingest_log(spark, str(tmp_path), output_dir)
        dispatch_task_calls(spark, str(tmp_path), output_dir)
        rankings_df = streaming.stream_job_queue(
            spark, input_dirs, output_dir=output_dir
        )
    assert_same_rows(rankings_df.drop("result_key"), [(2, "call-2", [2, 1])])
    weekly_df = streaming.stream_weekly_popularity(spark, input_dirs)
    assert_same_rows(
        weekly_df.select("show_id", "duration_minutes"), [(2, 2.0), (1, 1.0)]
    )


def test_requests_join_ingested_plays_using_current_excluded_ips(
    spark, tmp_path, output_dir
):
    request_row = {
        "request_id": 1,
        "requested_at": parse_timestamp("2024-01-01 23:50"),
        "device_id": "a",
    }
    data_dir = write_tables(
        tmp_path, context_requests=[{**request_row, "is_localized": False}]
    )
    for content_id, start, excluded_ips, expected in [
        (1, "2024-01-02 00:20", [], (1, 1, parse_timestamp("2024-01-02 00:20"), 1)),
        (2, "2024-01-01 23:55", [], (1, 2, parse_timestamp("2024-01-01 23:55"), 2)),
        (
            3,
            "2024-01-01 23:51",
            [("desk",)],
            (1, 2, parse_timestamp("2024-01-01 23:55"), 2),
        ),
    ]:
        duplicate_plays = [make_play("a", content_id, start, device_ip="desk")] * 2
        write_tables(data_dir, playback_log=duplicate_plays, excluded_ips=excluded_ips)
        streaming.stream_ingest_log(spark, data_dir, output_dir)
        outcomes_df = streaming.stream_request_to_play(
            spark, f"{output_dir},{data_dir}", output_dir
        )
        assert_same_rows(outcomes_df, [expected])


def test_calls_rank_as_of_call_time_and_keep_latest_non_empty_ranking(
    spark, tmp_path, output_dir
):
    late_plays = [
        make_play(device_id, 2, "2024-01-02", loaded_at=parse_timestamp("2024-01-05"))
        for device_id in "ab"
    ]
    calls = [
        _make_task_call(3, "2024-01-04"),
        _make_task_call(4, "2024-01-01"),
        _make_task_call(5, "2024-01-09", item_count=0),
        _make_task_call(6, "2024-01-09", start="soon"),
        _make_task_call(7, "2024-01-09", dma_id="501"),
    ]
    plays = [make_play("a", 1, "2024-01-02"), *late_plays]
    write_tables(tmp_path, playback_log=plays, show_catalog=make_catalog_rows(1, 2))
    key = f"{KEY_PREFIX}2024-01-01:2024-01-07:global"
    for batch_calls, expected in [
        (calls, (key, 3, [1])),
        ([_make_task_call(2, "2024-01-09"), calls[0]], (key, 3, [1])),
        ([_make_task_call(8, "2024-01-05")], (key, 8, [2, 1])),
    ]:
        data_dir = write_tables(tmp_path, api_calls=batch_calls)
        rankings_df = streaming.stream_calls_to_store(
            spark, data_dir, output_dir=output_dir
        )
        assert_same_rows(rankings_df, [expected])
    for table, call_id in (("failed_jobs", 6), ("refused_calls", 7)):
        rows = Table.find(spark, f"{output_dir}/{table}").read().collect()
        assert [row[0] for row in rows] == [call_id]
