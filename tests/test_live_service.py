"""Test that the live service serves hourly rankings and updates responses for out-of-order plays."""

import json
import time
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq

from tests.builders import (
    make_arrow_table,
    parse_timestamp,
    make_play,
    make_catalog_rows,
    write_tables,
)
from tests.sessions import session_settings
from viewrank.functions.keys import NAMESPACE
from viewrank.streaming.live import LiveService, stream_live_service
from viewrank.streaming.runner import INTERVAL_SETTING


def make_loaded_play(device_id, content_id, time_of_day):
    return make_play(
        device_id,
        content_id,
        "2024-01-02",
        loaded_at=parse_timestamp(f"2024-01-02 {time_of_day}"),
    )


def make_request(request_id, time_of_day):
    requested_at = parse_timestamp(f"2024-01-02 {time_of_day}")
    return {
        "request_id": request_id,
        "requested_at": requested_at,
        "content_type": "curated",
    }


def test_late_plays_retract_stale_list_and_update_responses(
    spark, tmp_path, output_dir
):
    def collect_responses():
        rows = stream_live_service(
            spark, str(tmp_path), output_dir=output_dir
        ).collect()
        return [row.show_ids for row in sorted(rows)]

    log = [
        make_loaded_play("a", 1, "09:00"),
        make_loaded_play("a", 2, "09:00"),
        make_loaded_play("b", 2, "09:01"),
    ]
    requests = [
        make_request(1, "08:59"),
        make_request(2, "09:59"),
        make_request(3, "10:00"),
        make_request(4, "23:00"),
    ]
    write_tables(
        tmp_path,
        playback_log=log,
        show_catalog=make_catalog_rows(1, 2),
        curated_requests=requests,
    )
    assert collect_responses() == [[], [1, 2], [2, 1], [2, 1]]

    write_tables(
        tmp_path,
        playback_log=[
            make_loaded_play("c", 1, "09:30"),
            make_loaded_play("a", 2, "07:10"),
        ],
    )
    assert collect_responses() == [[2], [1, 2], [1, 2], [1, 2]]
    stored_lists = (
        LiveService(spark, str(tmp_path), output_dir, NAMESPACE).lists.read().collect()
    )
    titles_by_hour = {
        row.valid_from.hour: [i["title"] for i in json.loads(row.payload)]
        for row in stored_lists
    }
    assert titles_by_hour == {8: ["Show 2"], 9: ["Show 1", "Show 2"]}


def test_running_service_processes_newly_arrived_plays(spark, tmp_path, output_dir):
    data_dir = write_tables(
        tmp_path,
        show_catalog=make_catalog_rows(1),
        curated_requests=[make_request(1, "12:00")],
    )
    service = LiveService(spark, data_dir, output_dir, NAMESPACE)

    def wait_for_response(expected_ids):
        deadline = time.monotonic() + 120
        while not service_future.done() and time.monotonic() < deadline:
            if [
                row.id for row in service.responses.read().select("items.id").collect()
            ] == [expected_ids]:
                return True
            time.sleep(0.5)
        return False

    staged_file = tmp_path / "new.parquet"
    pq.write_table(
        make_arrow_table("playback_log", [make_loaded_play("a", 1, "09:00")]),
        staged_file,
    )
    with session_settings(
        spark, {INTERVAL_SETTING: "1 second"}
    ), ThreadPoolExecutor() as pool:
        service_future = pool.submit(service.run)
        try:
            assert wait_for_response([])
            (tmp_path / "playback_log.parquet" / staged_file.name).hardlink_to(
                staged_file
            )
            assert wait_for_response(["1"])
        finally:
            for query in spark.streams.active:
                query.stop()
