"""Test that the live service avoids redundant writes and shuffles of its large tables."""

from tests.builders import make_play, make_catalog_rows, write_tables
from tests.recording import recorded_writes
from viewrank.streaming.live import stream_live_service


def test_writes_log_once_and_shuffles_new_viewers_once(spark, tmp_path, output_dir):
    log = [make_play(device, 1, "2024-01-02") for device in "abc"]
    data_dir = write_tables(
        tmp_path, playback_log=log, show_catalog=make_catalog_rows(1)
    )
    with recorded_writes() as writes:
        stream_live_service(spark, data_dir, output_dir=output_dir)
    assert sum(write.rows for write in writes if "device_ip" in write.columns) == 3
    viewer_writes = [
        write for write in writes if {"device_id", "hour"} <= set(write.columns)
    ]
    assert (
        sum("Exchange hashpartitioning" in write.plan for write in viewer_writes) == 1
    )
