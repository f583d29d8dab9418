"""Tests that ranking streams store each ID once, regardless of how many groups count it."""

from tests.builders import make_play, make_catalog_rows, write_tables
from tests.comparison import assert_job_equals_sql
from tests.recording import recorded_writes
from viewrank import streaming


def count_seen_ids_written(spark, stream_job, input_dir, output_dir, plays):
    data_dir = write_tables(input_dir, playback_log=plays)
    with recorded_writes() as writes:
        assert_job_equals_sql(spark, stream_job, data_dir, output_dir=output_dir)
    return sum(write.rows for write in writes if "_seen/" in write.path)


def test_viewer_state_is_stored_once_per_day_across_windows(
    spark, tmp_path, output_dir
):
    def process_batch(*play_times):
        plays = [
            make_play("a", 1, f"2024-01-02 {play_time}") for play_time in play_times
        ]
        return count_seen_ids_written(
            spark, streaming.stream_popular_now, tmp_path, output_dir, plays
        )

    write_tables(tmp_path, show_catalog=make_catalog_rows(1))
    # Two of the sliding windows containing the first view start on the previous day.
    assert [
        process_batch("00:20", "12:00"),
        process_batch("12:20"),
        process_batch("12:10"),
    ] == [2, 1, 0]
