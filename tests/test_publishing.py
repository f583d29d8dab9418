"""Check what ranking jobs write to the store, including after reruns and crashes."""

import json
from datetime import date

from tests.builders import (
    KEY_PREFIX,
    parse_timestamp,
    make_job_row,
    make_play,
    make_catalog_rows,
    write_tables,
)
from tests.comparison import assert_same_rows
from tests.sessions import crash_before_commit
from viewrank.plans.inputs import read_plays
from viewrank.plans.publishing import (
    backfill_publish,
    backfill_run_summaries,
    dispatch_task_calls,
    refresh_ranking,
    refresh_touched_weeks,
)
from viewrank.plans.publishing.dispatch import rejected_calls_table
from viewrank.plans.publishing.incremental import republish_weeks
from viewrank.plans.publishing.jobs import job_table, run_table
from viewrank.plans.publishing.store import (
    decode_weekly_lists,
    ranking_store,
    read_result,
)
from viewrank.plans.ranking import weekly_top_shows
from viewrank.plans.serving import plan_missing_rankings, serve_curated_requests

START = "2024-01-01 00:00:00"
END = "2024-01-07 23:59:59"
WEEK_KEY = f"{KEY_PREFIX}2024-01-01:2024-01-07:global"
LOG = [
    make_play("a", 1, "2024-01-02"),
    make_play("b", 1, "2024-01-03"),
    make_play("a", 2, "2024-01-07 12:00"),
]


def read_stored_payloads(spark, output_dir):
    return dict(
        ranking_store(spark, output_dir)
        .read()
        .select("result_key", "payload")
        .collect()
    )


def test_refresh_upserts_one_key_and_records_run(spark, tmp_path, output_dir):
    data_dir = write_tables(
        tmp_path,
        playback_log=LOG,
        show_catalog=[(1, 1, None, None), *make_catalog_rows(2)],
        stored_payloads=[(WEEK_KEY, "[1, 2, 3]"), ("other", " as it was ")],
    )
    for _ in range(2):
        refresh_ranking(
            spark, data_dir, START, END, 0, 1, "run-1", output_dir=output_dir
        )
    payloads = read_stored_payloads(spark, output_dir)
    metrics = {"viewers": 2, "sessions": 2, "duration_minutes": 2.0}
    expected_item = {"id": "1", "title": None, "type": "show", **metrics}
    assert json.loads(payloads.pop(WEEK_KEY)) == [expected_item]
    assert payloads == {"other": " as it was "}
    expected_run = (None, "run-1", "success", (START, END, 0, 1), 1, WEEK_KEY)
    assert_same_rows(run_table(spark, output_dir).read(), [expected_run])


def test_empty_ranking_succeeds_and_preserves_existing_payload(
    spark, tmp_path, output_dir
):
    key = "shop:popularity:curated:2024-01-01:2024-01-07:9"
    data_dir = write_tables(tmp_path, stored_payloads=[(key, '[{"id": "old"}]')])
    ranking_df = refresh_ranking(
        spark, data_dir, START, END, 9, namespace="shop", output_dir=output_dir
    )
    assert ranking_df.isEmpty()
    store = ranking_store(spark, output_dir)
    assert_same_rows(read_result(store, [key, "absent"]), [(key, '[{"id": "old"}]')])
    runs_df = run_table(spark, output_dir).read()
    assert_same_rows(
        runs_df.select("status", "rows_count", "result_key"), [("success", 0, key)]
    )


def test_backfill_publishes_latest_non_empty_job_after_crash(
    spark, tmp_path, output_dir
):
    jobs = [
        make_job_row(1, START, END),
        make_job_row(2, "2024-01-01", "2024-01-07"),
        make_job_row(3, START, END, item_count=0),
        make_job_row(4, START, "2024-01-07 25:00:00"),
    ]
    data_dir = write_tables(
        tmp_path,
        playback_log=LOG,
        show_catalog=make_catalog_rows(1, 2),
        ranking_jobs=jobs,
        stored_payloads=[("other", " as it was ")],
    )
    with crash_before_commit("stored_payloads"):
        backfill_publish(spark, data_dir, output_dir=output_dir)
    outcomes_df = backfill_publish(spark, data_dir, output_dir=output_dir)
    assert_same_rows(
        outcomes_df, [(WEEK_KEY, "added", 2, [1]), ("other", "kept", None, None)]
    )

    payloads_before = read_stored_payloads(spark, output_dir)
    backfill_publish(spark, data_dir, output_dir=output_dir)
    assert (
        read_stored_payloads(spark, output_dir) == payloads_before
        and payloads_before["other"] == " as it was "
    )


def test_dispatch_is_idempotent(spark, tiny_dir, output_dir):
    for _ in range(2):
        calls = dispatch_task_calls(spark, tiny_dir, output_dir).collect()
    pending_ids = sorted(call.call_id for call in calls if call.status == "pending")
    jobs = job_table(spark, output_dir).read().collect()
    assert sorted(row.job_seq for row in jobs) == pending_ids
    assert len({row.run_id for row in jobs}) == len(pending_ids)
    rejected_df = (
        rejected_calls_table(spark, output_dir).read().select("call_id", "status")
    )
    assert_same_rows(
        rejected_df, [(c.call_id, c.status) for c in calls if c.status != "pending"]
    )

    runs_df = backfill_run_summaries(spark, f"{output_dir},{tiny_dir}")
    assert sorted(row.job_seq for row in runs_df.collect()) == pending_ids


def test_planned_job_backfills_missing_ranking(spark, tmp_path, output_dir):
    request = (1, parse_timestamp("2024-01-04"), "curated", None, None, None, None)
    data_dir = write_tables(
        tmp_path,
        playback_log=LOG,
        show_catalog=make_catalog_rows(1, 2),
        curated_requests=[request],
    )
    input_dirs = f"{output_dir},{data_dir}"
    assert_same_rows(
        serve_curated_requests(spark, input_dirs).select("items.id"), [([],)]
    )
    plan_missing_rankings(spark, input_dirs, output_dir=output_dir)
    backfill_publish(spark, input_dirs, output_dir=output_dir)
    assert_same_rows(
        serve_curated_requests(spark, input_dirs).select("items.id"), [(["1", "2"],)]
    )
    assert plan_missing_rankings(spark, input_dirs).isEmpty()


def test_new_plan_replaces_previous_plan_and_keeps_dispatched_jobs(
    spark, tiny_dir, output_dir
):
    dispatch_task_calls(spark, tiny_dir, output_dir)
    dispatched_jobs = job_table(spark, output_dir).read().collect()
    for _ in range(2):
        plan_df = plan_missing_rankings(spark, tiny_dir, output_dir=output_dir)
    queue = job_table(spark, output_dir).read().collect()
    assert set(dispatched_jobs) < set(queue)
    assert (
        len({row.job_seq for row in queue})
        == len(queue)
        == len(dispatched_jobs) + plan_df.count()
    )


def test_incremental_refresh_matches_full_recomputation(spark, awkward_dir, output_dir):
    refresh_touched_weeks(spark, awkward_dir, output_dir=output_dir)
    rankings_df = decode_weekly_lists(ranking_store(spark, output_dir).read())
    assert_same_rows(rankings_df, weekly_top_shows(spark, awkward_dir))


def test_restart_does_not_skip_or_duplicate_late_arriving_rows(
    spark, tmp_path, output_dir
):
    watermark = parse_timestamp("2024-01-20")
    log = [make_play("a", 1, day) for day in ("2024-01-02", "2024-01-09", "2024-01-20")]
    data_dir = write_tables(
        tmp_path, playback_log=log, show_catalog=make_catalog_rows(1)
    )
    store = ranking_store(spark, output_dir)
    assert len(republish_weeks(read_plays(spark, data_dir), store)) == 3

    write_tables(
        data_dir, playback_log=[make_play("b", 1, "2024-01-03", loaded_at=watermark)]
    )
    with crash_before_commit("stored_payloads"):
        republish_weeks(read_plays(spark, data_dir), store)
    weeks = republish_weeks(read_plays(spark, data_dir), store)
    assert weeks == [date(2024, 1, 1), date(2024, 1, 15)]
    assert_same_rows(
        decode_weekly_lists(store.read()), weekly_top_shows(spark, data_dir)
    )
