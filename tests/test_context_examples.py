"""Test that contexts producing identical ranker examples are aggregated into one row."""

from tests.builders import make_play, make_catalog_rows, write_tables
from tests.comparison import assert_same_rows
from viewrank.plans.inputs import read_plays
from viewrank.plans.models.context import SignalTables
from viewrank.plans.serving.context_lists import TYPED_SHOW_KEYS


def test_devices_that_never_watched_candidate_share_one_example(spark, tmp_path):
    prior_plays = [
        make_play(device, show, "2024-01-02")
        for device, show in [("0", 1), ("1", 1), ("1", 2)]
    ]
    label_plays = [
        make_play(device, show, "2024-01-09")
        for device, show in [("0", 1), ("2", 1), ("3", 2)]
    ]
    data_dir = write_tables(
        tmp_path,
        playback_log=prior_plays + label_plays,
        show_catalog=make_catalog_rows(1, 2),
    )
    contexts_df = spark.range(100).selectExpr(
        "DATE '2024-01-08' AS week_start",
        "string(id) AS device_id",
        "bigint(NULL) AS dma_id",
        "1L AS platform_id",
    )
    examples_df = SignalTables(read_plays(spark, data_dir, TYPED_SHOW_KEYS)).examples(
        contexts_df, per_source=1
    )
    assert_same_rows(
        examples_df.select("show_id", "everyone", "device", "watched", "copies"),
        [
            (1, 2, 1, True, 1),
            (1, 2, 1, False, 1),
            (1, 2, 0, True, 1),
            (1, 2, 0, False, 97),
            (2, 1, 1, False, 1),
        ],
    )
