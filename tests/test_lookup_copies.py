"""Test that a lookup table above the broadcast threshold is not broadcast after salting."""

import pytest

from tests.builders import make_play, make_catalog_rows, write_tables
from tests.recording import get_physical_plan, get_salted_join_strategies
from tests.sessions import session_settings
from viewrank.operators.joins import _estimate_size_bytes, join_lookup
from viewrank.plans.inputs import read_tables


@pytest.mark.parametrize("plays", [1, 20_000])
def test_salted_lookup_uses_sort_merge_join_after_column_pruning(
    spark, tmp_path, plays
):
    log = [make_play(str(device), 1, "2024-01-02") for device in range(plays)]
    data_dir = write_tables(
        tmp_path, playback_log=log, show_catalog=make_catalog_rows(*range(5000))
    )
    log, catalog_df = read_tables(spark, data_dir, "playback_log", "show_catalog")
    broadcast_threshold = str(_estimate_size_bytes(catalog_df) - 1)
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold}
    ):
        joined_df = join_lookup(
            log, catalog_df, ["content_id"], "left_semi", spread_by=["device_id"]
        )
        pruned_df = joined_df.select("loaded_at")
        assert get_salted_join_strategies(get_physical_plan(pruned_df)) == {
            "SortMergeJoin"
        }
        assert pruned_df.count() == plays
