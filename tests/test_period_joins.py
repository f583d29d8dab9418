"""Period size estimates use the actual cell count, so a small set of periods is broadcast."""

from tests.builders import make_play, make_catalog_rows, write_tables
from tests.recording import collect_job_plans, get_salted_join_strategies
from tests.sessions import session_settings
from viewrank.plans.ranking import rolling_week_top_shows


def test_join_with_few_periods_is_not_salted(spark, tmp_path):
    log = [make_play("a", 1, f"2024-01-0{day}") for day in range(1, 10)]
    data_dir = write_tables(
        tmp_path, playback_log=log, show_catalog=make_catalog_rows(1)
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}):
        assert not get_salted_join_strategies(
            collect_job_plans(rolling_week_top_shows, spark, data_dir)
        )
