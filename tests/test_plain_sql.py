"""Every exact job matches its plain SQL reference on sample, edge-case and empty data."""

import pytest

from tests.comparison import assert_job_equals_sql
from tests.sessions import as_if_large, run_concurrently, get_selected_names
from viewrank.jobs import JOBS
from viewrank.plain_sql import has_plain_sql

JOBS_WITH_SQL = [name for name, job in JOBS.items() if has_plain_sql(job)]


def _run_sql_comparisons(spark, request, data_dir):
    def check_job(name):
        if name in JOBS_WITH_SQL:
            return assert_job_equals_sql(spark, JOBS[name], data_dir)
        return len(JOBS[name](spark, data_dir).collect())

    return run_concurrently(check_job, get_selected_names(request))


@pytest.fixture(scope="module")
def rows_on_sample(spark, request, small_dir):
    return _run_sql_comparisons(spark, request, small_dir)


@pytest.fixture(scope="module")
def rows_on_awkward(spark, request, awkward_dir):
    with as_if_large(spark):
        return _run_sql_comparisons(spark, request, awkward_dir)


@pytest.fixture(scope="module")
def rows_on_empty(spark, request, empty_dir):
    return _run_sql_comparisons(spark, request, empty_dir)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_sample_data(name, rows_on_sample):
    assert rows_on_sample[name].result() > 0


@pytest.mark.parametrize("name", JOBS)
def test_edge_case_data_on_large_table_code_paths(name, rows_on_awkward):
    assert rows_on_awkward[name].result() > 0


@pytest.mark.parametrize("name", JOBS)
def test_empty_tables(name, rows_on_empty):
    assert rows_on_empty[name].result() == (1 if name == "store_stats" else 0)
