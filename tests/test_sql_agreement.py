"""Check that each query with a reference SQL definition matches it on the sample, messy and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from recurra import catalog
from recurra.definitions import get_sql_definition
from tests.helpers import LARGE_DATA_CONF, assert_same_rows, run_sql, session_settings

# Approximations, fitted models, free-text output and CSV ingestion have dedicated tests.
TESTED_ELSEWHERE = {
    "approx_active_customers",
    "approx_heavy_accounts",
    "approx_resolution_percentiles",
    "churn_flag_weights",
    "churn_prediction",
    "cleaning_run",
    "import_raw_exports",
    "lifetime_value_by_tier",
    "payment_failure_prediction",
    "plan_mix_forecast",
    "quality_log",
    "raw_column_profile",
    "retention_action_impact",
    "usage_segments",
}
QUERY_NAMES = [name for name in catalog.ENTRY_POINTS if name not in TESTED_ELSEWHERE]

CONF_BY_DATASET = {"small_sample": {}, "messy": LARGE_DATA_CONF, "empty": {}}


@pytest.fixture(scope="module", params=CONF_BY_DATASET)
def runs(spark, request):
    """Return the data directory and a completed future per query. Queries are small, so they run concurrently."""
    data_dir = request.getfixturevalue(request.param)

    def run_query(name):
        result_df = catalog.ENTRY_POINTS[name](spark, data_dir)
        return result_df.columns, result_df.collect()

    with session_settings(spark, CONF_BY_DATASET[request.param]), ThreadPoolExecutor(
        6
    ) as pool:
        return data_dir, {
            name: pool.submit(run_query, name) for name in reversed(QUERY_NAMES)
        }


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_query_matches_reference_sql(runs, name):
    data_dir, futures = runs
    columns, rows = futures[name].result()
    expected = run_sql(data_dir, get_sql_definition(name.removeprefix("stream_")))

    assert columns == list(expected.columns)
    assert_same_rows(rows, expected.fetchall())
