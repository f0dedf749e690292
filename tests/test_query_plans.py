"""Tests for the physical plan properties that queries need to scale to large tables."""

import re
from concurrent.futures import ThreadPoolExecutor
from unittest import mock

import pytest

from recurra import catalog
from recurra.business import DEFAULT_AS_OF_DATE
from recurra.dataset import Dataset
from recurra.operators.quality_log import quality_log
from recurra.operators.risk import most_at_risk
from recurra.primitives import joins
from recurra.sources.tables import read_exports
from tests.helpers import LARGE_DATA_CONF, session_settings

# Disable AQE so that exchange reuse is visible in the plan before execution.
STATIC_PLAN_CONF = {
    **LARGE_DATA_CONF,
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.maxMetadataStringLength": "1000",
}


@pytest.fixture(scope="module")
def plan_of(spark, small_sample):
    """Return a lookup from query name to its physical plan when no table is small enough to broadcast."""

    def explain(name: str) -> str:
        return get_physical_plan(catalog.QUERIES[name](spark, small_sample))

    with session_settings(spark, STATIC_PLAN_CONF), ThreadPoolExecutor(6) as pool:
        plan_futures = {name: pool.submit(explain, name) for name in catalog.QUERIES}
    return lambda name: plan_futures[name].result()


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def find_table_scans(plan: str, table: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table}.parquet" in line
    ]


@pytest.mark.parametrize("name", catalog.QUERIES)
def test_queries_avoid_cross_joins_and_python_udfs(plan_of, name):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python|InPandas", plan_of(name)
    )


def test_at_risk_report_scans_facts_once_with_pushdown_and_avoids_global_sort(
    spark, small_sample
):
    with session_settings(spark, STATIC_PLAN_CONF):
        plan = get_physical_plan(
            most_at_risk(Dataset(spark, small_sample).tables, DEFAULT_AS_OF_DATE)
        )
    (usage_scan,), (ticket_scan,), (invoice_scan,) = (
        find_table_scans(plan, t)
        for t in ("usage_events", "support_tickets", "invoices")
    )

    assert "GreaterThanOrEqual(event_date,2025-09-10)" in usage_scan
    assert (
        "ReadSchema: struct<customer_id:string,event_date:date,login_count:int>"
        in usage_scan
    )
    assert "GreaterThanOrEqual(created_date,2025-11-01)" in ticket_scan
    assert (
        "EqualTo(payment_status,Failed)" in invoice_scan
        and "amount_due" not in invoice_scan
    )
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_at_risk_report_filters_accounts_before_cleaning(spark, small_sample):
    plan = get_physical_plan(catalog.QUERIES["at_risk_accounts"](spark, small_sample))

    assert plan.index("partial_min_by") < plan.index("LeftSemi")


def test_leakage_report_filters_invoices_before_deduplication(plan_of):
    scans = find_table_scans(plan_of("payment_leakage"), "invoices")

    assert scans
    assert all(
        "Or(EqualTo(payment_status,Failed),EqualTo(payment_status,Refunded))" in scan
        for scan in scans
    )


@pytest.mark.parametrize(
    "name", ["usage_trend", "feature_adoption", "login_trend_fit", "silent_weeks"]
)
def test_usage_is_partially_aggregated_before_shuffle(plan_of, name):
    plan = plan_of(name)
    (scan,) = find_table_scans(plan, "usage_events")

    between_shuffle_and_scan = plan[: plan.index(scan)].rpartition("Exchange")[2]
    assert "partial_" in between_shuffle_and_scan


@pytest.mark.parametrize("table", ["invoices", "usage_events", "support_tickets"])
def test_integrity_report_scans_each_large_table_once(plan_of, table):
    assert len(find_table_scans(plan_of("integrity_report"), table)) == 1


@pytest.mark.parametrize("name", ["integrity_report", "quality_summary", "row_counts"])
def test_hot_key_detection_runs_at_most_once_per_table(spark, small_sample, name):
    with session_settings(spark, LARGE_DATA_CONF), mock.patch.object(
        joins, "_salts_per_key", return_value=None
    ) as salts_mock:
        catalog.QUERIES[name](spark, small_sample)

    first_columns = [call.args[0].columns[0] for call in salts_mock.call_args_list]
    assert len(first_columns) == len(set(first_columns))


def test_quality_log_and_median_share_one_scan_per_large_table(spark, small_sample):
    with session_settings(spark, STATIC_PLAN_CONF):
        plan = get_physical_plan(quality_log(read_exports(spark, small_sample)))

    assert [
        len(find_table_scans(plan, table))
        for table in ("invoices", "usage_events", "support_tickets")
    ] == [1, 1, 1]
