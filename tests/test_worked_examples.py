"""Check reports against hand-calculated results for a three-customer dataset.

Customer a upgrades, b cancels and c downgrades, all in April 2025. By December, customer a has every risk flag set.
"""

from datetime import date
from fractions import Fraction

import pytest

from recurra import catalog
from recurra.business import DEFAULT_AS_OF_DATE
from recurra.dataset import Dataset
from recurra.operators import billing, retention, risk
from recurra.operators.signals import RiskRules
from tests.helpers import (
    customer,
    make_invoice,
    make_usage_event,
    collect_rows,
    make_subscription,
    make_ticket,
    write_exports,
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_exports(
        tmp_path_factory.mktemp("worked"),
        customers=[
            customer("a", acquisition_channel="Paid"),
            customer("b", acquisition_channel="Referral"),
            customer("c", acquisition_channel="Organic"),
        ],
        subscriptions=[
            make_subscription("s1", "a", "Starter", "2025-01-10", 49),
            make_subscription(
                "s2", "a", "Growth", "2025-04-10", 199, change_type="Upgrade"
            ),
            make_subscription(
                "s3",
                "b",
                "Growth",
                "2025-01-31",
                199,
                end_date="2025-04-30",
                status="Cancelled",
            ),
            make_subscription("s4", "c", "Enterprise", "2025-01-20", 899),
            make_subscription(
                "s5", "c", "Growth", "2025-04-20", 199, change_type="Downgrade"
            ),
        ],
        invoices=[
            make_invoice("i1", "s1", "2025-10-02", "Failed"),
            make_invoice("i2", "s4", "2025-10-01", "Failed"),
            make_invoice("i3", "s5", "2025-12-20", "Refunded"),
        ],
        usage_events=[
            make_usage_event("e1", "a", "2025-09-10", 30),
            make_usage_event("e2", "a", "2025-11-05", 10),
            make_usage_event("e3", "a", "2025-12-20", 2),
            make_usage_event("e4", "c", "2025-10-01", 0),
            make_usage_event("e5", "c", "2025-12-01", 5),
        ],
        support_tickets=[
            make_ticket("t1", "a", "2025-11-01", "High", 2),
            make_ticket("t2", "a", "2025-12-01", "Urgent", 3),
            make_ticket("t3", "a", "2025-10-31", "High", 1),
        ],
    )


@pytest.fixture(scope="module")
def data(spark, folder):
    return Dataset(spark, folder)


EXPECTED_ORDERED_REPORTS = {
    "arr_snapshot": [(16152, 1346, 2)],
    "mrr_by_tier": [
        ("Enterprise", 1, 899, 10788, 66.8),
        ("Growth", 2, 398, 4776, 29.6),
        ("Starter", 1, 49, 588, 3.6),
    ],
    "mrr_by_start_month": [
        ("2025-01", "Enterprise", 1, 899, 10788),
        ("2025-01", "Starter", 1, 49, 588),
        ("2025-04", "Growth", 2, 398, 4776),
    ],
    "mrr_movement": [
        ("2025-01", "New", 3, 1147),
        ("2025-04", "Downgrade", 1, 199),
        ("2025-04", "Upgrade", 1, 199),
    ],
    "net_new_mrr": [("2025-01", 1147, 0, 0, 199, 948), ("2025-04", 0, 199, 199, 0, 0)],
    "payment_leakage": [
        ("2025-10", "Failed", 2, 200, 0, 200),
        ("2025-12", "Refunded", 1, 100, 0, 100),
    ],
    "logo_churn_by_tier": [
        ("Growth", 3, 1, 33.3),
        ("Enterprise", 1, 0, 0),
        ("Starter", 1, 0, 0),
    ],
    "revenue_churn_by_tier": [
        ("Growth", 597, 199, 33.3),
        ("Enterprise", 899, 0, 0),
        ("Starter", 49, 0, 0),
    ],
    "churn_by_channel": [
        ("Referral", 1, 1, 100),
        ("Organic", 1, 0, 0),
        ("Paid", 1, 0, 0),
    ],
    "support_vs_churn": [("Active", 2.0, None, 1, 6)],
}


@pytest.mark.parametrize("name", EXPECTED_ORDERED_REPORTS)
def test_report_returns_expected_rows_in_order(spark, folder, name):
    assert (
        collect_rows(catalog.QUERIES[name](spark, folder))
        == EXPECTED_ORDERED_REPORTS[name]
    )


def test_at_risk_accounts_lists_active_subscriptions_with_risk_metrics(data):
    report_df = risk.at_risk_accounts(data.tables, DEFAULT_AS_OF_DATE).drop(
        "company_name", "company_size_band", "assigned_csm"
    )
    at_risk_metrics = (6.0, 20.0, 70.0, 2, 2, 2.5, "YES", 4)
    healthy_metrics = (5.0, 0.0, None, 0, 0, 5.0, "NO", 0)

    assert collect_rows(report_df) == [
        ("a", "Growth", 199, *at_risk_metrics),
        ("a", "Starter", 49, *at_risk_metrics),
        ("c", "Enterprise", 899, *healthy_metrics),
        ("c", "Growth", 199, *healthy_metrics),
    ]


def test_lookback_windows_shift_with_as_of_date(data):
    previous_day_df = risk.failed_payments(
        data.invoices, data.subscriptions, date(2025, 12, 30)
    )
    next_day_df = risk.at_risk_accounts(data.tables, date(2026, 1, 1), limit=1)

    assert sorted(collect_rows(previous_day_df)) == [("a",), ("c",)]
    assert collect_rows(
        next_day_df, "recent_weekly_logins", "prior_weekly_logins", "risk_flag_count"
    ) == [(2.0, 10.0, 1)]


def test_usage_drop_to_exact_threshold_is_not_flagged(data):
    scored_df = risk.score_active_accounts(
        data.tables,
        DEFAULT_AS_OF_DATE,
        RiskRules(usage_ratio=Fraction(6, 20), urgent_tickets=3),
    )

    assert min(
        collect_rows(scored_df, "customer_id", "usage_flag", "ticket_flag", "csat_flag")
    ) == ("a", False, False, True)


def test_billing_dates_drift_after_short_month_unless_anchored(data):
    def collect_charges(**options):
        schedule_df = billing.billing_schedule(
            data.subscriptions.where("subscription_id = 's3'"),
            DEFAULT_AS_OF_DATE,
            **options
        )
        return sorted(collect_rows(schedule_df, "invoice_date", "near_cancellation"))

    assert collect_charges() == [
        ("2025-01-31", False),
        ("2025-02-28", False),
        ("2025-03-28", True),
        ("2025-04-28", True),
    ]
    assert collect_charges(anchored=True)[2:] == [
        ("2025-03-31", True),
        ("2025-04-30", True),
    ]


def test_mrr_bridge_records_changes_in_effective_month(data):
    april_df = retention.build_mrr_bridge(data.subscriptions, DEFAULT_AS_OF_DATE).where(
        "month = '2025-04'"
    )

    assert collect_rows(april_df) == [("2025-04", 1147, 0, 0, 150, 700, 199, 398)]


def test_mrr_bridge_excludes_changes_after_mid_month_as_of_date(data):
    bridge_df = retention.build_mrr_bridge(data.subscriptions, date(2025, 4, 15))

    assert max(collect_rows(bridge_df)) == ("2025-04", 1147, 0, 0, 150, 0, 0, 1297)


def test_retention_over_three_months(data):
    nrr_df = retention.net_revenue_retention(
        data.subscriptions, DEFAULT_AS_OF_DATE, months=3
    )
    grr_df = retention.gross_revenue_retention(
        data.subscriptions, DEFAULT_AS_OF_DATE, months=3
    )

    assert min(collect_rows(nrr_df)) == (
        "2025-04",
        3,
        1147,
        398,
        pytest.approx(34.7, abs=0.05),
    )
    assert min(collect_rows(grr_df)) == (
        "2025-04",
        1147,
        248,
        199,
        700,
        pytest.approx(21.6, abs=0.05),
    )
