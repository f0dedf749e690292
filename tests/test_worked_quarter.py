"""Check report schemas and rows against hand-calculated results for one quarter of a small company's data.

Customer a has repeated failed payments and downgrades. Customer b opens support tickets, cancels at the end of
November and keeps logging in. Customer c starts two subscriptions on the same day, and d never subscribes.
Dates fall on the boundaries of the reporting windows.
"""

from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pytest

from recurra import catalog
from tests.helpers import (
    assert_same_rows,
    format_schema,
    customer,
    make_invoice,
    make_usage_event,
    collect_rows,
    make_subscription,
    make_ticket,
    write_exports,
)

SMB_PAID_ATTRIBUTES = {"company_size_band": "SMB", "acquisition_channel": "Paid"}

COMPANY = {
    "customers": [
        customer(
            "a",
            signup_date="2025-09-15",
            industry="retail",
            country="x",
            assigned_csm="M",
            **SMB_PAID_ATTRIBUTES
        ),
        customer(
            "b",
            signup_date="2025-09-30",
            industry=" RETAIL",
            country="y",
            **SMB_PAID_ATTRIBUTES
        ),
        customer("c", signup_date="2025-11-01", company_size_band="SMB"),
        customer("d", signup_date="2025-11-20"),
        customer("a", industry="from a later line"),
    ],
    "subscriptions": [
        make_subscription("a1", "a", "Growth", "2025-09-15", 200),
        make_subscription(
            "a2", "a", "Starter", "2025-11-15", -40, change_type="Downgrade"
        ),
        make_subscription(
            "b1",
            "b",
            "Growth",
            "2025-09-30",
            160.1,
            end_date="2025-11-30",
            status="Cancelled",
        ),
        make_subscription(
            "c1", "c", "Starter", "2025-12-01", 50, end_date="2025-11-01"
        ),
        make_subscription("c2", "c", None, "2025-12-01", None),
        make_subscription("x1", "nobody"),
    ],
    "invoices": [
        *[make_invoice("i1", "a1", "2025-09-15", "Paid", "200", amount_paid=200)] * 2,
        make_invoice("i2", "a1", "2025-10-15", "Failed", "200"),
        make_invoice("i3", "a1", "2025-11-15", "Failed", "200", amount_paid=50),
        make_invoice("i4", "a2", "2025-12-01", "Failed", "$40"),
        make_invoice("i5", "a2", "2025-12-15", "Paid", "40", amount_paid=45),
        make_invoice("i6", "b1", "2025-09-30", "Refunded", "100"),
        make_invoice("i7", "b1", "2025-12-30", "Paid", "tbd", amount_paid=5),
        make_invoice("i8", "x1", "2025-12-01"),
    ],
    "usage_events": [
        make_usage_event("e0", None, "2025-12-01"),
        make_usage_event("e1", "a", "2025-12-10", 9),
        make_usage_event("e2", "a", "2025-12-17", 7),
        make_usage_event("e3", "a", "2025-12-24", 5),
        make_usage_event("e4", "a", "2025-12-31", 3, feature_used=None),
        make_usage_event("e5", "b", "2025-11-30", 2, active_users_count=1),
        make_usage_event("e6", "b", "2025-11-24", 4),
        make_usage_event(
            "e7", "b", "2025-11-23", -1, active_users_count=3, feature_used="Maps"
        ),
        make_usage_event("e8", "b", "2025-12-31", 1),
        make_usage_event("e9", "b", "2025-12-30", 1),
    ],
    "support_tickets": [
        make_ticket("t1", "b", "2025-10-01", "High", 1, resolution_hours=5),
        make_ticket("t2", "b", "2025-11-30", "Urgent", 2, resolution_hours=10),
        make_ticket("t3", "a", "2025-11-15", None, 3),
        make_ticket("t4", "a", "2025-12-01", "High", 9, resolution_hours=99),
    ],
    "plan_prices": [
        {"plan_tier": "Growth", "list_price": 200},
        {"plan_tier": "Starter", "list_price": 50},
    ],
}


class ExpectedReport(NamedTuple):
    columns: str
    rows: list[tuple]
    where: str = "true"


EXPECTED_REPORTS = {
    "account_overview": ExpectedReport(
        "customer_id string, plan_tier string, status string, invoice_count bigint, amount_billed decimal(18,2), "
        "amount_collected decimal(18,2), logins bigint, features_used bigint, last_login_date date, tickets bigint, "
        "avg_csat double",
        [
            ("a", "Starter", "Active", 5, 680, 295, 24, 1, "2025-12-31", 1, 3),
            ("b", "Growth", "Cancelled", 2, 100, 5, 8, 2, "2025-12-31", 2, 1.5),
            ("c", None, "Active", 0, 0, 0, 0, 0, None, 0, None),
            ("d", None, None, 0, 0, 0, 0, 0, None, 0, None),
        ],
    ),
    "arr_snapshot": ExpectedReport(
        "current_arr decimal(18,2), current_mrr decimal(18,2), total_active_customers bigint",
        [(12 * 290, 290, 2)],
    ),
    "billed_after_plan_change": ExpectedReport(
        "subscription_id string, customer_id string, replaced_by string, replaced_on date, invoice_count bigint, "
        "amount_billed decimal(18,2), amount_collected decimal(18,2)",
        [("a1", "a", "a2", "2025-11-15", 1, 200, 50)],
    ),
    "billing_completeness": ExpectedReport(
        "subscription_id string, month string, finding string, expected_amount decimal(18,2), invoice_count bigint, "
        "billed_amount decimal(18,2)",
        [
            ("a1", "2025-12", "not_billed", 200, 0, None),
            ("a2", "2025-11", "not_billed", 40, 0, None),
            ("a2", "2025-12", "billed_repeatedly", 40, 2, 80),
            ("b1", "2025-09", "wrong_amount", 160.1, 1, 100),
            ("b1", "2025-10", "not_billed", 160.1, 0, None),
            ("b1", "2025-11", "not_billed", 160.1, 0, None),
            ("b1", "2025-12", "not_expected", None, 1, None),
            ("c1", "2025-12", "not_billed", 50, 0, None),
            ("c2", "2025-12", "not_billed", None, 0, None),
        ],
    ),
    "billing_schedule": ExpectedReport(
        "subscription_id string, invoice_date date, amount_due decimal(18,2), near_cancellation boolean",
        [
            ("b1", "2025-09-30", 160.1, False),
            ("b1", "2025-10-30", 160.1, True),
            ("b1", "2025-11-30", 160.1, True),
            ("c1", "2025-12-01", 50, True),
            ("c2", "2025-12-01", None, False),
        ],
        where="subscription_id > 'b'",
    ),
    "churn_by_channel": ExpectedReport(
        "acquisition_channel string, total_customers bigint, churned bigint, churn_pct double",
        [("Paid", 2, 1, 50), (None, 1, 0, 0)],
    ),
    "churn_by_segment": ExpectedReport(
        "segment_kind string, segment string, total_customers bigint, churned bigint, churn_pct double",
        [
            ("industry", "Retail", 2, 1, 50),
            ("industry", "Unknown", 1, 0, 0),
            ("country", "X", 1, 0, 0),
            ("country", "Y", 1, 1, 100),
            ("country", None, 1, 0, 0),
            ("company_size_band", "SMB", 3, 1, 100 / 3),
        ],
    ),
    "churn_training_set": ExpectedReport(
        "cutoff_date date, customer_id string, plan_tier string, mrr decimal(18,2), has_csm boolean, "
        "recent_logins double, prior_logins double, high_priority_tickets bigint, avg_csat double, "
        "failed_invoices bigint, churned boolean",
        [
            ("2025-09-30", "a", "Growth", 200, True, None, None, 0, None, 0, False),
            ("2025-09-30", "b", "Growth", 160.1, False, None, None, 0, None, 0, False),
            ("2025-10-31", "a", "Growth", 200, True, None, None, 0, None, 1, False),
            ("2025-10-31", "b", "Growth", 160.1, False, None, None, 1, 1, 0, True),
        ],
    ),
    "cohort_retention": ExpectedReport(
        "cohort_month string, months_since_signup int, cohort_size bigint, retained_customers bigint, "
        "retention_pct double, mrr decimal(18,2)",
        [
            ("2025-09", 0, 2, 2, 100, 360.1),
            ("2025-09", 1, 2, 2, 100, 360.1),
            ("2025-09", 2, 2, 1, 50, 40),
            ("2025-09", 3, 2, 1, 50, 40),
            ("2025-11", 0, 2, 0, 0, 0),
            ("2025-11", 1, 2, 0, 0, 0),
        ],
    ),
    "collection_rate_trend": ExpectedReport(
        "month string, invoice_count bigint, collection_rate_pct double, previous_rate_pct double",
        [
            ("2025-09", 2, 200 / 3, None),
            ("2025-10", 1, 0, 200 / 3),
            ("2025-11", 1, 25, 0),
            ("2025-12", 3, 62.5, 25),
        ],
    ),
    "csm_churn_effect": ExpectedReport(
        "company_size_band string, customers_with_csm bigint, customers_without_csm bigint, "
        "churn_pct_with_csm double, churn_pct_without_csm double, churn_ratio double",
        [("SMB", 1, 2, 0, 50, None)],
    ),
    "customer_month_mrr": ExpectedReport(
        "customer_id string, month string, subscription_id string, plan_tier string, mrr decimal(18,2)",
        [
            ("a", "2025-10", "a1", "Growth", 200),
            ("a", "2025-11", "a2", "Starter", 40),
            ("a", "2025-12", "a2", "Starter", 40),
            ("b", "2025-10", "b1", "Growth", 160.1),
            ("b", "2025-11", None, None, 0),
            ("b", "2025-12", None, None, 0),
            ("c", "2025-12", "c2", None, 0),
        ],
        where="month > '2025-09'",
    ),
    "dashboard_cube": ExpectedReport(
        "rolled_up int, industry string, company_size_band string, acquisition_channel string, plan_tier string, "
        "total_customers bigint, active_customers bigint, arr decimal(18,2), churned bigint, "
        "amount_billed decimal(18,2), amount_collected decimal(18,2)",
        [
            (15, None, None, None, None, 3, 2, 3480, 1, 780, 300),
            (14, None, None, None, "Growth", 2, 1, 2400, 1, 700, 255),
            (14, None, None, None, "Starter", 2, 2, 1080, 0, 80, 45),
            (14, None, None, None, None, 1, 1, 0, 0, 0, 0),
        ],
        where="rolled_up >= 14",
    ),
    "discount_churn": ExpectedReport(
        "acquisition_channel string, heavy_discount boolean, customers bigint, churned bigint, churn_pct double, "
        "pct_of_list_price double",
        [("Paid", True, 2, 1, 50, 100 * 200.1 / 250)],
    ),
    "dropped_rows": ExpectedReport(
        "table_name string, record_id string, reason string",
        [
            ("customers", "a", "repeated_key"),
            ("subscriptions", "x1", "orphan"),
            ("invoices", "i1", "exact_copy"),
            ("invoices", "i8", "orphan"),
            ("usage_events", "e0", "orphan"),
            ("support_tickets", "t4", "invalid_csat"),
        ],
    ),
    "executive_kpis": ExpectedReport(
        "arr decimal(18,2), active_customers bigint, logo_churn_pct double, collection_rate_pct double, "
        "avg_csat double",
        [(3480, 2, 100 / 3, 100 * 300 / 780, 2)],
    ),
    "failed_payment_streaks": ExpectedReport(
        "subscription_id string, first_date date, last_date date, failed_days bigint, amount_failed decimal(18,2), "
        "next_date date",
        [("a1", "2025-10-15", "2025-11-15", 2, 400, None)],
    ),
    "failed_payments": ExpectedReport(
        "customer_id string",
        [("a",)],
    ),
    "feature_adoption": ExpectedReport(
        "feature_used string, readings bigint, customers bigint, adoption_pct double",
        [("Forms", 7, 2, 100), ("Maps", 1, 1, 50), ("Unspecified", 1, 1, 50)],
    ),
    "implied_discount": ExpectedReport(
        "subscription_id string, plan_tier string, mrr_amount decimal(18,2), list_price decimal(18,2), "
        "discount_pct double",
        [
            ("a1", "Growth", 200, 200, 0),
            ("a2", "Starter", 40, 50, 20),
            ("b1", "Growth", 160.1, 200, 20),
            ("c1", "Starter", 50, 50, 0),
            ("c2", None, None, None, None),
        ],
    ),
    "integrity_report": ExpectedReport(
        "stage string, table_name string, check_kind string, rows_checked bigint, violations bigint",
        [
            ("raw", "customers", "primary_key", 5, 1),
            ("raw", "subscriptions", "foreign_key", 6, 1),
            ("raw", "usage_events", "foreign_key", 10, 1),
            ("raw", "invoices", "primary_key", 9, 1),
            ("raw", "invoices", "foreign_key", 9, 0),
            ("clean", "invoices", "primary_key", 7, 0),
            ("clean", "invoices", "foreign_key", 7, 0),
        ],
        where="violations > 0 OR table_name = 'invoices'",
    ),
    "invoice_audit_sample": ExpectedReport(
        "sample_kind string, invoice_id string, amount_due decimal(18,2)",
        [("count", "i5", 40), ("count", "i6", 100), ("count", "i7", None)],
        where="sample_kind = 'count' AND invoice_id > 'i4'",
    ),
    "latest_subscription": ExpectedReport(
        "subscription_id string, customer_id string, plan_tier string, start_date date, end_date date, "
        "billing_cycle string, mrr_amount decimal(18,2), status string, change_type string",
        [
            ("a2", "a", "Starter", "2025-11-15", None, None, 40, "Active", "Downgrade"),
            (
                "b1",
                "b",
                "Growth",
                "2025-09-30",
                "2025-11-30",
                None,
                160.1,
                "Cancelled",
                "New",
            ),
            ("c2", "c", None, "2025-12-01", None, None, None, "Active", "New"),
        ],
    ),
    "load_warehouse": ExpectedReport(
        "table_name string, month string, row_count bigint, distinct_ids bigint",
        [
            ("subscriptions", "2025-12", 2, 2),
            ("invoices", "2025-12", 3, 3),
            ("usage_events", "2025-12", 6, 6),
        ],
        where="month = '2025-12'",
    ),
    "login_trend_fit": ExpectedReport(
        "customer_id string, readings bigint, slope_per_week double, fitted_logins double",
        [("a", 4, -2, 3), ("b", 5, -7 * 39.8 / 1485.2, 1.6 - 21.4 * 39.8 / 1485.2)],
    ),
    "logo_churn_by_tier": ExpectedReport(
        "plan_tier string, total_customers bigint, churned_customers bigint, logo_churn_pct double",
        [("Growth", 2, 1, 50), ("Starter", 2, 0, 0), (None, 1, 0, 0)],
    ),
    "manual_review_queue": ExpectedReport(
        "table_name string, record_id string, customer_id string, reason string, amount decimal(18,2)",
        [
            ("subscriptions", "c1", "c", "active_with_end_date", 50),
            ("invoices", "i5", "a", "overpaid", 5),
        ],
    ),
    "monthly_revenue_gap": ExpectedReport(
        "month string, amount_billed decimal(18,2), amount_collected decimal(18,2), revenue_gap decimal(18,2), "
        "gap_pct double, failed_gap decimal(18,2), refunded_gap decimal(18,2), other_gap decimal(18,2)",
        [
            ("2025-09", 300, 200, 100, 100 / 3, 0, 100, 0),
            ("2025-10", 200, 0, 200, 100, 200, 0, 0),
            ("2025-11", 200, 50, 150, 75, 150, 0, 0),
            ("2025-12", 80, 50, 30, 37.5, 40, 0, -10),
        ],
    ),
    "mrr_by_start_month": ExpectedReport(
        "month string, plan_tier string, active_customers bigint, mrr decimal(18,2), arr decimal(18,2)",
        [
            ("2025-09", "Growth", 1, 200, 2400),
            ("2025-11", "Starter", 1, 40, 480),
            ("2025-12", "Starter", 1, 50, 600),
            ("2025-12", None, 1, None, None),
        ],
    ),
    "mrr_by_tier": ExpectedReport(
        "plan_tier string, active_customers bigint, mrr decimal(18,2), arr decimal(18,2), pct_of_total_mrr double",
        [
            ("Growth", 1, 200, 2400, 69),
            ("Starter", 2, 90, 1080, 31),
            (None, 1, None, None, None),
        ],
    ),
    "mrr_movement": ExpectedReport(
        "month string, change_type string, customers bigint, mrr_impact decimal(18,2)",
        [
            ("2025-09", "New", 2, 360.1),
            ("2025-11", "Downgrade", 1, 40),
            ("2025-12", "New", 1, 50),
        ],
    ),
    "mrr_trend_by_tier": ExpectedReport(
        "month string, plan_tier string, active_customers bigint, mrr decimal(18,2), arr decimal(18,2)",
        [
            ("2025-11", "Growth", 2, 360.1, 4321.2),
            ("2025-11", "Starter", 1, 40, 480),
            ("2025-12", "Growth", 1, 200, 2400),
            ("2025-12", "Starter", 1, 40, 480),
            ("2025-12", None, 1, 0, 0),
        ],
        where="month > '2025-10'",
    ),
    "net_new_mrr": ExpectedReport(
        "month string, new_mrr decimal(18,2), expansion_mrr decimal(18,2), contraction_mrr decimal(18,2), "
        "churned_mrr decimal(18,2), net_new_mrr decimal(18,2)",
        [
            ("2025-09", 360.1, 0, 0, 160.1, 200),
            ("2025-11", 0, 0, 40, 0, -40),
            ("2025-12", 50, 0, 0, 0, 50),
        ],
    ),
    "new_mrr_by_change_type": ExpectedReport(
        "change_type string, subscription_count bigint, customers bigint, mrr_impact decimal(18,2)",
        [("New", 4, 3, 410.1), ("Downgrade", 1, 1, 40)],
    ),
    "payment_leakage": ExpectedReport(
        "month string, payment_status string, invoice_count bigint, amount_billed decimal(18,2), "
        "amount_collected decimal(18,2), revenue_gap decimal(18,2)",
        [
            ("2025-09", "Refunded", 1, 100, 0, 100),
            ("2025-10", "Failed", 1, 200, 0, 200),
            ("2025-11", "Failed", 1, 200, 50, 150),
        ],
        where="month < '2025-12'",
    ),
    "plan_migration": ExpectedReport(
        "from_state string, to_state string, moves bigint, mrr_change decimal(18,2), probability double",
        [
            ("Growth", "Growth", 2, 0, 0.5),
            ("Growth", "Starter", 1, -160, 0.25),
            ("Growth", "Inactive", 1, -160.1, 0.25),
            ("Starter", "Starter", 1, 0, 1),
            ("Inactive", "Inactive", 1, 0, 1),
        ],
    ),
    "quarterly_retention_by_channel": ExpectedReport(
        "quarter string, acquisition_channel string, base_customers bigint, base_mrr decimal(18,2), "
        "logo_retention_pct double, nrr_pct double, grr_pct double",
        [("2025-Q4", "Paid", 2, 360.1, 50, 4000 / 360.1, 4000 / 360.1)],
    ),
    "reconciliation_totals": ExpectedReport(
        "invoice_count bigint, distinct_invoices bigint, amount_billed decimal(18,2), "
        "amount_collected decimal(18,2), revenue_gap decimal(18,2), failed_gap decimal(18,2), "
        "refunded_gap decimal(18,2), other_gap decimal(18,2), collection_rate_pct double",
        [(7, 7, 780, 300, 480, 390, 100, -10, 100 * 300 / 780)],
    ),
    "revenue_churn_by_tier": ExpectedReport(
        "plan_tier string, total_mrr decimal(18,2), churned_mrr decimal(18,2), revenue_churn_pct double",
        [("Growth", 360.1, 160.1, 44.5), ("Starter", 90, 0, 0)],
        where="plan_tier IS NOT NULL",
    ),
    "revenue_concentration": ExpectedReport(
        "customer_id string, mrr decimal(18,2), revenue_rank bigint, cumulative_mrr decimal(18,2), "
        "cumulative_pct double",
        [("a", 240, 1, 240, 100 * 240 / 290), ("c", 50, 2, 290, 100)],
    ),
    "revenue_lost_by_tier": ExpectedReport(
        "plan_tier string, cancelled_mrr decimal(18,2), downgrade_mrr decimal(18,2), unpaid_amount decimal(18,2)",
        [("Growth", 160.1, 160, 450), ("Starter", 0, 0, 40), (None, 0, 0, 0)],
    ),
    "risk_score_backtest": ExpectedReport(
        "risk_flag_count int, observations bigint, churned bigint, churn_pct double, precision_pct double, "
        "recall_pct double",
        [(0, 4, 0, 0, 100 * 5 / 12, 100), (1, 8, 5, 62.5, 62.5, 100)],
    ),
    "risk_score_history": ExpectedReport(
        "score_date date, customer_id string, usage_flag boolean, ticket_flag boolean, csat_flag boolean, "
        "payment_flag boolean, risk_flag_count int",
        [
            ("2025-09-24", "a", False, False, False, False, 0),
            ("2025-10-15", "a", False, False, False, True, 1),
            ("2025-10-15", "b", False, False, True, False, 1),
            ("2025-12-03", "a", False, False, False, True, 1),
            ("2025-12-03", "c", False, False, False, False, 0),
        ],
        where="score_date IN (DATE'2025-09-24', DATE'2025-10-15', DATE'2025-12-03')",
    ),
    "row_counts": ExpectedReport(
        "table_name string, rows_in bigint, rows_out bigint, rows_dropped bigint",
        [
            ("customers", 5, 4, 1),
            ("subscriptions", 6, 5, 1),
            ("invoices", 9, 7, 2),
            ("usage_events", 10, 9, 1),
            ("support_tickets", 4, 3, 1),
            ("total", 34, 28, 6),
        ],
    ),
    "silent_weeks": ExpectedReport(
        "customer_id string, total_weeks bigint, silent_weeks bigint, longest_silence bigint, final_silence bigint",
        [("a", 7, 3, 3, 0), ("b", 9, 7, 7, 0), ("c", 5, 5, 5, 5)],
    ),
    "subscription_tenure": ExpectedReport(
        "subscription_id string, customer_id string, tenure_days int, tenure_months int",
        [
            ("a1", "a", 107, 3),
            ("a2", "a", 46, 1),
            ("b1", "b", 61, 2),
            ("c1", "c", 0, 1),
            ("c2", "c", 30, 1),
        ],
    ),
    "support_before_churn": ExpectedReport(
        "many_high_priority boolean, low_csat boolean, customers bigint, churned bigint, churn_pct double",
        [(True, True, 1, 1, 100), (False, False, 2, 0, 0)],
    ),
    "support_load_by_plan": ExpectedReport(
        "month string, has_plan boolean, plan_tier string, tickets bigint, high_priority_tickets bigint, "
        "customers bigint, avg_csat double",
        [
            ("2025-10", True, "Growth", 1, 1, 1, 1),
            ("2025-11", False, None, 1, 1, 1, 2),
            ("2025-11", True, "Starter", 1, 0, 1, 3),
        ],
    ),
    "support_vs_churn": ExpectedReport(
        "customer_status string, avg_csat double, avg_resolution_hours double, customers bigint, "
        "high_priority_tickets bigint",
        [("Active", 3, 7.5, 1, 0), ("Churned", 1.5, 7.5, 1, 2)],
    ),
    "survival_by_tier": ExpectedReport(
        "plan_tier string, tenure_months int, at_risk bigint, churned bigint, censored bigint, survival double",
        [
            ("Growth", 2, 2, 1, 0, 0.5),
            ("Growth", 3, 1, 0, 1, 0.5),
            ("Starter", 1, 1, 0, 1, 1),
        ],
    ),
    "ticket_priority_distribution": ExpectedReport(
        "priority string, tickets bigint, share_pct double",
        [("High", 1, 100 / 3), ("Urgent", 1, 100 / 3), (None, 1, 100 / 3)],
    ),
    "ticket_signals": ExpectedReport(
        "customer_id string, tickets_last_60d bigint, high_priority_tickets bigint, avg_csat_last_60d double",
        [("a", 1, 0, 3), ("b", 1, 1, 2)],
    ),
    "unpaid_invoice_aging": ExpectedReport(
        "plan_tier string, age_band string, invoice_count bigint, customers bigint, amount_open decimal(18,2), "
        "amount_open_active decimal(18,2)",
        [
            ("Growth", "61-90", 1, 1, 200, 200),
            ("Growth", "31-60", 1, 1, 150, 150),
            ("Starter", "0-30", 1, 1, 40, 40),
        ],
    ),
    "usage_after_cancellation": ExpectedReport(
        "customer_id string, plan_tier string, end_date date, mrr_amount decimal(18,2), last_login_date date, "
        "logins bigint, unbilled_months bigint, unbilled_amount decimal(18,2)",
        [("b", "Growth", "2025-11-30", 160.1, "2025-12-31", 2, 2, 320.2)],
    ),
    "usage_before_churn": ExpectedReport(
        "weeks_before int, customers bigint, readings bigint, avg_logins double, avg_active_users double",
        [(0, 1, 2, 3, 1), (1, 1, 1, 0, 3)],
    ),
    "usage_trend": ExpectedReport(
        "customer_id string, recent_avg_logins double, prior_avg_logins double",
        [("a", 6, None), ("b", 1.6, None)],
    ),
    "weekly_spine": ExpectedReport(
        "customer_id string, week_idx int, event_date date, weeks_remaining int, pre_churn boolean",
        [
            ("a", 0, "2025-11-15", 6, False),
            ("b", 0, "2025-09-30", 8, True),
            ("b", 8, "2025-11-25", 0, True),
            ("c", 0, "2025-12-01", 4, False),
        ],
        where="week_idx IN (0, 8)",
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    export_dir = write_exports(tmp_path_factory.mktemp("quarter"), **COMPANY)

    def run_report(name):
        report_df = catalog.ENTRY_POINTS[name](spark, export_dir)
        return format_schema(report_df), collect_rows(
            report_df.where(EXPECTED_REPORTS[name].where)
        )

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_report, name) for name in EXPECTED_REPORTS}


@pytest.mark.parametrize("name", EXPECTED_REPORTS)
def test_report_matches_expected_schema_and_rows(results, name):
    schema, rows = results[name].result()

    assert schema == EXPECTED_REPORTS[name].columns
    assert_same_rows(rows, EXPECTED_REPORTS[name].rows)
