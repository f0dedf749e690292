"""Check reports that need dedicated input data against hand-calculated results."""

from datetime import date

import pytest

from recurra import catalog
from recurra.errors import DataQualityError
from recurra.jobs import closing
from tests.helpers import (
    action,
    assert_report,
    make_payment_attempt,
    make_billing_lines,
    customer,
    make_invoice,
    get_modification_times,
    make_usage_event,
    collect_rows,
    crash_before_commit,
    make_subscription,
    make_ticket,
    update,
)

ONE_ACCOUNT = {
    "customers": [customer("a")],
    "subscriptions": [make_subscription("s", "a")],
}


@pytest.fixture
def run(spark, exports):
    return lambda name, **tables: catalog.ENTRY_POINTS[name](spark, exports(**tables))


def test_renewals_include_only_subscriptions_active_on_anniversary(run):
    def make_annual_subscription(name, start_date="2024-02-01", **overrides):
        return make_subscription(
            name,
            name,
            start_date=start_date,
            mrr_amount=100,
            billing_cycle="Annual",
            **overrides,
        )

    subscriptions = [
        make_annual_subscription("ended", end_date="2024-06-30"),
        make_annual_subscription("ends that day", end_date="2026-02-01"),
        make_annual_subscription("replaced later"),
        make_annual_subscription("replaced before"),
        make_annual_subscription("last day", "2025-03-31"),
        make_annual_subscription("a day late", "2025-04-01"),
    ]
    successors = [
        make_subscription("n1", "replaced later", start_date="2026-06-01"),
        make_subscription("n2", "replaced before", start_date="2026-01-15"),
    ]
    customer_ids = [subscription["customer_id"] for subscription in subscriptions]
    low_csat_tickets = [
        make_ticket(customer_id, customer_id, "2025-12-01", csat_score=1)
        for customer_id in customer_ids
    ]
    tables = {
        "customers": map(customer, customer_ids),
        "subscriptions": subscriptions + successors,
        "support_tickets": low_csat_tickets,
    }

    assert_report(
        run("renewals_at_risk", **tables),
        "renewal_date date, customer_id string, subscription_id string, plan_tier string, arr decimal(18,2), "
        "usage_flag boolean, ticket_flag boolean, csat_flag boolean, payment_flag boolean, risk_flag_count int",
        [
            (
                "2026-02-01",
                "replaced later",
                "replaced later",
                "Growth",
                1200,
                False,
                False,
                True,
                False,
                1,
            ),
            (
                "2026-03-31",
                "last day",
                "last day",
                "Growth",
                1200,
                False,
                False,
                True,
                False,
                1,
            ),
        ],
    )


def test_suspected_duplicates_reference_original_record(run):
    usage_events = [
        make_usage_event(f"e{n}", None, "2025-01-01", received_date=f"2025-01-0{n}")
        for n in (3, 1, 2)
    ]
    usage_events.append(make_usage_event("e4", None, "2025-01-01", 2))
    tickets = [
        make_ticket("t1", "a", "2025-02-01"),
        make_ticket("t2", "a", "2025-02-01"),
        make_ticket("t3", "a", "2025-02-02"),
    ]

    assert_report(
        run("suspected_duplicates", usage_events=usage_events, support_tickets=tickets),
        "table_name string, record_id string, repeats_id string, customer_id string, day date",
        [
            ("usage_events", "e2", "e1", None, "2025-01-01"),
            ("usage_events", "e3", "e1", None, "2025-01-01"),
            ("support_tickets", "t2", "t1", "a", "2025-02-01"),
        ],
    )


def test_failed_payment_recovery_tracks_retries_per_invoice(run):
    invoices = [
        make_invoice(invoice_id, "s", "2025-06-01", "Failed")
        for invoice_id in ("recovered", "partly", "untried")
    ]
    attempts = [
        make_payment_attempt(1, "recovered", "2025-06-01"),
        *[make_payment_attempt(2, "recovered", "2025-06-02", 60)] * 2,
        make_payment_attempt(3, "recovered", "2025-06-09", 60),
        make_payment_attempt(4, "recovered", "2025-06-10", 60, "Refunded"),
        make_payment_attempt(5, "partly", "2025-12-31", 30),
        make_payment_attempt(6, "partly", "2025-07-01", -30),
        make_payment_attempt(7, "partly", "2026-01-01", 70),
    ]
    assert_report(
        run(
            "failed_payment_recovery",
            **ONE_ACCOUNT,
            invoices=invoices,
            payment_attempts=attempts,
        ),
        "invoice_id string, customer_id string, invoice_date date, amount_failed decimal(18,2), retries bigint, "
        "amount_recovered decimal(18,2), amount_open decimal(18,2), recovered_date date",
        [
            ("recovered", "a", "2025-06-01", 100, 3, 100, 0, "2025-06-09"),
            ("partly", "a", "2025-06-01", 100, 2, 30, 70, None),
            ("untried", "a", "2025-06-01", 100, 0, 0, 100, None),
        ],
    )


def test_retry_success_counts_one_retry_per_charge_date_after_a_failure(run):
    attempts = [
        make_payment_attempt(1, "i", "2025-06-01", result="Declined"),
        make_payment_attempt(2, "i", "2025-06-04", result="Error"),
        make_payment_attempt(3, "i", "2025-06-05", result="Refunded"),
        make_payment_attempt(4, "i", "2025-06-07", result="Declined"),
        *[make_payment_attempt(5, "i", "2025-06-07", 70)] * 2,
        make_payment_attempt(6, "i", "2025-06-08", 30),
    ]
    assert_report(
        run("retry_success", payment_attempts=attempts),
        "days_waited int, retries bigint, succeeded bigint, amount_collected decimal(18,2), success_pct double",
        [(3, 2, 1, 70, 50)],
    )


def test_booked_payments_are_reconciled_against_cash_received(run):
    invoices = [
        make_invoice(invoice_id, "s", "2025-06-01")
        for invoice_id in ("agrees", "twice", "refunded", "never charged")
    ]
    charged_invoice_ids = [
        "agrees",
        "twice",
        "twice",
        "refunded",
        "next year",
        None,
        None,
    ]
    attempts = [
        make_payment_attempt(i, invoice_id, "2025-06-01")
        for i, invoice_id in enumerate(charged_invoice_ids)
    ]
    attempts += [
        attempts[0],
        make_payment_attempt(8, "refunded", "2025-12-31", 40, "Refunded"),
        make_payment_attempt(9, "agrees", "2026-01-01"),
    ]
    invoices.append(make_invoice("next year", "s", "2026-01-01"))

    assert_report(
        run(
            "payment_reconciliation",
            **ONE_ACCOUNT,
            invoices=invoices,
            payment_attempts=attempts,
        ),
        "invoice_id string, finding string, attempts bigint, booked_amount decimal(18,2), "
        "cash_amount decimal(18,2), difference decimal(18,2)",
        [
            ("twice", "not_booked", 2, 100, 200, 100),
            ("refunded", "not_received", 2, 100, 60, -40),
            ("never charged", "no_attempt", 0, 100, 0, -100),
            ("next year", "unknown_invoice", 1, 0, 100, 100),
            (None, "unknown_invoice", 2, 0, 200, 200),
        ],
    )


@pytest.fixture
def troubled_accounts():
    """Return accounts with two same-day urgent, low-CSAT tickets, which set two risk flags for nine weekly scores."""
    ticket_dates = {
        "cleared": "2025-06-04",
        "churned": "2025-06-04",
        "open": "2025-12-24",
    }
    return {
        "customers": [
            customer("cleared", assigned_csm="M"),
            customer("churned"),
            customer("open"),
        ],
        "subscriptions": [
            make_subscription(name, name, end_date={"churned": "2025-06-18"}.get(name))
            for name in ticket_dates
        ],
        "support_tickets": [
            make_ticket(name + n, name, day, csat_score=1)
            for name, day in ticket_dates.items()
            for n in "12"
        ],
    }


def test_outreach_reports_contacts_and_outcome_per_risk_episode(run, troubled_accounts):
    action_dates = [
        "2025-06-03",
        "2025-06-07",
        "2025-06-07",
        "2025-08-05",
        "2025-08-06",
    ]
    actions = [
        action(i, "cleared", action_date, None)
        for i, action_date in enumerate(action_dates)
    ]
    actions.append(action(9, "open", "2026-01-01"))

    assert_report(
        run("outreach_follow_through", **troubled_accounts, retention_actions=actions),
        "customer_id string, assigned_csm string, first_date date, last_date date, weeks bigint, "
        "contact_days bigint, days_to_contact int, outcome string",
        [
            ("cleared", "M", "2025-06-04", "2025-07-30", 9, 2, 3, "cleared"),
            ("churned", None, "2025-06-04", "2025-06-11", 2, 0, None, "churned"),
            ("open", None, "2025-12-24", "2025-12-31", 2, 0, None, "open"),
        ],
    )


def test_manager_churn_rates_exclude_open_risk_episodes(run, troubled_accounts):
    assert_report(
        run(
            "outreach_by_manager",
            **troubled_accounts,
            retention_actions=[action(1, "cleared", "2025-06-09")],
        ),
        "assigned_csm string, spells bigint, contacted bigint, still_waiting bigint, avg_days_to_contact double, "
        "churn_pct_contacted double, churn_pct_not_contacted double",
        [("M", 1, 1, 0, 5, 0, None), (None, 2, 0, 1, None, None, 100)],
    )


def test_action_list_includes_only_accounts_currently_at_risk(run, troubled_accounts):
    assert_report(
        run("weekly_action_list", **troubled_accounts),
        "assigned_csm string, csm_rank bigint, customer_id string, company_name string, plan_tier string, "
        "mrr decimal(18,2), usage_flag boolean, ticket_flag boolean, csat_flag boolean, payment_flag boolean, "
        "risk_flag_count int",
        [(None, 1, "open", None, "Growth", 199, False, True, True, False, 2)],
    )


def test_revenue_retention_and_nrr_change_drivers(spark, exports):
    # Net retention is (150 + 100) / 200 = 125% in June 2024, and (120 + 0) / 250 = 48% in December 2025.
    data_dir = exports(
        customers=[customer("a", country="X"), customer("b")],
        subscriptions=[
            make_subscription("a1", "a", start_date="2023-06-30", mrr_amount=100),
            make_subscription("a2", "a", start_date="2024-06-30", mrr_amount=150),
            make_subscription("a3", "a", start_date="2025-12-31", mrr_amount=120),
            make_subscription(
                "b1",
                "b",
                start_date="2023-01-01",
                mrr_amount=100,
                end_date="2025-12-31",
            ),
        ],
    )
    assert_report(
        catalog.QUERIES["nrr_change_drivers"](spark, data_dir).where(
            "segment_kind = 'country'"
        ),
        "segment_kind string, segment string, earlier_share double, later_share double, churn_effect double, "
        "contraction_effect double, expansion_effect double, mix_effect double",
        [
            ("country", "X", 0.5, 0.6, 0, -12, -30, 5),
            ("country", None, 0.5, 0.4, -40, 0, 0, 0),
        ],
    )
    assert_report(
        catalog.QUERIES["net_revenue_retention"](spark, data_dir).where(
            "month IN ('2024-06', '2025-12')"
        ),
        "month string, base_customers bigint, base_mrr decimal(18,2), current_mrr decimal(18,2), nrr_pct double",
        [("2024-06", 2, 200, 250, 125), ("2025-12", 2, 250, 120, 48)],
    )
    assert_report(
        catalog.QUERIES["gross_revenue_retention"](spark, data_dir).where(
            "month IN ('2024-06', '2025-12')"
        ),
        "month string, base_mrr decimal(18,2), retained_mrr decimal(18,2), lost_to_churn decimal(18,2), "
        "lost_to_contraction decimal(18,2), grr_pct double",
        [("2024-06", 200, 200, 0, 0, 100), ("2025-12", 250, 120, 100, 30, 48)],
    )
    assert catalog.QUERIES["nrr_change_drivers"](
        spark, data_dir, as_of=date(2025, 6, 30)
    ).isEmpty()


def test_subscription_versions_handle_timestamp_ties_and_deletes(run):
    updated_subscription = make_subscription("s", "a", mrr_amount=None)
    updated_at = "2026-01-10 12:00:00"
    updates = [
        update(2, updated_at, updated_subscription, is_deleted=True),
        *[update(1, updated_at, updated_subscription)] * 2,
    ]

    assert_report(
        run("subscription_versions", **ONE_ACCOUNT, subscription_updates=updates),
        "subscription_id string, version int, valid_from timestamp_ntz, valid_to timestamp_ntz, plan_tier string, "
        "end_date date, mrr_amount decimal(18,2), status string",
        [
            ("s", 1, None, updated_at, "Growth", None, 199, "Active"),
            ("s", 2, updated_at, updated_at, "Growth", None, None, "Active"),
        ],
    )


def test_tickets_within_two_weeks_after_failed_payment_are_escalated(run):
    failed_invoices = [
        make_invoice(invoice_id, "s", "2025-06-20", "Failed")
        for invoice_id in ("i1", "i2")
    ]
    tickets = [
        make_ticket(day, "a", f"2025-{day}", None)
        for day in ("06-19", "06-20", "07-04", "07-05")
    ]

    assert_report(
        run(
            "stream_tickets_after_failed_payment",
            **ONE_ACCOUNT,
            invoices=failed_invoices,
            support_tickets=tickets,
        ),
        "ticket_id string, failed_on date, customer_id string, created_date date, days_after int, priority string",
        [
            ("06-20", "2025-06-20", "a", "2025-06-20", 0, None),
            ("07-04", "2025-06-20", "a", "2025-07-04", 14, None),
        ],
    )


def test_restatement_commits_new_version_atomically_and_idempotently(
    spark, exports, output
):
    # The subscription is reassigned to another customer and ends in December; its failed invoice is corrected to paid.
    reassigned_subscription = make_subscription(
        "s", "b", start_date="2025-11-01", mrr_amount=100, end_date="2025-12-15"
    )
    data_dir = exports(
        customers=[customer("a"), customer("b")],
        subscriptions=[
            make_subscription("s", "a", start_date="2025-11-01", mrr_amount=100)
        ],
        invoices=[make_invoice("i", "s", "2025-11-01", "Failed")],
        subscription_updates=[update(1, "2026-01-05", reassigned_subscription)],
        billing_export_lines=make_billing_lines(
            "i,s,2025-11-01,100,100,Paid,0", "next,s,2026-01-01,1,1,Paid,0"
        ),
    )
    figures_table = closing.get_monthly_figures_table(spark, output)

    with crash_before_commit("monthly_figures", batch="adjusted"):
        closing.restate_monthly_figures(spark, data_dir, output)
    assert set(collect_rows(figures_table.read(), "version", "kind")) == {
        (1, "published")
    }
    closing.restate_monthly_figures(spark, data_dir, output)
    mtimes_before_rerun = get_modification_times(output)

    assert_report(
        closing.restate_monthly_figures(spark, data_dir, output),
        "month string, figure string, published decimal(18,2), restated decimal(18,2), adjustment decimal(18,2), "
        "customers_changed bigint",
        [
            ("2025-11", "closing_mrr", 100, 100, 0, 2),
            ("2025-11", "churned_mrr", 0, 0, 0, 0),
            ("2025-11", "amount_billed", 100, 100, 0, 2),
            ("2025-11", "amount_collected", 0, 100, 100, 1),
            ("2025-11", "failed_gap", 100, 0, -100, 1),
            ("2025-12", "closing_mrr", 100, 0, -100, 1),
            ("2025-12", "churned_mrr", 0, 100, 100, 1),
            *(
                ("2025-12", metric, 0, 0, 0, 0)
                for metric in ("amount_billed", "amount_collected", "failed_gap")
            ),
        ],
    )
    assert get_modification_times(output) == mtimes_before_rerun
    december_df = figures_table.read().where(
        "month = '2025-12' AND figure = 'closing_mrr'"
    )
    assert sorted(collect_rows(december_df, "version", "kind", "amount")) == [
        (1, "published", 100),
        (2, "restated", 0),
    ]
    assert spark.read.parquet(f"{output}/adjustments/version=2").count() == 8


def test_validate_adjustments_rejects_mismatched_totals(spark):
    query_template = (
        "SELECT '2025-01' AS month, 'failed_gap' AS figure, {} AS adjustment"
    )

    with pytest.raises(DataQualityError, match="failed_gap of 2025-01 are off by -1"):
        closing.validate_adjustments(
            spark.sql(query_template.format(4)), spark.sql(query_template.format(5))
        )
