"""Tests for the models, compared against brute-force implementations and simple baselines on held-out months."""

import json
from collections import Counter, defaultdict
from datetime import date
from pathlib import Path
from unittest import mock

import numpy as np
import pytest

from recurra.jobs import modelling
from recurra.models import segments
from recurra.operators.retention import PLAN_STATES
from recurra.plans import forecasts, risk
from recurra.primitives.joins import join_parent
from tests.helpers import (
    assert_same_rows,
    make_payment_attempt,
    customer,
    make_invoice,
    make_usage_event,
    collect_rows,
    fetch_sql_records,
    make_subscription,
)


@pytest.fixture(params=["medium_sample", "messy", "empty"])
def folder(request):
    return request.getfixturevalue(request.param)


def roc_auc(labels, scores) -> float:
    labels = np.array(labels)
    scores = np.array(scores, dtype=float)
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def log_loss(labels, probabilities) -> float:
    return -np.log(np.where(labels, probabilities, 1 - np.array(probabilities))).mean()


def compute_expected_flags(example: dict) -> list[bool]:
    recent = example["recent_logins"]
    prior = example["prior_logins"]
    csat = example["avg_csat"]
    return [
        None not in (recent, prior) and recent < 0.7 * prior - 1e-6,
        example["high_priority_tickets"] >= 2,
        csat is not None and csat < 3,
        example["failed_invoices"] > 0,
    ]


def fit_reference_markov_chain(
    customer_months: list[dict],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the transition matrix, and the mean MRR and customer-month count for each state."""
    transitions = np.zeros((5, 5))
    revenue = np.zeros(5)
    state_counts = np.zeros(5)
    for row in customer_months:
        state = PLAN_STATES.index(row["state"])
        state_counts[state] += 1
        revenue[state] += float(row["mrr"])
        if row["next_state"]:
            transitions[state, PLAN_STATES.index(row["next_state"])] += 1
    transitions += np.diag(transitions.sum(axis=1) == 0)
    return (
        transitions / transitions.sum(axis=1, keepdims=True),
        revenue / np.maximum(state_counts, 1),
        state_counts,
    )


def test_churn_model_beats_four_flag_baseline_on_holdout_and_reports_auc(
    spark, medium_sample, output
):
    examples = fetch_sql_records(medium_sample, "churn_training_set")
    held_out = {
        (e["cutoff_date"], e["customer_id"]): e
        for e in examples
        if e["cutoff_date"] >= date(2025, 8, 31)
    }

    predictions = modelling.churn_prediction(spark, medium_sample, output).collect()

    churned = [row.churned for row in predictions]
    probabilities = [row.churn_probability for row in predictions]
    flag_counts = [
        sum(compute_expected_flags(held_out[row[:2]])) for row in predictions
    ]
    assert {row[:2]: row.churned for row in predictions} == {
        key: e["churned"] for key, e in held_out.items()
    }
    assert roc_auc(churned, probabilities) > roc_auc(churned, flag_counts)
    assert np.mean(probabilities) == pytest.approx(np.mean(churned), abs=0.015)

    metrics = json.loads(Path(output, modelling.CHURN_MODEL_REPORT_FILE).read_text())[
        "held_out_quality"
    ]
    expected = {
        "model": roc_auc(churned, probabilities),
        "four_flag_rule": roc_auc(churned, flag_counts),
    }
    assert {entry["scorer"]: entry["roc_auc"] for entry in metrics} == pytest.approx(
        expected
    )


def test_churn_model_handles_messy_features_and_empty_training_set(
    spark, messy, exports
):
    new_customer_dir = exports(
        customers=[customer("a")],
        subscriptions=[make_subscription("s", "a", start_date="2025-10-01")],
    )

    assert all(
        0 < row.churn_probability < 1
        for row in modelling.churn_prediction(spark, messy).collect()
    )
    assert collect_rows(modelling.churn_prediction(spark, new_customer_dir)) == [
        ("2025-10-31", "a", False, 0.5)
    ]


def test_regularized_loss_gradient_is_zero_at_fitted_flag_weights(spark, folder):
    examples = fetch_sql_records(folder, "churn_training_set")

    weights = forecasts.churn_flag_weights(spark, folder).collect()

    assert len(weights) == (5 if examples else 0)
    if examples:
        design_matrix = np.array(
            [[1, *compute_expected_flags(example)] for example in examples]
        )
        coefficients = np.array([row.coefficient for row in weights])
        residuals = 1 / (1 + np.exp(-design_matrix @ coefficients)) - [
            example["churned"] for example in examples
        ]
        assert design_matrix.T @ residuals / len(
            examples
        ) + 0.001 * coefficients == pytest.approx(np.zeros(5), abs=1e-10)
        assert [row.term_rows for row in weights] == list(design_matrix.sum(axis=0))
        assert [row.odds_ratio for row in weights] == pytest.approx(
            np.exp(coefficients)
        )


def test_payment_model_beats_base_rate_and_prior_failure_baselines(
    spark, medium_sample
):
    prior_failures = {}
    running_failures = Counter()
    train_labels = []
    held_out = {}
    for day in sorted(
        fetch_sql_records(medium_sample, "billing_days"),
        key=lambda day: day["invoice_date"],
    ):
        key = day["subscription_id"], day["invoice_date"]
        prior_failures[key] = running_failures[day["subscription_id"]]
        running_failures[day["subscription_id"]] += day["failed"]
        if day["invoice_date"] < date(2025, 10, 1):
            train_labels.append(day["failed"])
        else:
            held_out[key] = day["failed"]

    predictions = forecasts.payment_failure_prediction(spark, medium_sample).collect()

    failed = [row.failed for row in predictions]
    probabilities = [row.failure_probability for row in predictions]
    assert {row[:2]: row.failed for row in predictions} == held_out
    assert log_loss(failed, probabilities) < log_loss(failed, np.mean(train_labels))
    assert roc_auc(failed, probabilities) > roc_auc(
        failed, [prior_failures[row[:2]] for row in predictions]
    )


def test_payment_prediction_has_no_target_leakage(spark, exports):
    months = [f"2025-{month:02d}-01" for month in range(1, 11)]
    invoices = [
        make_invoice(
            sub_id + day,
            sub_id,
            day,
            (
                "Failed"
                if day == months[3] or (day, sub_id) == (months[-1], "s1")
                else None
            ),
        )
        for sub_id in ("s1", "s2")
        for day in months
    ]
    subscriptions = [
        make_subscription("s1", "a", None, status="Cancelled"),
        make_subscription("s2", "a", None),
    ]
    export_dir = exports(
        customers=[customer("a")], subscriptions=subscriptions, invoices=invoices
    )

    failed_row, paid_row = sorted(
        forecasts.payment_failure_prediction(spark, export_dir).collect()
    )

    assert (failed_row.failed, paid_row.failed) == (True, False)
    assert 0 < failed_row.failure_probability == paid_row.failure_probability < 1


def test_plan_mix_forecast_matches_transition_matrix_powers(spark, folder):
    customer_months = fetch_sql_records(folder, "customer_month_states")
    transitions, mean_mrr, _ = fit_reference_markov_chain(customer_months)
    current_mix = np.array(
        [
            sum(
                m["month"] == "2025-12" and m["state"] == state for m in customer_months
            )
            for state in PLAN_STATES
        ]
    )
    mixes = [
        current_mix @ np.linalg.matrix_power(transitions, horizon)
        for horizon in range(25)
    ]
    expected = [
        (horizon, *row)
        for horizon, mix in enumerate(mixes)
        for row in zip(PLAN_STATES, mix, mix * mean_mrr)
    ]

    assert_same_rows(forecasts.plan_mix_forecast(spark, folder).collect(), expected)


def test_lifetime_values_match_closed_form_solution(spark, folder):
    by_channel, expected = defaultdict(list), []
    for record in fetch_sql_records(folder, "customer_month_states"):
        by_channel[record["acquisition_channel"]].append(record)
    for channel, customer_months in by_channel.items():
        transitions, mean_mrr, state_counts = fit_reference_markov_chain(
            customer_months
        )
        values = np.linalg.solve(np.eye(5) - 0.99 * transitions, mean_mrr)
        expected += [
            (channel, *row)
            for row in zip(PLAN_STATES, state_counts, mean_mrr, values)
            if row[1]
        ]

    assert_same_rows(
        forecasts.lifetime_value_by_tier(spark, folder).collect(), expected
    )


@pytest.mark.parametrize("folder", ["medium_sample", "messy"], indirect=True)
def test_usage_segments_are_converged_kmeans_clusters(spark, folder, output):
    events = [
        row
        for row in fetch_sql_records(folder, "clean_usage_events")
        if row["feature_used"] != "Unspecified"
    ]
    counts = Counter((row["customer_id"], row["feature_used"]) for row in events)
    features = sorted({feature for _, feature in counts})

    members = modelling.usage_segments(spark, folder, output).collect()

    usage = np.array(
        [
            [counts[member.customer_id, feature] for feature in features]
            for member in members
        ]
    )
    profiles = usage / usage.sum(axis=1, keepdims=True)
    assignments = np.array([member.segment for member in members])
    centroids = {
        segment_id: profiles[assignments == segment_id].mean(axis=0)
        for segment_id in set(assignments)
    }
    distances = {
        segment_id: ((profiles - centroid) ** 2).sum(axis=1)
        for segment_id, centroid in centroids.items()
    }
    assigned_distances = np.array(
        [distances[segment_id][i] for i, segment_id in enumerate(assignments)]
    )
    assert sorted(member[:2] for member in members) == sorted(
        Counter(row["customer_id"] for row in events).items()
    )
    assert set(assignments) <= set(range(5))
    assert [member.squared_distance for member in members] == pytest.approx(
        assigned_distances, abs=1e-9
    )
    assert (
        np.mean(assigned_distances <= np.min(list(distances.values()), axis=0) + 1e-12)
        >= 0.99
    )
    assert (
        assigned_distances.sum() < 0.8 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    )

    shares = [
        (segment_id, *share)
        for segment_id, centroid in centroids.items()
        for share in zip(features, centroid)
        if share[1]
    ]
    assert_same_rows(spark.read.parquet(f"{output}/segment_centres").collect(), shares)


def test_kmeans_converges_on_uniform_features_with_in_memory_or_joined_centroids(
    spark, caplog
):
    usage_df = spark.range(3000).selectExpr(
        "string(id % 60) AS customer_id", "string(pmod(hash(id), 6)) AS feature_used"
    )

    def run_kmeans(max_in_memory_features):
        return sorted(
            segments.segment_accounts(
                usage_df, usage_df, 4, 0, max_in_memory_features
            ).members.collect()
        )

    with caplog.at_level("INFO", "recurra"), mock.patch.object(
        segments, "join_parent", wraps=join_parent
    ) as join_spy:
        in_memory_result = run_kmeans(max_in_memory_features=6)
    iteration_deltas = [record.args[0] for record in caplog.records]

    assert (
        len(iteration_deltas) > 2
        and iteration_deltas[-1] == 0
        and join_spy.call_count == 1
    )
    assert_same_rows(in_memory_result, run_kmeans(max_in_memory_features=5))


def test_segment_count_does_not_exceed_distinct_usage_profiles(spark, exports, empty):
    events = [
        make_usage_event("e1", "a", "2025-01-01"),
        make_usage_event("e2", "b", "2025-01-01"),
    ]
    export_dir = exports(customers=[customer("a"), customer("b")], usage_events=events)

    (assignment,) = set(
        collect_rows(
            modelling.usage_segments(spark, export_dir), "squared_distance", "segment"
        )
    )

    assert assignment[0] == 0
    assert modelling.usage_segments(spark, empty).isEmpty()


def test_action_values_are_derived_from_trailing_year_excess_churn(spark, exports):
    export_dir = exports(
        customers=[
            customer("managed", assigned_csm="Manager"),
            customer("unmanaged"),
            customer("left"),
        ],
        subscriptions=[
            make_subscription("s1", "managed", mrr_amount=100),
            make_subscription("s2", "unmanaged", mrr_amount=100),
            make_subscription("s3", "left", end_date="2025-01-10", status="Cancelled"),
        ],
        invoices=[
            *(
                make_invoice("recent", "s1", "2025-11-02", "Failed", amount_due)
                for amount_due in ("100", "$100")
            ),
            make_invoice("older", "s1", "2025-11-01", "Failed"),
            make_invoice("too old", "s1", "2024-12-31", "Failed"),
            make_invoice("of a former customer", "s3", "2025-12-01", "Failed"),
        ],
        payment_attempts=[make_payment_attempt(1, "older", "2025-11-08", 80)],
    )
    # The 43 weekly cutoffs from January 8 to October 29 are labeled. The churned account is active only at the first.
    churn_loss = round(1200 / (43 + 1), 2)
    payment_loss = 100 * 0.2
    annual_savings_factor = 0.5 * 365 / 60

    actions_df = risk.retention_action_impact(spark, export_dir)

    assert collect_rows(
        actions_df,
        "action",
        "accounts",
        "revenue_exposed",
        "expected_loss",
        "annual_value",
    ) == [
        (
            "assign_success_managers",
            1,
            1200,
            churn_loss,
            round(churn_loss * annual_savings_factor, 2),
        ),
        (
            "recover_failed_payments",
            1,
            100,
            payment_loss,
            round(payment_loss * annual_savings_factor, 2),
        ),
        ("improve_support", 0, 0, 0, 0),
        ("reach_out_on_usage_drop", 0, 0, 0, 0),
    ]


def test_actions_target_currently_flagged_accounts(spark, folder):
    current_scores = [
        row
        for row in fetch_sql_records(folder, "risk_score_history")
        if row["score_date"] == date(2025, 12, 31)
    ]

    actions = {
        row.action: row for row in risk.retention_action_impact(spark, folder).collect()
    }

    assert len(actions) == 4
    assert actions["reach_out_on_usage_drop"].accounts == sum(
        row["usage_flag"] for row in current_scores
    )
    assert actions["improve_support"].accounts == sum(
        row["ticket_flag"] or row["csat_flag"] for row in current_scores
    )
    assert all(
        0 <= row.loss_prevented <= row.expected_loss <= row.revenue_exposed
        for row in actions.values()
    )
    assert all(
        abs(row.annual_value * 60 / 365 - row.loss_prevented) < 0.01
        for row in actions.values()
    )
