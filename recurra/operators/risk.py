"""Identify accounts that are currently at risk of churn.

Lookback windows are relative to `as_of` and have no upper bound, so rows dated after it count as recent.
For point-in-time scores, see `risk_history`.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recurra.business import MAX_CSAT, is_active
from recurra.functions.numbers import (
    annualize,
    coalesce_false,
    coalesce_zero,
    rounded_percent,
)
from recurra.operators import signals
from recurra.operators.lifecycle import get_latest_plan, build_effective_plan_periods
from recurra.operators.signals import RISK_FLAGS, RiskRules
from recurra.primitives.frames import union_by_name
from recurra.primitives.joins import join_parent
from recurra.primitives.ordering import OrderedGroups
from recurra.session import materialize_as_parquet
from recurra.sources.tables import Tables


def usage_trend(
    usage: DataFrame, customers: DataFrame, as_of: date, rules: RiskRules = RiskRules()
) -> DataFrame:
    """Return average logins for the last eight weeks and the prior eight, for every account with any usage record."""
    return (
        signals.to_usage_activity(usage)
        .groupBy("customer_id")
        .agg(*signals.usage_aggs(F.lit(as_of), rules))
        .join(customers, "customer_id", "left_semi")
        .select(
            "customer_id",
            *(
                mean.cast("double").alias(name)
                for name, mean in signals.login_means().items()
            )
        )
    )


def ticket_signals(
    tickets: DataFrame,
    customers: DataFrame,
    as_of: date,
    rules: RiskRules = RiskRules(),
) -> DataFrame:
    """Return total and high-priority ticket counts and average CSAT for accounts with tickets in the last 60 days."""
    return (
        signals.get_recent_ticket_activity(tickets, as_of, rules)
        .groupBy("customer_id")
        .agg(*signals.ticket_aggs())
        .join(customers, "customer_id", "left_semi")
        .withColumn("avg_csat_last_60d", signals.mean_csat().cast("double"))
        .drop("csat_total")
    )


def failed_payments(
    invoices: DataFrame,
    subscriptions: DataFrame,
    as_of: date,
    rules: RiskRules = RiskRules(),
) -> DataFrame:
    """Return the accounts with a failed payment on any subscription in the last 90 days."""
    return (
        _filter_subscriptions_with_failure(invoices, subscriptions, as_of, rules)
        .select("customer_id")
        .distinct()
    )


def compute_current_signals(
    tables: Tables, as_of: date, rules: RiskRules = RiskRules()
) -> DataFrame:
    """Compute `signal_aggs` for every customer ID with recent activity, using a single shuffle of partial sums."""
    failures = _filter_subscriptions_with_failure(
        tables.invoices, tables.subscriptions, as_of, rules
    )
    activity = union_by_name(
        signals.get_recent_usage_activity(tables.usage_events, as_of, rules),
        signals.get_recent_ticket_activity(tables.support_tickets, as_of, rules),
        failures.select("customer_id", F.lit(1).alias("failures")),
    )
    return activity.groupBy("customer_id").agg(
        *signals.signal_aggs(F.lit(as_of), rules)
    )


def most_at_risk(
    tables: Tables, as_of: date, limit: int = 50, rules: RiskRules = RiskRules()
) -> DataFrame:
    """Return the top `limit` active subscriptions by risk flag count, then MRR, with their account's signals."""
    candidates = tables.subscriptions.where(is_active()).select(
        "subscription_id", "customer_id", "plan_tier", F.col("mrr_amount").alias("mrr")
    )
    candidate_signals = join_parent(
        candidates, compute_current_signals(tables, as_of, rules), "customer_id", "left"
    )
    return (
        signals.with_risk_score(candidate_signals, rules)
        .orderBy(*_risk_sort_order())
        .limit(limit)
    )


def at_risk_accounts(
    tables: Tables, as_of: date, limit: int = 50, rules: RiskRules = RiskRules()
) -> DataFrame:
    """Report the `most_at_risk` subscriptions with their signals. Only the matching customer records are cleaned.

    A customer with multiple active subscriptions can appear more than once. CSAT defaults to the
    maximum score when there are no recent tickets.
    """
    top_subscriptions = materialize_as_parquet(
        most_at_risk(tables, as_of, limit, rules), "most-at-risk"
    )
    recent_logins = F.col("recent_avg_logins")
    prior_logins = F.col("prior_avg_logins")
    return (
        top_subscriptions.join(
            tables.customers.join(top_subscriptions, "customer_id", "left_semi"),
            "customer_id",
        )
        .orderBy(*_risk_sort_order())
        .limit(limit)
        .select(
            "customer_id",
            "company_name",
            "company_size_band",
            "plan_tier",
            "mrr",
            "assigned_csm",
            recent_logins.cast("double").alias("recent_weekly_logins"),
            prior_logins.cast("double").alias("prior_weekly_logins"),
            rounded_percent(prior_logins - recent_logins, prior_logins).alias(
                "login_decline_pct"
            ),
            coalesce_zero("tickets_last_60d").alias("tickets_last_60d"),
            coalesce_zero("high_priority_tickets").alias("high_priority_tickets"),
            F.coalesce("avg_csat", F.lit(MAX_CSAT)).cast("double").alias("avg_csat"),
            F.when(F.col("payment_flag"), "YES")
            .otherwise("NO")
            .alias("failed_payment_90d"),
            "risk_flag_count",
        )
    )


def score_active_accounts(
    tables: Tables, as_of: date, rules: RiskRules = RiskRules()
) -> DataFrame:
    """Return one row per customer whose latest plan is active, with that plan, its `mrr` and the four risk flags."""
    latest_plans = get_latest_plan(
        tables.subscriptions, "plan_tier", "mrr_amount", "status"
    )
    account_signals = latest_plans.where(is_active()).join(
        compute_current_signals(tables, as_of, rules), "customer_id", "left"
    )
    scored_accounts = signals.with_risk_score(account_signals, rules).select(
        *latest_plans.columns, *RISK_FLAGS, "risk_flag_count"
    )
    return scored_accounts.withColumnRenamed("mrr_amount", "mrr")


def renewals_at_risk(
    tables: Tables, as_of: date, within_days: int = 90, rules: RiskRules = RiskRules()
) -> DataFrame:
    """Return active annual plans that renew within `within_days` days, for accounts with at least one risk flag.

    A plan renews on its anniversary only if it is still in effect, meaning it has neither ended nor been replaced.
    """

    def get_anniversary(years_ahead: int) -> Column:
        return F.add_months(
            "start_date", 12 * (as_of.year + years_ahead - F.year("start_date"))
        )

    renewal_date = F.when(get_anniversary(0) > as_of, get_anniversary(0)).otherwise(
        get_anniversary(1)
    )
    upcoming_renewals = (
        build_effective_plan_periods(tables.subscriptions, "billing_cycle", "status")
        .where(
            is_active()
            & (F.col("billing_cycle") == "Annual")
            & (F.col("start_date") <= as_of)
        )
        .where(
            (renewal_date <= as_of + timedelta(within_days))
            & ~coalesce_false(F.col("in_force_until") <= renewal_date)
        )
        .withColumns({"renewal_date": renewal_date, "arr": annualize("mrr_amount")})
    )
    return (
        signals.with_risk_score(
            upcoming_renewals.join(
                compute_current_signals(tables, as_of, rules), "customer_id"
            ),
            rules,
        )
        .where(F.col("risk_flag_count") > 0)
        .select(
            "renewal_date",
            "customer_id",
            "subscription_id",
            "plan_tier",
            "arr",
            *RISK_FLAGS,
            "risk_flag_count"
        )
    )


def weekly_action_list(
    tables: Tables, as_of: date, min_flags: int = 2, rules: RiskRules = RiskRules()
) -> DataFrame:
    """Return all accounts with at least `min_flags` risk flags, ranked per customer success manager (CSM).

    Accounts without a CSM, usually the majority, are ranked as a separate group.
    """
    flagged_accounts = (
        score_active_accounts(tables, as_of, rules)
        .where(F.col("risk_flag_count") >= min_flags)
        .join(
            tables.customers.select("customer_id", "company_name", "assigned_csm"),
            "customer_id",
        )
    )
    csm_groups = OrderedGroups.of(
        flagged_accounts,
        ["assigned_csm"],
        [F.desc("risk_flag_count"), F.desc("mrr"), "customer_id"],
    )
    ranked_accounts = csm_groups.with_running_totals(csm_rank=F.lit(1)).rows()
    return ranked_accounts.select(
        "assigned_csm",
        "csm_rank",
        "customer_id",
        "company_name",
        "plan_tier",
        "mrr",
        *RISK_FLAGS,
        "risk_flag_count"
    )


def _risk_sort_order() -> list[Column]:
    return [
        F.desc("risk_flag_count"),
        F.desc("mrr"),
        F.asc("customer_id"),
        F.asc("subscription_id"),
    ]


def _filter_subscriptions_with_failure(
    invoices: DataFrame, subscriptions: DataFrame, as_of: date, rules: RiskRules
) -> DataFrame:
    failed_subscription_ids = (
        signals.get_recent_failures(invoices, as_of, rules)
        .select("subscription_id")
        .distinct()
    )
    return subscriptions.join(failed_subscription_ids, "subscription_id", "left_semi")
