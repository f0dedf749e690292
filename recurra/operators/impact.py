"""Estimate the annual revenue impact of each retention action."""

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recurra.functions.numbers import (
    cast_money,
    sum_money_or_zero,
    coalesce_false,
    coalesce_zero,
    percent,
    ratio,
)
from recurra.operators import risk_history, signals
from recurra.operators.lifecycle import build_effective_plan_periods
from recurra.operators.risk_history import CHURN_HORIZON_DAYS
from recurra.operators.signals import RiskRules
from recurra.primitives.frames import create_literal_df, union_by_name
from recurra.sources.tables import Tables

DAYS_PER_YEAR = 365

# The fraction of the measured loss that each action is assumed to prevent. These rates cannot be derived
# from the data; replace them with experiment results.
ASSUMED_SUCCESS_RATES = {
    "assign_success_managers": 0.5,
    "recover_failed_payments": 0.5,
    "reach_out_on_usage_drop": 0.25,
    "improve_support": 0.25,
}


def retention_action_impact(
    tables: Tables,
    recoveries: DataFrame,
    as_of: date,
    success_rates: Mapping[str, float] = ASSUMED_SUCCESS_RATES,
    rules: RiskRules = RiskRules(),
) -> DataFrame:
    """Estimate each action's impact on accounts with a plan in effect on `as_of`, sorted by descending annual value.

    All four actions use the same 60-day horizon. `accounts` counts the accounts the action would target now, and
    `revenue_exposed` is their ARR or, for payment recovery, the amount that failed in the last 60 days.
    `expected_loss` is the portion lost over 60 days without the action, based on the past year. `loss_prevented` is
    that loss times the assumed success rate, and `annual_value` annualizes it.
    `recoveries` is the output of `payments.failed_payment_recovery`.

    An account can be targeted by several actions, so the values are not additive. Loss estimates are based on
    observed differences and do not establish causation.
    """
    actions = create_literal_df(
        tables.customers.sparkSession,
        success_rates.items(),
        "action string, assumed_success double",
    )
    losses = union_by_name(
        _estimate_excess_churn(tables, as_of, rules),
        _estimate_unrecovered_payments(tables, recoveries, as_of),
    )
    loss_prevented = coalesce_zero("loss") * F.col("assumed_success")
    return (
        actions.join(losses, "action", "left")
        .select(
            "action",
            coalesce_zero("accounts").alias("accounts"),
            cast_money(coalesce_zero("exposed")).alias("revenue_exposed"),
            percent("loss", "exposed").alias("loss_rate_pct"),
            cast_money(coalesce_zero("loss")).alias("expected_loss"),
            "assumed_success",
            cast_money(loss_prevented).alias("loss_prevented"),
            cast_money(loss_prevented * (DAYS_PER_YEAR / CHURN_HORIZON_DAYS)).alias(
                "annual_value"
            ),
        )
        .orderBy(F.desc("annual_value"), "action")
    )


def _estimate_excess_churn(tables: Tables, as_of: date, rules: RiskRules) -> DataFrame:
    """Estimate current losses from last year's excess churn of targeted over untargeted accounts, by size band."""
    snapshots = risk_history.build_account_snapshots(
        tables, risk_history.weekly_cutoffs(as_of, 52), rules
    )
    history = risk_history.with_account_details(
        signals.with_risk_score(snapshots, rules), tables
    )
    target_conditions = {
        "assign_success_managers": ~F.col("has_csm"),
        "reach_out_on_usage_drop": F.col("usage_flag"),
        "improve_support": F.col("ticket_flag") | F.col("csat_flag"),
    }
    is_current = F.col("cutoff_date") == as_of
    is_outcome_known = F.col("cutoff_date") <= as_of - timedelta(CHURN_HORIZON_DAYS)
    segments = history.groupBy(
        "company_size_band",
        *(condition.alias(action) for action, condition in target_conditions.items())
    ).agg(
        F.count_if(is_outcome_known).alias("observed"),
        F.count_if(is_outcome_known & F.col("churned")).alias("churned"),
        F.count_if(is_current).alias("accounts"),
        F.sum(F.when(is_current, F.col("mrr") * 12)).alias("exposed"),
    )

    def sum_for_group(col_name: str, targeted: bool = True) -> Column:
        return F.sum(F.when(F.col("targeted") == targeted, F.col(col_name)))

    def churn_rate(targeted: bool) -> Column:
        return ratio(
            sum_for_group("churned", targeted), sum_for_group("observed", targeted)
        )

    excess_churn = F.greatest(
        churn_rate(targeted=True) - churn_rate(targeted=False), F.lit(0)
    )
    return (
        segments.unpivot(
            [name for name in segments.columns if name not in target_conditions],
            list(target_conditions),
            "action",
            "targeted",
        )
        .groupBy("action", "company_size_band")
        .agg(
            sum_for_group("accounts").alias("accounts"),
            sum_for_group("exposed").alias("exposed"),
            cast_money(sum_for_group("exposed") * excess_churn).alias("loss"),
        )
        .groupBy("action")
        .agg(*(F.sum(name).alias(name) for name in ("accounts", "exposed", "loss")))
    )


def _estimate_unrecovered_payments(
    tables: Tables, recoveries: DataFrame, as_of: date
) -> DataFrame:
    """Estimate losses on current accounts' recent failed payments from the unrecovered rate of last year's older ones."""
    age_days = F.datediff(F.lit(as_of), "invoice_date")
    per_account = (
        recoveries.where(age_days < DAYS_PER_YEAR)
        .groupBy("customer_id")
        .agg(
            sum_money_or_zero(
                "amount_failed", where=age_days < CHURN_HORIZON_DAYS
            ).alias("recent"),
            sum_money_or_zero(
                "amount_failed", where=age_days >= CHURN_HORIZON_DAYS
            ).alias("older"),
            sum_money_or_zero(
                "amount_open", where=age_days >= CHURN_HORIZON_DAYS
            ).alias("left_open"),
        )
    )
    is_effective = (F.col("start_date") <= as_of) & ~coalesce_false(
        F.col("in_force_until") <= as_of
    )
    current_plans = (
        build_effective_plan_periods(tables.subscriptions)
        .where(is_effective)
        .select("customer_id", "start_date")
    )
    exposed_amount = F.when(
        F.col("start_date").isNotNull() & (F.col("recent") > 0), F.col("recent")
    )
    return per_account.join(current_plans, "customer_id", "left").agg(
        F.lit("recover_failed_payments").alias("action"),
        F.count(exposed_amount).alias("accounts"),
        F.sum(exposed_amount).alias("exposed"),
        cast_money(
            F.sum(exposed_amount) * ratio(F.sum("left_open"), F.sum("older"))
        ).alias("loss"),
    )
