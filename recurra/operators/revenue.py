"""Standard monthly recurring revenue (MRR) and annual recurring revenue (ARR) reports.

Subscription rows are used as is. A plan change adds a row and usually leaves the previous one active, so both
are counted here. For metrics with one plan per customer and changes recorded when they occur, see `retention`.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recurra.business import is_active, is_cancelled, is_revenue_leakage, unpaid_amount
from recurra.functions.dates import month_label, month_number, format_year_month
from recurra.functions.numbers import (
    annualize,
    cast_money,
    sum_money,
    sum_money_or_zero,
    rounded_percent,
)
from recurra.operators.lifecycle import PLAN_ORDER, with_next_subscription
from recurra.primitives.months import running_balance, aggregate_monthly_changes


def mrr_by_start_month(subscriptions: DataFrame) -> DataFrame:
    """Aggregate currently active revenue by plan start month and tier."""
    return (
        subscriptions.where(is_active())
        .groupBy(format_year_month("start_date").alias("month"), "plan_tier")
        .agg(*_customer_and_revenue_aggs())
        .orderBy("month", "plan_tier")
    )


def arr_snapshot(subscriptions: DataFrame) -> DataFrame:
    """Return a single row with the ARR, MRR and distinct customer count of all active subscriptions."""
    return subscriptions.where(is_active()).agg(
        annualize(F.sum("mrr_amount")).alias("current_arr"),
        sum_money("mrr_amount").alias("current_mrr"),
        F.count_distinct("customer_id").alias("total_active_customers"),
    )


def mrr_by_tier(subscriptions: DataFrame) -> DataFrame:
    """Return each tier's active revenue and share of total MRR, sorted by ARR descending."""
    tier_totals = (
        subscriptions.where(is_active())
        .groupBy("plan_tier")
        .agg(*_customer_and_revenue_aggs())
    )
    return (
        tier_totals.withColumn("total", tier_totals.agg(F.sum("mrr")).scalar())
        .select(
            *tier_totals.columns,
            rounded_percent("mrr", "total").alias("pct_of_total_mrr")
        )
        .orderBy(F.desc("arr"), "plan_tier")
    )


def mrr_movement(subscriptions: DataFrame) -> DataFrame:
    """Aggregate MRR by start month and change type, using the new plan's full price rather than the delta."""
    return (
        subscriptions.groupBy(
            format_year_month("start_date").alias("month"), "change_type"
        )
        .agg(
            F.count_distinct("customer_id").alias("customers"),
            sum_money("mrr_amount").alias("mrr_impact"),
        )
        .orderBy("month", "change_type")
    )


def new_mrr_by_change_type(subscriptions: DataFrame) -> DataFrame:
    """Return the all-time equivalent of `mrr_movement`, grouped by change type only."""
    return subscriptions.groupBy("change_type").agg(
        F.count("*").alias("subscription_count"),
        F.count_distinct("customer_id").alias("customers"),
        sum_money("mrr_amount").alias("mrr_impact"),
    )


def net_new_mrr(subscriptions: DataFrame) -> DataFrame:
    """Build the MRR waterfall by start month: new plus expansion, minus contraction and churn, at full plan prices.

    Cancellations are attributed to the plan's start month. `retention.build_mrr_bridge` records them when they occur.
    """
    change_type = F.col("change_type")
    net_change = (
        F.col("new_mrr")
        + F.col("expansion_mrr")
        - F.col("contraction_mrr")
        - F.col("churned_mrr")
    )
    return (
        subscriptions.groupBy(format_year_month("start_date").alias("month"))
        .agg(
            sum_money_or_zero("mrr_amount", where=change_type == "New").alias(
                "new_mrr"
            ),
            sum_money_or_zero("mrr_amount", where=change_type == "Upgrade").alias(
                "expansion_mrr"
            ),
            sum_money_or_zero("mrr_amount", where=change_type == "Downgrade").alias(
                "contraction_mrr"
            ),
            sum_money_or_zero("mrr_amount", where=is_cancelled()).alias("churned_mrr"),
        )
        .withColumn("net_new_mrr", cast_money(net_change))
        .orderBy("month")
    )


def mrr_trend_by_tier(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Return customer counts and revenue by month and tier, for subscriptions active at any point in the month.

    Each subscription emits one delta at its start and one at its end, so the cost is independent of its
    duration. A customer counts toward a tier while they have at least one open subscription in it.
    """
    start_delta = F.struct(
        month_number("start_date").alias("month_no"), F.lit(1).alias("step")
    )
    end_delta = F.struct(
        (month_number(F.date_sub("end_date", 1)) + 1).alias("month_no"),
        F.lit(-1).alias("step"),
    )
    customer_deltas = (
        subscriptions.select(
            "customer_id",
            "plan_tier",
            "mrr_amount",
            F.inline(F.array(start_delta, end_delta)),
        )
        .where(F.col("month_no") <= month_number(as_of))
        .groupBy("customer_id", "plan_tier", "month_no")
        .agg(
            F.sum("step").alias("step"),
            F.sum(F.col("step") * F.col("mrr_amount")).alias("mrr"),
        )
    )
    open_subscription_count = running_balance("step", ["customer_id", "plan_tier"])
    customer_count_delta = (open_subscription_count > 0).cast("int") - (
        open_subscription_count - F.col("step") > 0
    ).cast("int")
    changes = customer_deltas.select(
        "plan_tier", "month_no", customer_count_delta.alias("customers"), "mrr"
    )
    return (
        aggregate_monthly_changes(changes, ["plan_tier"], as_of)
        .select(
            month_label("month_no").alias("month"),
            "plan_tier",
            running_balance("customers", ["plan_tier"]).alias("active_customers"),
            cast_money(running_balance("mrr", ["plan_tier"])).alias("mrr"),
        )
        .where(F.col("active_customers") > 0)
        .withColumn("arr", annualize("mrr"))
    )


def revenue_lost_by_tier(subscriptions: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return each tier's revenue lost to cancellations, downgrades from that tier, and unpaid invoices.

    The first two are monthly rates and the third is a cash amount, so they are not summed.
    """
    plans = subscriptions.select(
        "customer_id", *PLAN_ORDER, "plan_tier", "mrr_amount", "status", "change_type"
    )
    unpaid_totals = (
        invoices.where(is_revenue_leakage())
        .groupBy("subscription_id")
        .agg(F.sum(unpaid_amount()).alias("unpaid"))
    )
    price_drop = F.col("mrr_amount") - F.col("successor.mrr_amount")
    return (
        with_next_subscription(plans, ["change_type", "mrr_amount"])
        .join(unpaid_totals, "subscription_id", "left")
        .groupBy("plan_tier")
        .agg(
            sum_money_or_zero("mrr_amount", where=is_cancelled()).alias(
                "cancelled_mrr"
            ),
            sum_money_or_zero(
                price_drop, where=F.col("successor.change_type") == "Downgrade"
            ).alias("downgrade_mrr"),
            sum_money_or_zero("unpaid").alias("unpaid_amount"),
        )
    )


def _customer_and_revenue_aggs() -> list[Column]:
    return [
        F.count_distinct("customer_id").alias("active_customers"),
        sum_money("mrr_amount").alias("mrr"),
        annualize(F.sum("mrr_amount")).alias("arr"),
    ]
