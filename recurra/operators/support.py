"""Support ticket metrics: volume, resolution times and their relationship to churn."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recurra.business import is_cancelled, is_high_priority
from recurra.functions.dates import format_year_month
from recurra.functions.numbers import (
    coalesce_false,
    coalesce_zero,
    percent,
    ratio,
    rounded_ratio,
)
from recurra.operators.churn import customer_churn_aggs
from recurra.operators.cleaning import median_resolution_hours
from recurra.operators.lifecycle import (
    get_latest_plan,
    build_effective_plan_periods,
    observation_end_date,
)
from recurra.operators.signals import RiskRules
from recurra.primitives.frames import union_by_name
from recurra.primitives.joins import drop_orphans, join_parent

RESOLUTION_QUANTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}


def ticket_priority_distribution(tickets: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the count and percentage of tickets per priority."""
    priority_counts = (
        tickets.groupBy("customer_id", "priority")
        .agg(F.count("*").alias("tickets"))
        .join(customers, "customer_id", "left_semi")
        .groupBy("priority")
        .agg(F.sum("tickets").alias("tickets"))
    )
    return priority_counts.withColumn(
        "share_pct", percent("tickets", priority_counts.agg(F.sum("tickets")).scalar())
    )


def compute_resolution_percentiles(
    tickets: DataFrame, customers: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate resolution time percentiles per month and priority, with a relative rank error of 1 / `accuracy`.

    Pass tickets before `resolution_hours` is imputed, so that only measured times are included.
    """
    percentiles = F.percentile_approx(
        "resolution_hours", list(RESOLUTION_QUANTILES.values()), accuracy
    )
    return (
        drop_orphans(
            tickets.where(F.col("resolution_hours").isNotNull()),
            customers,
            "customer_id",
        )
        .groupBy(format_year_month("created_date").alias("month"), "priority")
        .agg(
            F.count("*").alias("tickets"),
            *(
                percentiles[index].alias(name)
                for index, name in enumerate(RESOLUTION_QUANTILES)
            ),
        )
    )


def support_vs_churn(
    tickets: DataFrame, subscriptions: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compare support metrics between cancelled subscriptions (`Churned`) and all others (`Active`).

    A ticket counts once for each of its customer's subscriptions. To avoid a many-to-many join, both sides are
    pre-aggregated per customer and the ticket totals are weighted by the subscription count. Any remaining null
    resolution times are imputed with the median over known customers' tickets.
    """
    ticket_totals = tickets.groupBy("customer_id").agg(
        F.count("*").alias("tickets"),
        F.count_if(is_high_priority()).alias("urgent"),
        F.sum("csat_score").alias("csat"),
        F.sum(F.col("resolution_hours").cast("decimal(11,1)")).alias("hours"),
        F.count_if(F.col("resolution_hours").isNull()).alias("untimed"),
    )
    status = (
        F.when(is_cancelled(), "Churned").otherwise("Active").alias("customer_status")
    )
    plan_counts = subscriptions.groupBy("customer_id", status).agg(
        F.count("*").cast("decimal(15,0)").alias("plans")
    )
    weighted_totals = (
        plan_counts.join(ticket_totals, "customer_id")
        .groupBy("customer_status")
        .agg(
            F.count("*").alias("customers"),
            *(
                F.sum(F.col("plans") * F.col(name)).alias(name)
                for name in ticket_totals.columns[1:]
            ),
        )
    )
    imputed_hours = F.col("untimed") * F.col("median").cast("decimal(11,1)")
    return (
        weighted_totals.withColumn(
            "median", median_resolution_hours(tickets, customers)
        )
        .select(
            "customer_status",
            rounded_ratio("csat", "tickets", 2).cast("double").alias("avg_csat"),
            rounded_ratio(coalesce_zero("hours") + imputed_hours, "tickets", 1)
            .cast("double")
            .alias("avg_resolution_hours"),
            "customers",
            F.col("urgent").cast("long").alias("high_priority_tickets"),
        )
        .orderBy("customer_status")
    )


def support_before_churn(
    tickets: DataFrame,
    subscriptions: DataFrame,
    as_of: date,
    rules: RiskRules = RiskRules(),
) -> DataFrame:
    """Compute churn by the high-priority ticket and low CSAT flags over each account's last `rules.ticket_days` days."""
    latest_plans = get_latest_plan(subscriptions, "end_date", "status")
    in_lookback_window = F.datediff(
        observation_end_date(as_of), "created_date"
    ).between(0, rules.ticket_days)
    recent_ticket_stats = (
        join_parent(tickets, latest_plans, "customer_id")
        .where(in_lookback_window)
        .groupBy("customer_id")
        .agg(
            F.count_if(is_high_priority()).alias("urgent"),
            F.avg("csat_score").alias("csat"),
        )
    )
    return (
        latest_plans.join(recent_ticket_stats, "customer_id", "left")
        .groupBy(
            coalesce_false(F.col("urgent") >= rules.urgent_tickets).alias(
                "many_high_priority"
            ),
            coalesce_false(F.col("csat") < rules.low_csat).alias("low_csat"),
        )
        .agg(*customer_churn_aggs())
    )


def support_load_by_plan(
    tickets: DataFrame, subscriptions: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate tickets by month and by the customer's plan in effect on the ticket's creation date.

    This is an as-of join: plan starts and daily ticket totals are unioned into one timeline per customer, and the
    plan is forward-filled. The timeline has at most two rows per day, and each ticket matches at most one plan.
    """
    daily_tickets = tickets.groupBy(
        "customer_id", F.col("created_date").alias("day")
    ).agg(
        F.count("*").alias("tickets"),
        F.count_if(is_high_priority()).alias("urgent"),
        F.sum("csat_score").alias("csat"),
    )
    plan_starts = build_effective_plan_periods(subscriptions).select(
        "customer_id",
        F.col("start_date").alias("day"),
        F.struct("plan_tier", "in_force_until").alias("plan"),
    )
    customer_window = Window.partitionBy("customer_id").orderBy(
        "day", F.col("plan").isNull()
    )
    has_plan = F.col("plan").isNotNull() & ~coalesce_false(
        F.col("plan.in_force_until") <= F.col("day")
    )
    return (
        union_by_name(daily_tickets, plan_starts)
        .withColumn("plan", F.last("plan", ignorenulls=True).over(customer_window))
        .where(F.col("tickets").isNotNull())
        .join(customers, "customer_id", "left_semi")
        .groupBy(
            format_year_month("day").alias("month"),
            has_plan.alias("has_plan"),
            F.when(has_plan, F.col("plan.plan_tier")).alias("plan_tier"),
        )
        .agg(
            F.sum("tickets").alias("tickets"),
            F.sum("urgent").alias("high_priority_tickets"),
            F.count_distinct("customer_id").alias("customers"),
            ratio(F.sum("csat"), F.sum("tickets")).alias("avg_csat"),
        )
    )
