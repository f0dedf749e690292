"""Churn rates and the factors associated with churn.

The reports by tier, channel and segment divide cancelled subscription rows by distinct customers, so their rates can
exceed 100%. The reports on churn drivers count customers, treating one as churned if their latest plan is cancelled.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recurra.business import is_cancelled
from recurra.functions.dates import count_full_periods
from recurra.functions.numbers import (
    sum_money,
    sum_money_or_zero,
    percent,
    ratio,
    rounded_percent,
)
from recurra.operators.billing import with_list_price
from recurra.operators.lifecycle import (
    DAYS_PER_TENURE_MONTH,
    PLAN_ORDER,
    get_latest_plan,
)

SEGMENT_COLUMNS = ("industry", "country", "company_size_band")


def logo_churn_by_tier(subscriptions: DataFrame) -> DataFrame:
    """Compute cancellations per customer by tier, highest first. A customer who changed plan counts in both tiers."""
    return (
        subscriptions.groupBy("plan_tier")
        .agg(
            F.count_distinct("customer_id").alias("total_customers"),
            F.count_if(is_cancelled()).alias("churned_customers"),
        )
        .withColumn(
            "logo_churn_pct", rounded_percent("churned_customers", "total_customers")
        )
        .orderBy(F.desc("logo_churn_pct"), "plan_tier")
    )


def revenue_churn_by_tier(subscriptions: DataFrame) -> DataFrame:
    """Compute the cancelled share of each tier's MRR. A rate above logo churn means the larger accounts are leaving."""
    return (
        subscriptions.groupBy("plan_tier")
        .agg(
            sum_money("mrr_amount").alias("total_mrr"),
            sum_money_or_zero("mrr_amount", where=is_cancelled()).alias("churned_mrr"),
        )
        .withColumn("revenue_churn_pct", rounded_percent("churned_mrr", "total_mrr"))
        .orderBy(F.desc("revenue_churn_pct"), "plan_tier")
    )


def churn_by_channel(customers: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Compute cancellations per subscribing customer by acquisition channel, highest first."""
    return (
        _count_cancellations_per_customer(customers, subscriptions)
        .groupBy("acquisition_channel")
        .agg(
            F.count("*").alias("total_customers"),
            F.sum("cancellations").alias("churned"),
        )
        .withColumn("churn_pct", rounded_percent("churned", "total_customers"))
        .orderBy(F.desc("churn_pct"), "acquisition_channel")
    )


def churn_by_segment(
    customers: DataFrame, subscriptions: DataFrame, by: Sequence[str] = SEGMENT_COLUMNS
) -> DataFrame:
    """Compute cancellations per subscribing customer for each value of each customer column in `by`."""
    return (
        _count_cancellations_per_customer(customers, subscriptions)
        .unpivot("cancellations", list(by), "segment_kind", "segment")
        .groupBy("segment_kind", "segment")
        .agg(
            F.count("*").alias("total_customers"),
            F.sum("cancellations").alias("churned"),
        )
        .withColumn("churn_pct", percent("churned", "total_customers"))
    )


def csm_churn_effect(customers: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Compare churn with and without a customer success manager (CSM) within each company size band.

    `churn_ratio` is the churn rate without a CSM divided by the rate with one.
    """
    has_csm = F.col("assigned_csm").isNotNull()

    def churn_pct(condition: Column) -> Column:
        return percent(F.count_if(condition & is_cancelled()), F.count_if(condition))

    return (
        customers.join(get_latest_plan(subscriptions, "status"), "customer_id")
        .groupBy("company_size_band")
        .agg(
            F.count_if(has_csm).alias("customers_with_csm"),
            F.count_if(~has_csm).alias("customers_without_csm"),
            churn_pct(has_csm).alias("churn_pct_with_csm"),
            churn_pct(~has_csm).alias("churn_pct_without_csm"),
        )
        .withColumn("churn_ratio", ratio("churn_pct_without_csm", "churn_pct_with_csm"))
    )


def discount_churn(
    customers: DataFrame,
    subscriptions: DataFrame,
    plan_prices: DataFrame,
    heavy_discount_pct: float = 20,
) -> DataFrame:
    """Compare churn and realised price of heavily discounted and other deals by channel, on each customer's latest plan."""
    return (
        with_list_price(
            get_latest_plan(subscriptions, "plan_tier", "mrr_amount", "status"),
            plan_prices,
        )
        .where(F.col("discount_pct").isNotNull())
        .join(customers, "customer_id")
        .groupBy(
            "acquisition_channel",
            (F.col("discount_pct") >= heavy_discount_pct).alias("heavy_discount"),
        )
        .agg(
            *customer_churn_aggs(),
            percent(F.sum("mrr_amount"), F.sum("list_price")).alias("pct_of_list_price")
        )
    )


def survival_by_tier(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Compute Kaplan-Meier survival curves of customer tenure, in 30-day months, by initial plan tier.

    A customer has churned if their latest plan is cancelled and has ended by `as_of`. All others are censored at `as_of`.
    """
    lifetimes = (
        subscriptions.where(F.col("start_date") <= as_of)
        .withColumn(
            "left_on",
            F.when(is_cancelled() & (F.col("end_date") <= as_of), F.col("end_date")),
        )
        .groupBy("customer_id")
        .agg(
            F.min(F.struct(*PLAN_ORDER, "plan_tier")).alias("first"),
            F.max(F.struct(*PLAN_ORDER, "left_on")).alias("last"),
        )
    )
    has_churned = F.col("last.left_on").isNotNull()
    tenure_days = F.datediff(
        F.coalesce("last.left_on", F.lit(as_of)), "first.start_date"
    )
    event_counts = lifetimes.groupBy(
        F.col("first.plan_tier").alias("plan_tier"),
        count_full_periods(tenure_days, DAYS_PER_TENURE_MONTH).alias("tenure_months"),
    ).agg(
        F.count_if(has_churned).alias("churned"),
        F.count_if(~has_churned).alias("censored"),
    )

    tier_window = Window.partitionBy("plan_tier")
    at_risk = F.sum(F.col("churned") + F.col("censored")).over(
        tier_window.orderBy(F.desc("tenure_months"))
    )
    survival = F.product(1 - ratio("churned", "at_risk")).over(
        tier_window.orderBy("tenure_months")
    )
    return event_counts.select(
        "plan_tier", "tenure_months", at_risk.alias("at_risk"), "churned", "censored"
    ).withColumn("survival", survival)


def customer_churn_aggs() -> list[Column]:
    """Return customer count, churned count and churn rate aggregates. Expects one latest-plan row per customer."""
    customer_count = F.count("*")
    churned_count = F.count_if(is_cancelled())
    return [
        customer_count.alias("customers"),
        churned_count.alias("churned"),
        percent(churned_count, customer_count).alias("churn_pct"),
    ]


def _count_cancellations_per_customer(
    customers: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    cancellations = subscriptions.groupBy("customer_id").agg(
        F.count_if(is_cancelled()).alias("cancellations")
    )
    return customers.join(cancellations, "customer_id")
