"""Datasets for the executive dashboard: KPIs, filters, a cube and the account drill-down."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recurra.business import UNSPECIFIED_FEATURE, is_active, is_cancelled
from recurra.functions.numbers import (
    annualize,
    sum_money_or_zero,
    coalesce_zero,
    percent,
)
from recurra.operators.lifecycle import get_latest_plan
from recurra.operators.reconciliation import billed_and_collected_aggs, collection_rate
from recurra.primitives.frames import union_by_name
from recurra.primitives.joins import drop_orphans
from recurra.sources.tables import Tables

# Customer dimensions that the dashboard filters on, mapped to their bit in the cube's `rolled_up` bitmask.
CUSTOMER_DIMENSIONS = {"industry": 8, "company_size_band": 4, "acquisition_channel": 2}


def executive_kpis(tables: Tables) -> DataFrame:
    """Return one row with ARR, active customers, logo churn, collection rate and average CSAT."""
    per_customer = tables.subscriptions.groupBy("customer_id").agg(
        F.sum(F.when(is_active(), F.col("mrr_amount"))).alias("mrr"),
        F.bool_or(is_active()).alias("active"),
        F.count_if(is_cancelled()).alias("cancellations"),
    )
    subscription_kpis = per_customer.agg(
        annualize(F.sum("mrr")).alias("arr"),
        F.count_if("active").alias("active_customers"),
        percent(F.sum("cancellations"), F.count("*")).alias("logo_churn_pct"),
    )
    invoices = drop_orphans(tables.invoices, tables.subscriptions, "subscription_id")
    billing_kpis = invoices.agg(*billed_and_collected_aggs()).select(
        collection_rate().alias("collection_rate_pct")
    )
    tickets = drop_orphans(tables.support_tickets, tables.customers, "customer_id")
    kpis = union_by_name(
        subscription_kpis,
        billing_kpis,
        tickets.agg(F.avg("csat_score").alias("avg_csat")),
    )
    return kpis.agg(*(F.max(name).alias(name) for name in kpis.columns))


def slice_tables(
    tables: Tables, customer_filter: Column | str, plan_filter: Column | str
) -> Tables:
    """Filter all five tables to a dashboard selection, preserving referential integrity for use in any report.

    A subscription is kept if it matches `plan_filter` and its customer matches `customer_filter`. Customers with at
    least one such subscription are kept, along with all their usage events and tickets. Invoices are kept if their
    subscription is.
    """
    matching_customers = tables.customers.where(customer_filter)
    matching_plans = tables.subscriptions.where(plan_filter)
    subscriptions = drop_orphans(matching_plans, matching_customers, "customer_id")
    customers = matching_customers.join(
        matching_plans.select("customer_id").distinct(), "customer_id", "left_semi"
    )
    return Tables(
        customers,
        subscriptions,
        drop_orphans(tables.invoices, subscriptions, "subscription_id"),
        drop_orphans(tables.usage_events, customers, "customer_id"),
        drop_orphans(tables.support_tickets, customers, "customer_id"),
    )


def dashboard_cube(
    customers: DataFrame, subscriptions: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Compute dashboard metrics for all 16 grouping sets of industry, company size, channel and tier.

    `rolled_up` is a bitmask of the rolled-up dimensions, from 8 for industry to 1 for tier. Tier is the only dimension
    in which a customer can have several values, so exact customer counts are computed both per tier and across tiers.
    All counts are then additive, which lets the cube run on a small base aggregate instead of the subscriptions.
    """
    billing = invoices.groupBy("subscription_id").agg(*billed_and_collected_aggs())
    amount_aggs = [
        sum_money_or_zero(name).alias(name)
        for name in ("amount_billed", "amount_collected")
    ]
    per_customer = (
        subscriptions.join(billing, "subscription_id", "left")
        .groupingSets(
            [["customer_id", "plan_tier"], ["customer_id"]], "customer_id", "plan_tier"
        )
        .agg(
            F.grouping("plan_tier").alias("all_tiers"),
            F.lit(1).alias("total_customers"),
            (F.count_if(is_active()) > 0).cast("int").alias("active_customers"),
            annualize(sum_money_or_zero("mrr_amount", where=is_active())).alias("arr"),
            F.count_if(is_cancelled()).alias("churned"),
            *amount_aggs,
        )
    )
    measures = [
        F.sum("total_customers").alias("total_customers"),
        F.sum("active_customers").alias("active_customers"),
        sum_money_or_zero("arr").alias("arr"),
        F.sum("churned").alias("churned"),
        *amount_aggs,
    ]
    tier_cols = ("all_tiers", "plan_tier")
    base_agg = (
        per_customer.join(customers, "customer_id")
        .groupBy(*CUSTOMER_DIMENSIONS, *tier_cols)
        .agg(*measures)
    )

    subset_sizes = range(len(CUSTOMER_DIMENSIONS) + 1)
    grouping_sets = [
        [*dims, *tier_cols]
        for size in subset_sizes
        for dims in combinations(CUSTOMER_DIMENSIONS, size)
    ]
    bitmask = sum(
        F.grouping(dimension) * bit for dimension, bit in CUSTOMER_DIMENSIONS.items()
    ) + F.col("all_tiers")
    cube = base_agg.groupingSets(grouping_sets, *CUSTOMER_DIMENSIONS, *tier_cols).agg(
        bitmask.alias("rolled_up"), *measures
    )
    return cube.select(
        "rolled_up", *(name for name in base_agg.columns if name != "all_tiers")
    )


def account_overview(tables: Tables) -> DataFrame:
    """Return one row per account with its latest plan and its billing, usage and support totals.

    Each table is aggregated to one row per customer before joining to avoid fan-out.
    """
    billing = (
        tables.invoices.groupBy("subscription_id")
        .agg(F.count("*").alias("invoice_count"), *billed_and_collected_aggs())
        .join(tables.subscriptions, "subscription_id")
        .groupBy("customer_id")
        .agg(
            F.sum("invoice_count").alias("invoice_count"),
            sum_money_or_zero("amount_billed").alias("amount_billed"),
            sum_money_or_zero("amount_collected").alias("amount_collected"),
        )
    )
    login_date = F.when(F.col("login_count") > 0, F.col("event_date"))
    usage = (
        tables.usage_events.groupBy("customer_id", "feature_used")
        .agg(
            F.sum("login_count").alias("logins"),
            F.max(login_date).alias("last_login_date"),
        )
        .groupBy("customer_id")
        .agg(
            F.sum("logins").alias("logins"),
            F.count_if(F.col("feature_used") != UNSPECIFIED_FEATURE).alias(
                "features_used"
            ),
            F.max("last_login_date").alias("last_login_date"),
        )
    )
    support = tables.support_tickets.groupBy("customer_id").agg(
        F.count("*").alias("tickets"), F.avg("csat_score").alias("avg_csat")
    )
    latest_plan = get_latest_plan(tables.subscriptions, "plan_tier", "status").select(
        "customer_id", "plan_tier", "status"
    )

    overview = tables.customers.select("customer_id")
    for df in (latest_plan, billing, usage, support):
        overview = overview.join(df, "customer_id", "left")
    total_cols = (
        "invoice_count",
        "amount_billed",
        "amount_collected",
        "logins",
        "features_used",
        "tickets",
    )
    return overview.withColumns({name: coalesce_zero(name) for name in total_cols})
