"""Reconcile billed and collected revenue and break down the gap. Rows with duplicate invoice ids are all counted.

Where `subscriptions` is optional, omit it if the invoices are known to have no orphans.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recurra.business import (
    is_active,
    is_failed,
    is_revenue_leakage,
    is_refunded,
    unpaid_amount,
)
from recurra.functions.dates import month_label, month_number, format_year_month
from recurra.functions.numbers import (
    cast_money,
    sum_money,
    sum_money_or_zero,
    coalesce_zero,
    percent,
)
from recurra.primitives.joins import drop_orphans, join_parent
from recurra.primitives.partitions import aggregate_per_key, sample_distinct_for_skew

# Inclusive upper bound in days of each band in the aging report; the oldest band is unbounded.
AGE_BANDS = {"0-30": 30, "31-60": 60, "61-90": 90}
OLDEST_AGE_BAND = "91+"


def billed_and_collected_aggs() -> list[Column]:
    """Return the aggregate expressions for `amount_billed` and `amount_collected`."""
    return [
        sum_money_or_zero("amount_due").alias("amount_billed"),
        sum_money_or_zero("amount_paid").alias("amount_collected"),
    ]


def collection_rate() -> Column:
    """Return the percentage of billed revenue collected, using the columns from `billed_and_collected_aggs`."""
    return percent("amount_collected", "amount_billed")


def payment_leakage(
    invoices: DataFrame, subscriptions: DataFrame | None = None
) -> DataFrame:
    """Summarize failed and refunded invoices by month. The gap only includes rows where both amounts are non-null."""
    return compute_leakage_totals(invoices, subscriptions).orderBy(
        "month", "payment_status"
    )


def compute_leakage_totals(
    invoices: DataFrame, subscriptions: DataFrame | None = None
) -> DataFrame:
    """Compute the rows of `payment_leakage`, unsorted. Totals are additive across disjoint sets of invoices."""
    return (
        _linked(invoices.where(is_revenue_leakage()), subscriptions)
        .groupBy(format_year_month("invoice_date").alias("month"), "payment_status")
        .agg(
            F.count("*").alias("invoice_count"),
            sum_money("amount_due").alias("amount_billed"),
            sum_money("amount_paid").alias("amount_collected"),
            sum_money(unpaid_amount()).alias("revenue_gap"),
        )
    )


def reconciliation_totals(
    invoices: DataFrame, subscriptions: DataFrame | None = None
) -> DataFrame:
    """Return one row with invoice counts, billed and collected totals, the gap by cause, and the collection rate."""
    measures = [
        F.count("*").alias("rows"),
        *billed_and_collected_aggs(),
        *_gap_aggs_by_status(),
    ]
    per_invoice = aggregate_per_key(
        _linked(invoices, subscriptions),
        "invoice_id",
        lambda df: df.groupBy("invoice_id").agg(*measures),
        sample_distinct_for_skew(invoices),
    )
    totals = per_invoice.agg(
        coalesce_zero(F.sum("rows")).alias("invoice_count"),
        F.count("invoice_id").alias("distinct_invoices"),
        *(
            sum_money_or_zero(name).alias(name)
            for name in per_invoice.columns
            if name not in ("invoice_id", "rows")
        ),
    )
    return _with_remaining_gaps(totals).select(
        "invoice_count",
        "distinct_invoices",
        "amount_billed",
        "amount_collected",
        "revenue_gap",
        "failed_gap",
        "refunded_gap",
        "other_gap",
        collection_rate().alias("collection_rate_pct"),
    )


def monthly_revenue_gap(invoices: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Split the monthly revenue gap into failed, refunded and other. Overpayments can make `other_gap` negative."""
    totals = _aggregate_by_month(
        invoices, subscriptions, *billed_and_collected_aggs(), *_gap_aggs_by_status()
    )
    return _with_remaining_gaps(totals).select(
        month_label("month_no").alias("month"),
        "amount_billed",
        "amount_collected",
        "revenue_gap",
        percent("revenue_gap", "amount_billed").alias("gap_pct"),
        "failed_gap",
        "refunded_gap",
        "other_gap",
    )


def collection_rate_trend(invoices: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Return each month's collection rate alongside the previous calendar month's rate."""
    prev_month_window = Window.orderBy("month_no").rangeBetween(-1, -1)
    return _aggregate_by_month(
        invoices,
        subscriptions,
        F.count("*").alias("invoice_count"),
        *billed_and_collected_aggs(),
    ).select(
        month_label("month_no").alias("month"),
        "invoice_count",
        collection_rate().alias("collection_rate_pct"),
        F.max(collection_rate()).over(prev_month_window).alias("previous_rate_pct"),
    )


def unpaid_invoice_aging(
    invoices: DataFrame, subscriptions: DataFrame, as_of: date
) -> DataFrame:
    """Sum outstanding balances on failed invoices by tier and age band, with a subtotal for active subscriptions."""
    age_days = F.datediff(F.lit(as_of), "invoice_date")
    age_band = F.coalesce(
        *(F.when(age_days <= max_days, band) for band, max_days in AGE_BANDS.items()),
        F.lit(OLDEST_AGE_BAND),
    )
    unpaid_invoices = invoices.where(
        is_failed() & (F.col("invoice_date") <= as_of) & (unpaid_amount() > 0)
    )
    plans = subscriptions.select(
        "subscription_id", "customer_id", "plan_tier", "status"
    )
    return (
        join_parent(unpaid_invoices, plans, "subscription_id")
        .groupBy("plan_tier", age_band.alias("age_band"))
        .agg(
            F.count("*").alias("invoice_count"),
            F.count_distinct("customer_id").alias("customers"),
            sum_money_or_zero(unpaid_amount()).alias("amount_open"),
            sum_money_or_zero(unpaid_amount(), where=is_active()).alias(
                "amount_open_active"
            ),
        )
    )


def _linked(invoices: DataFrame, subscriptions: DataFrame | None) -> DataFrame:
    return (
        invoices
        if subscriptions is None
        else drop_orphans(invoices, subscriptions, "subscription_id")
    )


def _aggregate_by_month(
    invoices: DataFrame, subscriptions: DataFrame, *measures: Column
) -> DataFrame:
    return (
        _linked(invoices, subscriptions)
        .groupBy(month_number("invoice_date").alias("month_no"))
        .agg(*measures)
    )


def _gap_aggs_by_status() -> list[Column]:
    return [
        sum_money_or_zero(unpaid_amount(), where=is_failed()).alias("failed_gap"),
        sum_money_or_zero(unpaid_amount(), where=is_refunded()).alias("refunded_gap"),
    ]


def _with_remaining_gaps(totals: DataFrame) -> DataFrame:
    revenue_gap = F.col("amount_billed") - F.col("amount_collected")
    other_gap = revenue_gap - F.col("failed_gap") - F.col("refunded_gap")
    return totals.withColumns(
        {"revenue_gap": cast_money(revenue_gap), "other_gap": cast_money(other_gap)}
    )
