"""Billing controls: expected charges and their reconciliation against issued invoices."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recurra.business import is_failed
from recurra.functions.dates import (
    add_months_stepwise,
    index_range,
    month_label,
    month_number,
)
from recurra.functions.numbers import (
    cast_money,
    sum_money,
    sum_money_or_zero,
    coalesce_false,
    rounded_percent,
)
from recurra.operators.lifecycle import PLAN_ORDER, with_next_subscription
from recurra.operators.reconciliation import billed_and_collected_aggs
from recurra.primitives.frames import union_by_name
from recurra.primitives.joins import drop_orphans, join_parent
from recurra.primitives.sampling import sample_rows


def billing_schedule(
    subscriptions: DataFrame,
    as_of: date,
    anchored: bool = False,
    near_cancellation_days: int = 60,
) -> DataFrame:
    """Generate each subscription's expected monthly charges up to `as_of`, regardless of billing cycle.

    Each charge falls one month after the previous one, so January 31 is followed by February 28 and March 28.
    With `anchored`, each charge falls on the start date's day of month whenever that day exists.
    """
    cutoff_date = F.least("end_date", F.lit(as_of))
    charge_numbers = index_range(
        F.lit(0), month_number(cutoff_date) - month_number("start_date")
    )
    add_months_fn = F.add_months if anchored else add_months_stepwise
    near_cancellation = coalesce_false(
        F.datediff("end_date", "invoice_date") <= near_cancellation_days
    )
    return (
        subscriptions.withColumn("charge_no", F.explode(charge_numbers))
        .withColumn("invoice_date", add_months_fn("start_date", F.col("charge_no")))
        .where(F.col("invoice_date") <= cutoff_date)
        .select(
            "subscription_id",
            "invoice_date",
            F.col("mrr_amount").alias("amount_due"),
            near_cancellation.alias("near_cancellation"),
        )
    )


def billing_completeness(
    invoices: DataFrame, subscriptions: DataFrame, as_of: date
) -> DataFrame:
    """Return the months in which a subscription's invoices differ from its schedule, each with a `finding`.

    Rows that share an invoice id are deduplicated to the maximum amount. Charges and invoices are unioned
    and aggregated together, so a subscription's rows don't have to be processed by a single task.
    """
    month = month_number("invoice_date").alias("month_no")
    expected_charges = billing_schedule(subscriptions, as_of).select(
        "subscription_id",
        month,
        F.lit(True).alias("scheduled"),
        F.col("amount_due").alias("expected"),
    )
    issued_invoices = (
        invoices.where(F.col("invoice_date") <= as_of)
        .groupBy("subscription_id", month, "invoice_id")
        .agg(F.max("amount_due").alias("billed"))
    )
    finding = (
        F.when(F.col("invoice_count") == 0, "not_billed")
        .when(F.col("charges") == 0, "not_expected")
        .when(F.col("invoice_count") > 1, "billed_repeatedly")
        .when(
            F.col("expected_amount").isNull() | F.col("billed_amount").isNull(),
            "unknown_amount",
        )
        .when(F.col("expected_amount") != F.col("billed_amount"), "wrong_amount")
    )
    findings = (
        union_by_name(expected_charges, issued_invoices)
        .groupBy("subscription_id", "month_no")
        .agg(
            F.count("scheduled").alias("charges"),
            F.max("expected").alias("expected_amount"),
            F.count("invoice_id").alias("invoice_count"),
            sum_money("billed").alias("billed_amount"),
        )
        .withColumns({"month": month_label("month_no"), "finding": finding})
        .where(F.col("finding").isNotNull())
        .select(
            "subscription_id",
            "month",
            "finding",
            "expected_amount",
            "invoice_count",
            "billed_amount",
        )
    )
    return findings.join(subscriptions, "subscription_id", "left_semi")


def billed_after_plan_change(
    invoices: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Find subscriptions that were invoiced on or after the start date of the customer's next subscription."""
    superseded = (
        with_next_subscription(
            subscriptions.select("customer_id", *PLAN_ORDER), PLAN_ORDER
        )
        .where(F.col("successor").isNotNull())
        .select(
            "subscription_id",
            "customer_id",
            F.col("successor.subscription_id").alias("replaced_by"),
            F.col("successor.start_date").alias("replaced_on"),
        )
    )
    return (
        join_parent(invoices, superseded, "subscription_id")
        .where(F.col("invoice_date") >= F.col("replaced_on"))
        .groupBy(*superseded.columns)
        .agg(F.count("*").alias("invoice_count"), *billed_and_collected_aggs())
    )


def failed_payment_streaks(
    invoices: DataFrame, subscriptions: DataFrame, min_days: int = 2
) -> DataFrame:
    """Find streaks of consecutive billing days with a failed payment, and the billing day that ended each streak.

    Invoices are first aggregated by billing day, so each window partition has at most one row per date.
    """
    subscription_window = Window.partitionBy("subscription_id").orderBy("invoice_date")
    billing_days = invoices.groupBy("subscription_id", "invoice_date").agg(
        coalesce_false(F.bool_or(is_failed())).alias("failed"),
        sum_money_or_zero("amount_due", where=is_failed()).alias("amount_failed"),
    )
    streaks = (
        billing_days.withColumns(
            {
                "good_days_so_far": F.count_if(~F.col("failed")).over(
                    subscription_window
                ),
                "next_date": F.lead("invoice_date").over(subscription_window),
            }
        )
        .where("failed")
        .groupBy("subscription_id", "good_days_so_far")
        .agg(
            F.min("invoice_date").alias("first_date"),
            F.max("invoice_date").alias("last_date"),
            F.count("*").alias("failed_days"),
            sum_money_or_zero("amount_failed").alias("amount_failed"),
            F.max_by("next_date", "invoice_date").alias("next_date"),
        )
        .where(F.col("failed_days") >= min_days)
        .drop("good_days_so_far")
    )
    return streaks.join(subscriptions, "subscription_id", "left_semi")


def with_list_price(subscriptions: DataFrame, plan_prices: DataFrame) -> DataFrame:
    """Add the tier's `list_price` and the `discount_pct` relative to it. Both are null for a tier without a price."""
    prices = plan_prices.select(
        "plan_tier", cast_money("list_price").alias("list_price")
    )
    return join_parent(subscriptions, prices, "plan_tier", "left").withColumn(
        "discount_pct", _discount_pct()
    )


def implied_discount(subscriptions: DataFrame, plan_prices: DataFrame) -> DataFrame:
    """Return each subscription's discount percentage to one decimal place. A price above list price gives zero."""
    priced = with_list_price(subscriptions, plan_prices)
    return priced.select(
        "subscription_id", "plan_tier", "mrr_amount", "list_price", "discount_pct"
    )


def invoice_audit_sample(
    invoices: DataFrame,
    subscriptions: DataFrame,
    n: int = 25,
    fraction: float = 0.02,
    seed: int = 42,
) -> DataFrame:
    """Draw two reproducible samples of invoice ids for spot checks, one by `count` and one by `fraction`."""
    population = (
        drop_orphans(
            invoices.select("invoice_id", "subscription_id", "amount_due"),
            subscriptions,
            "subscription_id",
        )
        .groupBy("invoice_id")
        .agg(F.max("amount_due").alias("amount_due"))
    )
    samples = {
        "count": sample_rows(population, "invoice_id", n=n, seed=seed),
        "fraction": sample_rows(population, "invoice_id", fraction=fraction, seed=seed),
    }
    return union_by_name(
        *(
            sample.select(F.lit(kind).alias("sample_kind"), "*")
            for kind, sample in samples.items()
        )
    )


def _discount_pct() -> Column:
    list_price = F.col("list_price")
    price = F.col("mrr_amount")
    discount_amount = F.when(price > list_price, 0).otherwise(list_price - price)
    return F.when(list_price > 0, rounded_percent(discount_amount, list_price))
