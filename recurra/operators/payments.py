"""Reconcile the invoice ledger with the payment processor's log.

`ledger` has one clean row per invoice id. `attempts` has the processor's charges and refunds. Rows delivered more than
once are deduplicated, but otherwise identical attempts with different ids are all counted.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recurra.business import is_failed, unpaid_amount
from recurra.functions.numbers import (
    cast_money,
    sum_money_or_zero,
    coalesce_false,
    coalesce_zero,
    percent,
)
from recurra.primitives.frames import union_by_name


def get_attempts_as_of(attempts: DataFrame, as_of: date) -> DataFrame:
    """Return the distinct payment attempts made on or before `as_of`."""
    return attempts.where(F.col("attempt_date") <= as_of).distinct()


def cash() -> Column:
    """Return an attempt's signed cash flow: its amount for a successful charge, negated for a refund, otherwise null."""
    return F.when(F.col("result") == "Succeeded", F.col("amount")).when(
        F.col("result") == "Refunded", -F.col("amount")
    )


def payment_differences(
    ledger: DataFrame, attempts: DataFrame, as_of: date
) -> DataFrame:
    """Return invoice ids, known or not, whose net cash differs from the booked payment, classified by `finding`.

    The two sides are unioned and aggregated rather than joined, avoiding skew from invoices stuck in a retry loop.
    """
    ledger_rows = ledger.where(F.col("invoice_date") <= as_of).select(
        "invoice_id", coalesce_zero("amount_paid").alias("booked")
    )
    processor_rows = get_attempts_as_of(attempts, as_of).select(
        "invoice_id", "attempt_id", cash().alias("cash")
    )
    difference = cast_money(F.col("cash_amount") - F.col("booked_amount"))
    finding = (
        F.when(F.col("bookings") == 0, "unknown_invoice")
        .when(F.col("attempts") == 0, "no_attempt")
        .when(difference > 0, "not_booked")
        .otherwise("not_received")
    )
    return (
        union_by_name(ledger_rows, processor_rows)
        .groupBy("invoice_id")
        .agg(
            F.count("booked").alias("bookings"),
            F.count("attempt_id").alias("attempts"),
            sum_money_or_zero("booked").alias("booked_amount"),
            sum_money_or_zero("cash").alias("cash_amount"),
        )
        .where(difference != 0)
        .withColumns({"finding": finding, "difference": difference})
        .select(
            "invoice_id",
            "finding",
            "attempts",
            "booked_amount",
            "cash_amount",
            "difference",
        )
    )


def retry_success(attempts: DataFrame, as_of: date) -> DataFrame:
    """Compute the retry success rate by the number of days since the invoice's previous failed attempt.

    All charges for an invoice on one day count as one attempt, which succeeds if any of them does. Refunds are excluded.
    """
    is_successful = coalesce_false(F.col("result") == "Succeeded")
    invoice_window = Window.partitionBy("invoice_id").orderBy("attempt_date")
    days_waited = F.datediff("attempt_date", F.lag("attempt_date").over(invoice_window))
    return (
        get_attempts_as_of(attempts, as_of)
        .where(
            F.col("invoice_id").isNotNull() & ~F.col("result").eqNullSafe("Refunded")
        )
        .groupBy("invoice_id", "attempt_date")
        .agg(
            F.bool_or(is_successful).alias("paid"),
            sum_money_or_zero("amount", where=is_successful).alias("collected"),
        )
        .withColumn(
            "days_waited", F.when(~F.lag("paid").over(invoice_window), days_waited)
        )
        .where(F.col("days_waited").isNotNull())
        .groupBy("days_waited")
        .agg(
            F.count("*").alias("retries"),
            F.count_if("paid").alias("succeeded"),
            sum_money_or_zero("collected").alias("amount_collected"),
        )
        .withColumn("success_pct", percent("succeeded", "retries"))
    )


def failed_payment_recovery(
    ledger: DataFrame, attempts: DataFrame, as_of: date
) -> DataFrame:
    """Return each failed invoice with an unpaid balance, the amount retries recovered, and the date of full recovery.

    Attempts are pre-aggregated by day, which bounds the window partition size even for an invoice retried indefinitely.
    """
    failed_invoices = ledger.where(
        is_failed() & (F.col("invoice_date") <= as_of) & (unpaid_amount() > 0)
    ).select(
        "invoice_id",
        "customer_id",
        "invoice_date",
        cast_money(unpaid_amount()).alias("amount_failed"),
    )
    is_collected = (F.col("result") == "Succeeded") & (F.col("amount") > 0)
    daily_attempts = get_attempts_as_of(attempts, as_of).groupBy(
        "invoice_id", "attempt_date"
    )
    daily_attempts = daily_attempts.agg(
        F.count("*").alias("attempts"),
        sum_money_or_zero("amount", where=is_collected).alias("collected"),
    )

    def zero_unless_retry(col_name: str) -> Column:
        return F.when(
            F.col("attempt_date") > F.col("invoice_date"), F.col(col_name)
        ).otherwise(0)

    running_total = F.sum(zero_unless_retry("collected")).over(
        Window.partitionBy("invoice_id").orderBy("attempt_date")
    )
    recoveries = (
        failed_invoices.join(daily_attempts, "invoice_id", "left")
        .withColumn("so_far", running_total)
        .groupBy(*failed_invoices.columns)
        .agg(
            F.sum(zero_unless_retry("attempts")).alias("retries"),
            F.least(cast_money(F.max("so_far")), "amount_failed").alias(
                "amount_recovered"
            ),
            F.min(
                F.when(F.col("so_far") >= F.col("amount_failed"), F.col("attempt_date"))
            ).alias("recovered_date"),
        )
    )
    amount_open = cast_money(F.col("amount_failed") - F.col("amount_recovered")).alias(
        "amount_open"
    )
    return recoveries.select(
        *failed_invoices.columns,
        "retries",
        "amount_recovered",
        amount_open,
        "recovered_date"
    )
