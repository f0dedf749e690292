"""Alerts for support events that need immediate attention."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recurra.business import is_failed, is_high_priority
from recurra.functions import ColumnOrName
from recurra.functions.dates import count_full_periods
from recurra.functions.numbers import ratio
from recurra.operators.signals import RiskRules
from recurra.primitives.joins import join_parent

# A ticket is escalated if it is created at most this many days after a failed payment.
ESCALATION_DAYS = 14

# Ticket columns required to build an escalation.
TICKET_COLUMNS = ("ticket_id", "customer_id", "created_date", "priority")


def urgent_ticket_days(tickets: DataFrame) -> DataFrame:
    """Count high-priority tickets and sum their CSAT scores per customer and `day`."""
    return (
        tickets.where(is_high_priority())
        .groupBy("customer_id", F.col("created_date").alias("day"))
        .agg(F.count("*").alias("tickets"), F.sum("csat_score").alias("csat"))
    )


def ticket_alerts(ticket_days: DataFrame, rules: RiskRules = RiskRules()) -> DataFrame:
    """Filter `urgent_ticket_days` to days when the customer's rolling ticket count reaches the alert threshold.

    The default is two or more high-priority tickets in the last 60 days.
    """
    lookback_window = (
        Window.partitionBy("customer_id")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-rules.ticket_days, 0)
    )
    ticket_count = F.sum("tickets").over(lookback_window)
    metrics = {
        "high_priority_tickets": ticket_count,
        "avg_csat": ratio(F.sum("csat").over(lookback_window), ticket_count),
    }
    return (
        ticket_days.withColumns(metrics)
        .where(F.col("high_priority_tickets") >= rules.urgent_tickets)
        .withColumnRenamed("day", "alert_date")
        .drop("tickets", "csat")
    )


def failure_days(invoices: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Return each customer's distinct failed payment dates as `failed_on`."""
    subscription_failures = (
        invoices.where(is_failed()).select("subscription_id", "invoice_date").distinct()
    )
    customer_failures = subscription_failures.join(subscriptions, "subscription_id")
    return customer_failures.select(
        "customer_id", F.col("invoice_date").alias("failed_on")
    ).distinct()


def match_tickets_to_failures(
    tickets: DataFrame, failures: DataFrame, within_days: int = ESCALATION_DAYS
) -> DataFrame:
    """Join each ticket to its customer's `failure_days` that fall up to `within_days` before it.

    This is a binned range join. Dates are binned by the window length, and each bin collects the failure dates whose
    window overlaps it, which come from at most two bins. Each ticket then joins to a single array, regardless of
    the length of the customer's history.
    """

    def date_bin(day: ColumnOrName) -> Column:
        return count_full_periods(F.unix_date(day), within_days + 1)

    join_key = F.struct("customer_id", "block").alias("place")
    overlapping_bins = F.sequence(
        date_bin("failed_on"), date_bin(F.date_add("failed_on", within_days))
    )
    binned_failures = (
        failures.withColumn("block", F.explode(overlapping_bins))
        .groupBy(join_key)
        .agg(F.collect_list("failed_on").alias("failure_days"))
    )
    binned_tickets = tickets.withColumn("block", date_bin("created_date")).select(
        *TICKET_COLUMNS, join_key
    )
    days_after = F.datediff("created_date", "failed_on")
    return (
        join_parent(binned_tickets, binned_failures, "place")
        .withColumn("failed_on", F.explode("failure_days"))
        .where(days_after.between(0, within_days))
        .select(
            "ticket_id",
            "failed_on",
            "customer_id",
            "created_date",
            days_after.alias("days_after"),
            "priority",
        )
    )
