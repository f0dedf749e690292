"""Clean the five raw exports.

Cleaning has two stages: value repairs, which need only the table itself, and referential integrity checks, which drop
orphan rows. Children are checked against their cleaned parent, so drops cascade from customers to subscriptions
to invoices.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recurra.business import MAX_CSAT, MIN_CSAT, UNKNOWN_INDUSTRY, UNSPECIFIED_FEATURE
from recurra.functions.numbers import cast_money
from recurra.operators import rules
from recurra.primitives.groups import last_per_key
from recurra.primitives.joins import (
    drop_orphans,
    flag_has_parent,
    join_parent,
    select_join_keys,
)
from recurra.primitives.median import exact_median
from recurra.sources.tables import Tables

USAGE_COUNT_COLUMNS = ("active_users_count", "login_count")

# A function that filters child rows to those with a matching parent. Same signature as `drop_orphans`.
ParentJoinFn = Callable[[DataFrame, DataFrame, str], DataFrame]


def clean_customers(raw: DataFrame) -> DataFrame:
    """Deduplicate customers, keeping the first row in the export, and normalize industry and country names."""
    return (
        raw.transform(rules.dedup_keep_first, ["customer_id"], "line_no")
        .transform(rules.normalize_text, ["industry", "country"])
        .transform(rules.fill_missing, "industry", UNKNOWN_INDUSTRY)
    )


def repair_subscriptions(raw: DataFrame) -> DataFrame:
    """Fix end dates that precede the start date, and negative MRR amounts."""
    return (
        raw.transform(rules.repair_date_order, "start_date", "end_date")
        .transform(rules.abs_negative, "mrr_amount")
        .withColumn("mrr_amount", cast_money("mrr_amount"))
    )


def cast_invoice_amounts(raw: DataFrame) -> DataFrame:
    """Cast `amount_due` and `amount_paid` of raw invoices to the money type."""
    return rules.parse_currency(raw, "amount_due").withColumn(
        "amount_paid", cast_money("amount_paid")
    )


def repair_invoices(raw: DataFrame) -> DataFrame:
    """Drop exact duplicates, then parse the amounts.

    Rows that differ only in amount formatting (`49.0`, `$49.0`) are both kept, so `invoice_id` may not be unique;
    the integrity report counts these duplicate ids.
    """
    return cast_invoice_amounts(rules.dedup_exact(raw))


def repair_usage_events(raw: DataFrame) -> DataFrame:
    """Fill missing feature names with a default and clip negative counts to zero."""
    return rules.clip_lower(
        rules.fill_missing(raw, "feature_used", UNSPECIFIED_FEATURE),
        USAGE_COUNT_COLUMNS,
    )


def repair_support_tickets(raw: DataFrame) -> DataFrame:
    """Drop tickets with a missing or out-of-range CSAT score, since it cannot be verified or imputed."""
    return rules.drop_out_of_range(raw, "csat_score", MIN_CSAT, MAX_CSAT)


def clean_subscriptions(raw: DataFrame, customers: DataFrame) -> DataFrame:
    """Repair subscriptions and drop those without a matching customer."""
    return drop_orphans(repair_subscriptions(raw), customers, "customer_id")


def clean_invoices(raw: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Repair invoices and drop those without a matching clean subscription."""
    return drop_orphans(repair_invoices(raw), subscriptions, "subscription_id")


def triage_invoices(raw: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Deduplicate raw invoices, adding `extra_copies` (duplicate count) and `is_known` (subscription exists)."""
    return flag_has_parent(rules.count_copies(raw), subscriptions, "subscription_id")


def accepted_invoices(triaged: DataFrame) -> DataFrame:
    """Derive the same rows as `clean_invoices` from the output of `triage_invoices`."""
    return cast_invoice_amounts(
        triaged.where("is_known").drop("is_known", "extra_copies")
    )


def booked_invoices(invoices: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Build the invoice ledger: one row per invoice id of the clean subscriptions, with its `customer_id`.

    Duplicate ids keep the row with the latest invoice date. Ties go to the highest values in the other columns.
    """
    order_cols = [
        "invoice_date",
        "subscription_id",
        "amount_due",
        "amount_paid",
        "payment_status",
        "discount_pct",
    ]
    return last_per_key(
        with_customer_id(invoices, subscriptions), ["invoice_id"], order_cols
    )


def with_customer_id(invoices: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Join invoices to their subscription to add `customer_id`, dropping unmatched invoices."""
    return join_parent(
        invoices,
        subscriptions.select("subscription_id", "customer_id"),
        "subscription_id",
    )


def clean_usage_events(
    raw: DataFrame, customers: DataFrame, link: ParentJoinFn = drop_orphans
) -> DataFrame:
    """Repair usage events and drop those without a matching customer."""
    return link(repair_usage_events(raw), customers, "customer_id")


def clean_support_tickets(
    raw: DataFrame, customers: DataFrame, link: ParentJoinFn = drop_orphans
) -> DataFrame:
    """Keep tickets with a valid CSAT score and a known customer; impute missing resolution times with their median."""
    tickets = repair_support_tickets(raw)
    matched_tickets = link(tickets, customers, "customer_id")
    return rules.impute_median(
        matched_tickets, "resolution_hours", median_resolution_hours(tickets, customers)
    )


def median_resolution_hours(tickets: DataFrame, customers: DataFrame) -> Column:
    """Return the median resolution time of known customers' tickets, pre-aggregating tickets before the join."""
    counts = tickets.groupBy(
        "customer_id", F.col("resolution_hours").cast("int").alias("hours")
    ).count()
    matched_counts = counts.join(
        select_join_keys(customers, "customer_id"), "customer_id", "left_semi"
    )
    return exact_median(matched_counts, "hours", times="count")


def clean_all_tables(raw: Tables, link: ParentJoinFn = drop_orphans) -> Tables:
    """Clean all five tables, using `link` to drop usage events and tickets without a matching customer."""
    customers = clean_customers(raw.customers)
    subscriptions = clean_subscriptions(raw.subscriptions, customers)
    return Tables(
        customers,
        subscriptions,
        clean_invoices(raw.invoices, subscriptions),
        clean_usage_events(raw.usage_events, customers, link),
        clean_support_tickets(raw.support_tickets, customers, link),
    )
