"""Queries that apply a single cleaning rule to its target export, to inspect the rule's effect in isolation."""

from pyspark.sql import DataFrame, SparkSession

from recurra.business import UNSPECIFIED_FEATURE
from recurra.dataset import Dataset
from recurra.operators import cleaning, rules
from recurra.primitives import joins


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw customers by `customer_id`, keeping the row with the lowest line number."""
    return rules.dedup_keep_first(
        Dataset(spark, data_dir).raw("customers"), ["customer_id"], "line_no"
    )


def dedup_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicates from raw invoices."""
    return rules.dedup_exact(Dataset(spark, data_dir).raw("invoices"))


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and title-case the industry and country of raw customers."""
    return rules.normalize_text(
        Dataset(spark, data_dir).raw("customers"), ["industry", "country"]
    )


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace null feature names in raw usage events with a placeholder."""
    return rules.fill_missing(
        Dataset(spark, data_dir).raw("usage_events"),
        "feature_used",
        UNSPECIFIED_FEATURE,
    )


def assert_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw subscriptions, failing if `subscription_id` is not unique."""
    return rules.assert_unique(
        Dataset(spark, data_dir).raw("subscriptions"), ["subscription_id"]
    )


def drop_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw tickets that have no matching customer."""
    data = Dataset(spark, data_dir)
    return joins.drop_orphans(
        data.raw("support_tickets"), data.customer_ids, "customer_id"
    )


def repair_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set the end date to the start date for raw subscriptions that end before they start."""
    return rules.repair_date_order(
        Dataset(spark, data_dir).raw("subscriptions"), "start_date", "end_date"
    )


def flag_active_with_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag raw subscriptions that are active but have an end date."""
    return rules.flag_active_with_end(Dataset(spark, data_dir).raw("subscriptions"))


def abs_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace negative MRR amounts in raw subscriptions with their absolute value."""
    return rules.abs_negative(
        Dataset(spark, data_dir).raw("subscriptions"), "mrr_amount"
    )


def parse_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse `amount_due` in raw invoices as a monetary amount."""
    return rules.parse_currency(Dataset(spark, data_dir).raw("invoices"), "amount_due")


def flag_overpaid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag raw invoices where the amount paid exceeds the amount due."""
    return rules.flag_overpaid(
        cleaning.cast_invoice_amounts(Dataset(spark, data_dir).raw("invoices"))
    )


def clip_lower(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip negative counts in raw usage events to zero."""
    return rules.clip_lower(
        Dataset(spark, data_dir).raw("usage_events"), cleaning.USAGE_COUNT_COLUMNS
    )


def drop_out_of_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw tickets whose CSAT score is null or out of range."""
    return cleaning.repair_support_tickets(
        Dataset(spark, data_dir).raw("support_tickets")
    )


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute null resolution times in raw tickets with the median of the entire export."""
    return rules.impute_median(
        Dataset(spark, data_dir).raw("support_tickets"), "resolution_hours"
    )
