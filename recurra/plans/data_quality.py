"""Queries for the cleaned tables and for data quality audits of the raw exports."""

from pyspark.sql import DataFrame, SparkSession

from recurra.dataset import Dataset
from recurra.operators import audit, cleaning, quality_log, rules
from recurra.sources.billing_lines import parse_billing_lines
from recurra.sources.tables import read_exports


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated customers with normalized industry and country names. Fails if duplicate IDs remain."""
    return rules.assert_unique(Dataset(spark, data_dir).customers, ["customer_id"])


def clean_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return subscriptions of known customers, with invalid end dates and negative prices corrected."""
    return Dataset(spark, data_dir).subscriptions


def clean_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoices with exact duplicates and orphans removed and `amount_due` parsed as a monetary amount."""
    data = Dataset(spark, data_dir)
    return cleaning.clean_invoices(data.raw("invoices"), data.subscriptions)


def clean_usage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usage events of known customers, with null feature names filled and negative counts clipped to zero."""
    data = Dataset(spark, data_dir)
    return cleaning.clean_usage_events(data.raw("usage_events"), data.customer_ids)


def clean_support_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return known customers' tickets with a valid CSAT score, imputing null resolution times with the median."""
    data = Dataset(spark, data_dir)
    return cleaning.clean_support_tickets(
        data.raw("support_tickets"), data.customer_ids
    )


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts before and after cleaning, per table and in total."""
    raw_tables = read_exports(spark, data_dir)
    return audit.row_counts(
        raw_tables, cleaning.clean_all_tables(raw_tables), with_total=True
    )


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of data quality checks and the total number of affected rows."""
    return quality_log.quality_summary(
        quality_log.quality_log(read_exports(spark, data_dir))
    )


def manual_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that need manual review: active subscriptions with an end date, and overpaid invoices."""
    data = Dataset(spark, data_dir)
    return audit.manual_review_queue(data.subscriptions, data.invoices)


def suspected_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find usage events and tickets that appear to have been resent under a new ID. Cleaning does not remove them."""
    return audit.suspected_duplicates(read_exports(spark, data_dir))


def integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report violations of the five primary keys and four foreign keys, before and after cleaning."""
    return audit.integrity_report(read_exports(spark, data_dir))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, distinct values and maximum string length for every column of the raw exports."""
    return audit.profile_columns(read_exports(spark, data_dir))


def validate_billing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each line of the billing files, without loading them."""
    lines = parse_billing_lines(Dataset(spark, data_dir).raw("billing_export_lines"))
    return lines.select("line_id", "file_name", "verdict")
