"""Billing, collections and reconciliation queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from recurra.business import DEFAULT_AS_OF_DATE
from recurra.dataset import Dataset
from recurra.operators import billing, payments, reconciliation


def payment_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue lost to failed and refunded invoices."""
    data = Dataset(spark, data_dir)
    return reconciliation.payment_leakage(data.invoices, data.subscriptions)


def reconciliation_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile total billed and collected revenue, with a breakdown of the gap."""
    data = Dataset(spark, data_dir)
    return reconciliation.reconciliation_totals(data.invoices, data.subscriptions)


def monthly_revenue_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare billed and collected revenue per month, with the gap broken down by cause."""
    data = Dataset(spark, data_dir)
    return reconciliation.monthly_revenue_gap(data.invoices, data.subscriptions)


def collection_rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly collection rate: collected revenue as a share of billed revenue."""
    data = Dataset(spark, data_dir)
    return reconciliation.collection_rate_trend(data.invoices, data.subscriptions)


def unpaid_invoice_aging(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Return the outstanding balance of failed invoices by tier and age."""
    data = Dataset(spark, data_dir)
    return reconciliation.unpaid_invoice_aging(data.invoices, data.subscriptions, as_of)


def failed_payment_recovery(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Return each failed invoice with the amount recovered by later payment attempts and the outstanding balance."""
    data = Dataset(spark, data_dir)
    return payments.failed_payment_recovery(
        data.booked_invoices, data.raw("payment_attempts"), as_of
    )


def retry_success(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Return the success rate of payment retries by delay in days, for tuning the retry schedule."""
    return payments.retry_success(
        Dataset(spark, data_dir).raw("payment_attempts"), as_of
    )


def billing_schedule(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Return the expected monthly charges for each subscription."""
    return billing.billing_schedule(Dataset(spark, data_dir).subscriptions, as_of)


def billing_completeness(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Find months with missing, duplicate, incorrect or unexpected invoices."""
    data = Dataset(spark, data_dir)
    return billing.billing_completeness(data.invoices, data.subscriptions, as_of)


def billed_after_plan_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find superseded plans that were still invoiced after the customer changed plans."""
    data = Dataset(spark, data_dir)
    return billing.billed_after_plan_change(data.invoices, data.subscriptions)


def failed_payment_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaks of consecutive failed payments per subscription, and when each streak ended."""
    data = Dataset(spark, data_dir)
    return billing.failed_payment_streaks(data.invoices, data.subscriptions)


def implied_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscription's discount relative to its tier's list price."""
    data = Dataset(spark, data_dir)
    return billing.implied_discount(data.subscriptions, data.raw("plan_prices"))


def invoice_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two deterministic invoice samples for spot checks: a 25-row sample and a 2% sample."""
    data = Dataset(spark, data_dir)
    return billing.invoice_audit_sample(data.invoices, data.subscriptions)
