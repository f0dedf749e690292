"""Reports on support tickets and their relationship to churn."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from recurra.business import DEFAULT_AS_OF_DATE
from recurra.dataset import Dataset
from recurra.operators import support


def ticket_priority_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of tickets by priority."""
    data = Dataset(spark, data_dir)
    return support.ticket_priority_distribution(data.support_tickets, data.customer_ids)


def approx_resolution_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median, 90th and 99th percentile of resolution time per month and priority."""
    data = Dataset(spark, data_dir)
    return support.compute_resolution_percentiles(
        data.support_tickets, data.customer_ids
    )


def support_vs_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare support metrics between cancelled subscriptions and all others."""
    data = Dataset(spark, data_dir)
    return support.support_vs_churn(
        data.support_tickets, data.subscriptions, data.customer_ids
    )


def support_before_churn(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Break down churn by urgent tickets and low satisfaction in an account's last 60 days."""
    data = Dataset(spark, data_dir)
    return support.support_before_churn(data.support_tickets, data.subscriptions, as_of)


def support_load_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly ticket volume by the customer's plan on the ticket date."""
    data = Dataset(spark, data_dir)
    return support.support_load_by_plan(
        data.support_tickets, data.subscriptions, data.customer_ids
    )
