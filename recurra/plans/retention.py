"""Revenue and customer retention queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from recurra.business import DEFAULT_AS_OF_DATE
from recurra.dataset import Dataset
from recurra.operators import retention


def customer_month_mrr(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Return each customer's plan and MRR at every month end."""
    return retention.customer_month_mrr(Dataset(spark, data_dir).subscriptions, as_of)


def mrr_bridge(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Return a waterfall that reconciles each month's opening MRR to its closing MRR."""
    return retention.build_mrr_bridge(Dataset(spark, data_dir).subscriptions, as_of)


def net_revenue_retention(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Return year-over-year net revenue retention (NRR) per month, including expansion."""
    return retention.net_revenue_retention(
        Dataset(spark, data_dir).subscriptions, as_of
    )


def nrr_change_drivers(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Attribute the change in NRR over six quarters to each segment's churn, contraction, expansion and mix shift."""
    data = Dataset(spark, data_dir)
    return retention.nrr_change_drivers(data.customers, data.subscriptions, as_of)


def gross_revenue_retention(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Return year-over-year gross revenue retention (GRR) per month, excluding expansion."""
    return retention.gross_revenue_retention(
        Dataset(spark, data_dir).subscriptions, as_of
    )


def quarterly_retention_by_channel(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Return quarter-over-quarter customer and revenue retention per acquisition channel."""
    data = Dataset(spark, data_dir)
    return retention.quarterly_retention_by_channel(
        data.customers, data.subscriptions, as_of
    )


def cohort_retention(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Return paying customers and revenue for each monthly signup cohort in every subsequent month."""
    data = Dataset(spark, data_dir)
    return retention.cohort_retention(data.customers, data.subscriptions, as_of)


def plan_migration(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Return month-over-month customer transitions between tiers, including churn and reactivation."""
    return retention.plan_migration(Dataset(spark, data_dir).subscriptions, as_of)


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all active customers by revenue, with their cumulative share of the total."""
    return retention.revenue_concentration(Dataset(spark, data_dir).subscriptions)
