"""Customer and revenue churn queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from recurra.business import DEFAULT_AS_OF_DATE
from recurra.dataset import Dataset
from recurra.operators import churn


def logo_churn_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logo (customer count) churn per tier."""
    return churn.logo_churn_by_tier(Dataset(spark, data_dir).subscriptions)


def revenue_churn_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each tier's MRR that was cancelled."""
    return churn.revenue_churn_by_tier(Dataset(spark, data_dir).subscriptions)


def churn_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return churn per acquisition channel."""
    data = Dataset(spark, data_dir)
    return churn.churn_by_channel(data.customers, data.subscriptions)


def churn_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return churn per industry, country and company size."""
    data = Dataset(spark, data_dir)
    return churn.churn_by_segment(data.customers, data.subscriptions)


def csm_churn_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare churn between accounts of the same size with and without a customer success manager."""
    data = Dataset(spark, data_dir)
    return churn.csm_churn_effect(data.customers, data.subscriptions)


def discount_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare retention and pricing across discount levels, per acquisition channel."""
    data = Dataset(spark, data_dir)
    return churn.discount_churn(
        data.customers, data.subscriptions, data.raw("plan_prices")
    )


def survival_by_tier(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Estimate customer survival by starting tier, treating customers who have not churned as right-censored."""
    return churn.survival_by_tier(Dataset(spark, data_dir).subscriptions, as_of)
