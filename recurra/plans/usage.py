"""Product usage reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from recurra.business import DEFAULT_AS_OF_DATE
from recurra.dataset import Dataset
from recurra.operators import usage


def feature_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return adoption metrics for each feature."""
    data = Dataset(spark, data_dir)
    return usage.feature_adoption(data.usage_events, data.customer_ids)


def usage_before_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the usage trend over the 16 weeks before a cancellation."""
    data = Dataset(spark, data_dir)
    return usage.usage_before_churn(data.usage_events, data.subscriptions)


def usage_after_cancellation(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Return former customers who still use the product, with the value of their unbilled usage."""
    data = Dataset(spark, data_dir)
    return usage.usage_after_cancellation(data.usage_events, data.subscriptions, as_of)


def silent_weeks(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Report the weeks in which an account had no logins, which averages over usage events don't reveal."""
    data = Dataset(spark, data_dir)
    return usage.silent_weeks(data.usage_events, data.subscriptions, as_of)


def login_trend_fit(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Fit a trend line to each account's logins over the last 16 weeks."""
    data = Dataset(spark, data_dir)
    return usage.login_trend_fit(data.usage_events, data.customer_ids, as_of)


def approx_heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: IDs that produce at least 0.2% of all raw usage events and could skew averages."""
    return usage.find_heavy_hitters(Dataset(spark, data_dir).raw("usage_events"))
