"""Subscription lifecycle queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from recurra.business import DEFAULT_AS_OF_DATE
from recurra.dataset import Dataset
from recurra.operators import lifecycle


def latest_subscription(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's most recent subscription."""
    return lifecycle.latest_subscription(Dataset(spark, data_dir).subscriptions)


def subscription_tenure(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Return the tenure of each subscription."""
    return lifecycle.subscription_tenure(Dataset(spark, data_dir).subscriptions, as_of)


def weekly_spine(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Return one row per week of each customer's latest subscription, flagging the final weeks before it ends."""
    return lifecycle.weekly_spine(Dataset(spark, data_dir).subscriptions, as_of)
