"""Recurring revenue (MRR and ARR) queries, using the definitions of the standard reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from recurra.business import DEFAULT_AS_OF_DATE
from recurra.dataset import Dataset
from recurra.operators import revenue


def mrr_by_start_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return currently active MRR by subscription start month and tier."""
    return revenue.mrr_by_start_month(Dataset(spark, data_dir).subscriptions)


def arr_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current ARR, MRR and active customer count."""
    return revenue.arr_snapshot(Dataset(spark, data_dir).subscriptions)


def mrr_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current MRR per tier, with each tier's share of the total."""
    return revenue.mrr_by_tier(Dataset(spark, data_dir).subscriptions)


def mrr_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return MRR by subscription start month and change type."""
    return revenue.mrr_movement(Dataset(spark, data_dir).subscriptions)


def new_mrr_by_change_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time MRR added per change type."""
    return revenue.new_mrr_by_change_type(Dataset(spark, data_dir).subscriptions)


def net_new_mrr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net new MRR (new + expansion - contraction - churn) by start month."""
    return revenue.net_new_mrr(Dataset(spark, data_dir).subscriptions)


def mrr_trend_by_tier(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Return the MRR in effect during each calendar month, per tier."""
    return revenue.mrr_trend_by_tier(Dataset(spark, data_dir).subscriptions, as_of)


def revenue_lost_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue lost to cancellations, downgrades and unpaid invoices, per tier."""
    data = Dataset(spark, data_dir)
    return revenue.revenue_lost_by_tier(data.subscriptions, data.invoices)
