"""Executive dashboard queries: headline KPIs and the account drill-down."""

from pyspark.sql import DataFrame, SparkSession

from recurra.dataset import Dataset
from recurra.operators import dashboard


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with ARR, active customers, logo churn, collection rate and CSAT."""
    return dashboard.executive_kpis(Dataset(spark, data_dir).tables)


def account_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per account with plan, billing, usage and support metrics."""
    return dashboard.account_overview(Dataset(spark, data_dir).tables)
