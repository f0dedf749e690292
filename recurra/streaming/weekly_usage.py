"""Streaming aggregation of weekly usage totals per feature."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recurra.dataset import Dataset
from recurra.operators import cleaning, usage
from recurra.session import resolve_output_dir
from recurra.sources.stored_tables import UpsertTable, StoredTable
from recurra.streaming.runner import (
    TriggerOptions,
    read_export_stream,
    write_stream_to_table,
)

_SCHEMA = "week_start date, feature_used string, readings bigint, logins bigint, active_users bigint"


def stream_weekly_usage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerOptions = TriggerOptions(),
) -> DataFrame:
    """Clean incoming usage events and aggregate them into `weekly_usage/`, regardless of how late they arrive.

    The totals are additive, so the small output table is the only state required.
    """
    customer_ids = Dataset(spark, data_dir).customer_ids
    totals_table = open_weekly_usage_table(
        spark, resolve_output_dir(spark, output_dir, "stream")
    )

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        totals_table.merge(
            usage.aggregate_weekly_feature_usage(batch_df, customer_ids), batch_name
        )

    usage_events = cleaning.repair_usage_events(
        read_export_stream(spark, data_dir, "usage_events", pace)
    )
    write_stream_to_table(
        usage_events.drop("received_date"), totals_table.table, process_batch, pace
    )
    return totals_table.read()


def open_weekly_usage_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    """Open the weekly usage table. It is safe to read while the stream is running."""
    return UpsertTable(
        StoredTable(spark, f"{output_dir}/weekly_usage", _SCHEMA),
        _sum_by_week_and_feature,
    )


def _sum_by_week_and_feature(totals: DataFrame) -> DataFrame:
    sum_exprs = (
        F.sum(name).alias(name) for name in ("readings", "logins", "active_users")
    )
    return totals.groupBy("week_start", "feature_used").agg(*sum_exprs)
