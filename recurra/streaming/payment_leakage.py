"""Streaming report of revenue leakage from failed and refunded invoices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recurra.business import is_revenue_leakage
from recurra.dataset import Dataset
from recurra.functions.numbers import MONEY_TYPE, sum_money
from recurra.operators import cleaning, reconciliation
from recurra.session import resolve_output_dir
from recurra.sources.stored_tables import UpsertTable, StoredTable
from recurra.streaming.runner import (
    TriggerOptions,
    read_export_stream,
    write_stream_to_table,
)

_AMOUNT_COLUMNS = ("amount_billed", "amount_collected", "revenue_gap")
_SCHEMA = "month string, payment_status string, invoice_count bigint, " + ", ".join(
    f"{c} {MONEY_TYPE}" for c in _AMOUNT_COLUMNS
)


def stream_payment_leakage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerOptions = TriggerOptions(),
) -> DataFrame:
    """Aggregate failed and refunded invoices into `payment_leakage/`, dropping exact duplicates.

    Invoices are filtered before deduplication, so paid invoices never enter the state store.
    """
    subscriptions = Dataset(spark, data_dir).subscriptions
    leakage_table = open_payment_leakage_table(
        spark, resolve_output_dir(spark, output_dir, "stream")
    )

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        leakage_table.merge(
            reconciliation.compute_leakage_totals(
                cleaning.cast_invoice_amounts(batch_df), subscriptions
            ),
            batch_name,
        )

    leakage_invoices = read_export_stream(spark, data_dir, "invoices", pace).where(
        is_revenue_leakage()
    )
    write_stream_to_table(
        deduplicate_stream(leakage_invoices),
        leakage_table.table,
        process_batch,
        pace,
        stateful=True,
    )
    return leakage_table.read()


def open_payment_leakage_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    """Open the payment leakage table. It is safe to read while the stream is running."""
    return UpsertTable(
        StoredTable(spark, f"{output_dir}/payment_leakage", _SCHEMA),
        _sum_by_month_and_status,
    )


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires update output mode.

    A streaming `dropDuplicates` would shuffle all duplicates of a row to one task, whereas an aggregation combines
    them map-side. All rows in a batch share one timestamp, so a row is new if its min and max timestamps are equal.
    """
    return (
        stream_df.withColumn("batch_time", F.current_timestamp())
        .groupBy(*stream_df.columns)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .where("is_new")
        .drop("is_new")
    )


def _sum_by_month_and_status(lines: DataFrame) -> DataFrame:
    return lines.groupBy("month", "payment_status").agg(
        F.sum("invoice_count").alias("invoice_count"),
        *(sum_money(name).alias(name) for name in _AMOUNT_COLUMNS),
    )
