"""Pre-aggregated usage tables that let downstream queries avoid a full scan of the usage events."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recurra.business import DEFAULT_AS_OF_DATE
from recurra.dataset import Dataset
from recurra.functions.dates import month_number
from recurra.functions.numbers import coalesce_false
from recurra.operators import cleaning, usage
from recurra.session import default_settings, materialize, resolve_output_dir
from recurra.sources.arrivals import discover_file_batches
from recurra.sources.stored_tables import StoredTable
from recurra.sources.tables import write_table

_MONTHLY_SCHEMA = "customer_id string, month string, readings bigint, logins bigint, peak_active_users int, late_readings bigint"

# By default, a task falls back to sort-based aggregation above 128 groups. 4096 sketches use at most 64 MB.
_SKETCH_AGG_CONF = {"spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096"}


def incremental_usage_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF_DATE,
) -> DataFrame:
    """Incrementally update the `monthly_usage/` table, and return the rows for known accounts.

    All unprocessed files are loaded, regardless of their dates, in three batches: events received before, during and
    after the month of `as_of`. An interrupted run resumes from the first uncommitted batch. If a loaded file is later
    modified or deleted, the table is rebuilt, so the result always matches a full recomputation from the export.
    """
    output_dir = resolve_output_dir(spark, output_dir, "usage")
    summary_table = get_monthly_usage_table(spark, output_dir)
    for file_batch in discover_file_batches(
        spark,
        data_dir,
        "usage_events",
        f"{output_dir}/usage_files",
        note=as_of.isoformat(),
    ):
        if file_batch.starts_over:
            summary_table.replace(
                summary_table.read(partitions=[]), f"{file_batch.name}-start"
            )
        events_df = cleaning.repair_usage_events(file_batch.rows)
        month_offset = month_number("received_date") - month_number(
            date.fromisoformat(file_batch.note)
        )
        period_filters = {
            "before": month_offset < 0,
            "during": month_offset == 0,
            "after": ~coalesce_false(month_offset <= 0),
        }
        for period, condition in period_filters.items():
            load_usage_batch(
                summary_table, events_df.where(condition), f"{file_batch.name}-{period}"
            )
    return summary_table.read().join(
        Dataset(spark, data_dir).customer_ids, "customer_id", "left_semi"
    )


def get_monthly_usage_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the table of usage per account and month maintained by `load_usage_batch`, partitioned by month.

    It includes unknown accounts, because usage events can arrive before their customer record.
    """
    return StoredTable(
        spark, f"{output_dir}/monthly_usage", _MONTHLY_SCHEMA, F.col("month")
    )


def load_usage_batch(
    summary_table: StoredTable, events_df: DataFrame, batch_name: str
) -> None:
    """Merge a batch of repaired usage events into the summary table, unless `batch_name` is already committed.

    A late-arriving event updates the month in which it occurred. Only the month partitions present in the batch
    are read and rewritten.
    """
    if summary_table.has(batch_name):
        return
    increment_df = materialize(usage.aggregate_monthly_account_usage(events_df))
    months = [row.month for row in increment_df.select("month").distinct().collect()]
    merged_df = (
        summary_table.read(months)
        .unionByName(increment_df)
        .groupBy("customer_id", "month")
        .agg(
            F.sum("readings").alias("readings"),
            F.sum("logins").alias("logins"),
            F.max("peak_active_users").alias("peak_active_users"),
            F.sum("late_readings").alias("late_readings"),
        )
    )
    summary_table.replace(merged_df, batch_name, partitions=months)


def approx_active_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store a sketch per month and feature in `active_customer_sketches/`, and estimate all grains from those."""
    dataset = Dataset(spark, data_dir)
    path = f"{resolve_output_dir(spark, output_dir, 'usage')}/active_customer_sketches"
    with default_settings(spark, _SKETCH_AGG_CONF):
        sketches = write_table(
            usage.active_customer_sketches(dataset.usage_events, dataset.customer_ids),
            path,
        )
    return usage.estimate_active_customers(sketches)
