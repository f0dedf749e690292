"""Streaming customer success alerts for accounts with repeated high-priority tickets."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recurra.dataset import Dataset
from recurra.functions.dates import month_label, month_number, format_year_month
from recurra.operators import alerts, cleaning
from recurra.operators.signals import RiskRules
from recurra.primitives.groups import last_per_key
from recurra.primitives.joins import filter_by_batch_keys
from recurra.session import materialize, resolve_output_dir
from recurra.sources.stored_tables import MAX_DELTAS, UpsertTable, StoredTable
from recurra.streaming.runner import (
    TriggerOptions,
    read_export_stream,
    write_stream_to_table,
)

_DAILY_TOTALS_SCHEMA = "customer_id string, day date, tickets bigint, csat bigint"
_ALERTS_SCHEMA = (
    "customer_id string, alert_date date, high_priority_tickets bigint, avg_csat double"
)


def stream_ticket_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerOptions = TriggerOptions(),
    rules: RiskRules = RiskRules(),
) -> DataFrame:
    """Upsert an alert into `ticket_alerts/` for each day an account reaches two high-priority tickets within 60 days.

    Daily counts are stored in `urgent_ticket_days/`. Each batch recomputes alerts only for its own accounts and only
    within 60 days of its tickets, so a late-arriving ticket updates exactly the alerts it affects. Both tables are
    partitioned by month, and a batch reads and writes only the partitions it can affect.
    """
    output_dir = resolve_output_dir(spark, output_dir, "stream")
    dataset = Dataset(spark, data_dir)
    daily_totals_store = StoredTable(
        spark,
        f"{output_dir}/urgent_ticket_days",
        _DAILY_TOTALS_SCHEMA,
        format_year_month("day"),
    )
    daily_totals_table = UpsertTable(
        daily_totals_store, _sum_by_customer_and_day, MAX_DELTAS
    )
    alerts_table = open_ticket_alerts_table(spark, output_dir)

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        incoming_df = materialize(alerts.urgent_ticket_days(batch_df))
        new_totals = materialize(
            incoming_df.join(
                dataset.customer_ids_of(incoming_df), "customer_id", "left_semi"
            )
        )
        daily_totals_table.merge(new_totals, batch_name)

        window_months = F.sequence(
            *(
                month_number(F.date_add("day", sign * rules.ticket_days))
                for sign in (-1, 1)
            )
        )
        months_df = (
            new_totals.select(F.explode(window_months).alias("month"))
            .distinct()
            .select(month_label("month"))
        )
        stored_totals = filter_by_batch_keys(
            daily_totals_store.read([month for (month,) in months_df.collect()]),
            new_totals,
            "customer_id",
        )
        alerts_table.merge(
            _recompute_affected_alerts(stored_totals, new_totals, rules), batch_name
        )

    tickets = cleaning.repair_support_tickets(
        read_export_stream(spark, data_dir, "support_tickets", pace)
    )
    write_stream_to_table(
        tickets.select("customer_id", "created_date", "priority", "csat_score"),
        alerts_table.table,
        process_batch,
        pace,
    )
    return alerts_table.read()


def open_ticket_alerts_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    """Open the ticket alerts table. It is safe to read while the stream is running."""
    # Tickets are append-only, so the latest version of an alert is the one with the highest ticket count.
    keep_latest = partial(
        last_per_key,
        keys=["customer_id", "alert_date"],
        order=["high_priority_tickets"],
    )
    table = StoredTable(
        spark,
        f"{output_dir}/ticket_alerts",
        _ALERTS_SCHEMA,
        format_year_month("alert_date"),
    )
    return UpsertTable(table, keep_latest, MAX_DELTAS)


def _sum_by_customer_and_day(days: DataFrame, *carried: str) -> DataFrame:
    return days.groupBy("customer_id", "day", *carried).agg(
        *(F.sum(name).alias(name) for name in ("tickets", "csat"))
    )


def _recompute_affected_alerts(
    stored_totals: DataFrame, new_totals: DataFrame, rules: RiskRules
) -> DataFrame:
    """Recompute the alerts that the new daily totals may have changed."""
    affected_ranges = new_totals.groupBy("customer_id").agg(
        F.min("day").alias("first"),
        F.date_add(F.max("day"), rules.ticket_days).alias("last"),
    )
    return (
        stored_totals.join(affected_ranges, "customer_id")
        .where(
            F.col("day").between(F.date_sub("first", rules.ticket_days), F.col("last"))
        )
        .transform(_sum_by_customer_and_day, "first")
        .transform(alerts.ticket_alerts, rules)
        .where(F.col("alert_date") >= F.col("first"))
        .drop("first")
    )
