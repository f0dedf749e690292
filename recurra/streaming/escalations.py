"""Streaming escalation of support tickets that follow a failed payment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recurra.business import is_failed
from recurra.dataset import Dataset
from recurra.functions.dates import format_year_month
from recurra.operators import alerts, cleaning
from recurra.operators.alerts import ESCALATION_DAYS, TICKET_COLUMNS
from recurra.primitives.frames import union_by_name
from recurra.primitives.joins import filter_by_batch_keys
from recurra.session import materialize, resolve_output_dir
from recurra.sources.stored_tables import StoredTable
from recurra.streaming.runner import (
    TriggerOptions,
    read_export_stream,
    write_stream_to_table,
)

_ESCALATIONS_SCHEMA = "ticket_id string, failed_on date, customer_id string, created_date date, days_after int, priority string"

# Each row is either a ticket or, if `failed_on` is set, a date on which a customer had a failed payment.
_EVENTS_SCHEMA = "ticket_id string, customer_id string, created_date date, priority string, failed_on date"


def stream_tickets_after_failed_payment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerOptions = TriggerOptions(),
) -> DataFrame:
    """Append tickets created within 14 days after a failed payment to `escalations/`, regardless of arrival order.

    Either side can arrive arbitrarily late, so a stream-stream join would keep all history in executor state.
    History is stored in `escalation_events/` instead, partitioned by month. Each batch reads only the partitions
    within the escalation window of its events, filtered to the customers in the batch.
    """
    output_dir = resolve_output_dir(spark, output_dir, "stream")
    dataset = Dataset(spark, data_dir)
    event_date = F.coalesce("created_date", "failed_on")
    history_table = StoredTable(
        spark,
        f"{output_dir}/escalation_events",
        _EVENTS_SCHEMA,
        format_year_month(event_date),
    )
    escalations_table = open_escalations_table(spark, output_dir)

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        incoming_df = materialize(
            union_by_name(
                _select_tickets(batch_df),
                alerts.failure_days(batch_df, dataset.subscriptions_of(batch_df)),
            )
        )
        window_months = F.array(
            *(
                format_year_month(F.date_add(event_date, offset))
                for offset in (-ESCALATION_DAYS, 0, ESCALATION_DAYS)
            )
        )
        months = [
            month
            for (month,) in incoming_df.select(F.explode(window_months))
            .distinct()
            .collect()
        ]
        stored_df = materialize(
            filter_by_batch_keys(history_table.read(months), incoming_df, "customer_id")
        )
        new_failures = _select_failures(incoming_df).join(
            _select_failures(stored_df), ["customer_id", "failed_on"], "left_anti"
        )

        # A match is new if either side is new. Commit the history last so that a replayed batch sees it unchanged.
        new_ticket_matches = alerts.match_tickets_to_failures(
            _select_tickets(incoming_df),
            union_by_name(_select_failures(stored_df), new_failures),
        )
        stored_ticket_matches = alerts.match_tickets_to_failures(
            _select_tickets(stored_df), new_failures
        )
        escalations_table.append(
            union_by_name(new_ticket_matches, stored_ticket_matches), batch_name
        )
        history_table.append(
            union_by_name(_select_tickets(incoming_df), new_failures), batch_name
        )

    tickets = cleaning.repair_support_tickets(
        read_export_stream(spark, data_dir, "support_tickets", pace)
    )
    failed_invoices = read_export_stream(spark, data_dir, "invoices", pace).where(
        is_failed()
    )
    events = union_by_name(
        tickets.select(*TICKET_COLUMNS),
        failed_invoices.select("subscription_id", "invoice_date", "payment_status"),
    )
    write_stream_to_table(events, history_table, process_batch, pace)
    return escalations_table.read()


def open_escalations_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Open the escalations table. It is safe to read while the stream is running."""
    return StoredTable(spark, f"{output_dir}/escalations", _ESCALATIONS_SCHEMA)


def _select_tickets(events: DataFrame) -> DataFrame:
    return events.where(F.col("ticket_id").isNotNull()).select(*TICKET_COLUMNS)


def _select_failures(events: DataFrame) -> DataFrame:
    return events.where(F.col("failed_on").isNotNull()).select(
        "customer_id", "failed_on"
    )
