"""The four risk flags per account, updated from the usage, ticket and invoice streams."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recurra.business import DEFAULT_AS_OF_DATE
from recurra.dataset import Dataset
from recurra.functions.numbers import coalesce_false
from recurra.operators import cleaning, signals
from recurra.operators.signals import RISK_FLAGS, RiskRules
from recurra.primitives.frames import union_by_name
from recurra.primitives.joins import filter_by_batch_keys
from recurra.session import materialize, resolve_output_dir
from recurra.sources.stored_tables import MAX_DELTAS, UpsertTable, StoredTable
from recurra.streaming.runner import (
    TriggerOptions,
    read_export_stream,
    write_stream_to_table,
)

# `judged_in` is the batch that last evaluated the account's usage and ticket flags; it is null on payment-only rows.
_SCHEMA = "customer_id string, judged_in string, " + ", ".join(
    f"{flag} boolean" for flag in RISK_FLAGS
)


def stream_risk_flags(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF_DATE,
    pace: TriggerOptions = TriggerOptions(),
    rules: RiskRules = RiskRules(),
) -> DataFrame:
    """Upsert risk flags into `risk_flags/as_of=<day>/` and return the accounts with at least one flag set.

    The state holds one row of running aggregates per account, and one per subscription with a failed payment. Only
    rows updated by a batch are re-evaluated and joined to a customer lookup table, which is materialized once per run.
    Late-arriving rows can also clear a flag.
    """
    dataset = Dataset(spark, data_dir)
    flags_table = open_risk_flags_table(
        spark, resolve_output_dir(spark, output_dir, "stream"), as_of
    )

    usage = cleaning.repair_usage_events(
        read_export_stream(spark, data_dir, "usage_events", pace)
    )
    tickets = cleaning.repair_support_tickets(
        read_export_stream(spark, data_dir, "support_tickets", pace)
    )
    failures = signals.get_recent_failures(
        read_export_stream(spark, data_dir, "invoices", pace), as_of, rules
    )
    activity = union_by_name(
        _with_entity_key(
            "customer_id", signals.get_recent_usage_activity(usage, as_of, rules)
        ),
        _with_entity_key(
            "customer_id", signals.get_recent_ticket_activity(tickets, as_of, rules)
        ),
        _with_entity_key("subscription_id", failures.withColumn("failures", F.lit(1))),
    )
    customer_lookup = materialize(
        union_by_name(
            _with_entity_key("customer_id", dataset.customer_ids.distinct()),
            _with_entity_key(
                "subscription_id",
                dataset.subscriptions.select("subscription_id", "customer_id"),
            ),
        ).drop("subscription_id")
    )

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        evaluation_batch = F.when(F.col("key_kind") == "customer_id", batch_name).alias(
            "judged_in"
        )
        evaluated_df = signals.with_risk_score(batch_df, rules).join(
            filter_by_batch_keys(customer_lookup, batch_df, "key"), ["key_kind", "key"]
        )
        flags_table.merge(
            evaluated_df.select("customer_id", evaluation_batch, *RISK_FLAGS),
            batch_name,
        )

    signal_totals = activity.groupBy("key_kind", "key").agg(
        *signals.signal_aggs(F.lit(as_of), rules)
    )
    write_stream_to_table(
        signal_totals, flags_table.table, process_batch, pace, stateful=True
    )
    scored_df = flags_table.read().select(
        "customer_id", *RISK_FLAGS, signals.flag_count().alias("risk_flag_count")
    )
    return scored_df.where(F.col("risk_flag_count") > 0)


def open_risk_flags_table(
    spark: SparkSession, output_dir: str, as_of: date = DEFAULT_AS_OF_DATE
) -> UpsertTable:
    """Open the table of risk flags for all evaluated accounts. It is safe to read while the stream is running."""
    table = StoredTable(spark, f"{output_dir}/risk_flags/as_of={as_of}", _SCHEMA)
    return UpsertTable(table, _merge_flags, MAX_DELTAS)


def _with_entity_key(id_column: str, rows: DataFrame) -> DataFrame:
    return rows.withColumns({"key_kind": F.lit(id_column), "key": F.col(id_column)})


def _merge_flags(rows: DataFrame) -> DataFrame:
    """Keep the latest usage and ticket flags for each customer. Once set, `payment_flag` is never cleared."""
    return rows.groupBy("customer_id").agg(
        F.max("judged_in").alias("judged_in"),
        *(
            coalesce_false(F.max_by(flag, "judged_in")).alias(flag)
            for flag in RISK_FLAGS
            if flag != "payment_flag"
        ),
        F.bool_or("payment_flag").alias("payment_flag"),
    )
