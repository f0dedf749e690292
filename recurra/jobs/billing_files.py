"""Ingest billing export files and upsert their new and corrected invoices into the invoice table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recurra.dataset import Dataset
from recurra.functions.dates import format_year_month
from recurra.functions.numbers import coalesce_false
from recurra.primitives.frames import union_by_name
from recurra.primitives.groups import last_per_key
from recurra.primitives.joins import (
    select_batch_keys,
    flag_has_parent,
    filter_by_batch_keys,
)
from recurra.session import materialize, resolve_output_dir, run_concurrently
from recurra.sources.arrivals import discover_file_batches
from recurra.sources.billing_lines import (
    VERDICT_OK,
    IGNORABLE_VERDICTS,
    INVOICE_SCHEMA,
    parse_billing_lines,
)
from recurra.sources.schemas import RAW_SCHEMAS, to_ddl
from recurra.sources.stored_tables import StoredTable

_LINE_SCHEMA = {"line_id": "bigint", **INVOICE_SCHEMA}
_REJECTED_SCHEMA = {**RAW_SCHEMAS["billing_export_lines"], "verdict": "string"}

# `line_id` identifies the change that last wrote the row, and is null for rows from the initial load.
_STORED_INVOICE_SCHEMA = {**INVOICE_SCHEMA, "outcome": "string", "line_id": "bigint"}


def ingest_billing_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append valid billing lines to `invoice_lines/` as typed rows and quarantine invalid ones in `rejected_lines/`.

    Files that were already ingested are skipped, as are lines redelivered in another file.
    """
    output_dir = resolve_output_dir(spark, output_dir, "billing")
    lines_table = get_invoice_lines_table(spark, output_dir)
    rejected_table = rejected_lines(spark, output_dir)

    for batch in discover_file_batches(
        spark, data_dir, "billing_export_lines", f"{output_dir}/billing_files"
    ):
        if lines_table.has(batch.name):
            continue
        processed_ids_df = union_by_name(
            lines_table.read().select("line_id"),
            rejected_table.read().select("line_id"),
        )
        new_lines_df = batch.rows.join(
            filter_by_batch_keys(processed_ids_df, batch.rows, "line_id"),
            "line_id",
            "left_anti",
        )
        parsed_df = materialize(parse_billing_lines(new_lines_df))
        verdict = F.col("verdict")
        invalid_df = parsed_df.where(~verdict.isin(VERDICT_OK, *IGNORABLE_VERDICTS))
        rejected_table.append(invalid_df.select(*_REJECTED_SCHEMA), batch.name)
        valid_df = parsed_df.where(verdict == VERDICT_OK).select(*_LINE_SCHEMA)
        lines_table.append(
            valid_df.withColumn("load", F.lit(lines_table.commits())), batch.name
        )
    return lines_table.read().drop("load")


def get_invoice_lines_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the table of valid lines from `ingest_billing_files`, each tagged with its zero-based `load` number."""
    return StoredTable(
        spark, f"{output_dir}/invoice_lines", to_ddl({**_LINE_SCHEMA, "load": "int"})
    )


def rejected_lines(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the quarantine table of `ingest_billing_files`, with each invalid line's raw text and `verdict`."""
    return StoredTable(spark, f"{output_dir}/rejected_lines", to_ddl(_REJECTED_SCHEMA))


def merge_invoice_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert invoices from the billing files into the `invoices/` table, keyed by invoice id.

    The table is initialized from the cleaned invoices. `outcome` marks each row as `kept`, `updated` or `inserted`.
    Changes that reference unknown subscriptions are held in `unknown_subscriptions/` and retried on the next run;
    all other lines are merged once.
    """
    output_dir = resolve_output_dir(spark, output_dir, "billing")
    dataset = Dataset(spark, data_dir)
    invoices = get_invoices_table(spark, output_dir)

    def initialize_invoices() -> None:
        if not invoices.has("start"):
            initial_columns = {
                "outcome": F.lit("kept"),
                "line_id": F.lit(None).cast("long"),
            }
            invoices.append(
                dataset.booked_invoices.drop("customer_id").withColumns(
                    initial_columns
                ),
                "start",
            )

    run_concurrently(
        spark,
        [
            initialize_invoices,
            lambda: ingest_billing_files(spark, data_dir, output_dir),
        ],
    )
    lines_table = get_invoice_lines_table(spark, output_dir)
    pending_table = get_pending_changes_table(spark, output_dir)
    total_loads = lines_table.commits()
    merged_loads = next(
        (
            count
            for count in range(total_loads, 0, -1)
            if pending_table.has(f"after-{count}-loads")
        ),
        0,
    )
    changes = union_by_name(
        pending_table.read(),
        lines_table.read().where(F.col("load") >= merged_loads).drop("load"),
    )
    changes = materialize(
        flag_has_parent(changes, dataset.subscriptions_of(changes), "subscription_id")
    )

    # Commit the pending table last, as it marks the loads as merged. The upsert is idempotent, so a retry is safe.
    upsert_invoices(invoices, changes.where("is_known").drop("is_known"))
    pending_table.replace(
        changes.where("NOT is_known").drop("is_known"),
        f"after-{total_loads}-loads" if merged_loads < total_loads else None,
    )
    return invoices.read().drop("line_id")


def get_invoices_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the invoice table maintained by `merge_invoice_corrections`, partitioned by month."""
    return StoredTable(
        spark,
        f"{output_dir}/invoices",
        to_ddl(_STORED_INVOICE_SCHEMA),
        format_year_month("invoice_date"),
    )


def get_pending_changes_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the table of changes that `merge_invoice_corrections` deferred because their subscription is unknown."""
    return StoredTable(
        spark, f"{output_dir}/unknown_subscriptions", to_ddl(_LINE_SCHEMA)
    )


def upsert_invoices(invoices: StoredTable, changes: DataFrame) -> None:
    """Upsert the latest change for each invoice in a single commit, if it is newer than the stored row.

    Existing rows are looked up without a shuffle. Only the old and new month partitions of changed invoices
    are rewritten.
    """
    existing_df = filter_by_batch_keys(invoices.read(), changes, "invoice_id")
    existing_df = existing_df.select(
        "invoice_id", F.struct("line_id", "invoice_date", "outcome").alias("stored")
    )
    in_initial_load = coalesce_false(F.col("stored.outcome") != "inserted")
    upserts_df = materialize(
        last_per_key(changes, ["invoice_id"], ["line_id"])
        .join(existing_df, "invoice_id", "left")
        .where(~coalesce_false(F.col("line_id") <= F.col("stored.line_id")))
        .withColumn("outcome", F.when(in_initial_load, "updated").otherwise("inserted"))
    )
    affected_months_df = upserts_df.select(
        F.explode(
            F.array(
                format_year_month("invoice_date"),
                format_year_month("stored.invoice_date"),
            )
        )
    )
    months = [month for (month,) in affected_months_df.dropna().distinct().collect()]
    if months:
        unchanged_df = invoices.read(months).join(
            select_batch_keys(upserts_df, "invoice_id"), "invoice_id", "left_anti"
        )
        invoices.replace(
            unchanged_df.unionByName(upserts_df.drop("stored")), partitions=months
        )
