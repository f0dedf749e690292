"""Financial close jobs: payment reconciliation and restatement of monthly figures after late-arriving changes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recurra.business import DEFAULT_AS_OF_DATE
from recurra.dataset import Dataset
from recurra.errors import DataQualityError
from recurra.functions.numbers import MONEY_TYPE, sum_money_or_zero
from recurra.operators import changes, cleaning, payments, restatement
from recurra.operators.restatement import BillingSnapshot
from recurra.primitives.frames import digest, union_by_name
from recurra.primitives.groups import last_per_key
from recurra.primitives.joins import select_batch_keys, drop_orphans
from recurra.session import resolve_output_dir, run_concurrently, materialize_as_parquet
from recurra.sources.billing_lines import (
    VERDICT_OK,
    INVOICE_SCHEMA,
    parse_billing_lines,
)
from recurra.sources.stored_tables import StoredTable
from recurra.sources.tables import write_table

_FIGURES_SCHEMA = (
    f"version int, kind string, month string, figure string, amount {MONEY_TYPE}"
)


def reconcile_payments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF_DATE,
) -> DataFrame:
    """Write invoices whose booked payment differs from the cash received to `payment_differences/as_of=<day>/`.

    Raises `DataQualityError` unless the written differences sum to total cash minus total booked payments.
    """
    dataset = Dataset(spark, data_dir)
    invoices_df = materialize_as_parquet(
        dataset.booked_invoices.select("invoice_id", "invoice_date", "amount_paid"),
        "books",
    )
    attempts_df = dataset.raw("payment_attempts")
    path = f"{resolve_output_dir(spark, output_dir, 'closing')}/payment_differences/as_of={as_of}"
    differences_df, (total_cash,), (total_booked,) = run_concurrently(
        spark,
        [
            lambda: write_table(
                payments.payment_differences(invoices_df, attempts_df, as_of), path
            ),
            payments.get_attempts_as_of(attempts_df, as_of)
            .agg(sum_money_or_zero(payments.cash()))
            .first,
            invoices_df.where(F.col("invoice_date") <= as_of)
            .agg(sum_money_or_zero("amount_paid"))
            .first,
        ],
    )
    (total_difference,) = differences_df.agg(sum_money_or_zero("difference")).first()
    if total_difference != total_cash - total_booked:
        raise DataQualityError(
            f"The differences total {total_difference}, but cash is {total_cash} and booked payments {total_booked}."
        )
    return differences_df


def restate_monthly_figures(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF_DATE,
) -> DataFrame:
    """Restate the monthly revenue figures after applying subscription changes and invoice corrections.

    Returns the published and restated value of each figure. Both are stored as numbered versions in `monthly_figures/`,
    and per-customer adjustments go to `adjustments/version=<n>/`. A restatement is committed only after its adjustments
    are written and validated. Versions are keyed by content hash, so rerunning with the same feeds is idempotent.
    """
    output_dir = resolve_output_dir(spark, output_dir, "closing")
    dataset = Dataset(spark, data_dir)
    published = BillingSnapshot(
        dataset.subscriptions, materialize_as_parquet(dataset.booked_invoices, "books")
    )
    customer_figures_df = materialize_as_parquet(
        restatement.customer_parts(
            published, _build_restated_books(dataset, published), as_of
        ),
        "customer-parts",
    )
    comparison_df = materialize_as_parquet(
        restatement.monthly_adjustments(customer_figures_df), "monthly-adjustments"
    )
    adjustments_df = restatement.compute_customer_adjustments(customer_figures_df)
    figures_table = get_monthly_figures_table(spark, output_dir)

    def publish_version(kind: str, commit_id: str) -> None:
        version_columns = [
            F.lit(figures_table.commits() + 1).alias("version"),
            F.lit(kind).alias("kind"),
        ]
        figures_table.append(
            comparison_df.select(
                *version_columns, "month", "figure", F.col(kind).alias("amount")
            ),
            commit_id,
        )

    published_commit_id = digest(
        comparison_df.select("month", "figure", "published").where("published <> 0")
    )
    publish_version("published", published_commit_id)
    restated_commit_id = f"{published_commit_id}-adjusted-by-{digest(adjustments_df)}"
    if not figures_table.has(restated_commit_id) and not adjustments_df.isEmpty():
        written_df = write_table(
            adjustments_df,
            f"{output_dir}/adjustments/version={figures_table.commits() + 1}",
        )
        validate_adjustments(written_df, comparison_df)
        publish_version("restated", restated_commit_id)
    return comparison_df


def get_monthly_figures_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the table of all figure versions published by `restate_monthly_figures`."""
    return StoredTable(spark, f"{output_dir}/monthly_figures", _FIGURES_SCHEMA)


def validate_adjustments(adjustments_df: DataFrame, comparison_df: DataFrame) -> None:
    """Raise `DataQualityError` unless per-customer adjustments sum to the total adjustment of each month and figure."""
    combined_df = union_by_name(
        adjustments_df,
        comparison_df.select(
            "month", "figure", (-F.col("adjustment")).alias("adjustment")
        ),
    )
    mismatch = (
        combined_df.groupBy("month", "figure")
        .agg(F.sum("adjustment").alias("excess"))
        .where("excess <> 0")
        .first()
    )
    if mismatch is not None:
        raise DataQualityError(
            f"The adjustments to {mismatch.figure} of {mismatch.month} are off by {mismatch.excess}."
        )


def _build_restated_books(
    dataset: Dataset, published: BillingSnapshot
) -> BillingSnapshot:
    """Build the snapshot that `upsert_subscriptions` and `merge_invoice_corrections` produce, minus orphan invoices."""
    changelog_df = changes.to_initial_versions(
        dataset.raw("subscriptions")
    ).unionByName(dataset.raw("subscription_updates"))
    current_df = changes.newest_entries(changelog_df).where(~F.col("is_deleted"))
    subscriptions_df = materialize_as_parquet(
        cleaning.clean_subscriptions(current_df, dataset.customer_ids),
        "restated-subscriptions",
    )

    valid_lines_df = parse_billing_lines(dataset.raw("billing_export_lines")).where(
        F.col("verdict") == VERDICT_OK
    )
    matched_lines_df = drop_orphans(
        valid_lines_df.select("line_id", *INVOICE_SCHEMA),
        published.subscriptions,
        "subscription_id",
    )
    corrections_df = materialize_as_parquet(
        last_per_key(matched_lines_df, ["invoice_id"], ["line_id"]).drop("line_id"),
        "corrections",
    )
    unchanged_df = published.invoices.join(
        select_batch_keys(corrections_df, "invoice_id"), "invoice_id", "left_anti"
    )
    return BillingSnapshot(
        subscriptions_df,
        cleaning.with_customer_id(
            union_by_name(unchanged_df.drop("customer_id"), corrections_df),
            subscriptions_df,
        ),
    )
