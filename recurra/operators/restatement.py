"""Compare the monthly metrics that Finance reports between the published and restated billing snapshots."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recurra.business import is_failed, unpaid_amount
from recurra.functions.dates import month_label, month_number
from recurra.functions.numbers import cast_money, sum_money_or_zero
from recurra.operators.retention import explode_run_months, build_revenue_runs
from recurra.primitives.frames import union_by_name

RESTATED_METRICS = (
    "closing_mrr",
    "churned_mrr",
    "amount_billed",
    "amount_collected",
    "failed_gap",
)
VERSIONS = ("published", "restated")


class BillingSnapshot(NamedTuple):
    """Cleaned subscriptions and their invoices, with one row per invoice that includes its `customer_id`."""

    subscriptions: DataFrame
    invoices: DataFrame


def customer_parts(
    published: BillingSnapshot, restated: BillingSnapshot, as_of: date
) -> DataFrame:
    """Aggregate each metric by customer and month, through the `as_of` month, into `<version>_<metric>` columns."""
    entries = union_by_name(
        *(
            _build_ledger_entries(snapshot, version, as_of)
            for version, snapshot in zip(VERSIONS, (published, restated))
        )
    )
    metric_cols = [
        f"{version}_{metric}" for version in VERSIONS for metric in RESTATED_METRICS
    ]
    return (
        entries.where(F.col("month_no") <= month_number(as_of))
        .groupBy("customer_id", "month_no")
        .agg(*(sum_money_or_zero(name).alias(name) for name in metric_cols))
    )


def monthly_adjustments(customer_metrics: DataFrame) -> DataFrame:
    """Return the published and restated totals, adjustment and affected customer count per month and metric."""

    def build_metric_summary(metric: str) -> Column:
        published, restated = (F.col(f"{version}_{metric}") for version in VERSIONS)
        return F.struct(
            F.lit(metric).alias("figure"),
            sum_money_or_zero(published).alias("published"),
            sum_money_or_zero(restated).alias("restated"),
            cast_money(
                sum_money_or_zero(restated) - sum_money_or_zero(published)
            ).alias("adjustment"),
            F.count_if(published != restated).alias("customers_changed"),
        )

    monthly_summaries = customer_metrics.groupBy("month_no").agg(
        F.array(*map(build_metric_summary, RESTATED_METRICS)).alias("lines")
    )
    return monthly_summaries.select(
        month_label("month_no").alias("month"), F.inline("lines")
    )


def compute_customer_adjustments(customer_metrics: DataFrame) -> DataFrame:
    """Return one row per customer, month and metric with a nonzero `adjustment`."""
    adjustment_cols = (
        cast_money(F.col(f"restated_{metric}") - F.col(f"published_{metric}")).alias(
            metric
        )
        for metric in RESTATED_METRICS
    )
    wide_df = customer_metrics.select(
        "customer_id", month_label("month_no").alias("month"), *adjustment_cols
    )
    return wide_df.unpivot(
        ["customer_id", "month"], list(RESTATED_METRICS), "figure", "adjustment"
    ).where("adjustment <> 0")


def _build_ledger_entries(
    snapshot: BillingSnapshot, version: str, as_of: date
) -> DataFrame:
    previous_mrr = F.lag("mrr").over(
        Window.partitionBy("customer_id").orderBy("first_month")
    )
    is_churn_month = (F.col("mrr") == 0) & (F.col("month_no") == F.col("first_month"))
    revenue_entries = explode_run_months(
        build_revenue_runs(snapshot.subscriptions, as_of).withColumn(
            "before", previous_mrr
        )
    ).select(
        "customer_id",
        "month_no",
        F.col("mrr").alias(f"{version}_closing_mrr"),
        F.when(is_churn_month, F.col("before")).alias(f"{version}_churned_mrr"),
    )
    billing_entries = snapshot.invoices.select(
        "customer_id",
        month_number("invoice_date").alias("month_no"),
        F.col("amount_due").alias(f"{version}_amount_billed"),
        F.col("amount_paid").alias(f"{version}_amount_collected"),
        F.when(is_failed(), unpaid_amount()).alias(f"{version}_failed_gap"),
    )
    return union_by_name(revenue_entries, billing_entries)
