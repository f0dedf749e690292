"""Restartable end-to-end pipeline: clean and load the tables, reconcile them, then publish the standard reports."""

import logging
from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recurra.business import DEFAULT_AS_OF_DATE
from recurra.errors import DataQualityError
from recurra.functions.numbers import sum_money_or_zero
from recurra.jobs.quality import write_quality_log
from recurra.operators import (
    churn,
    cleaning,
    reconciliation,
    revenue,
    risk,
    rules,
    support,
)
from recurra.primitives.frames import digest, union_by_name
from recurra.session import resolve_output_dir, run_concurrently
from recurra.sources.files import HadoopDirectory, list_file_metadata
from recurra.sources.schemas import CORE_TABLES
from recurra.sources.tables import Tables, get_export_path, read_exports, write_table

logger = logging.getLogger(__name__)

STATUS_FILE = "_STATUS"

# Report name -> (column summed as the control total, function that builds the report from the clean tables).
STANDARD_REPORTS: dict[str, tuple[str, Callable[[Tables, date], DataFrame]]] = {
    "at_risk_accounts": ("risk_flag_count", risk.at_risk_accounts),
    "support_vs_churn": (
        "high_priority_tickets",
        lambda t, _: support.support_vs_churn(
            t.support_tickets, t.subscriptions, t.customers
        ),
    ),
    "reconciliation_totals": (
        "amount_billed",
        lambda t, _: reconciliation.reconciliation_totals(t.invoices),
    ),
    "payment_leakage": (
        "revenue_gap",
        lambda t, _: reconciliation.payment_leakage(t.invoices),
    ),
    "mrr_by_start_month": (
        "mrr",
        lambda t, _: revenue.mrr_by_start_month(t.subscriptions),
    ),
    "arr_snapshot": ("current_mrr", lambda t, _: revenue.arr_snapshot(t.subscriptions)),
    "mrr_by_tier": ("mrr", lambda t, _: revenue.mrr_by_tier(t.subscriptions)),
    "mrr_movement": ("mrr_impact", lambda t, _: revenue.mrr_movement(t.subscriptions)),
    "net_new_mrr": ("net_new_mrr", lambda t, _: revenue.net_new_mrr(t.subscriptions)),
    "logo_churn_by_tier": (
        "churned_customers",
        lambda t, _: churn.logo_churn_by_tier(t.subscriptions),
    ),
    "revenue_churn_by_tier": (
        "churned_mrr",
        lambda t, _: churn.revenue_churn_by_tier(t.subscriptions),
    ),
    "churn_by_channel": (
        "churned",
        lambda t, _: churn.churn_by_channel(t.customers, t.subscriptions),
    ),
}


class StageRunner:
    """Run checkpointed stages. Each stage's directory gets a `_STATUS` file marked "finished" once it completes.

    The status includes a fingerprint of every input file's path, size and modification time. A stage is rerun if
    it did not finish, e.g. after an interruption, or if its inputs have changed.
    """

    def __init__(self, spark: SparkSession, run_dir: str, input_fingerprint: str):
        self._spark = spark
        self._run_dir = run_dir
        self._finished = f"finished from inputs {input_fingerprint}"

    def run(self, name: str, stage_fn: Callable[[str], object]) -> None:
        """Call `stage_fn` with the stage's directory, unless the stage already finished with the same inputs."""
        path = f"{self._run_dir}/{name}"
        stage_dir = HadoopDirectory(self._spark, path)
        if stage_dir.has(STATUS_FILE):
            if stage_dir.read_text(STATUS_FILE) == self._finished:
                logger.info("Stage %s is already finished.", name)
                return
            stage_dir.write_text(STATUS_FILE, "out of date")
        stage_fn(path)
        stage_dir.write_text(STATUS_FILE, self._finished)

    def table(self, name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Run a stage that writes the DataFrame returned by `build_fn`, and read the result back."""
        self.run(name, lambda path: write_table(build_fn(), path))
        return self._spark.read.parquet(f"{self._run_dir}/{name}")


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF_DATE,
) -> DataFrame:
    """Clean, reconcile and publish under `as_of=<day>/`, and return each report's row count and control total.

    An interrupted run resumes with its unfinished stages when restarted.
    """
    run_dir = f"{resolve_output_dir(spark, output_dir, 'refresh')}/as_of={as_of}"
    input_fingerprint = digest(
        list_file_metadata(
            spark, *(get_export_path(data_dir, name) for name in CORE_TABLES)
        )
    )
    stages = StageRunner(spark, run_dir, input_fingerprint)
    raw = read_exports(spark, data_dir)

    loaded, triaged_invoices = _load_clean_tables(stages, raw)
    stages.run("reconciliation", lambda _: reconcile(raw, triaged_invoices, loaded))
    quality_task = partial(
        stages.run,
        "quality",
        partial(write_quality_log, raw, triaged_invoices=triaged_invoices),
    )
    report_tasks = [
        partial(_publish_report, stages, name, loaded, as_of)
        for name in STANDARD_REPORTS
    ]
    return union_by_name(*run_concurrently(spark, [quality_task, *report_tasks])[1:])


def reconcile(raw: Tables, triaged_invoices: DataFrame, loaded: Tables) -> None:
    """Raise unless the loaded customers are unique and every exported invoice is loaded or accounted for."""

    def compute_totals(invoices: DataFrame) -> dict:
        totals_df = invoices.agg(
            F.count("*").alias("invoice_count"),
            *reconciliation.billed_and_collected_aggs(),
        )
        return totals_df.first().asDict()

    checks = [
        raw.invoices.count,
        lambda: triaged_invoices.agg(F.sum(F.col("extra_copies") + 1)).first()[0] or 0,
        partial(compute_totals, cleaning.accepted_invoices(triaged_invoices)),
        partial(compute_totals, loaded.invoices),
        partial(rules.assert_unique, loaded.customers, ["customer_id"]),
    ]
    exported_count, triaged_count, expected, actual, _ = run_concurrently(
        triaged_invoices.sparkSession, checks
    )
    if triaged_count != exported_count:
        raise DataQualityError(
            f"The exports have {exported_count} invoices, but cleaning accounts for {triaged_count}."
        )
    if actual != expected:
        raise DataQualityError(
            f"The loaded invoices total {actual}, but the exports give {expected}."
        )


def _load_clean_tables(stages: StageRunner, raw: Tables) -> tuple[Tables, DataFrame]:
    """Clean and write the core tables, and return them with the triaged invoices.

    Parent tables are written first, so the three large tables are validated against the persisted parents. Invoices
    are deduplicated once, into a triage table shared by the clean table, the quality log and the reconciliation.
    """

    def load_table(
        name: str,
        clean_fn: Callable[..., DataFrame],
        *parent_dfs: DataFrame,
        stage: str = "clean",
    ) -> DataFrame:
        return stages.table(
            f"{stage}/{name}", partial(clean_fn, raw[name], *parent_dfs)
        )

    customers = load_table("customers", cleaning.clean_customers)
    subscriptions = load_table("subscriptions", cleaning.clean_subscriptions, customers)
    large_table_tasks = [
        partial(
            load_table,
            "invoices",
            cleaning.triage_invoices,
            subscriptions,
            stage="triage",
        ),
        partial(load_table, "usage_events", cleaning.clean_usage_events, customers),
        partial(
            load_table, "support_tickets", cleaning.clean_support_tickets, customers
        ),
    ]
    triaged_invoices, usage, tickets = run_concurrently(
        customers.sparkSession, large_table_tasks
    )
    invoices = stages.table(
        "clean/invoices", partial(cleaning.accepted_invoices, triaged_invoices)
    )
    return Tables(customers, subscriptions, invoices, usage, tickets), triaged_invoices


def _publish_report(
    stages: StageRunner, name: str, loaded: Tables, as_of: date
) -> DataFrame:
    control_column, build_report = STANDARD_REPORTS[name]
    return stages.table(f"reports/{name}", partial(build_report, loaded, as_of)).agg(
        F.lit(name).alias("report_name"),
        F.count("*").alias("row_count"),
        sum_money_or_zero(control_column).alias("control_total"),
    )
