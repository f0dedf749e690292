"""Registry of named entry points. Each takes a SparkSession and a data directory and returns a DataFrame."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from recurra import plans
from recurra.jobs import (
    billing_files,
    cleaning_run,
    closing,
    full_refresh,
    modelling,
    publishing,
    quality,
    subscription_feed,
    usage_summaries,
    warehouse,
)
from recurra.streaming import (
    current_mrr,
    escalations,
    payment_leakage,
    risk_flags,
    ticket_alerts,
    weekly_usage,
)

EntryPoint = Callable[..., DataFrame]


def _discover_queries() -> dict[str, EntryPoint]:
    modules = [
        import_module(f"{plans.__name__}.{info.name}")
        for info in pkgutil.iter_modules(plans.__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
    }


QUERIES: dict[str, EntryPoint] = _discover_queries()

JOBS: dict[str, EntryPoint] = {
    "import_raw_exports": cleaning_run.import_raw_exports,
    "cleaning_run": cleaning_run.run_cleaning,
    "quality_log": quality.publish_quality_log,
    "dropped_rows": quality.quarantine_dropped_rows,
    "full_refresh": full_refresh.full_refresh,
    "load_warehouse": warehouse.load_warehouse,
    "ingest_billing_files": billing_files.ingest_billing_files,
    "merge_invoice_corrections": billing_files.merge_invoice_corrections,
    "upsert_subscriptions": subscription_feed.upsert_subscriptions,
    "subscription_versions": subscription_feed.publish_subscription_versions,
    "payment_reconciliation": closing.reconcile_payments,
    "restate_monthly_figures": closing.restate_monthly_figures,
    "incremental_usage_load": usage_summaries.incremental_usage_load,
    "approx_active_customers": usage_summaries.approx_active_customers,
    "dashboard_cube": publishing.publish_dashboard_cube,
    "slice_tables": publishing.publish_slice,
    "weekly_action_list": publishing.publish_weekly_action_list,
    "churn_prediction": modelling.churn_prediction,
    "usage_segments": modelling.usage_segments,
}

STREAMS: dict[str, EntryPoint] = {
    "stream_weekly_usage": weekly_usage.stream_weekly_usage,
    "stream_payment_leakage": payment_leakage.stream_payment_leakage,
    "stream_ticket_alerts": ticket_alerts.stream_ticket_alerts,
    "stream_tickets_after_failed_payment": escalations.stream_tickets_after_failed_payment,
    "stream_current_mrr": current_mrr.stream_current_mrr,
    "stream_risk_flags": risk_flags.stream_risk_flags,
}

ENTRY_POINTS: dict[str, EntryPoint] = {**QUERIES, **JOBS, **STREAMS}
