"""Jobs that publish datasets for the dashboard and the customer success team."""

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from recurra.business import DEFAULT_AS_OF_DATE
from recurra.dataset import Dataset
from recurra.operators import audit, cleaning, dashboard, risk
from recurra.session import resolve_output_dir, run_concurrently
from recurra.sources.tables import Tables, write_table

# Default dashboard filters: larger outbound accounts on the top two plan tiers.
DEFAULT_CUSTOMER_FILTER = "company_size_band IN ('Mid-Market', 'Enterprise') AND acquisition_channel = 'Outbound Sales'"
DEFAULT_PLAN_FILTER = "plan_tier IN ('Growth', 'Enterprise')"


def publish_dashboard_cube(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the dashboard metrics for every filter combination to `dashboard_cube/`."""
    dataset = Dataset(spark, data_dir)
    cube_df = dashboard.dashboard_cube(
        dataset.customers, dataset.subscriptions, dataset.invoices
    )
    return write_table(
        cube_df, f"{resolve_output_dir(spark, output_dir, 'dashboard')}/dashboard_cube"
    )


def publish_slice(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    customer_filter: str = DEFAULT_CUSTOMER_FILTER,
    plan_filter: str = DEFAULT_PLAN_FILTER,
) -> DataFrame:
    """Filter the five clean tables by two SQL predicates, write them to `slice/<table>/`, and return the record IDs."""
    dataset = Dataset(spark, data_dir)
    tickets = cleaning.clean_support_tickets(
        dataset.raw("support_tickets"), dataset.customer_ids
    )
    filtered_tables = dashboard.slice_tables(
        replace(dataset.tables, support_tickets=tickets), customer_filter, plan_filter
    )

    slice_dir = f"{resolve_output_dir(spark, output_dir, 'dashboard')}/slice"
    write_tasks = [
        partial(write_table, df, f"{slice_dir}/{name}")
        for name, df in filtered_tables.items()
    ]
    return audit.list_record_ids(Tables(*run_concurrently(spark, write_tasks)))


def publish_weekly_action_list(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF_DATE,
) -> DataFrame:
    """Write each manager's ranked accounts to `weekly_action_list/as_of=<day>/`, leaving other weeks as they are."""
    action_list = risk.weekly_action_list(Dataset(spark, data_dir).tables, as_of)
    return write_table(
        action_list,
        f"{resolve_output_dir(spark, output_dir, 'dashboard')}/weekly_action_list/as_of={as_of}",
    )
