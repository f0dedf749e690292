"""Lazy access to a directory of raw exports, prepared for reporting."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from recurra.operators import cleaning
from recurra.primitives.joins import select_join_keys, filter_by_batch_keys
from recurra.session import materialize
from recurra.sources.tables import Tables, read_export


class Dataset:
    """The exported tables in one directory. Each table's query plan is built on first access.

    Customers and subscriptions are fully cleaned. Invoices, usage events and tickets are repaired but still contain
    orphan rows, which are cheaper for reports to drop after aggregation. Missing resolution times are not imputed.
    For fully cleaned tables, use `cleaning.clean_all_tables`.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir

    def raw(self, name: str) -> DataFrame:
        """Read a raw export without cleaning it."""
        return read_export(self._spark, self._data_dir, name)

    def customer_ids_of(self, batch_df: DataFrame) -> DataFrame:
        """Return the distinct customer ids in the batch that exist in the customers table."""
        return filter_by_batch_keys(
            self.raw("customers").select("customer_id"), batch_df, "customer_id"
        ).distinct()

    def subscriptions_of(self, batch_df: DataFrame) -> DataFrame:
        """Return the cleaned subscriptions referenced by the batch, without cleaning or shuffling any others."""
        matched_df = materialize(
            filter_by_batch_keys(self.raw("subscriptions"), batch_df, "subscription_id")
        )
        return cleaning.clean_subscriptions(
            matched_df, self.customer_ids_of(matched_df)
        )

    @cached_property
    def customer_ids(self) -> DataFrame:
        """Known customer ids, for referential integrity checks only. May contain duplicates."""
        return select_join_keys(self.raw("customers"), "customer_id")

    @cached_property
    def customers(self) -> DataFrame:
        """Cleaned customers, one row per customer."""
        return cleaning.clean_customers(self.raw("customers"))

    @cached_property
    def subscriptions(self) -> DataFrame:
        """Cleaned subscriptions."""
        return cleaning.clean_subscriptions(
            self.raw("subscriptions"), self.customer_ids
        )

    @cached_property
    def invoices(self) -> DataFrame:
        """Invoices with exact duplicates removed and amounts parsed, including orphan rows."""
        return cleaning.repair_invoices(self.raw("invoices"))

    @cached_property
    def booked_invoices(self) -> DataFrame:
        """Cleaned invoices, one row per invoice id. Deduplicating by id also drops exact duplicates, saving a shuffle."""
        return cleaning.booked_invoices(
            cleaning.cast_invoice_amounts(self.raw("invoices")), self.subscriptions
        )

    @cached_property
    def usage_events(self) -> DataFrame:
        """Usage events with missing feature names filled and no negative counts, including orphan rows."""
        return cleaning.repair_usage_events(self.raw("usage_events"))

    @cached_property
    def support_tickets(self) -> DataFrame:
        """Support tickets with validated CSAT scores, including orphan rows."""
        return cleaning.repair_support_tickets(self.raw("support_tickets"))

    @cached_property
    def tables(self) -> Tables:
        """All five core tables, for reports that need the full set."""
        return Tables(
            self.customers,
            self.subscriptions,
            self.invoices,
            self.usage_events,
            self.support_tickets,
        )
