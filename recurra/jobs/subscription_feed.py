"""Jobs that maintain the subscriptions table and its version history from the change data capture (CDC) feed."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recurra.dataset import Dataset
from recurra.functions.numbers import cast_money
from recurra.operators import changes, cleaning
from recurra.session import resolve_output_dir
from recurra.sources.schemas import RAW_SCHEMAS, to_ddl
from recurra.sources.stored_tables import MAX_DELTAS, UpsertTable, StoredTable
from recurra.sources.tables import write_table


def upsert_subscriptions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Upsert the change feed into `subscriptions/` in batches, and return the cleaned, non-deleted rows.

    The table keeps the latest record per subscription, including tombstones, so the result does not depend on
    delivery order or batching. An interrupted run resumes from the first uncommitted batch.
    Each batch writes only its own rows; the full table is compacted once, at the end.
    """
    dataset = Dataset(spark, data_dir)
    target = get_subscriptions_table(
        spark, resolve_output_dir(spark, output_dir, "subscriptions")
    )

    target.table.append(
        changes.to_initial_versions(dataset.raw("subscriptions")), "start"
    )
    for batch_name, updates in _split_update_batches(
        dataset.raw("subscription_updates"), batches
    ):
        target.merge(updates, batch_name)
    target.compact()

    current_df = target.read().where(~F.col("is_deleted"))
    current_df = current_df.select(
        *RAW_SCHEMAS["subscriptions"], F.col("update_id").alias("last_update_id")
    )
    return cleaning.clean_subscriptions(current_df, dataset.customer_ids)


def get_subscriptions_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    """Return the table maintained by `upsert_subscriptions`."""
    table = StoredTable(
        spark,
        f"{output_dir}/subscriptions",
        to_ddl(RAW_SCHEMAS["subscription_updates"]),
    )
    return UpsertTable(table, changes.newest_entries, MAX_DELTAS)


def publish_subscription_versions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every version of every subscription, with its period of validity, to `subscription_versions/`."""
    dataset = Dataset(spark, data_dir)
    versions = changes.subscription_versions(
        dataset.raw("subscriptions"), dataset.raw("subscription_updates")
    )
    path = f"{resolve_output_dir(spark, output_dir, 'subscriptions')}/subscription_versions"
    return write_table(
        versions.withColumn("mrr_amount", cast_money("mrr_amount")), path
    ).select(
        "subscription_id",
        "version",
        "valid_from",
        "valid_to",
        "plan_tier",
        "end_date",
        "mrr_amount",
        "status",
    )


def _split_update_batches(
    updates: DataFrame, batches: int
) -> Iterator[tuple[str, DataFrame]]:
    """Split the feed into roughly `batches` to `2 * batches` ranges of `update_id`, which is the delivery order.

    Ranges are aligned to a power of two, and each batch name includes its row count. As the feed grows, committed
    batches keep their names and are skipped, while a batch that gains a late-arriving update is merged again.
    """
    min_id, max_id = updates.agg(F.min("update_id"), F.max("update_id")).first()
    if min_id is None:
        return
    shift_bits = max((max_id - min_id + 1) // batches, 1).bit_length() - 1
    for bucket, row_count in sorted(
        updates.groupBy(F.shiftright("update_id", shift_bits)).count().collect()
    ):
        first_id = bucket << shift_bits
        last_id = ((bucket + 1) << shift_bits) - 1
        yield f"{row_count}-updates-from-{first_id}-to-{last_id}", updates.where(
            F.col("update_id").between(first_id, last_id)
        )
