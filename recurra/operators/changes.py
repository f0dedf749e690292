"""Change data capture (CDC) for subscriptions. Each update contains the full row and may arrive late or more than once."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recurra.functions.numbers import coalesce_false
from recurra.primitives.groups import last_per_key
from recurra.primitives.ordering import OrderedGroups

# Sort columns that put a subscription's updates in the order they took effect.
UPDATE_ORDER = ("updated_at", "update_id")


def to_initial_versions(subscriptions: DataFrame) -> DataFrame:
    """Convert the initial snapshot to the update schema, with rows that sort before every update in the change feed."""
    return subscriptions.select(
        "*",
        F.lit(None).cast("long").alias("update_id"),
        F.lit(None).cast("timestamp_ntz").alias("updated_at"),
        F.lit(False).alias("is_deleted"),
    )


def newest_entries(entries: DataFrame) -> DataFrame:
    """Return the latest record per subscription. Tombstones are kept so a late, older update can't undo a delete."""
    return last_per_key(entries, ["subscription_id"], UPDATE_ORDER)


def subscription_versions(subscriptions: DataFrame, updates: DataFrame) -> DataFrame:
    """Build the SCD Type 2 subscription history, with versions valid from `valid_from` until `valid_to` (exclusive).

    The initial snapshot row has a null `valid_from` and the current version a null `valid_to`. A delete closes
    the previous version without creating a new one.
    """
    change_log = to_initial_versions(subscriptions).unionByName(updates.distinct())
    is_upsert = ~F.col("is_deleted")
    return (
        OrderedGroups.of(change_log, ["subscription_id"], UPDATE_ORDER)
        .with_running_totals(version=is_upsert.cast("int"))
        .with_next("next_entry", ["updated_at"])
        .rows()
        .where(is_upsert)
        .select(
            "subscription_id",
            F.col("version").cast("int"),
            F.col("updated_at").alias("valid_from"),
            F.col("next_entry.updated_at").alias("valid_to"),
            *(name for name in subscriptions.columns if name != "subscription_id"),
        )
    )


def get_subscriptions_as_of(versions: DataFrame, as_of: datetime) -> DataFrame:
    """Return a point-in-time snapshot of the raw subscriptions table at `as_of`, on which any report can be rerun."""
    as_of_ts = F.lit(as_of.isoformat()).cast("timestamp_ntz")
    was_valid = ~coalesce_false(F.col("valid_from") > as_of_ts) & ~coalesce_false(
        F.col("valid_to") <= as_of_ts
    )
    return versions.where(was_valid).drop("version", "valid_from", "valid_to")
