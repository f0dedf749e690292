"""Streaming MRR per plan tier, updated from the subscription change feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recurra.business import is_active
from recurra.dataset import Dataset
from recurra.functions.numbers import (
    MONEY_TYPE,
    annualize,
    cast_money,
    sum_money_or_zero,
    coalesce_false,
    coalesce_zero,
)
from recurra.operators import changes
from recurra.operators.changes import UPDATE_ORDER
from recurra.primitives.frames import union_by_name
from recurra.primitives.joins import flag_has_parent, filter_by_batch_keys
from recurra.session import materialize, resolve_output_dir
from recurra.sources.stored_tables import MAX_DELTAS, UpsertTable, StoredTable
from recurra.streaming.runner import (
    TriggerOptions,
    read_export_stream,
    write_stream_to_table,
)

_TOTALS_SCHEMA = (
    f"plan_tier string, active_subscriptions bigint, mrr {MONEY_TYPE}, arr {MONEY_TYPE}"
)
_CONTRIBUTIONS_SCHEMA = f"subscription_id string, updated_at timestamp_ntz, update_id bigint, plan_tier string, mrr {MONEY_TYPE}, counts boolean"

# Number of hash partitions of the contributions table, by subscription ID. Changing it breaks existing tables.
_CONTRIBUTION_BUCKETS = 32


def stream_current_mrr(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerOptions = TriggerOptions(),
) -> DataFrame:
    """Update the active subscription count and revenue per tier in `current_mrr/` after each micro-batch.

    `mrr_shares/` stores the MRR contribution of each subscription's latest version. A batch retracts the previous
    contribution of each changed subscription and adds the new one, so the totals are never fully recomputed.
    It reads only the partitions that contain those subscriptions, and shuffles only their rows.
    """
    output_dir = resolve_output_dir(spark, output_dir, "stream")
    dataset = Dataset(spark, data_dir)
    totals_table = open_current_mrr_table(spark, output_dir)
    bucket = F.pmod(F.xxhash64("subscription_id"), F.lit(_CONTRIBUTION_BUCKETS)).cast(
        "string"
    )
    contributions_store = StoredTable(
        spark, f"{output_dir}/mrr_shares", _CONTRIBUTIONS_SCHEMA, bucket
    )
    contributions_table = UpsertTable(
        contributions_store, changes.newest_entries, MAX_DELTAS
    )

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        latest_df = materialize(changes.newest_entries(batch_df))
        incoming_df = _compute_mrr_contributions(
            latest_df, dataset.customer_ids_of(latest_df)
        )
        stored_df = contributions_store.read(
            [
                bucket_id
                for (bucket_id,) in latest_df.select(bucket).distinct().collect()
            ]
        )
        # Update the totals first, because the deltas depend on the contributions from before this batch.
        totals_table.merge(
            _compute_contribution_deltas(
                filter_by_batch_keys(stored_df, latest_df, "subscription_id"),
                incoming_df,
            ),
            batch_name,
        )
        contributions_table.merge(incoming_df, batch_name)

    if not contributions_store.has("start"):
        contributions_store.append(
            _compute_mrr_contributions(
                changes.to_initial_versions(dataset.raw("subscriptions")),
                dataset.customer_ids,
            ),
            "start",
        )
    totals_table.merge(
        _to_tier_deltas(contributions_store.read().withColumn("sign", F.lit(1))),
        "start",
    )

    write_stream_to_table(
        read_export_stream(spark, data_dir, "subscription_updates", pace),
        contributions_store,
        process_batch,
        pace,
    )
    return totals_table.read()


def open_current_mrr_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    """Open the table of MRR totals per tier. It is safe to read while the stream is running."""
    return UpsertTable(
        StoredTable(spark, f"{output_dir}/current_mrr", _TOTALS_SCHEMA), _sum_by_tier
    )


def _compute_mrr_contributions(versions: DataFrame, customers: DataFrame) -> DataFrame:
    counts_toward_mrr = coalesce_false(
        F.col("is_known") & is_active() & ~F.col("is_deleted")
    )
    return flag_has_parent(versions, customers, "customer_id").select(
        "subscription_id",
        *UPDATE_ORDER,
        "plan_tier",
        cast_money(coalesce_zero(F.abs("mrr_amount"))).alias("mrr"),
        counts_toward_mrr.alias("counts"),
    )


def _compute_contribution_deltas(
    stored_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    """Return deltas that retract the previous contribution and add the latest one for each subscription in the batch."""

    def latest_contribution(sign: int, condition: Column) -> Column:
        return F.max(
            F.when(
                condition,
                F.struct(
                    *UPDATE_ORDER,
                    "plan_tier",
                    "mrr",
                    "counts",
                    F.lit(sign).alias("sign"),
                ),
            )
        )

    previous_df = stored_df.withColumn("was_stored", F.lit(True))
    signed_pair = F.array(
        latest_contribution(-1, condition=F.col("was_stored")),
        latest_contribution(1, condition=F.lit(True)),
    )
    per_subscription = (
        union_by_name(previous_df, incoming_df)
        .groupBy("subscription_id")
        .agg(signed_pair.alias("shares"))
    )
    return _to_tier_deltas(per_subscription.select(F.inline("shares")))


def _to_tier_deltas(signed_contributions: DataFrame) -> DataFrame:
    mrr = F.col("sign") * F.col("mrr")
    return signed_contributions.where("counts").select(
        "plan_tier",
        F.col("sign").alias("active_subscriptions"),
        mrr.alias("mrr"),
        annualize(mrr).alias("arr"),
    )


def _sum_by_tier(lines: DataFrame) -> DataFrame:
    return (
        lines.groupBy("plan_tier")
        .agg(
            F.sum("active_subscriptions").alias("active_subscriptions"),
            sum_money_or_zero("mrr").alias("mrr"),
        )
        .where(F.col("active_subscriptions") > 0)
        .withColumn("arr", annualize("mrr"))
    )
