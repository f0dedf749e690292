"""Skew-resistant many-to-one joins from a child table with hot keys to a parent table with one row per key.

Most reports pre-aggregate their facts to a few rows per key and then use a plain join. The joins here are for
cases where individual rows must be joined to their parent.

If the parent table is under the session's broadcast threshold, the child table isn't shuffled. Otherwise, hot
keys are salted. Adaptive query execution (AQE) alone is not enough: it detects skewed partitions by compressed
size, and rows with the same key compress so well that a key holding a third of a table can go undetected.
"""

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recurra.functions.numbers import coalesce_false
from recurra.session import materialize_as_parquet
from recurra.sources.schemas import NON_UNIQUE_IDS

# Key frequencies are estimated from a 1-in-N sample, and only the most frequent keys are salted; any other key holds
# under 0.1% of the rows. Both settings affect only partitioning, never the join result.
_SAMPLE_INTERVAL = 64
_MAX_HOT_KEYS = 1000

# Maximum size of a hot key's salt bucket, as a fraction of an average shuffle partition.
_SALT_BUCKET_SIZE = 0.25

# Spark estimates table size from compressed files, but a broadcast takes over 100 bytes per row. Parent tables with
# a known row count are only broadcast up to this limit.
_MAX_BROADCAST_ROWS = 100_000

# Batch keys are broadcast up to this size, which includes a fixed overhead per row.
_MAX_BATCH_KEY_BYTES = 64 << 20
_BYTES_PER_ROW = 32


def join_parent(
    children: DataFrame,
    parents: DataFrame,
    key: str,
    how: str = "inner",
    *,
    parent_rows: int = 0,
) -> DataFrame:
    """Run an inner, left, semi or anti join without sending all child rows of a hot or null key to one task.

    Those rows are salted with a hash of their first column other than `key`, which should be their own ID, or of
    the whole row if that ID is not unique. This keeps partitioning deterministic across task retries. Only the parent
    rows of hot keys are replicated. If `parents` is too large to broadcast, this call runs a job to detect hot keys.
    Pass `parent_rows` if the count is known, to avoid broadcasting a table with small files but many rows.
    """
    non_key_cols = [name for name in children.columns if name != key]
    id_cols = non_key_cols if non_key_cols[0] in NON_UNIQUE_IDS else non_key_cols[:1]
    exceeds_row_limit = parent_rows > _MAX_BROADCAST_ROWS
    if exceeds_row_limit:
        parents = parents.hint("merge")
    if not exceeds_row_limit and _fits_broadcast(parents):
        # Without the hint Spark may broadcast the child side, and one task would emit all matches for a hot key.
        joined = children.join(F.broadcast(parents), key, how)
    elif (num_salts := _salts_per_key(children, key, id_cols)) is None:
        joined = children.join(parents, key, how)
    else:
        salted_children = children.withColumn(
            "_salt", F.pmod(F.hash(*id_cols), num_salts)
        )
        replicated_parents = parents.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        joined = salted_children.join(replicated_parents, [key, "_salt"], how).drop(
            "_salt"
        )
    return joined.select(
        *children.columns,
        *(name for name in joined.columns if name not in children.columns),
    )


def select_join_keys(parents: DataFrame, key: str) -> DataFrame:
    """Select the join keys for the right side of a semi or anti join.

    Duplicates are harmless in a broadcast join. Keys are only deduplicated for a shuffle join, which would send
    all duplicates of a key to one task.
    """
    keys = parents.select(key)
    return keys if _fits_broadcast(keys) else keys.distinct()


def drop_orphans(children: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose key exists in `parents`, which may contain duplicate keys. Null keys never match."""
    return join_parent(children, select_join_keys(parents, key), key, "left_semi")


def drop_rare_orphans(children: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Like `drop_orphans`, but avoid shuffling `children` even if `parents` is too large to broadcast.

    A job joins only the distinct child keys to `parents` and writes the unmatched keys to shared storage. Those
    are broadcast instead. If they are also too large to broadcast, this falls back to shuffling `children`.
    """
    parent_keys = select_join_keys(parents, key)
    if not _fits_broadcast(parent_keys):
        non_null_children = children.where(F.col(key).isNotNull())
        # Spark would push an anti join below the deduplication, sending all rows of a hot key to one task.
        flagged_keys = (
            non_null_children.select(key)
            .distinct()
            .join(parent_keys.withColumn("is_known", F.lit(True)), key, "left")
        )
        orphan_keys = materialize_as_parquet(
            flagged_keys.where(F.col("is_known").isNull()).select(key), "unknown-keys"
        )
        if _keys_fit_broadcast(orphan_keys, key):
            return non_null_children.join(
                F.broadcast(orphan_keys), key, "left_anti"
            ).select(children.columns)
    return drop_orphans(children, parents, key)


def find_orphans(children: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Return exactly the rows that `drop_orphans` removes."""
    return join_parent(children, select_join_keys(parents, key), key, "left_anti")


def flag_has_parent(children: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Add an `is_known` column indicating whether the row's key exists in `parents`."""
    parent_keys = parents.select(key).distinct().withColumn("is_known", F.lit(True))
    return join_parent(children, parent_keys, key, "left").withColumn(
        "is_known", coalesce_false("is_known")
    )


def select_batch_keys(batch: DataFrame, key: str) -> DataFrame:
    """Select a batch's keys for the right side of a semi or anti join, with a broadcast hint if they are small enough.

    Runs a job to measure the keys, because Spark often greatly overestimates a batch's size and would then shuffle
    the entire other table.
    """
    keys = batch.select(key)
    return (
        F.broadcast(keys.dropna())
        if _keys_fit_broadcast(keys, key)
        else keys.distinct()
    )


def filter_by_batch_keys(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Filter a large table to the keys in `batch`. The table is not shuffled if the batch is small."""
    return table.join(select_batch_keys(batch, key), key, "left_semi").select(
        table.columns
    )


def _keys_fit_broadcast(keys: DataFrame, key: str) -> bool:
    """Run a job to check whether the keys are small enough to broadcast."""
    (size_bytes,) = keys.agg(
        F.sum(F.octet_length(F.col(key).cast("string")) + _BYTES_PER_ROW)
    ).first()
    return (size_bytes or 0) <= _MAX_BATCH_KEY_BYTES


def _fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for `df` is within the auto-broadcast join threshold."""
    estimated_bytes = int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return estimated_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def _salts_per_key(children: DataFrame, key: str, id_cols: list[str]) -> Column | None:
    """Return the number of salt buckets (a power of two) for each row's key, or None if no key needs salting.

    Rows are sampled with a hash filter instead of `sample`, because Spark can push a filter below a deduplication.
    """
    key_hash = F.xxhash64(key)
    sample_df = children.where(
        F.pmod(F.xxhash64(key, *id_cols), F.lit(_SAMPLE_INTERVAL)) == 0
    ).select(key_hash.alias("key"))
    key_counts = dict(
        sample_df.rollup("key")
        .count()
        .orderBy(F.desc("count"), "key")
        .head(_MAX_HOT_KEYS + 1)
    )
    num_partitions = int(children.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    max_bucket_rows = _SALT_BUCKET_SIZE * key_counts.pop(None, 0) / num_partitions

    hashes_by_salt_count = defaultdict(list)
    for hash_value, count in key_counts.items():
        if count > max(max_bucket_rows, 1):
            hashes_by_salt_count[
                2 ** math.ceil(math.log2(count / max_bucket_rows))
            ].append(hash_value)
    cases = [
        F.when(key_hash.isin(hashes), num_salts)
        for num_salts, hashes in hashes_by_salt_count.items()
    ]
    return F.coalesce(*cases, F.lit(1)) if cases else None
