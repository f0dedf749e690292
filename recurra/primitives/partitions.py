"""Partition sizing that bounds task memory for high-cardinality aggregations (about as many groups as rows).

Spark sizes tasks by compressed bytes, both when splitting files and when coalescing shuffle partitions. The
aggregation hash table takes ten to twenty times as much memory, so it would exhaust a task's available memory.
"""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A size unit is one task's budget of input file bytes: the session's advisory partition size divided by this value.
_SIZE_UNITS_PER_PARTITION = 8

# Maximum groups per size unit, regardless of file size. Applies when the caller provides a group count.
_GROUPS_PER_SIZE_UNIT = 500_000

# Each size unit is split further into this many tasks, as far as `spark.sql.shuffle.partitions` allows.
_TASKS_PER_SIZE_UNIT = 4

# The groups in this many size units take about as much memory as all rows of one input split.
_SIZE_UNITS_PER_SPLIT = 8

# Above this many tasks, shuffle blocks get too small. Only a higher `spark.sql.shuffle.partitions` can exceed it.
_MAX_TASKS = 20_000

# Hot key detection: the 1-in-N sampling interval, a key's minimum count in the sample, and the maximum number of
# keys to aggregate separately. These settings affect only partitioning, never the result.
_SAMPLE_INTERVAL = 256
_MIN_SAMPLE_COUNT = 8
_MAX_HOT_KEYS = 1000


def repartition_by_keys(df: DataFrame, *keys: str, groups: int = 0) -> DataFrame:
    """Repartition by `keys` with an explicit partition count that scales with the input file size and isn't coalesced.

    The count also scales with `groups`, an upper bound on the total number of groups. If the input fits in one
    size unit by both measures, the count is left to adaptive query execution.
    """
    num_partitions = _estimate_num_partitions(df, groups)
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions
        else df.repartition(*keys)
    )


def repartition_scan_by_keys(df: DataFrame, *keys: str, groups: int = 0) -> DataFrame:
    """Like `repartition_by_keys`, for rows that come directly from a file scan.

    A map task that writes more than `spark.shuffle.sort.bypassMergeThreshold` partitions buffers its output, in this
    case a whole input split. The partition count is therefore capped at that threshold as long as each partition's
    groups take less memory than that buffer.
    """
    bypass_threshold = int(
        df.sparkSession.sparkContext.getConf().get(
            "spark.shuffle.sort.bypassMergeThreshold", "200"
        )
    )
    if (
        bypass_threshold
        < (_estimate_num_partitions(df, groups) or 0)
        <= bypass_threshold * _SIZE_UNITS_PER_SPLIT
    ):
        return df.repartition(bypass_threshold, *keys)
    return repartition_by_keys(df, *keys, groups=groups)


def aggregate_per_key(
    df: DataFrame,
    key: str,
    agg_func: Callable[[DataFrame], DataFrame],
    sample_df: DataFrame | None = None,
) -> DataFrame:
    """Compute `agg_func(df)`, an aggregation whose grouping columns include the high-cardinality `key`.

    A large table is repartitioned before it is aggregated. Only its hot keys, which a job detects in `sample_df`,
    use the usual map-side partial aggregation, so that their rows don't all land in one task.
    """
    num_partitions = _estimate_num_partitions(df)
    if not num_partitions:
        return agg_func(df)
    hot_keys = _find_hot_keys(
        sample_for_skew(df) if sample_df is None else sample_df, key, num_partitions
    )
    if not hot_keys:
        return agg_func(df.repartition(num_partitions, key))
    is_hot = F.xxhash64(key).isin(hot_keys)
    return agg_func(df.where(~is_hot).repartition(num_partitions, key)).union(
        agg_func(df.where(is_hot))
    )


def sample_for_skew(df: DataFrame) -> DataFrame:
    """Return a random sample for detecting hot keys, including keys whose rows are all exact duplicates."""
    return df.sample(fraction=1 / _SAMPLE_INTERVAL, seed=0)


def sample_distinct_for_skew(df: DataFrame) -> DataFrame:
    """Sample a deduplicated table with a hash filter, which Spark pushes below the deduplication."""
    return df.where(F.pmod(F.xxhash64(*df.columns), F.lit(_SAMPLE_INTERVAL)) == 0)


def _find_hot_keys(sample_df: DataFrame, key: str, num_partitions: int) -> list[int]:
    """Return the hashes of the keys that have more rows than an average partition."""
    counts_df = sample_df.select(F.xxhash64(key).alias("key")).rollup("key").count()
    key_counts = dict(
        counts_df.where(F.col("count") >= _MIN_SAMPLE_COUNT)
        .orderBy(F.desc("count"), "key")
        .head(_MAX_HOT_KEYS + 1)
    )
    avg_partition_rows = key_counts.pop(None, 0) / num_partitions
    return [
        key_hash for key_hash, count in key_counts.items() if count > avg_partition_rows
    ]


def _estimate_num_partitions(df: DataFrame, groups: int = 0) -> int | None:
    """Estimate the partition count from input file size and `groups`. Return None if one size unit is enough."""
    spark = df.sparkSession
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sources = (leaves.apply(i) for i in range(leaves.size()))
    source_sizes = {
        s.semanticHash(): int(s.stats().sizeInBytes())
        for s in sources
        if s.nodeName() == "LogicalRelation"
    }
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    unit_bytes = (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            advisory_size
        )
        / _SIZE_UNITS_PER_PARTITION
    )
    unknown_size = spark._jconf.defaultSizeInBytes()
    file_bytes = sum(size for size in source_sizes.values() if size != unknown_size)
    num_units = math.ceil(max(file_bytes / unit_bytes, groups / _GROUPS_PER_SIZE_UNIT))
    if num_units <= 1 or df.isStreaming:
        return None
    target_partitions = max(
        num_units * _TASKS_PER_SIZE_UNIT, spark.sparkContext.defaultParallelism
    )
    return max(
        min(num_units, _MAX_TASKS),
        min(target_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))),
    )
