"""Shared DataFrame helpers for corpus operators: deduplicate ids, encode text and materialize intermediate results."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recurra.session import default_settings, resolve_output_dir

log = logging.getLogger(__name__)

# Upstream shuffle files are no longer needed once a table has been written.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def write_new_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as Parquet to a path that must not already exist, and read it back."""
    spark = df.sparkSession
    with default_settings(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Materialize `df` to shared storage, where it survives executor loss.

    Unlike a checkpoint, the table is compressed, supports column pruning and gives the planner accurate size stats.
    """
    return write_new_table(df, resolve_output_dir(df.sparkSession, None, name))


def deduplicate_by_key(df: DataFrame, key: str, *order_cols: str) -> DataFrame:
    """Return one row per non-null `key`.

    Rows with a null key are dropped. For duplicate keys, the row with the greatest `order_cols` values is kept.
    Both cases are logged. Only the key column is shuffled unless there are duplicates.
    """
    key_counts = df.groupBy(F.col(key).alias("id")).count()
    num_null_keys, num_duplicate_keys = key_counts.agg(
        F.sum(F.when(F.col("id").isNull(), F.col("count"))),
        F.count_if(F.col("id").isNotNull() & (F.col("count") > 1)),
    ).first()
    if num_null_keys or num_duplicate_keys:
        log.warning(
            "%d rows without a %s are left out; %d repeated ids count once.",
            num_null_keys or 0,
            key,
            num_duplicate_keys,
        )

    non_null_df = df.where(F.col(key).isNotNull())
    if not num_duplicate_keys:
        return non_null_df
    return (
        non_null_df.groupBy(key)
        .agg(F.max_by(F.struct("*"), F.struct(*order_cols)).alias("row"))
        .select("row.*")
    )


def encode_documents(docs: DataFrame) -> DataFrame:
    """Return one row per `doc_id`, with its `text` encoded as UTF-8 bytes."""
    unique_docs = deduplicate_by_key(docs.select("doc_id", "text"), "doc_id", "text")
    return unique_docs.select(
        F.col("doc_id").cast("long"), encode_utf8("text").alias("text")
    )


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Deduplicate `docs` by `doc_id` and drop the ids found in `excluded_docs`, preserving all columns."""
    unique_docs = deduplicate_by_key(docs, "doc_id", "text")
    excluded_ids = excluded_docs.select(F.col("doc_id").alias("id"))
    return unique_docs.join(
        excluded_ids, unique_docs["doc_id"] == excluded_ids["id"], "left_anti"
    )


def encode_utf8(column: str | Column) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(column, F.lit("")).cast("binary")


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Return a deterministic sample of at most `max_rows` rows, those with the lowest hashes of `key`.

    The table is first filtered to slightly more than `max_rows` rows, which keeps the final sort small at any scale.
    """
    normalized_hash = F.pmod(F.xxhash64(key), F.lit(2**48)) / 2**48
    fraction = (1.1 * max_rows + 100) / max(df.count(), 1)
    return df.where(normalized_hash < fraction).orderBy(normalized_hash).limit(max_rows)
