"""Helpers for deduplicating by key and expanding counts into rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ROWS_PER_SLICE = 100_000


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row for each key, sorted by the `order` columns with nulls first.

    Uses an aggregate instead of a window, so each task shuffles only one candidate per key, even for hot keys.
    The remaining columns break ties, which keeps the result deterministic across task retries.
    """
    tiebreak_cols = [
        name for name in df.columns if name not in keys and name not in order
    ]
    last_rows = df.groupBy(*keys).agg(
        F.max(F.struct(*order, *tiebreak_cols)).alias("_row")
    )
    return last_rows.select(
        *(name if name in keys else f"_row.{name}" for name in df.columns)
    )


def repeat_rows(
    df: DataFrame, count_col: str, slice_size: int = _ROWS_PER_SLICE
) -> DataFrame:
    """Repeat each row the number of times given in `count_col`, then drop that column.

    Large counts are split into slices, which are repartitioned across all tasks before being exploded.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slices = df.where(F.col(count_col) > 0).withColumn(
        "_first", F.explode(F.sequence(F.lit(1), count_col, F.lit(slice_size)))
    )
    slice_end = F.least(F.col("_first") + (slice_size - 1), F.col(count_col))
    exploded = slices.repartition(num_partitions).withColumn(
        "_copy", F.explode(F.sequence("_first", slice_end))
    )
    return exploded.drop(count_col, "_first", "_copy")
