"""Exact median of an integer column, computed without collecting all values in one partition."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recurra.functions.numbers import grand_total, coalesce_zero

_BLOCK_BITS = 16


def exact_median(df: DataFrame, column: str, times: str | None = None) -> Column:
    """Return the median of a 32-bit integer column as a scalar subquery of type double, or null if it has no values.

    For pre-aggregated input, `times` names the column that holds each row's count.

    Spark's built-in `median` merges all distinct values in one task. This function counts each value, finds the one
    or two blocks of 65,536 consecutive integers that contain the median, and searches only those. There are at most
    65,536 such blocks, so no window partition exceeds that many rows.
    """
    row_count = F.sum(times) if times else F.count("*")
    counts = (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(row_count.alias("rows"))
    )
    # A non-nullable block keeps the join from adding a null filter, so both uses of `counts` share one shuffle.
    counts = counts.withColumn(
        "block", F.shiftright(coalesce_zero("value"), _BLOCK_BITS)
    )
    contains_median = F.col("total").between(
        2 * (F.col("through") - F.col("rows")), 2 * F.col("through")
    )

    median_blocks = (
        counts.groupBy("block")
        .agg(F.sum("rows").alias("rows"))
        .withColumns(
            {
                "through": F.sum("rows").over(Window.orderBy("block")),
                "total": grand_total("rows"),
            }
        )
        .where(contains_median)
        .select(
            "block", "total", (F.col("through") - F.col("rows")).alias("before_block")
        )
    )
    median_values = (
        counts.join(F.broadcast(median_blocks), "block")
        .withColumn(
            "through",
            F.col("before_block")
            + F.sum("rows").over(Window.partitionBy("block").orderBy("value")),
        )
        .where(contains_median)
    )
    return median_values.agg(F.avg("value")).scalar()
