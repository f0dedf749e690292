"""Helpers for computing monthly running balances from deltas."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recurra.functions import ColumnOrName
from recurra.functions.dates import month_number


def aggregate_monthly_changes(
    changes: DataFrame, keys: Sequence[str], as_of: date
) -> DataFrame:
    """Group `changes` by `keys` and `month_no`, sum the other columns, and fill missing months with zeros.

    Each key gets one row per month, from its first change through the month of `as_of`.
    """
    measures = [
        name for name in changes.columns if name not in keys and name != "month_no"
    ]
    last_month = month_number(as_of)
    totals = (
        changes.where(F.col("month_no") <= last_month)
        .groupBy(*keys, F.col("month_no").alias("changed_in"))
        .agg(*(F.sum(name).alias(name) for name in measures))
        .withColumn(
            "next_change",
            F.lead("changed_in").over(Window.partitionBy(*keys).orderBy("changed_in")),
        )
    )
    months_until_next_change = F.sequence(
        "changed_in", F.coalesce(F.col("next_change") - 1, last_month)
    )
    has_change = F.col("month_no") == F.col("changed_in")
    return totals.withColumn("month_no", F.explode(months_until_next_change)).select(
        *keys,
        "month_no",
        *(
            F.coalesce(F.when(has_change, F.col(name)), F.lit(0)).alias(name)
            for name in measures
        )
    )


def running_balance(change: ColumnOrName, keys: Sequence[str]) -> Column:
    """Return the cumulative sum of an `aggregate_monthly_changes` column, up to and including each month."""
    return F.sum(change).over(Window.partitionBy(*keys).orderBy("month_no"))
