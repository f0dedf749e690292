"""Single cleaning rules. Each works on any table; `cleaning` puts them together for the five exports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recurra.business import is_active
from recurra.errors import DataQualityError
from recurra.functions.numbers import coalesce_false
from recurra.functions.text import parse_amount, cast_strict, normalize_label
from recurra.primitives.median import exact_median
from recurra.primitives.partitions import aggregate_per_key


def dedup_keep_first(df: DataFrame, keys: Sequence[str], position: str) -> DataFrame:
    """Keep each key's row with the lowest `position`, which must be unique and filled, and drop that column.

    Each column is an aggregate of its own, so those that a report doesn't use are never read.
    """
    others = (name for name in df.columns if name not in keys and name != position)
    return df.groupBy(*keys).agg(
        *(F.min_by(name, position).alias(name) for name in others)
    )


def dedup_exact(df: DataFrame) -> DataFrame:
    """Keep one of all rows that are equal in every column; null equals null. The first column spreads the work."""
    return aggregate_per_key(df, df.columns[0], lambda part: part.distinct())


def count_copies(df: DataFrame) -> DataFrame:
    """The rows of `dedup_exact`, each with the number of `extra_copies` that it stood for."""
    extra_copies = (F.count("*") - 1).alias("extra_copies")
    return aggregate_per_key(
        df, df.columns[0], lambda part: part.groupBy(*df.columns).agg(extra_copies)
    )


def assert_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return `df` after checking, with a job of its own, that no key repeats."""
    repeated = df.groupBy(*keys).count().where(F.col("count") > 1).first()
    if repeated is not None:
        raise DataQualityError(
            f"Key {', '.join(keys)} is not unique, for example {repeated.asDict()}."
        )
    return df


def normalize_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Strip and title-case category names, so that spellings of one name fall together."""
    return df.withColumns({name: normalize_label(name) for name in columns})


def fill_missing(df: DataFrame, column: str, value: str) -> DataFrame:
    """Give nulls a name, so that their rows stay visible in grouped reports."""
    return df.withColumn(column, F.coalesce(column, F.lit(value)))


def parse_dates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Turn `yyyy-MM-dd` text into dates. A missing date stays null and a malformed one fails the job."""
    return df.withColumns({name: cast_strict(name, "date") for name in columns})


def repair_date_order(df: DataFrame, start: str, end: str) -> DataFrame:
    """Move an end that lies before its start up to the start. An open end stays open."""
    return df.withColumn(end, _apply_lower_bound(F.col(end), F.col(start)))


def abs_negative(df: DataFrame, column: str) -> DataFrame:
    """Treat a negative amount as a sign error."""
    return df.withColumn(column, F.abs(column))


def parse_currency(df: DataFrame, column: str) -> DataFrame:
    """Turn amounts written as text into money; text without a readable amount becomes null."""
    return df.withColumn(column, parse_amount(column))


def clip_lower(df: DataFrame, columns: Sequence[str], lower: int = 0) -> DataFrame:
    """Raise values below `lower` to it. Nulls stay null."""
    return df.withColumns(
        {name: _apply_lower_bound(F.col(name), F.lit(lower)) for name in columns}
    )


def in_range(column: str, lowest: int, highest: int) -> Column:
    """Whether a value lies in the inclusive range. Null does not."""
    return F.col(column).isNotNull() & F.col(column).between(lowest, highest)


def drop_out_of_range(
    df: DataFrame, column: str, lowest: int, highest: int
) -> DataFrame:
    """Drop rows whose value is null or outside the inclusive range."""
    return df.where(in_range(column, lowest, highest))


def impute_median(
    df: DataFrame, column: str, median: Column | None = None
) -> DataFrame:
    """Fill the nulls of an integer column with its exact median, unless that is given. The column becomes a double."""
    median = exact_median(df, column) if median is None else median
    return df.withColumn(column, F.coalesce(F.col(column).cast("double"), median))


def flag_active_with_end(subscriptions: DataFrame) -> DataFrame:
    """Add `active_with_end_date`. Status and date contradict each other, and only a person can tell which is right."""
    return subscriptions.withColumn(
        "active_with_end_date",
        coalesce_false(is_active() & F.col("end_date").isNotNull()),
    )


def flag_overpaid(invoices: DataFrame) -> DataFrame:
    """Add `overpaid` to invoices with parsed amounts: more was paid than was due."""
    return invoices.withColumn(
        "overpaid", coalesce_false(F.col("amount_paid") > F.col("amount_due"))
    )


def _apply_lower_bound(value: Column, floor: Column) -> Column:
    """Like `greatest`, except that null is not replaced by the floor."""
    return F.when(value < floor, floor).otherwise(value)
