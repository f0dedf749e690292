"""Column expressions for money, ratios and rounding.

Monetary amounts are always decimals, so totals don't depend on the order in which partitions are summed.
Division by zero returns null, whether or not ANSI mode is enabled.
"""

from decimal import Decimal

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from recurra.functions import ColumnOrName, as_column

MONEY_TYPE = "decimal(18,2)"
CENTS_PER_UNIT = 100


def coalesce_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def coalesce_false(condition: ColumnOrName) -> Column:
    """Treat a null condition as false."""
    return F.coalesce(condition, F.lit(False))


def cast_money(amount: ColumnOrName) -> Column:
    """Cast an amount to the decimal type shared by all money columns."""
    return as_column(amount).cast(MONEY_TYPE)


def sum_money(amount: ColumnOrName) -> Column:
    """Sum amounts, returning null if there are none."""
    return cast_money(F.sum(amount))


def sum_money_or_zero(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Sum amounts, optionally filtered by `where`, returning 0 if there are none."""
    filtered_amount = amount if where is None else F.when(where, as_column(amount))
    return cast_money(coalesce_zero(F.sum(filtered_amount)))


def annualize(monthly_amount: ColumnOrName) -> Column:
    """Convert monthly recurring revenue (MRR) to annual recurring revenue (ARR)."""
    return cast_money(as_column(monthly_amount) * 12)


def grand_total(measure: ColumnOrName) -> Column:
    """Sum a measure over all rows. The window uses a single partition, so apply it after aggregating."""
    return F.sum(measure).over(Window.partitionBy())


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, without rounding."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def percent(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return `part` as an unrounded percentage of `whole`.

    Both are first scaled to whole cents, which doubles represent exactly, so equal amounts return exactly 100.
    """
    return ratio(
        as_column(part) * (100 * CENTS_PER_UNIT), as_column(whole) * CENTS_PER_UNIT
    )


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, scale: int
) -> Column:
    """Divide integers or decimals and return a decimal rounded half away from zero to `scale` places.

    Uses a single integer division to avoid the double rounding caused by dividing first and rounding afterwards.
    The denominator must not be negative.
    """
    scaled_numerator = as_column(numerator) * (2 * 10**scale)
    divisor = as_column(denominator)
    biased_numerator = scaled_numerator + F.when(
        scaled_numerator < 0, -divisor
    ).otherwise(divisor)
    quotient = F.call_function(
        "div", biased_numerator, F.when(divisor != 0, divisor * 2)
    )
    return quotient * F.lit(Decimal(1).scaleb(-scale))


def rounded_percent(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return `part` as a percentage of `whole`, rounded to one decimal place as in the standard reports."""
    return rounded_ratio(as_column(part) * 100, whole, 1).cast("double")
