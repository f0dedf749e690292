"""Date arithmetic helpers.

Months are represented as consecutive integers ("month numbers") and only formatted for output,
which keeps grouping keys small and lets month ranges be plain integer ranges.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from recurra.functions import ColumnOrName, as_column

DAYS_PER_WEEK = 7
EPOCH_MONTH = date(2000, 1, 1)
ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def first_of_month(day: date, offset: int = 0) -> date:
    """Return the first day of the month `offset` months after `day`, for computing parameters on the driver."""
    year, month = divmod(day.year * 12 + day.month - 1 + offset, 12)
    return date(year, month + 1, 1)


def month_number(day: ColumnOrName | date) -> Column:
    """Convert a date to its month number, where January 2000 is 0."""
    day = F.lit(day) if isinstance(day, date) else day
    return (F.year(day) - EPOCH_MONTH.year) * 12 + F.month(day) - 1


def month_start(month_num: ColumnOrName) -> Column:
    """Convert a month number to the first day of that month."""
    return F.add_months(F.lit(EPOCH_MONTH), month_num)


def month_label(month_num: ColumnOrName) -> Column:
    """Format a month number as `yyyy-MM`."""
    return format_year_month(month_start(month_num))


def format_year_month(day: ColumnOrName) -> Column:
    """Format a date as `yyyy-MM`."""
    return F.date_format(day, "yyyy-MM")


def quarter_label(month_num: ColumnOrName) -> Column:
    """Format a month number as its calendar quarter, e.g. `2025-Q4`."""
    return F.date_format(month_start(month_num), "yyyy-'Q'Q")


def count_full_periods(days: ColumnOrName, period_days: int) -> Column:
    """Return the number of complete periods in `days`, using floor division."""
    return F.floor(as_column(days) / period_days).cast("int")


def index_range(first: Column, last: Column) -> Column:
    """Return the integers from `first` to `last` inclusive, or null (no rows when exploded) if `first > last`."""
    return F.when(first <= last, F.sequence(first, last))


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a valid date in strict `yyyy-MM-dd` format, returning null for anything else."""
    text = as_column(text)
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def add_months_stepwise(start: ColumnOrName, months: Column) -> Column:
    """Add months as if one at a time, so that end-of-month clamping carries over to all later months.

    January 31 becomes February 28 and then March 28. Only four steps can clamp the day: the first two, since there
    are never three consecutive 31-day months, and the first two Februaries, since at least one has 28 days.
    """
    months_to_february = F.pmod(1 - F.month(start), F.lit(12)) + 1
    clamping_offsets = (F.lit(1), F.lit(2), months_to_february, months_to_february + 12)
    min_day = F.least(
        *(
            F.dayofmonth(F.add_months(start, F.least(offset, months)))
            for offset in clamping_offsets
        )
    )
    clamped_date = F.date_add(
        F.add_months(F.trunc(start, "month"), months), min_day - 1
    )
    return F.when(F.dayofmonth(start) <= 28, F.add_months(start, months)).otherwise(
        clamped_date
    )
