"""Shared business definitions: the default reporting date, category labels and column predicates."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date of the last financial close. Functions that depend on the current date take `as_of` and default to this value,
# so reports are reproducible. The CLI passes today's date unless it is overridden.
DEFAULT_AS_OF_DATE = date(2025, 12, 31)

# Available plan tiers, in ascending order of price.
PLAN_TIERS = ("Starter", "Growth", "Enterprise")

# Default values that cleaning uses to fill missing categories.
UNKNOWN_INDUSTRY = "Unknown"
UNSPECIFIED_FEATURE = "Unspecified"

# Valid range of the customer satisfaction (CSAT) score, inclusive.
MIN_CSAT = 1
MAX_CSAT = 5


def is_active() -> Column:
    """Return whether the subscription status is active, regardless of its dates."""
    return F.col("status") == "Active"


def is_cancelled() -> Column:
    """Return whether the subscription status is cancelled, regardless of its dates."""
    return F.col("status") == "Cancelled"


def is_failed() -> Column:
    """Return whether the invoice payment failed."""
    return F.col("payment_status") == "Failed"


def is_refunded() -> Column:
    """Return whether the invoice payment was refunded."""
    return F.col("payment_status") == "Refunded"


def is_revenue_leakage() -> Column:
    """Return whether the invoice's revenue was lost to a failed or refunded payment."""
    return is_failed() | is_refunded()


def unpaid_amount() -> Column:
    """Return the outstanding invoice balance, or null if either amount is null."""
    return F.col("amount_due") - F.col("amount_paid")


def is_high_priority() -> Column:
    """Return whether the ticket priority is High or Urgent."""
    return F.col("priority").isin("High", "Urgent")
