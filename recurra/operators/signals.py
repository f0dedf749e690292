"""The four churn risk signals, shared by the current reports, the weekly history and the streaming job.

Usage readings, tickets and failed payments are all mapped to activity rows: `customer_id`, `day` and a few counts.
`signal_aggs` sums activity over the lookback windows, and `with_risk_score` applies thresholds to the totals. Every
step before scoring is additive, so activity can be aggregated incrementally and in any order.
"""

from dataclasses import dataclass
from datetime import date, timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recurra.business import is_failed, is_high_priority
from recurra.functions.numbers import coalesce_false, coalesce_zero, rounded_ratio

RISK_FLAGS = ("usage_flag", "ticket_flag", "csat_flag", "payment_flag")


@dataclass(frozen=True)
class RiskRules:
    """Lookback windows and thresholds for the risk signals. Windows are in days, with inclusive bounds.

    Attributes:
        usage_days: the length of the recent and prior usage windows. The boundary day belongs to both.
        usage_ratio: usage is flagged if the recent mean is below this fraction of the prior mean.
        urgent_tickets: the minimum number of high-priority tickets that sets the ticket flag.
        low_csat: a mean CSAT score below this threshold sets the CSAT flag.
    """

    usage_days: int = 56
    ticket_days: int = 60
    payment_days: int = 90
    usage_ratio: Fraction = Fraction("0.7")
    urgent_tickets: int = 2
    low_csat: int = 3


def to_usage_activity(usage: DataFrame) -> DataFrame:
    """Convert usage readings to activity rows. Readings with a null login count do not count toward the mean."""
    return usage.select(
        "customer_id",
        F.col("event_date").alias("day"),
        F.col("login_count").alias("logins"),
        F.col("login_count").isNotNull().cast("int").alias("readings"),
    )


def get_recent_usage_activity(
    usage: DataFrame, as_of: date, rules: RiskRules
) -> DataFrame:
    """Return the usage activity needed to score `as_of` or later. The filter lets the scan skip older history."""
    return to_usage_activity(
        usage.where(F.col("event_date") >= as_of - timedelta(2 * rules.usage_days))
    )


def get_recent_ticket_activity(
    tickets: DataFrame, as_of: date, rules: RiskRules
) -> DataFrame:
    """Return the ticket activity needed to score `as_of` or later."""
    return tickets.where(
        F.col("created_date") >= as_of - timedelta(rules.ticket_days)
    ).select(
        "customer_id",
        F.col("created_date").alias("day"),
        F.lit(1).alias("tickets"),
        is_high_priority().cast("int").alias("urgent"),
        F.col("csat_score").alias("csat"),
    )


def get_recent_failures(
    invoices: DataFrame, as_of: date, rules: RiskRules
) -> DataFrame:
    """Return the failed invoices needed to score `as_of` or later. Refunds are not a risk signal."""
    return invoices.where(
        is_failed() & (F.col("invoice_date") >= as_of - timedelta(rules.payment_days))
    )


def usage_aggs(score_date: Column, rules: RiskRules) -> list[Column]:
    """Return usage sums for the recent and prior windows. Rows after `score_date` count unless filtered upstream."""
    age_days = F.datediff(score_date, "day")
    is_recent = age_days <= rules.usage_days
    is_prior = age_days.between(rules.usage_days, 2 * rules.usage_days)
    return [
        _sum_or_zero("logins", is_recent).alias("recent_login_total"),
        _sum_or_zero("readings", is_recent).alias("recent_readings"),
        _sum_or_zero("logins", is_prior).alias("prior_login_total"),
        _sum_or_zero("readings", is_prior).alias("prior_readings"),
    ]


def ticket_aggs() -> list[Column]:
    """Return sums of ticket activity. The input must already be filtered to the lookback window."""
    return [
        _sum_or_zero("tickets").alias("tickets_last_60d"),
        _sum_or_zero("urgent").alias("high_priority_tickets"),
        _sum_or_zero("csat").alias("csat_total"),
    ]


def signal_aggs(score_date: Column, rules: RiskRules) -> list[Column]:
    """Return sums of usage, ticket and failed payment activity."""
    return [
        *usage_aggs(score_date, rules),
        *ticket_aggs(),
        _sum_or_zero("failures").alias("failures"),
    ]


def login_means() -> dict[str, Column]:
    """Return the mean logins per reading in both windows, as decimals with scale 1, from the `usage_aggs` columns."""
    return {
        "recent_avg_logins": rounded_ratio("recent_login_total", "recent_readings", 1),
        "prior_avg_logins": rounded_ratio("prior_login_total", "prior_readings", 1),
    }


def mean_csat() -> Column:
    """Return the mean CSAT score, as a decimal with scale 2, from the `ticket_aggs` columns."""
    return rounded_ratio("csat_total", "tickets_last_60d", 2)


def flag_count() -> Column:
    """Return the risk score: the number of flags that are set, from 0 to 4."""
    return sum(F.col(flag).cast("int") for flag in RISK_FLAGS)


def with_risk_score(totals: DataFrame, rules: RiskRules) -> DataFrame:
    """Add the three means, the four flags and `risk_flag_count` to totals computed with `signal_aggs`.

    Comparisons use the rounded means shown in reports, and missing data never sets a flag.
    """
    recent_avg = F.col("recent_avg_logins")
    prior_avg = F.col("prior_avg_logins")
    threshold = rules.usage_ratio
    flags = {
        "usage_flag": recent_avg * threshold.denominator
        < prior_avg * threshold.numerator,
        "ticket_flag": F.col("high_priority_tickets") >= rules.urgent_tickets,
        "csat_flag": F.col("avg_csat") < rules.low_csat,
        "payment_flag": F.col("failures") > 0,
    }
    return (
        totals.withColumns({**login_means(), "avg_csat": mean_csat()})
        .withColumns(
            {name: coalesce_false(condition) for name, condition in flags.items()}
        )
        .withColumn("risk_flag_count", flag_count())
    )


def _sum_or_zero(column: str, condition: Column | None = None) -> Column:
    return coalesce_zero(
        F.sum(column if condition is None else F.when(condition, F.col(column)))
    )
