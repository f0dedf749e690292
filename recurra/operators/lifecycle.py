"""Subscription lifecycle: each account's latest plan, effective plan periods and tenure."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recurra.functions.dates import DAYS_PER_WEEK, count_full_periods
from recurra.primitives.groups import last_per_key
from recurra.primitives.ordering import OrderedGroups

# Sort order of an account's subscriptions. The id breaks ties between those with the same start date.
PLAN_ORDER = ("start_date", "subscription_id")

DAYS_PER_TENURE_MONTH = 30


def observation_end_date(as_of: date) -> Column:
    """Return the subscription's end date, or `as_of` if it has none."""
    return F.coalesce("end_date", F.lit(as_of))


def latest_subscription(subscriptions: DataFrame) -> DataFrame:
    """Return each customer's most recently started subscription, regardless of status."""
    return last_per_key(subscriptions, ["customer_id"], PLAN_ORDER)


def get_latest_plan(subscriptions: DataFrame, *columns: str) -> DataFrame:
    """Return `latest_subscription`, pruned before the shuffle to the key, the sort columns and `columns`."""
    return latest_subscription(
        subscriptions.select("customer_id", *PLAN_ORDER, *columns)
    )


def with_next_subscription(
    subscriptions: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add a `successor` struct with the `columns` of the customer's next subscription, or null if there is none."""
    return (
        OrderedGroups.of(subscriptions, ["customer_id"], PLAN_ORDER)
        .with_next("successor", columns)
        .rows()
    )


def build_effective_plan_periods(subscriptions: DataFrame, *columns: str) -> DataFrame:
    """Build each plan's effective period, from `start_date` (inclusive) to `in_force_until` (exclusive).

    A plan is in effect until it ends or a later one starts; `in_force_until` is null if neither has happened.
    Status is ignored, because a plan change usually leaves the old row marked active, and a superseded plan never
    resumes. A customer's periods don't overlap, and at most one starts per day, which bounds the window partition size.
    Each period includes its plan's tier, MRR and any additional `columns`.
    """
    plans = subscriptions.select(
        "customer_id", *PLAN_ORDER, "end_date", "plan_tier", "mrr_amount", *columns
    )
    next_start = F.lead("start_date").over(
        Window.partitionBy("customer_id").orderBy("start_date")
    )
    return (
        last_per_key(plans, ["customer_id", "start_date"], ["subscription_id"])
        .withColumn("in_force_until", F.least("end_date", next_start))
        .drop("end_date")
    )


def subscription_tenure(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Compute each subscription's tenure in days and in full 30-day months (at least one month)."""
    days = F.datediff(observation_end_date(as_of), "start_date")
    months = F.greatest(count_full_periods(days, DAYS_PER_TENURE_MONTH), F.lit(1))
    return subscriptions.select(
        "subscription_id",
        "customer_id",
        days.alias("tenure_days"),
        months.alias("tenure_months"),
    )


def compute_observed_weeks(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Return each customer's latest subscription, if started, with `total_weeks` counting its weeks begun by `as_of`."""
    observed_days = F.datediff(F.least("end_date", F.lit(as_of)), "start_date")
    started_plans = get_latest_plan(subscriptions, "end_date").where(observed_days >= 0)
    return started_plans.withColumn(
        "total_weeks", count_full_periods(observed_days, DAYS_PER_WEEK) + 1
    )


def weekly_spine(
    subscriptions: DataFrame, as_of: date, pre_churn_weeks: int = 8
) -> DataFrame:
    """Generate one row per week of each customer's latest subscription, flagging the final weeks before it ends."""
    event_date = F.date_add("start_date", F.col("week_idx") * DAYS_PER_WEEK)
    weeks_remaining = count_full_periods(
        F.datediff(observation_end_date(as_of), event_date), DAYS_PER_WEEK
    )
    return (
        compute_observed_weeks(subscriptions, as_of)
        .withColumn(
            "week_idx", F.explode(F.sequence(F.lit(0), F.col("total_weeks") - 1))
        )
        .select(
            "customer_id",
            "week_idx",
            event_date.alias("event_date"),
            weeks_remaining.alias("weeks_remaining"),
            (
                F.col("end_date").isNotNull() & (weeks_remaining <= pre_churn_weeks)
            ).alias("pre_churn"),
        )
    )
