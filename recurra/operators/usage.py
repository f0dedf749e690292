"""Product usage metrics: feature adoption, activity trends and inactivity."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recurra.business import is_cancelled
from recurra.functions.dates import (
    DAYS_PER_WEEK,
    month_label,
    month_number,
    count_full_periods,
)
from recurra.functions.numbers import grand_total, cast_money, coalesce_zero, percent
from recurra.functions.sketches import hll_sketch
from recurra.operators.lifecycle import (
    DAYS_PER_TENURE_MONTH,
    get_latest_plan,
    compute_observed_weeks,
)
from recurra.primitives.joins import drop_orphans, join_parent

_BITS_PER_WORD = 64
_BUCKETS_PER_HEAVY_HITTER = 16


def feature_adoption(usage: DataFrame, customers: DataFrame) -> DataFrame:
    """Count readings and customers per feature, with adoption as a percentage of all customers with any usage."""
    per_feature = (
        usage.groupBy("customer_id", "feature_used")
        .agg(F.count("*").alias("readings"))
        .join(customers, "customer_id", "left_semi")
        .rollup("feature_used")
        .agg(
            F.sum("readings").alias("readings"),
            F.count_distinct("customer_id").alias("customers"),
            (F.grouping("feature_used") == 1).alias("is_total"),
        )
    )
    # The max is the rollup's total row. Referencing both measures lets the subquery reuse the main query's shuffles.
    adoption = percent(
        "customers",
        per_feature.agg(F.max(F.struct("readings", "customers"))["customers"]).scalar(),
    )
    return (
        per_feature.withColumn("adoption_pct", adoption)
        .where(~F.col("is_total"))
        .drop("is_total")
    )


def aggregate_weekly_feature_usage(usage: DataFrame, customers: DataFrame) -> DataFrame:
    """Total readings, logins and active users per feature and week (from Monday). Totals are additive across batches."""
    return (
        drop_orphans(usage, customers, "customer_id")
        .groupBy(F.trunc("event_date", "week").alias("week_start"), "feature_used")
        .agg(
            F.count("*").alias("readings"),
            coalesce_zero(F.sum("login_count")).alias("logins"),
            coalesce_zero(F.sum("active_users_count")).alias("active_users"),
        )
    )


def aggregate_monthly_account_usage(
    usage: DataFrame, late_after_days: int = 7
) -> DataFrame:
    """Aggregate readings, logins, peak users and late arrivals per customer ID and month, including unknown IDs."""
    totals = usage.groupBy(
        "customer_id", month_number("event_date").alias("month")
    ).agg(
        F.count("*").alias("readings"),
        coalesce_zero(F.sum("login_count")).alias("logins"),
        F.max("active_users_count").alias("peak_active_users"),
        F.count_if(F.datediff("received_date", "event_date") > late_after_days).alias(
            "late_readings"
        ),
    )
    return totals.withColumn("month", month_label("month"))


def usage_before_churn(
    usage: DataFrame, subscriptions: DataFrame, weeks: int = 16
) -> DataFrame:
    """Compute mean logins and active users of churned customers, by full weeks before their plan's end date."""
    churned = (
        get_latest_plan(subscriptions, "end_date", "status")
        .where(is_cancelled())
        .select("customer_id", "end_date")
    )
    weeks_before = count_full_periods(
        F.datediff("end_date", "event_date"), DAYS_PER_WEEK
    )
    return (
        join_parent(usage, churned, "customer_id")
        .where(weeks_before.between(0, weeks - 1))
        .groupBy(weeks_before.alias("weeks_before"))
        .agg(
            F.count_distinct("customer_id").alias("customers"),
            F.count("*").alias("readings"),
            F.avg("login_count").alias("avg_logins"),
            F.avg("active_users_count").alias("avg_active_users"),
        )
    )


def usage_after_cancellation(
    usage: DataFrame, subscriptions: DataFrame, as_of: date
) -> DataFrame:
    """Find customers whose latest plan was cancelled but who logged in after its end date, up to `as_of`.

    `unbilled_amount` is the plan's MRR times the number of 30-day periods after the end date with at least one login.
    """
    latest_plans = get_latest_plan(
        subscriptions, "plan_tier", "end_date", "mrr_amount", "status"
    )
    churned = latest_plans.where(is_cancelled()).select(
        "customer_id", "plan_tier", "end_date", "mrr_amount"
    )
    period_index = count_full_periods(
        F.datediff("event_date", "end_date") - 1, DAYS_PER_TENURE_MONTH
    )
    return (
        join_parent(
            usage.where((F.col("login_count") > 0) & (F.col("event_date") <= as_of)),
            churned,
            "customer_id",
        )
        .where(F.col("event_date") > F.col("end_date"))
        .groupBy(*churned.columns)
        .agg(
            F.max("event_date").alias("last_login_date"),
            F.sum("login_count").alias("logins"),
            F.count_distinct(period_index).alias("unbilled_months"),
        )
        .withColumn(
            "unbilled_amount",
            cast_money(F.col("unbilled_months") * F.col("mrr_amount")),
        )
    )


def silent_weeks(usage: DataFrame, subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Count weeks without a login in each customer's latest subscription: total, longest streak and trailing streak.

    Streaks are computed as gaps between active weeks, which avoids exploding to one row per week. Each customer's set
    of active days is bounded by the date range, and partial aggregation reduces readings to it before the shuffle.
    """
    active_days = (
        usage.where(
            (F.col("login_count") > 0)
            & (F.col("event_date") < as_of + timedelta(DAYS_PER_WEEK))
        )
        .groupBy("customer_id")
        .agg(F.collect_set("event_date").alias("days"))
    )
    total = F.col("total_weeks")
    active = F.col("active_weeks")
    week_numbers = F.transform(
        "days",
        lambda day: count_full_periods(F.datediff(day, "start_date"), DAYS_PER_WEEK),
    )
    weeks_in_range = F.filter(week_numbers, lambda week: (week >= 0) & (week < total))
    gaps = F.zip_with(
        F.array_prepend(active, -1),
        F.array_append(active, total),
        lambda prev, curr: curr - prev - 1,
    )
    return (
        compute_observed_weeks(subscriptions, as_of)
        .join(active_days, "customer_id", "left")
        .withColumn(
            "active_weeks",
            F.sort_array(F.array_distinct(F.coalesce(weeks_in_range, F.array()))),
        )
        .withColumn("silences", gaps)
        .select(
            "customer_id",
            total.cast("long").alias("total_weeks"),
            (total - F.size(active)).cast("long").alias("silent_weeks"),
            F.array_max("silences").cast("long").alias("longest_silence"),
            F.element_at("silences", -1).cast("long").alias("final_silence"),
        )
    )


def login_trend_fit(
    usage: DataFrame,
    customers: DataFrame,
    as_of: date,
    days: int = 112,
    min_dates: int = 4,
) -> DataFrame:
    """Fit a linear regression to each account's recent logins. Return the weekly slope and fitted value at `as_of`."""
    age_days = F.datediff(F.lit(as_of), "event_date")
    logins = F.col("login_count")
    week_offset = -age_days / DAYS_PER_WEEK
    return (
        usage.where(
            logins.isNotNull()
            & F.col("event_date").between(as_of - timedelta(days), as_of)
        )
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("readings"),
            F.regr_slope(logins, week_offset).alias("slope_per_week"),
            F.regr_intercept(logins, week_offset).alias("fitted_logins"),
            _count_distinct_with_bitmask(age_days, days).alias("dates"),
        )
        .where(F.col("dates") >= min_dates)
        .drop("dates")
        .join(customers, "customer_id", "left_semi")
    )


def active_customer_sketches(usage: DataFrame, customers: DataFrame) -> DataFrame:
    """Build an HLL sketch of customers with logins per month and feature. Sketches merge to any coarser grain."""
    return (
        drop_orphans(usage.where(F.col("login_count") > 0), customers, "customer_id")
        .groupBy(month_number("event_date").alias("month"), "feature_used")
        .agg(hll_sketch("customer_id").alias("sketch"))
        .withColumn("month", month_label("month"))
    )


def estimate_active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate active customers per month and feature, per month, per feature and overall by merging HLL sketches."""
    grains = F.array(*map(F.lit, ("month_feature", "month", "feature", "all")))
    return (
        sketches.cube("month", "feature_used")
        .agg(
            grains[F.grouping_id().cast("int")].alias("grain"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_customers"),
        )
        .select("grain", "month", "feature_used", "approx_customers")
    )


def find_heavy_hitters(usage: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find customer IDs, including unknown ones, that account for at least `min_share` of all readings.

    The first pass counts readings in a fixed number of hash buckets, and the second counts only the IDs in buckets
    that meet the threshold, of which there are at most 1 / `min_share`. A heavy hitter's bucket always meets the
    threshold, so there are no false negatives.
    """

    def meets_threshold(count_column: str) -> Column:
        return F.col(count_column) / F.col("total_readings") >= min_share

    bucket = F.pmod(
        F.hash("customer_id"), F.lit(round(_BUCKETS_PER_HEAVY_HITTER / min_share))
    )
    bucketed_ids = usage.select("customer_id").dropna().withColumn("bucket", bucket)
    bucket_counts = (
        bucketed_ids.groupBy("bucket")
        .count()
        .withColumn("total_readings", grand_total("count"))
    )
    return (
        bucketed_ids.join(
            F.broadcast(bucket_counts.where(meets_threshold("count"))), "bucket"
        )
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("approx_readings"),
            F.max("total_readings").alias("total_readings"),
        )
        .where(meets_threshold("approx_readings"))
    )


def _count_distinct_with_bitmask(value: Column, max_value: int) -> Column:
    """Count distinct integers from 0 to `max_value` using bitmasks, avoiding the extra shuffle of `count_distinct`."""
    bitmasks = []
    for offset in range(0, max_value + 1, _BITS_PER_WORD):
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), value - offset)
        bitmasks.append(
            F.bit_or(
                F.when(
                    value.between(offset, offset + _BITS_PER_WORD - 1), bit
                ).otherwise(0)
            )
        )
    return sum(F.bit_count(bitmask) for bitmask in bitmasks)
