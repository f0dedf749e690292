"""Point-in-time risk signals and the subsequent churn outcome of each account.

Signals exclude data dated after their cutoff, so the results can be used to backtest and train a risk score.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recurra.functions.dates import (
    DAYS_PER_WEEK,
    first_of_month,
    index_range,
    month_number,
    month_start,
    count_full_periods,
)
from recurra.functions.numbers import (
    grand_total,
    cast_money,
    coalesce_zero,
    percent,
    ratio,
)
from recurra.operators import signals
from recurra.operators.lifecycle import build_effective_plan_periods
from recurra.operators.signals import RISK_FLAGS, RiskRules
from recurra.primitives.frames import union_by_name
from recurra.primitives.joins import join_parent
from recurra.primitives.partitions import repartition_by_keys, repartition_scan_by_keys
from recurra.sources.tables import Tables

# An account is labelled as churned if it has no plan in effect this many days after the cutoff.
CHURN_HORIZON_DAYS = 60

# Salt each account's daily activity across up to this many buckets, so that a burst doesn't skew a single task.
_SALT_BUCKETS_PER_DAY = 64

_MIN_DAYS_PER_MONTH = 28


@dataclass(frozen=True)
class CutoffSchedule:
    """A recurring schedule of consecutively indexed cutoff dates, from `first_day` through `last_day`.

    `next_number` maps a date to the index of the first cutoff on or after it, and `day_of` maps an index to its date.
    Cutoffs are at least `days_apart` days apart.
    """

    first_day: date
    last_day: date
    next_number: Callable[[Column], Column]
    day_of: Callable[[Column], Column]
    days_apart: int = 1

    @property
    def max_count(self) -> int:
        """Upper bound on the number of cutoffs."""
        return max((self.last_day - self.first_day).days // self.days_apart + 1, 0)

    def numbers_between(self, start_date: Column, end_date: Column) -> Column:
        """Return the indices of the cutoffs from `start_date` through `end_date`. A null `end_date` is open-ended."""
        end_exclusive = F.date_add(F.least(end_date, F.lit(self.last_day)), 1)
        return index_range(
            self.next_number(F.greatest(start_date, F.lit(self.first_day))),
            self.next_number(end_exclusive) - 1,
        )


def weekly_cutoffs(last_day: date, weeks: int) -> CutoffSchedule:
    """Build a schedule of `weeks` weekly cutoffs ending on `last_day`."""
    return CutoffSchedule(
        last_day - timedelta(weeks=weeks - 1),
        last_day,
        next_number=lambda day: -count_full_periods(
            F.datediff(F.lit(last_day), day), DAYS_PER_WEEK
        ),
        day_of=lambda index: F.date_add(F.lit(last_day), index * DAYS_PER_WEEK),
        days_apart=DAYS_PER_WEEK,
    )


def month_end_cutoffs(first_day: date, last_day: date) -> CutoffSchedule:
    """Build a schedule of the month ends from `first_day` through `last_day`."""
    return CutoffSchedule(
        first_day,
        last_day,
        next_number=month_number,
        day_of=lambda month: F.last_day(month_start(month)),
        days_apart=_MIN_DAYS_PER_MONTH,
    )


def build_account_snapshots(
    tables: Tables, cutoffs: CutoffSchedule, rules: RiskRules = RiskRules()
) -> DataFrame:
    """Return `signal_aggs`, `plan_start` and `churned` for each `cutoff_date` and customer with a plan in effect.

    Each input is modelled as a validity interval: activity is valid until it leaves its lookback window, and a plan
    while it is in effect. Intervals are pre-aggregated by day, so the date range bounds the rows one customer sends
    to a task. They are shuffled by customer once and only then exploded to the cutoffs they cover, so the exploded
    rows are never shuffled. Each task holds the aggregates for all cutoffs of its customers, which input file size
    predicts poorly. This function therefore triggers Spark jobs to count subscriptions, usage records and tickets,
    and scales the number of partitions with those counts.
    """
    usage = signals.get_recent_usage_activity(
        tables.usage_events, cutoffs.first_day, rules
    )
    tickets = signals.get_recent_ticket_activity(
        tables.support_tickets, cutoffs.first_day, rules
    )
    plan_count = tables.subscriptions.count()
    # Repartition first: plan selection starts with a sort, which would buffer a whole input split in the scan task.
    plans = build_effective_plan_periods(
        repartition_by_keys(tables.subscriptions, "subscription_id", groups=plan_count)
    )
    intervals = union_by_name(
        _build_daily_intervals(usage, 2 * rules.usage_days, cutoffs),
        _build_daily_intervals(tickets, rules.ticket_days, cutoffs),
        _build_failure_intervals(tables, plan_count, cutoffs.first_day, rules),
        _build_plan_intervals(plans, "plan_start", days_ahead=0),
        _build_plan_intervals(plans, "later_plan_start", days_ahead=CHURN_HORIZON_DAYS),
    )
    return (
        repartition_by_keys(
            intervals.where(_is_eligible_activity(cutoffs)),
            "customer_id",
            groups=plan_count * cutoffs.max_count,
        )
        .withColumn(
            "cutoff",
            F.explode(cutoffs.numbers_between(F.col("day"), F.col("last_day"))),
        )
        .withColumn("cutoff_date", cutoffs.day_of(F.col("cutoff")))
        .groupBy("cutoff_date", "customer_id")
        .agg(
            *signals.signal_aggs(F.col("cutoff_date"), rules),
            F.max("plan_start").alias("plan_start"),
            F.max("later_plan_start").isNull().alias("churned"),
        )
        .where(F.col("plan_start").isNotNull())
    )


def with_account_details(snapshots: DataFrame, tables: Tables) -> DataFrame:
    """Add the effective plan's `plan_tier` and `mrr`, and the account's `company_size_band` and `has_csm`."""
    details = build_effective_plan_periods(tables.subscriptions).join(
        tables.customers, "customer_id"
    )
    details = details.select(
        "customer_id",
        F.col("start_date").alias("plan_start"),
        "plan_tier",
        cast_money(coalesce_zero("mrr_amount")).alias("mrr"),
        "company_size_band",
        F.col("assigned_csm").isNotNull().alias("has_csm"),
    )
    # Every snapshot has a match, but a left join lets Spark eliminate the join when no detail columns are used.
    return snapshots.join(details, ["customer_id", "plan_start"], "left")


def risk_score_history(
    tables: Tables, as_of: date, weeks: int = 52, rules: RiskRules = RiskRules()
) -> DataFrame:
    """Return the four risk flags per account with a plan in effect, for each of the `weeks` weeks up to `as_of`."""
    scores = signals.with_risk_score(
        build_account_snapshots(tables, weekly_cutoffs(as_of, weeks), rules), rules
    )
    return scores.select(
        F.col("cutoff_date").alias("score_date"),
        "customer_id",
        *RISK_FLAGS,
        "risk_flag_count",
    )


def build_labelled_scores(
    tables: Tables, as_of: date, weeks: int = 52, rules: RiskRules = RiskRules()
) -> DataFrame:
    """Return the weekly scores that are old enough for the `churned` label to be known on `as_of`."""
    cutoffs = replace(
        weekly_cutoffs(as_of, weeks), last_day=as_of - timedelta(CHURN_HORIZON_DAYS)
    )
    return signals.with_risk_score(
        build_account_snapshots(tables, cutoffs, rules), rules
    )


def risk_score_backtest(
    tables: Tables, as_of: date, weeks: int = 52, rules: RiskRules = RiskRules()
) -> DataFrame:
    """Compute the 60-day churn rate per score, and the precision and recall of alerting at or above that score."""
    threshold_window = Window.orderBy(F.desc("risk_flag_count"))
    alert_count, true_positives = (
        F.sum(count_col).over(threshold_window)
        for count_col in ("observations", "churned")
    )
    return (
        build_labelled_scores(tables, as_of, weeks, rules)
        .groupBy("risk_flag_count")
        .agg(F.count("*").alias("observations"), F.count_if("churned").alias("churned"))
        .withColumns(
            {
                "churn_pct": percent("churned", "observations"),
                "precision_pct": percent(true_positives, alert_count),
                "recall_pct": percent(true_positives, grand_total("churned")),
            }
        )
    )


def churn_training_set(
    tables: Tables, as_of: date, months: int = 24, rules: RiskRules = RiskRules()
) -> DataFrame:
    """Return unrounded features and the churn label for every paying account, at each month end with a known label.

    Month ends are taken from the `months` calendar months up to `as_of`.
    """
    cutoffs = month_end_cutoffs(
        first_of_month(as_of, 1 - months), as_of - timedelta(CHURN_HORIZON_DAYS)
    )
    return with_account_details(
        build_account_snapshots(tables, cutoffs, rules), tables
    ).select(
        "cutoff_date",
        "customer_id",
        "plan_tier",
        "mrr",
        "has_csm",
        ratio("recent_login_total", "recent_readings").alias("recent_logins"),
        ratio("prior_login_total", "prior_readings").alias("prior_logins"),
        "high_priority_tickets",
        ratio("csat_total", "tickets_last_60d").alias("avg_csat"),
        F.col("failures").alias("failed_invoices"),
        "churned",
    )


def _is_eligible_activity(cutoffs: CutoffSchedule) -> Column:
    return F.col("customer_id").isNotNull() & (F.col("day") <= cutoffs.last_day)


def _build_daily_intervals(
    activity: DataFrame, window_days: int, cutoffs: CutoffSchedule
) -> DataFrame:
    """Sum by day after shuffling: most groups have a row or two, so map-side aggregation would buffer a whole split."""
    metric_cols = [
        name for name in activity.columns if name not in ("customer_id", "day")
    ]
    salted_df = activity.where(_is_eligible_activity(cutoffs)).withColumn(
        "piece", F.spark_partition_id() % _SALT_BUCKETS_PER_DAY
    )
    group_keys = ("customer_id", "day", "piece")
    repartitioned_df = repartition_scan_by_keys(
        salted_df, *group_keys, groups=activity.count()
    )
    daily_totals = repartitioned_df.groupBy(*group_keys).agg(
        *(F.sum(name).alias(name) for name in metric_cols)
    )
    return daily_totals.drop("piece").withColumn(
        "last_day", F.date_add("day", window_days)
    )


def _build_failure_intervals(
    tables: Tables, plan_count: int, first_day: date, rules: RiskRules
) -> DataFrame:
    """Count each failed invoice ID once: if an ID has multiple dates, each interval ends before the next starts."""
    failed_invoices = signals.get_recent_failures(tables.invoices, first_day, rules)
    failure_days = failed_invoices.select(
        "invoice_id", "subscription_id", F.col("invoice_date").alias("day")
    ).distinct()
    customer_lookup = tables.subscriptions.select("subscription_id", "customer_id")
    next_failure_day = F.lead("day").over(
        Window.partitionBy("customer_id", "invoice_id").orderBy("day")
    )
    return (
        join_parent(
            failure_days, customer_lookup, "subscription_id", parent_rows=plan_count
        )
        .select("customer_id", "invoice_id", "day")
        .distinct()
        .withColumn(
            "last_day",
            F.least(
                F.date_add("day", rules.payment_days), F.date_sub(next_failure_day, 1)
            ),
        )
        .groupBy("customer_id", "day", "last_day")
        .agg(F.count("*").alias("failures"))
    )


def _build_plan_intervals(
    plans: DataFrame, plan_start_col: str, days_ahead: int
) -> DataFrame:
    """Return each plan's effective interval shifted back `days_ahead` days, with its start date in `plan_start_col`."""
    return plans.select(
        "customer_id",
        F.date_sub("start_date", days_ahead).alias("day"),
        F.date_sub("in_force_until", days_ahead + 1).alias("last_day"),
        F.col("start_date").alias(plan_start_col),
    )
