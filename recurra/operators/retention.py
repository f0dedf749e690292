"""Revenue retention, cohort and MRR movement reports, based on one plan per customer at each month end.

The shared input is `build_revenue_runs`, which returns one row per run of consecutive months with unchanged MRR.
Where possible, reports use the runs directly to avoid exploding to one row per customer and month.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recurra.business import PLAN_TIERS, is_active
from recurra.functions.dates import (
    month_label,
    month_number,
    month_start,
    quarter_label,
)
from recurra.functions.numbers import (
    cast_money,
    sum_money_or_zero,
    coalesce_zero,
    percent,
    ratio,
)
from recurra.operators.lifecycle import PLAN_ORDER
from recurra.primitives.frames import union_by_name
from recurra.primitives.groups import last_per_key
from recurra.primitives.months import running_balance, aggregate_monthly_changes
from recurra.primitives.ordering import OrderedGroups
from recurra.session import materialize

# Month-end customer states: a currently offered tier, any other paid plan, or not paying.
OTHER, INACTIVE = "Other", "Inactive"
PLAN_STATES = (*PLAN_TIERS, OTHER, INACTIVE)


def build_revenue_runs(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Split each customer's history into runs with the same month-end plan, `first_month` through `last_month`.

    The month-end plan is the most recently started one. If it has ended, the run has a null plan and an `mrr`
    of 0. Runs cover every month from the customer's first start date through `as_of`, which is treated as the
    final month end. Plans are deduplicated to one per customer and month before the window is applied, which
    bounds the window partition size even for very large customers.
    """
    plans = subscriptions.where(F.col("start_date") <= as_of).select(
        "customer_id",
        *PLAN_ORDER,
        "plan_tier",
        cast_money(coalesce_zero("mrr_amount")).alias("mrr"),
        month_number("start_date").alias("start_month"),
        F.when(F.col("end_date") <= as_of, month_number("end_date")).alias("end_month"),
    )
    next_start_month = F.lead("start_month").over(
        Window.partitionBy("customer_id").orderBy("start_month")
    )
    month_end_plans = last_per_key(
        plans, ["customer_id", "start_month"], PLAN_ORDER
    ).withColumn(
        "replaced_month", F.coalesce(next_start_month, month_number(as_of) + 1)
    )

    def build_run(is_effective: bool, start: Column, end_exclusive: Column) -> Column:
        return F.struct(
            F.lit(is_effective).alias("in_force"),
            start.alias("first_month"),
            (end_exclusive - 1).alias("last_month"),
        )

    effective_end = F.least("end_month", "replaced_month")
    runs = F.array(
        build_run(True, F.col("start_month"), effective_end),
        build_run(False, effective_end, F.col("replaced_month")),
    )
    is_effective = F.col("in_force")
    return (
        month_end_plans.select("*", F.inline(runs))
        .where(F.col("first_month") <= F.col("last_month"))
        .select(
            "customer_id",
            "first_month",
            "last_month",
            F.when(is_effective, F.col("subscription_id")).alias("subscription_id"),
            F.when(is_effective, F.col("plan_tier")).alias("plan_tier"),
            F.when(is_effective, F.col("mrr")).otherwise(0).alias("mrr"),
        )
    )


def customer_month_mrr(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Return each customer's plan and MRR at every month end, without gaps."""
    return explode_run_months(build_revenue_runs(subscriptions, as_of)).select(
        "customer_id",
        month_label("month_no").alias("month"),
        "subscription_id",
        "plan_tier",
        "mrr",
    )


def build_mrr_bridge(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Reconcile each month's opening MRR to its closing MRR by movement type. The bridge balances to the cent."""
    customer_window = Window.partitionBy("customer_id").orderBy("first_month")
    runs = build_revenue_runs(subscriptions, as_of).withColumns(
        {
            "before": coalesce_zero(F.lag("mrr").over(customer_window)),
            "paid_earlier": coalesce_zero(
                F.max("mrr").over(
                    customer_window.rowsBetween(Window.unboundedPreceding, -1)
                )
            )
            > 0,
        }
    )
    current_mrr = F.col("mrr")
    previous_mrr = F.col("before")
    has_paid_before = F.col("paid_earlier")
    movements = {
        "new_mrr": F.when(~has_paid_before, current_mrr),
        "reactivation_mrr": F.when(has_paid_before & (previous_mrr == 0), current_mrr),
        "expansion_mrr": F.when(
            (previous_mrr > 0) & (current_mrr > previous_mrr),
            current_mrr - previous_mrr,
        ),
        "contraction_mrr": F.when(
            (current_mrr > 0) & (current_mrr < previous_mrr), previous_mrr - current_mrr
        ),
        "churned_mrr": F.when(current_mrr == 0, previous_mrr),
    }
    changes = runs.select(
        F.col("first_month").alias("month_no"),
        (current_mrr - previous_mrr).alias("net"),
        *(amount.alias(name) for name, amount in movements.items()),
    )
    closing_mrr = running_balance("net", [])
    return aggregate_monthly_changes(changes, [], as_of).select(
        month_label("month_no").alias("month"),
        cast_money(closing_mrr - F.col("net")).alias("opening_mrr"),
        *(cast_money(name).alias(name) for name in movements),
        cast_money(closing_mrr).alias("closing_mrr"),
    )


def net_revenue_retention(
    subscriptions: DataFrame, as_of: date, months: int = 12
) -> DataFrame:
    """Compute monthly NRR: current MRR as a percentage of base MRR, for customers who were paying `months` earlier."""
    return (
        _filter_previously_paying(
            explode_run_months(build_revenue_runs(subscriptions, as_of)), months
        )
        .groupBy("month_no")
        .agg(
            F.count("*").alias("base_customers"),
            sum_money_or_zero("before").alias("base_mrr"),
            sum_money_or_zero("mrr").alias("current_mrr"),
        )
        .withColumn("nrr_pct", percent("current_mrr", "base_mrr"))
        .transform(_with_period_label, "month", month_label("month_no"))
    )


def gross_revenue_retention(
    subscriptions: DataFrame, as_of: date, months: int = 12
) -> DataFrame:
    """Compute monthly GRR, capping each customer at their base MRR and splitting losses into churn and contraction."""
    lost_to_contraction = (
        F.col("base_mrr") - F.col("retained_mrr") - F.col("lost_to_churn")
    )
    return (
        _filter_previously_paying(
            explode_run_months(build_revenue_runs(subscriptions, as_of)), months
        )
        .groupBy("month_no")
        .agg(
            sum_money_or_zero("before").alias("base_mrr"),
            sum_money_or_zero(F.least("before", "mrr")).alias("retained_mrr"),
            sum_money_or_zero("before", where=F.col("mrr") == 0).alias("lost_to_churn"),
        )
        .withColumn("lost_to_contraction", cast_money(lost_to_contraction))
        .withColumn("grr_pct", percent("retained_mrr", "base_mrr"))
        .transform(_with_period_label, "month", month_label("month_no"))
    )


def nrr_change_drivers(
    customers: DataFrame,
    subscriptions: DataFrame,
    as_of: date,
    months_apart: int = 18,
    by: Sequence[str] = (
        "industry",
        "country",
        "company_size_band",
        "acquisition_channel",
    ),
) -> DataFrame:
    """Decompose the change in 12-month NRR over the last `months_apart` months by segment, for each dimension in `by`.

    A segment's churn, contraction and expansion effects are the changes in its own rates at its current weight.
    Its mix effect is the change in its weight at its earlier rates. Within each dimension, the effects sum to the total
    change in percentage points. The result is empty unless both months had paying customers a year earlier.
    """

    def sum_mrr_at(months_ago: int) -> Column:
        month = month_number(as_of) - months_ago
        return sum_money_or_zero(
            "mrr", where=month.between(F.col("first_month"), F.col("last_month"))
        )

    periods = {"earlier": months_apart, "later": 0}
    movement_types = ("churn", "contraction", "expansion")
    measures = {}
    for period, months_ago in periods.items():
        base_mrr = sum_mrr_at(months_ago + 12)
        end_mrr = sum_mrr_at(months_ago)
        measures[f"{period}_base"] = base_mrr
        for movement, condition in zip(
            movement_types,
            (
                end_mrr == 0,
                (end_mrr > 0) & (end_mrr < base_mrr),
                (base_mrr > 0) & (end_mrr > base_mrr),
            ),
        ):
            measures[f"{period}_{movement}"] = F.when(
                condition, end_mrr - base_mrr
            ).otherwise(0)

    runs_by_customer = build_revenue_runs(subscriptions, as_of).groupBy("customer_id")
    segments = materialize(
        runs_by_customer.agg(*(amount.alias(name) for name, amount in measures.items()))
        .where((F.col("earlier_base") > 0) | (F.col("later_base") > 0))
        .join(customers, "customer_id")
        .unpivot(list(measures), list(by), "segment_kind", "segment")
        .groupBy("segment_kind", "segment")
        .agg(*(sum_money_or_zero(name).alias(name) for name in measures))
    )
    totals = segments.groupBy("segment_kind").agg(
        *(F.sum(f"{period}_base").alias(period) for period in periods)
    )
    earlier_share, later_share = (ratio(f"{period}_base", period) for period in periods)

    def compute_rate(period: str, movement: str) -> Column:
        return coalesce_zero(percent(f"{period}_{movement}", f"{period}_base"))

    return segments.join(
        F.broadcast(totals.where("earlier > 0 AND later > 0")), "segment_kind"
    ).select(
        "segment_kind",
        "segment",
        earlier_share.alias("earlier_share"),
        later_share.alias("later_share"),
        *(
            (
                later_share
                * (compute_rate("later", movement) - compute_rate("earlier", movement))
            ).alias(f"{movement}_effect")
            for movement in movement_types
        ),
        (
            (later_share - earlier_share)
            * sum(compute_rate("earlier", movement) for movement in movement_types)
        ).alias("mix_effect"),
    )


def quarterly_retention_by_channel(
    customers: DataFrame, subscriptions: DataFrame, as_of: date
) -> DataFrame:
    """Compute logo retention, NRR and GRR between consecutive quarter ends, by acquisition channel."""
    runs = with_acquisition_channel(build_revenue_runs(subscriptions, as_of), customers)
    quarter_ends = explode_run_months(runs).where(
        F.month(month_start("month_no")).isin(3, 6, 9, 12)
    )
    return (
        _filter_previously_paying(quarter_ends, 1)
        .groupBy("month_no", "acquisition_channel")
        .agg(
            F.count("*").alias("base_customers"),
            sum_money_or_zero("before").alias("base_mrr"),
            percent(F.count_if(F.col("mrr") > 0), F.count("*")).alias(
                "logo_retention_pct"
            ),
            percent(F.sum("mrr"), F.sum("before")).alias("nrr_pct"),
            percent(F.sum(F.least("before", "mrr")), F.sum("before")).alias("grr_pct"),
        )
        .transform(_with_period_label, "quarter", quarter_label("month_no"))
    )


def cohort_retention(
    customers: DataFrame, subscriptions: DataFrame, as_of: date
) -> DataFrame:
    """Return the paying customer count and MRR for each monthly signup cohort, by months since signup."""
    customer_cohorts = customers.select(
        "customer_id", month_number("signup_date").alias("cohort")
    )
    signups = customer_cohorts.select(
        "cohort", F.col("cohort").alias("month_no"), F.lit(1).alias("members")
    )

    def build_delta(month: Column, sign: int) -> Column:
        effective_month = F.greatest(month, "cohort")
        return F.struct(
            effective_month.alias("month_no"),
            F.lit(sign).alias("payers"),
            (F.col("mrr") * sign).alias("mrr"),
        )

    revenue_deltas = (
        build_revenue_runs(subscriptions, as_of)
        .where(F.col("mrr") > 0)
        .join(customer_cohorts, "customer_id")
        .select(
            "cohort",
            F.inline(
                F.array(
                    build_delta(F.col("first_month"), 1),
                    build_delta(F.col("last_month") + 1, -1),
                )
            ),
        )
    )
    cohort_size = running_balance("members", ["cohort"])
    retained_count = running_balance("payers", ["cohort"])
    return aggregate_monthly_changes(
        union_by_name(signups, revenue_deltas), ["cohort"], as_of
    ).select(
        month_label("cohort").alias("cohort_month"),
        (F.col("month_no") - F.col("cohort")).alias("months_since_signup"),
        cohort_size.alias("cohort_size"),
        retained_count.alias("retained_customers"),
        percent(retained_count, cohort_size).alias("retention_pct"),
        cast_money(running_balance("mrr", ["cohort"])).alias("mrr"),
    )


def build_state_runs(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Return each revenue run's `state`, MRR and length in `months`, along with the next run's state and MRR.

    A customer's last run represents their current state and has a null `next_state`.
    """
    tier = F.col("plan_tier")
    state = (
        F.when(F.col("mrr") == 0, INACTIVE)
        .when(tier.isin(*PLAN_TIERS), tier)
        .otherwise(OTHER)
    )
    customer_window = Window.partitionBy("customer_id").orderBy("first_month")
    return build_revenue_runs(subscriptions, as_of).select(
        "customer_id",
        "mrr",
        state.alias("state"),
        (F.col("last_month") - F.col("first_month") + 1).alias("months"),
        F.lead(state).over(customer_window).alias("next_state"),
        F.lead("mrr").over(customer_window).alias("next_mrr"),
    )


def plan_migration(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Compute state transition counts and probabilities between consecutive month ends, including self-transitions."""

    def build_transition(to_state_col: str, count: Column, to_mrr_col: str) -> Column:
        mrr_change = F.col(to_mrr_col) - F.col("mrr")
        return F.struct(
            F.col(to_state_col).alias("to_state"),
            count.alias("moves"),
            mrr_change.alias("mrr_change"),
        )

    transitions = F.array(
        build_transition("state", F.col("months") - 1, "mrr"),
        build_transition("next_state", F.lit(1), "next_mrr"),
    )
    return (
        build_state_runs(subscriptions, as_of)
        .select(F.col("state").alias("from_state"), F.inline(transitions))
        .where(F.col("to_state").isNotNull() & (F.col("moves") > 0))
        .groupBy("from_state", "to_state")
        .agg(
            F.sum("moves").alias("moves"),
            sum_money_or_zero("mrr_change").alias("mrr_change"),
        )
        .withColumn(
            "probability",
            ratio("moves", F.sum("moves").over(Window.partitionBy("from_state"))),
        )
    )


def revenue_concentration(subscriptions: DataFrame) -> DataFrame:
    """Rank all active customers by MRR and compute their cumulative share of total MRR."""
    customer_mrr = (
        subscriptions.where(is_active())
        .groupBy("customer_id")
        .agg(sum_money_or_zero("mrr_amount").alias("mrr"))
    )
    ranking = OrderedGroups.of(customer_mrr, [], [F.desc("mrr"), "customer_id"])
    total_mrr = ranking.rows().agg(F.sum("mrr")).scalar()
    return (
        ranking.with_running_totals(revenue_rank=F.lit(1), cumulative_mrr=F.col("mrr"))
        .rows()
        .withColumn("cumulative_mrr", cast_money("cumulative_mrr"))
        .withColumn("cumulative_pct", percent("cumulative_mrr", total_mrr))
    )


def with_acquisition_channel(runs: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the customer's `acquisition_channel` to each run."""
    return runs.join(
        customers.select("customer_id", "acquisition_channel"), "customer_id"
    )


def explode_run_months(runs: DataFrame) -> DataFrame:
    """Explode each run into one row per `month_no`."""
    return runs.withColumn(
        "month_no", F.explode(F.sequence("first_month", "last_month"))
    )


def _filter_previously_paying(months: DataFrame, lag_periods: int) -> DataFrame:
    """Keep rows where the customer had positive MRR `lag_periods` rows earlier, adding that amount as `before`."""
    previous_mrr = F.lag("mrr", lag_periods).over(
        Window.partitionBy("customer_id").orderBy("month_no")
    )
    return months.withColumn("before", previous_mrr).where(F.col("before") > 0)


def _with_period_label(report: DataFrame, name: str, label: Column) -> DataFrame:
    return report.select(label.alias(name), "*").drop("month_no")
