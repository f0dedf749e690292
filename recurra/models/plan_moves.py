"""Markov chain model of monthly transitions between the five plan states, with forecasts and lifetime values.

Spark aggregates all customer histories into one 5 x 5 transition matrix per group. Matrix operations are
column expressions on that group's row, so any number of groups is processed in parallel.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recurra.functions.numbers import ratio
from recurra.operators.retention import (
    PLAN_STATES,
    build_state_runs,
    with_acquisition_channel,
)

_STATE_INDICES = range(len(PLAN_STATES))


def fit_markov_chain(
    state_runs: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate `build_state_runs` output to one row per group, with a `states` array in `PLAN_STATES` order.

    Each element holds the state's `customer_months`, its `mean_mrr` over those months, its current customer count
    (`present`) and its transition probabilities (`moves`). A state with no observed transitions, including
    self-transitions, is treated as absorbing.
    """
    state = F.col("state")
    self_transitions = F.sum(F.col("months") - 1)

    def transition_probability(to_state: str) -> Column:
        transitions = F.count_if(F.col("next_state") == to_state) + F.when(
            state == to_state, self_transitions
        ).otherwise(0)
        return F.coalesce(
            ratio(transitions, self_transitions + F.count("next_state")),
            (state == to_state).cast("double"),
        )

    observed_stats = _entry(
        F.sum("months"),
        ratio(F.sum(F.col("mrr") * F.col("months")), F.sum("months")),
        F.count_if(F.col("next_state").isNull()),
        F.array(*map(transition_probability, PLAN_STATES)),
    )

    def get_state_stats(name: str) -> Column:
        default_stats = _entry(
            F.lit(0),
            F.lit(0.0),
            F.lit(0),
            F.lit([float(to_state == name) for to_state in PLAN_STATES]),
        )
        return F.coalesce(
            F.first(F.when(state == name, F.col("entry")), ignorenulls=True),
            default_stats,
        )

    per_state = state_runs.groupBy(*group_cols, "state").agg(
        observed_stats.alias("entry")
    )
    return per_state.groupBy(*group_cols).agg(
        F.array(*map(get_state_stats, PLAN_STATES)).alias("states")
    )


def plan_mix_forecast(
    subscriptions: DataFrame, as_of: date, months: int = 24
) -> DataFrame:
    """Forecast customers and MRR per state for each of the next `months` months, assuming no new customers."""
    states = F.col("states")

    def apply_transition(mix: Column, _: Column) -> Column:
        return F.transform(
            mix,
            lambda _, j: sum(mix[i] * states[i]["moves"][j] for i in _STATE_INDICES),
        )

    mix = F.aggregate(
        F.array_repeat(F.lit(0), "months_ahead"),
        states["present"].cast("array<double>"),
        apply_transition,
    )
    state_index = F.col("place")
    return (
        fit_markov_chain(build_state_runs(subscriptions, as_of))
        .withColumn("months_ahead", F.explode(F.sequence(F.lit(0), F.lit(months))))
        .select("*", F.posexplode(mix).alias("place", "expected_customers"))
        .select(
            "months_ahead",
            F.lit(list(PLAN_STATES))[state_index].alias("state"),
            "expected_customers",
            (F.col("expected_customers") * states[state_index]["mean_mrr"]).alias(
                "expected_mrr"
            ),
        )
    )


def lifetime_value_by_tier(
    customers: DataFrame,
    subscriptions: DataFrame,
    as_of: date,
    monthly_discount: float = 0.99,
) -> DataFrame:
    """Compute a customer's discounted future revenue by state and channel, including plan changes and reactivations.

    The values solve `value = mean_mrr + monthly_discount * dot(moves, value)`.
    """

    def build_equation(state_stats: Column, i: Column) -> Column:
        coefficients = (
            (i == j).cast("int") - monthly_discount * state_stats["moves"][j]
            for j in _STATE_INDICES
        )
        return F.array(*coefficients, state_stats["mean_mrr"])

    state_index = F.col("place")
    return (
        fit_markov_chain(
            with_acquisition_channel(build_state_runs(subscriptions, as_of), customers),
            ["acquisition_channel"],
        )
        .withColumn(
            "values", _solve_linear_system(F.transform("states", build_equation))
        )
        .select("*", F.posexplode("states").alias("place", "entry"))
        .where(F.col("entry.customer_months") > 0)
        .select(
            "acquisition_channel",
            F.lit(list(PLAN_STATES))[state_index].alias("state"),
            "entry.customer_months",
            "entry.mean_mrr",
            F.col("values")[state_index].alias("lifetime_value"),
        )
    )


def _entry(
    customer_months: Column,
    mean_mrr: Column,
    current_customers: Column,
    transition_probs: Column,
) -> Column:
    return F.struct(
        customer_months.alias("customer_months"),
        mean_mrr.alias("mean_mrr"),
        current_customers.alias("present"),
        transition_probs.alias("moves"),
    )


def _solve_linear_system(augmented_matrix: Column) -> Column:
    """Solve a linear system by Gauss-Jordan elimination. The last element of each row is its right-hand side.

    Discounting makes the matrix diagonally dominant, so no row swaps are needed.
    """

    def eliminate_column(matrix: Column, pivot: Column) -> Column:
        def reduce_row(row: Column, row_index: Column) -> Column:
            factor = F.when(row_index == pivot, 0).otherwise(
                row[pivot] / matrix[pivot][pivot]
            )
            return F.zip_with(
                row,
                matrix[pivot],
                lambda value, pivot_value: value - factor * pivot_value,
            )

        return F.transform(matrix, reduce_row)

    reduced_matrix = F.aggregate(
        F.lit(list(_STATE_INDICES)), augmented_matrix, eliminate_column
    )
    return F.transform(
        reduced_matrix, lambda row, row_index: F.element_at(row, -1) / row[row_index]
    )
