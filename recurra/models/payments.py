"""Payment failure prediction, using only data available before a charge is attempted."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recurra.business import PLAN_TIERS, is_failed
from recurra.functions.numbers import coalesce_false
from recurra.models.logistic import fit_logistic, indicator, quantize

# Pseudo-counts that smooth a subscription's failure rate, so that a short history has little effect on it.
# The fit rescales the resulting feature, so they don't need to match the true rate.
_PRIOR_FAILURES, _PRIOR_SUCCESSES = 1, 12


def build_payment_examples(invoices: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Return one row per subscription and invoice date, with the `failed` label and prior payment history."""
    history_window = Window.partitionBy("subscription_id").orderBy("invoice_date")
    prior_days_window = history_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        invoices.groupBy("subscription_id", "invoice_date")
        .agg(coalesce_false(F.max(is_failed())).alias("failed"))
        .withColumns(
            {
                "earlier_failures": F.count_if("failed").over(prior_days_window),
                "earlier_successes": F.count_if(~F.col("failed")).over(
                    prior_days_window
                ),
                "failed_last_time": F.lag("failed").over(history_window),
            }
        )
        .join(subscriptions.select("subscription_id", "plan_tier"), "subscription_id")
    )


def build_payment_features() -> dict[str, Column]:
    """Return features for the subscription's payment history and plan tier."""
    failure_odds = (F.col("earlier_failures") + _PRIOR_FAILURES) / (
        F.col("earlier_successes") + _PRIOR_SUCCESSES
    )
    return {
        "past_log_odds": quantize(F.log(failure_odds), step=0.1, lowest=-6, highest=3),
        "failure_count": F.least("earlier_failures", F.lit(8)),
        "last_charge_failed": indicator(F.col("failed_last_time")),
        **{
            f"on_{tier.lower()}": indicator(F.col("plan_tier") == tier)
            for tier in PLAN_TIERS
        },
    }


def predict_payment_failures(
    examples: DataFrame, test_from: date, test_through: date
) -> DataFrame:
    """Train on `build_payment_examples` rows before `test_from` and predict `failure_probability` for the test period."""
    model = fit_logistic(
        examples.where(F.col("invoice_date") < test_from),
        build_payment_features(),
        "failed",
    )
    return examples.where(
        F.col("invoice_date").between(test_from, test_through)
    ).select(
        "subscription_id",
        "invoice_date",
        "failed",
        model.probability().alias("failure_probability"),
    )
