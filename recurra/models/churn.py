"""Churn models trained on the output of `risk_history.churn_training_set`."""

from dataclasses import dataclass
from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recurra.business import PLAN_TIERS
from recurra.functions.numbers import ratio
from recurra.models import logistic
from recurra.models.logistic import LogisticModel, indicator, quantize
from recurra.operators.risk_history import CHURN_HORIZON_DAYS
from recurra.operators.signals import RiskRules
from recurra.primitives.frames import create_literal_df

# Prevents floating-point error in the means from pushing a drop of exactly 30% over the threshold.
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class ChurnForecast:
    """A fitted model, its predictions for the held-out months, and its metrics alongside the four-flag baseline's."""

    model: LogisticModel
    predictions: DataFrame
    quality: DataFrame


def warning_flag_features(rules: RiskRules = RiskRules()) -> dict[str, Column]:
    """Return the four warning flags as 0/1 indicators, computed from unrounded features."""
    usage_threshold = float(rules.usage_ratio) * F.col("prior_logins") - _TOLERANCE
    return {
        "usage_drop": indicator(F.col("recent_logins") < usage_threshold),
        "urgent_tickets": indicator(
            F.col("high_priority_tickets") >= rules.urgent_tickets
        ),
        "low_csat": indicator(F.col("avg_csat") < rules.low_csat),
        "failed_payment": indicator(F.col("failed_invoices") > 0),
    }


def churn_features() -> dict[str, Column]:
    """Return the churn model's features: warning flags, their severity, and account attributes."""
    return {
        **warning_flag_features(),
        "usage_decline": quantize(
            1 - ratio("recent_logins", "prior_logins"), step=0.05, lowest=0, highest=0.5
        ),
        "no_recent_usage": indicator(F.col("recent_logins").isNull()),
        "no_prior_usage": indicator(F.col("prior_logins").isNull()),
        "urgent_ticket_count": F.least("high_priority_tickets", F.lit(4)),
        "dissatisfaction": quantize(
            4 - F.col("avg_csat"), step=0.5, lowest=0, highest=3
        ),
        "repeated_failures": indicator(F.col("failed_invoices") > 1),
        "managed": indicator(F.col("has_csm")),
        **{
            f"on_{tier.lower()}": indicator(F.col("plan_tier") == tier)
            for tier in PLAN_TIERS
        },
    }


def predict_churn(training_set: DataFrame, test_from: date) -> ChurnForecast:
    """Predict churn for cutoffs on or after `test_from`, training only on cutoffs whose label was known by then."""
    is_label_known = F.col("cutoff_date") <= test_from - timedelta(CHURN_HORIZON_DAYS)
    model = logistic.fit_logistic(
        training_set.where(is_label_known), churn_features(), "churned"
    )

    test_set = training_set.where(F.col("cutoff_date") >= test_from)
    test_set = test_set.withColumn("churn_probability", model.probability())
    scores = {
        "model": F.col("churn_probability"),
        "four_flag_rule": sum(warning_flag_features().values()),
    }
    return ChurnForecast(
        model,
        predictions=test_set.select(
            "cutoff_date", "customer_id", "churned", "churn_probability"
        ),
        quality=logistic.evaluate_scores(test_set, "churned", scores),
    )


def churn_flag_weights(
    training_set: DataFrame, l2_penalty: float = 0.0005, rules: RiskRules = RiskRules()
) -> DataFrame:
    """Return the churn odds ratio of each warning flag, from a ridge logistic regression on the four flags.

    Spark aggregates the rows into a contingency table of at most 32 cells, whose counts determine the fit exactly.
    """
    spark = training_set.sparkSession
    flags = warning_flag_features(rules)
    terms = ["intercept", *flags]
    cells = logistic.build_contingency_table(training_set, flags, "churned").collect()

    weights = []
    if cells:
        design = np.array([[1, *(cell[flag] for flag in flags)] for cell in cells])
        labels = np.array([cell.label for cell in cells])
        counts = np.array([cell.rows for cell in cells])
        coefficients = logistic.fit_ridge_logistic(design, labels, counts, l2_penalty)
        weights = list(
            zip(
                terms,
                coefficients.tolist(),
                np.exp(coefficients).tolist(),
                (counts @ design).tolist(),
            )
        )
    return create_literal_df(
        spark,
        weights,
        "term string, coefficient double, odds_ratio double, term_rows bigint",
    )
