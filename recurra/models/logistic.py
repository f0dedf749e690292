"""Logistic regression on low-cardinality features.

Rows with identical features and label are interchangeable, so they are first aggregated into a contingency table.
That is the only pass over the data; the cost of each optimiser iteration is then independent of the number of
input rows. The number of cells is bounded by the product of the feature cardinalities.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recurra.functions.numbers import coalesce_false, coalesce_zero, ratio
from recurra.session import materialize

# Maps feature names to non-null numeric expressions.
Features = Mapping[str, Column]

# Log-odds are clamped to this magnitude so that a probability is never exactly 0 or 1.
_MAX_LOG_ODDS = 20.0

_MAX_STEPS = 200_000
_CONVERGENCE_TOLERANCE = 1e-12


def indicator(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return coalesce_false(condition).cast("int")


def quantize(value: Column, step: float, lowest: float, highest: float) -> Column:
    """Clamp a value to a range and round it to a multiple of `step`, treating null as 0."""
    return (
        F.rint(
            F.greatest(F.least(coalesce_zero(value), F.lit(highest)), F.lit(lowest))
            / step
        )
        * step
    )


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression: an intercept and a weight for each feature."""

    features: Features
    intercept: float
    weights: Mapping[str, float]

    def probability(self) -> Column:
        """Return the predicted probability as a native column expression, strictly between 0 and 1."""
        log_odds = sum(
            (self.features[name] * weight for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )
        return 1 / (
            1
            + F.exp(
                -F.greatest(
                    F.least(log_odds, F.lit(_MAX_LOG_ODDS)), F.lit(-_MAX_LOG_ODDS)
                )
            )
        )


def build_contingency_table(
    df: DataFrame, features: Features, label_col: str
) -> DataFrame:
    """Return the row count (`rows`) for each combination of feature values and `label`."""
    columns = [feature.alias(name) for name, feature in features.items()]
    return df.groupBy(*columns, F.col(label_col).cast("int").alias("label")).agg(
        F.count("*").alias("rows")
    )


def fit_logistic(
    df: DataFrame, features: Features, label_col: str, reg_param: float = 1e-4
) -> LogisticModel:
    """Fit a model of the boolean `label_col`. Falls back to the smoothed base rate if either class is missing."""
    cells = materialize(build_contingency_table(df, features, label_col))
    class_counts = dict(cells.groupBy("label").sum("rows").collect())
    if len(class_counts) < 2:
        return LogisticModel(
            features,
            math.log((class_counts.get(1, 0) + 1) / (class_counts.get(0, 0) + 1)),
            {},
        )

    assembled = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(cells)
    model = LogisticRegression(weightCol="rows", regParam=reg_param).fit(assembled)
    return LogisticModel(
        features,
        model.intercept,
        dict(zip(features, map(float, model.coefficients.toArray()))),
    )


def fit_ridge_logistic(
    design: np.ndarray, labels: np.ndarray, counts: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Minimise the count-weighted mean logistic loss plus `l2_penalty` times the sum of squared coefficients.

    Unlike MLlib, this penalises the intercept column like any other. The second derivative of the loss is at most
    1/4, and Newton steps that use this bound always decrease the objective, so no line search is needed.
    """
    sample_weights = counts / counts.sum()
    hessian_bound = design.T @ (
        design * sample_weights[:, None]
    ) / 4 + 2 * l2_penalty * np.eye(design.shape[1])
    coefficients = np.zeros(design.shape[1])
    for _ in range(_MAX_STEPS):
        residuals = 1 / (1 + np.exp(-design @ coefficients)) - labels
        step = np.linalg.solve(
            hessian_bound,
            design.T @ (sample_weights * residuals) + 2 * l2_penalty * coefficients,
        )
        coefficients -= step
        if np.abs(step).max() < _CONVERGENCE_TOLERANCE:
            return coefficients
    raise ArithmeticError("The coefficients did not settle; use a larger penalty.")


def evaluate_scores(
    df: DataFrame, label_col: str, scores: Mapping[str, Column]
) -> DataFrame:
    """Return one row per `scorer` with its case count, positive rate, mean score and exact ROC AUC.

    Ties count as half. Rows are aggregated by distinct score, and low-cardinality features yield few distinct scores.
    """
    per_score = (
        df.unpivot(
            label_col,
            [score.cast("double").alias(name) for name, score in scores.items()],
            "scorer",
            "score",
        )
        .groupBy("scorer", "score")
        .agg(F.count("*").alias("cases"), F.count_if(label_col).alias("hits"))
        .withColumn("misses", (F.col("cases") - F.col("hits")).cast("double"))
    )
    negatives_below = (
        F.sum("misses").over(Window.partitionBy("scorer").orderBy("score"))
        - F.col("misses") / 2
    )
    return (
        per_score.withColumn("won_pairs", F.col("hits") * negatives_below)
        .groupBy("scorer")
        .agg(
            F.sum("cases").alias("cases"),
            ratio(F.sum("hits"), F.sum("cases")).alias("outcome_rate"),
            ratio(F.sum(F.col("score") * F.col("cases")), F.sum("cases")).alias(
                "mean_score"
            ),
            ratio(F.sum("won_pairs"), F.sum("hits") * F.sum("misses")).alias("roc_auc"),
        )
    )
