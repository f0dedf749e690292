"""Forecasting and prediction queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from recurra.business import DEFAULT_AS_OF_DATE
from recurra.dataset import Dataset
from recurra.functions.dates import first_of_month
from recurra.models import churn, payments, plan_moves
from recurra.operators import risk_history
from recurra.session import materialize


def churn_flag_weights(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Estimate each risk flag's effect on the odds of churn, as an alternative to weighting the flags equally."""
    return churn.churn_flag_weights(
        risk_history.churn_training_set(Dataset(spark, data_dir).tables, as_of)
    )


def payment_failure_prediction(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Predict the failure probability of each charge in the last three months, training on earlier months."""
    data = Dataset(spark, data_dir)
    examples = materialize(
        payments.build_payment_examples(data.invoices, data.subscriptions)
    )
    return payments.predict_payment_failures(
        examples, test_from=first_of_month(as_of, -2), test_through=as_of
    )


def plan_mix_forecast(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Forecast the plan mix and revenue of current customers 24 months ahead from observed tier transitions."""
    return plan_moves.plan_mix_forecast(Dataset(spark, data_dir).subscriptions, as_of)


def lifetime_value_by_tier(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Estimate customer lifetime value per tier and channel, accounting for plan changes, churn and reactivation."""
    data = Dataset(spark, data_dir)
    return plan_moves.lifetime_value_by_tier(data.customers, data.subscriptions, as_of)
