"""Churn risk reports: the four risk signals, their history, and the value of retention actions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from recurra.business import DEFAULT_AS_OF_DATE
from recurra.dataset import Dataset
from recurra.operators import impact, outreach, payments, risk, risk_history


def at_risk_accounts(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Return the 50 highest-risk active subscriptions, based on usage decline, support issues and failed payments."""
    return risk.at_risk_accounts(Dataset(spark, data_dir).tables, as_of)


def usage_trend(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Return each account's mean logins for the last eight weeks and the preceding eight weeks."""
    data = Dataset(spark, data_dir)
    return risk.usage_trend(data.usage_events, data.customer_ids, as_of)


def ticket_signals(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Return each account's support ticket risk signals for the last 60 days."""
    data = Dataset(spark, data_dir)
    return risk.ticket_signals(data.support_tickets, data.customer_ids, as_of)


def failed_payments(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Return the accounts with a failed payment in the last 90 days."""
    data = Dataset(spark, data_dir)
    return risk.failed_payments(data.invoices, data.subscriptions, as_of)


def renewals_at_risk(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Return annual plans that renew in the next 90 days and whose account has a risk signal."""
    return risk.renewals_at_risk(Dataset(spark, data_dir).tables, as_of)


def risk_score_history(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Return the risk signals of every paying account for each of the last 52 weeks."""
    return risk_history.risk_score_history(Dataset(spark, data_dir).tables, as_of)


def risk_score_backtest(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Backtest the risk score against actual churn, including the recall at each outreach threshold."""
    return risk_history.risk_score_backtest(Dataset(spark, data_dir).tables, as_of)


def churn_training_set(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Build point-in-time features and outcome labels for every paying account at each month end."""
    return risk_history.churn_training_set(Dataset(spark, data_dir).tables, as_of)


def retention_action_impact(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Estimate the financial impact of more success managers, payment recovery, usage outreach and better support."""
    data = Dataset(spark, data_dir)
    recoveries = payments.failed_payment_recovery(
        data.booked_invoices, data.raw("payment_attempts"), as_of
    )
    return impact.retention_action_impact(data.tables, recoveries, as_of)


def outreach_follow_through(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Return each period with two or more risk signals, with its outreach status, response time and outcome."""
    data = Dataset(spark, data_dir)
    return outreach.outreach_follow_through(
        data.tables, data.raw("retention_actions"), as_of
    )


def outreach_by_manager(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Summarize the response rate, response time and outcomes of at-risk accounts per customer success manager."""
    return outreach.outreach_by_manager(outreach_follow_through(spark, data_dir, as_of))
