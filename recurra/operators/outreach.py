"""Customer success outreach to at-risk accounts and its outcomes."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recurra.functions.dates import DAYS_PER_WEEK
from recurra.functions.numbers import coalesce_zero, percent
from recurra.operators.risk_history import risk_score_history, weekly_cutoffs
from recurra.operators.signals import RiskRules
from recurra.sources.tables import Tables


def outreach_follow_through(
    tables: Tables,
    actions: DataFrame,
    as_of: date,
    min_flags: int = 2,
    weeks: int = 52,
    rules: RiskRules = RiskRules(),
) -> DataFrame:
    """Return one row per risk episode: a run of consecutive weeks in which an account had at least `min_flags` flags.

    A week's contacts are those on its score date and the six days after. An episode is `open` if it extends to `as_of`,
    `cleared` if the account still had a plan a week after it, and otherwise `churned`. Actions are aggregated by week
    before the join to the scores, and each account's window partition has at most `weeks` rows.
    """
    score_date = F.date_sub(
        "action_date",
        F.pmod(F.datediff("action_date", F.lit(as_of)), F.lit(DAYS_PER_WEEK)),
    )
    weekly_contacts = (
        actions.where(
            F.col("action_date").between(weekly_cutoffs(as_of, weeks).first_day, as_of)
        )
        .groupBy("customer_id", score_date.alias("score_date"))
        .agg(
            F.count_distinct("action_date").alias("contact_days"),
            F.min("action_date").alias("first_contact"),
        )
    )

    customer_window = Window.partitionBy("customer_id").orderBy("score_date")
    has_next_week = (
        F.lead("score_date")
        .over(customer_window)
        .eqNullSafe(F.date_add("score_date", DAYS_PER_WEEK))
    )
    # Gaps and islands: subtracting one week per flagged row so far gives the same date for all weeks of an episode.
    episode_key = F.date_sub(
        "score_date", DAYS_PER_WEEK * F.row_number().over(customer_window)
    )
    closed_outcome = F.when(F.bool_and("week_follows"), "cleared").otherwise("churned")
    episodes = (
        risk_score_history(tables, as_of, weeks, rules)
        .withColumn("week_follows", has_next_week)
        .where(F.col("risk_flag_count") >= min_flags)
        .withColumn("spell", episode_key)
        .join(weekly_contacts, ["customer_id", "score_date"], "left")
        .groupBy("customer_id", "spell")
        .agg(
            F.min("score_date").alias("first_date"),
            F.max("score_date").alias("last_date"),
            F.count("*").alias("weeks"),
            coalesce_zero(F.sum("contact_days")).alias("contact_days"),
            F.datediff(F.min("first_contact"), F.min("score_date")).alias(
                "days_to_contact"
            ),
            F.when(F.max("score_date") == as_of, "open")
            .otherwise(closed_outcome)
            .alias("outcome"),
        )
    )
    return tables.customers.select("customer_id", "assigned_csm").join(
        episodes.drop("spell"), "customer_id"
    )


def outreach_by_manager(episodes: DataFrame) -> DataFrame:
    """Summarize risk episodes per manager: number contacted, time to contact, and churn with and without contact.

    Churn rates cover closed episodes only. Longer episodes have more time to receive a contact, so the two rates
    are descriptive and do not establish causation.
    """
    is_contacted = F.col("contact_days") > 0
    is_closed = F.col("outcome") != "open"

    def churn_pct(condition: Column) -> Column:
        return percent(
            F.count_if(condition & (F.col("outcome") == "churned")),
            F.count_if(condition & is_closed),
        )

    return episodes.groupBy("assigned_csm").agg(
        F.count("*").alias("spells"),
        F.count_if(is_contacted).alias("contacted"),
        F.count_if(~is_contacted & ~is_closed).alias("still_waiting"),
        F.avg("days_to_contact").alias("avg_days_to_contact"),
        churn_pct(is_contacted).alias("churn_pct_contacted"),
        churn_pct(~is_contacted).alias("churn_pct_not_contacted"),
    )
