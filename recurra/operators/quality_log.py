"""The evidence trail of cleaning: how many rows each of its 17 checks touched."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recurra.business import MAX_CSAT, MIN_CSAT, UNKNOWN_INDUSTRY, UNSPECIFIED_FEATURE
from recurra.functions.numbers import coalesce_zero
from recurra.functions.text import normalize_label
from recurra.operators import cleaning, rules
from recurra.primitives.frames import union_by_name
from recurra.primitives.joins import drop_orphans
from recurra.primitives.median import exact_median
from recurra.sources.tables import Tables


@dataclass(frozen=True)
class QualityCheck:
    """A check reported as one log row. `counter` names its column in the table's issue counts."""

    table: str
    counter: str
    issue: str
    action: str


# Listed in the order cleaning applies them. Each check only counts rows that earlier checks did not drop.
QUALITY_CHECKS = (
    QualityCheck(
        "customers", "repeats", "Repeated customer_id", "Kept the earliest line"
    ),
    QualityCheck(
        "customers",
        "spellings",
        "Extra spellings of industry names",
        "Stripped and title-cased",
    ),
    QualityCheck(
        "customers", "no_industry", "No industry", f"Set to '{UNKNOWN_INDUSTRY}'"
    ),
    QualityCheck("subscriptions", "orphans", "Unknown customer", "Dropped"),
    QualityCheck(
        "subscriptions",
        "ends_early",
        "Ends before it starts",
        "Moved end_date to start_date",
    ),
    QualityCheck(
        "subscriptions",
        "active_with_end",
        "Active but has an end_date",
        "Queued for manual review",
    ),
    QualityCheck(
        "subscriptions", "negative_price", "Negative mrr_amount", "Removed the sign"
    ),
    QualityCheck("invoices", "copies", "Exact copy of another row", "Kept one of each"),
    QualityCheck("invoices", "orphans", "Unknown subscription", "Dropped"),
    QualityCheck(
        "invoices", "dollar_sign", "Currency symbol in amount_due", "Parsed as money"
    ),
    QualityCheck(
        "invoices", "overpaid", "Paid more than was due", "Queued for manual review"
    ),
    QualityCheck("usage_events", "orphans", "Unknown customer", "Dropped"),
    QualityCheck(
        "usage_events",
        "no_feature",
        "No feature_used",
        f"Set to '{UNSPECIFIED_FEATURE}'",
    ),
    QualityCheck(
        "usage_events", "negative_count", "Negative user or login count", "Raised to 0"
    ),
    QualityCheck("support_tickets", "orphans", "Unknown customer", "Dropped"),
    QualityCheck(
        "support_tickets",
        "invalid_csat",
        "csat_score missing or off the scale",
        "Dropped",
    ),
    QualityCheck(
        "support_tickets", "no_hours", "No resolution_hours", "Filled with the median"
    ),
)


def quality_log(raw: Tables, triaged_invoices: DataFrame | None = None) -> DataFrame:
    """Build the log with one row per check, including zero counts, using one aggregation per table.

    The second check counts the industry spellings merged or removed by normalization; all others count rows.
    Pass a persisted result of `cleaning.triage_invoices` as `triaged_invoices` to avoid deduplicating twice.
    """
    customers = raw.customers.select("customer_id").distinct()
    counts = {
        "customers": _count_customer_issues(raw.customers),
        "subscriptions": _count_subscription_issues(raw.subscriptions, customers),
        "invoices": _count_invoice_issues(raw, customers, triaged_invoices),
        "usage_events": _count_usage_issues(raw.usage_events, customers),
        "support_tickets": _count_ticket_issues(raw.support_tickets, customers),
    }
    return union_by_name(
        *(
            _build_log_rows(table, table_counts)
            for table, table_counts in counts.items()
        )
    )


def quality_summary(log: DataFrame) -> DataFrame:
    """Return the number of checks in a quality log and the total rows affected."""
    return log.agg(
        F.count("*").alias("issues_checked"),
        F.sum("rows_affected").alias("total_rows_affected"),
    )


def _build_log_rows(table: str, counts: DataFrame) -> DataFrame:
    """Unpivot a table's single row of counts into log rows, appending any `<counter>_detail` value to the action."""
    log_rows = []
    for seq, check in enumerate(QUALITY_CHECKS, start=1):
        if check.table != table:
            continue
        rows_affected = coalesce_zero(check.counter)
        if f"{check.counter}_detail" in counts.columns:
            action = F.concat_ws(": ", F.lit(check.action), f"{check.counter}_detail")
        else:
            action = F.when(rows_affected > 0, check.action).otherwise("None found")
        log_rows.append(
            F.struct(
                F.lit(seq), F.lit(table), F.lit(check.issue), rows_affected, action
            )
        )
    return counts.select(F.inline(F.array(*log_rows))).toDF(
        "seq", "table_name", "issue", "rows_affected", "action"
    )


def _count_customer_issues(customers: DataFrame) -> DataFrame:
    per_account = customers.groupBy("customer_id").agg(
        F.count("*").alias("lines"), F.min_by("industry", "line_no").alias("industry")
    )
    per_spelling = per_account.groupBy("industry").agg(
        F.sum("lines").alias("lines"), F.count("*").alias("accounts")
    )
    return per_spelling.withColumn("tidy", normalize_label("industry")).agg(
        F.sum(F.col("lines") - F.col("accounts")).alias("repeats"),
        (F.count("industry") - F.count_distinct("tidy")).alias("spellings"),
        F.sum(F.when(F.col("tidy").isNull(), F.col("accounts"))).alias("no_industry"),
    )


def _count_subscription_issues(
    subscriptions: DataFrame, customers: DataFrame
) -> DataFrame:
    return _count_child_table_issues(
        rules.flag_active_with_end(subscriptions),
        customers,
        "customer_id",
        ends_early=F.col("end_date") < F.col("start_date"),
        active_with_end=F.col("active_with_end_date"),
        negative_price=F.col("mrr_amount") < 0,
    )


def _count_invoice_issues(
    raw: Tables, customers: DataFrame, triaged: DataFrame | None
) -> DataFrame:
    deduplicated = rules.count_copies(raw.invoices) if triaged is None else triaged
    invoices = rules.flag_overpaid(
        cleaning.cast_invoice_amounts(
            deduplicated.withColumn("written", F.col("amount_due"))
        )
    )
    conditions = {
        "dollar_sign": F.col("written").contains("$"),
        "overpaid": F.col("overpaid"),
    }
    if triaged is None:
        subscriptions = drop_orphans(raw.subscriptions, customers, "customer_id")
        return _count_child_table_issues(
            invoices,
            subscriptions,
            "subscription_id",
            F.col("extra_copies"),
            **conditions,
        )
    return invoices.agg(
        F.sum("extra_copies").alias("copies"),
        F.count_if(~F.col("is_known")).alias("orphans"),
        *(
            F.count_if(F.col("is_known") & condition).alias(name)
            for name, condition in conditions.items()
        ),
    )


def _count_usage_issues(usage: DataFrame, customers: DataFrame) -> DataFrame:
    return _count_child_table_issues(
        usage,
        customers,
        "customer_id",
        no_feature=F.col("feature_used").isNull(),
        negative_count=F.least(*cleaning.USAGE_COUNT_COLUMNS) < 0,
    )


def _count_ticket_issues(tickets: DataFrame, customers: DataFrame) -> DataFrame:
    """Count ticket issues and compute the median in a single scan, using a histogram of resolution hours."""
    valid_csat = rules.in_range("csat_score", MIN_CSAT, MAX_CSAT).alias("valid_csat")
    histogram = (
        tickets.groupBy("customer_id", valid_csat, "resolution_hours")
        .count()
        .join(customers.withColumn("linked", F.lit(True)), "customer_id", "left")
        .groupBy("linked", "valid_csat", "resolution_hours")
        .agg(F.sum("count").alias("tickets"))
        .withColumn(
            "kept", F.when(F.col("linked") & F.col("valid_csat"), F.col("tickets"))
        )
    )
    counts = histogram.agg(
        F.sum(F.when(F.col("linked").isNull(), F.col("tickets"))).alias("orphans"),
        F.sum(F.when(F.col("linked") & ~F.col("valid_csat"), F.col("tickets"))).alias(
            "invalid_csat"
        ),
        F.sum(F.when(F.col("resolution_hours").isNull(), F.col("kept"))).alias(
            "no_hours"
        ),
    )
    # A filter on the hours alone would be pushed down to the scan, preventing shuffle reuse between counts and median.
    median_input = histogram.withColumn(
        "hours", F.when(F.col("kept") > 0, F.col("resolution_hours"))
    )
    median = exact_median(median_input, "hours", times="kept")
    median_label = F.concat(
        F.bround(median).cast("long").cast("string"), F.lit(" hours")
    )
    return counts.withColumn(
        "no_hours_detail",
        F.coalesce(median_label, F.lit("none, as no ticket has hours")),
    )


def _count_child_table_issues(
    children: DataFrame,
    parents: DataFrame,
    key: str,
    copies: Column | None = None,
    **conditions: Column,
) -> DataFrame:
    """Return one row counting duplicates already removed (`copies`), `orphans`, and non-orphan rows per condition."""
    per_parent = children.groupBy(key).agg(
        F.count("*").alias("rows"),
        F.sum(F.lit(0) if copies is None else copies).alias("copies"),
        *(F.count_if(condition).alias(name) for name, condition in conditions.items()),
    )
    return per_parent.join(
        parents.select(key, F.lit(True).alias("linked")), key, "left"
    ).agg(
        F.sum("copies").alias("copies"),
        F.sum(F.when(F.col("linked").isNull(), F.col("rows"))).alias("orphans"),
        *(
            F.sum(F.when(F.col("linked"), F.col(name))).alias(name)
            for name in conditions
        ),
    )
