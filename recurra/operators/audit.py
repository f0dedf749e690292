"""Data quality audits of the raw exports and the cleaning step."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recurra.business import MAX_CSAT, MIN_CSAT, unpaid_amount
from recurra.functions.numbers import cast_money, coalesce_false, coalesce_zero
from recurra.functions.sketches import hll_sketch
from recurra.operators import rules
from recurra.primitives.frames import union_by_name
from recurra.primitives.groups import repeat_rows
from recurra.primitives.joins import (
    drop_orphans,
    find_orphans,
    flag_has_parent,
    join_parent,
)
from recurra.primitives.partitions import aggregate_per_key, sample_for_skew
from recurra.sources.schemas import CORE_TABLES
from recurra.sources.tables import Tables

TOTAL = "total"

_MERGE_GROUPS = 1024


def manual_review_queue(subscriptions: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return rows that pass cleaning but need manual review, each with the affected amount."""
    active_with_end_date = rules.flag_active_with_end(subscriptions).where(
        "active_with_end_date"
    )
    customer_lookup = subscriptions.select("subscription_id", "customer_id")
    overpaid = join_parent(
        rules.flag_overpaid(invoices).where("overpaid"),
        customer_lookup,
        "subscription_id",
    )

    def to_review_rows(
        df: DataFrame, table: str, reason: str, amount: Column
    ) -> DataFrame:
        return df.select(
            *_record(table),
            "customer_id",
            F.lit(reason).alias("reason"),
            cast_money(amount).alias("amount"),
        )

    return union_by_name(
        to_review_rows(
            active_with_end_date,
            "subscriptions",
            "active_with_end_date",
            F.col("mrr_amount"),
        ),
        to_review_rows(overpaid, "invoices", "overpaid", -unpaid_amount()),
    )


def dropped_rows(raw: Tables) -> DataFrame:
    """Return every raw row that cleaning drops, with the first matching reason and its `raw_values` as JSON."""
    customers = raw.customers
    subscriptions = drop_orphans(raw.subscriptions, customers, "customer_id")
    invoices = rules.count_copies(raw.invoices)
    valid_csat = rules.in_range("csat_score", MIN_CSAT, MAX_CSAT)
    invalid_tickets = flag_has_parent(
        raw.support_tickets, customers, "customer_id"
    ).where(~(F.col("is_known") & valid_csat))
    orphan_reason = F.lit("orphan")

    def to_audit_rows(table: str, df: DataFrame, reason: Column) -> DataFrame:
        raw_values = F.to_json(
            F.struct(*raw[table].columns), {"ignoreNullFields": "false"}
        )
        return df.select(
            *_record(table), reason.alias("reason"), raw_values.alias("raw_values")
        )

    return union_by_name(
        to_audit_rows(
            "customers", _find_duplicate_customer_rows(customers), F.lit("repeated_key")
        ),
        to_audit_rows(
            "subscriptions",
            find_orphans(raw.subscriptions, customers, "customer_id"),
            orphan_reason,
        ),
        to_audit_rows(
            "invoices", repeat_rows(invoices, "extra_copies"), F.lit("exact_copy")
        ),
        to_audit_rows(
            "invoices",
            find_orphans(invoices, subscriptions, "subscription_id"),
            orphan_reason,
        ),
        to_audit_rows(
            "usage_events",
            find_orphans(raw.usage_events, customers, "customer_id"),
            orphan_reason,
        ),
        to_audit_rows(
            "support_tickets",
            invalid_tickets,
            F.when(F.col("is_known"), "invalid_csat").otherwise(orphan_reason),
        ),
    )


def suspected_duplicates(raw: Tables) -> DataFrame:
    """Find usage events and tickets that match a row with a lower id on every other column except `received_date`.

    `repeats_id` is the lowest matching id. Cleaning keeps these rows because two real events can look identical,
    so every report includes them.
    """

    def find_duplicates(table: str) -> DataFrame:
        keys = CORE_TABLES[table]
        content = F.struct(
            *(
                name
                for name in raw[table].columns
                if name not in (keys.id_column, "received_date")
            )
        )
        df = raw[table].select(keys.id_column, content.alias("content"))
        groups = df.groupBy("content").agg(
            F.min(keys.id_column).alias("repeats_id"), F.count("*").alias("records")
        )
        day = F.col("content")[keys.date_column].alias("day")
        return (
            join_parent(df, groups.where(F.col("records") > 1), "content")
            .where(F.col(keys.id_column) > F.col("repeats_id"))
            .select(*_record(table), "repeats_id", "content.customer_id", day)
        )

    return union_by_name(
        find_duplicates("usage_events"), find_duplicates("support_tickets")
    )


def key_violations(tables: Tables) -> DataFrame:
    """Run the nine key checks, counting rows beyond the first per primary key and rows with an orphaned foreign key."""
    return union_by_name(*(_build_key_checks(tables, name) for name in CORE_TABLES))


def integrity_report(raw: Tables) -> DataFrame:
    """Run the key checks before and after cleaning. Only invoice ids should still have duplicates afterwards.

    Each row is flagged once for whether it has a raw parent and whether cleaning keeps it, so a single aggregation
    covers both stages.
    """
    has_parent = F.col("is_known")
    valid_csat = rules.in_range("csat_score", MIN_CSAT, MAX_CSAT)
    customers = rules.count_copies(raw.customers.select("customer_id"))
    subscriptions = flag_has_parent(raw.subscriptions, raw.customers, "customer_id")
    subscription_flags = subscriptions.groupBy("subscription_id").agg(
        F.bool_or("is_known").alias("plan_is_kept")
    )
    invoices = join_parent(
        rules.count_copies(raw.invoices), subscription_flags, "subscription_id", "left"
    )
    usage = flag_has_parent(raw.usage_events, raw.customers, "customer_id")
    tickets = flag_has_parent(raw.support_tickets, raw.customers, "customer_id")
    return union_by_name(
        _build_raw_and_clean_checks(
            raw, "customers", customers, linked=F.lit(True), kept=F.lit(True)
        ),
        _build_raw_and_clean_checks(
            raw, "subscriptions", subscriptions, linked=has_parent, kept=has_parent
        ),
        _build_raw_and_clean_checks(
            raw,
            "invoices",
            invoices,
            F.col("plan_is_kept").isNotNull(),
            coalesce_false("plan_is_kept"),
        ),
        _build_raw_and_clean_checks(
            raw, "usage_events", usage, linked=has_parent, kept=has_parent
        ),
        _build_raw_and_clean_checks(
            raw,
            "support_tickets",
            tickets,
            linked=has_parent,
            kept=has_parent & valid_csat,
        ),
    )


def row_counts(raw: Tables, clean: Tables, with_total: bool = False) -> DataFrame:
    """Count rows per table before and after cleaning, with an optional `total` row. Empty tables are included."""
    counts = [
        df.agg(F.count("*").alias(count_col)).withColumn("table_name", F.lit(name))
        for count_col, tables in {"rows_in": raw, "rows_out": clean}.items()
        for name, df in tables.items()
    ]
    report = _rollup_by_table(union_by_name(*counts)).withColumn(
        "rows_dropped", F.col("rows_in") - F.col("rows_out")
    )
    return report if with_total else report.where(F.col("table_name") != TOTAL)


def compute_control_totals(tables: Tables) -> DataFrame:
    """Compute control totals per table and in `total`, to detect lost or altered values against the source system."""

    def compute_table_totals(name: str, df: DataFrame) -> DataFrame:
        string_cols, date_cols = (
            [F.col(column) for column, dtype in df.dtypes if dtype == target]
            for target in ("string", "date")
        )
        numeric_cols = [
            F.col(column)
            for column, dtype in df.dtypes
            if dtype not in ("string", "date")
        ]

        def sum_columns(cols: Iterable[Column]) -> Column:
            return sum((coalesce_zero(F.sum(col)) for col in cols), F.lit(0))

        return df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            sum_columns(
                col.isNull().cast("int") for col in numeric_cols + date_cols
            ).alias("missing_values"),
            sum_columns(col.isNull().cast("int") for col in string_cols).alias(
                "null_texts"
            ),
            sum_columns(map(F.char_length, string_cols)).alias("text_length"),
            sum_columns(col.cast("decimal(21,2)") for col in numeric_cols).alias(
                "number_total"
            ),
            sum_columns(map(F.unix_date, date_cols)).alias("day_total"),
        )

    return _rollup_by_table(
        union_by_name(*(compute_table_totals(name, df) for name, df in tables.items()))
    )


def list_record_ids(tables: Tables) -> DataFrame:
    """Return the table name and primary key of every row in the five tables."""
    return union_by_name(*(df.select(*_record(name)) for name, df in tables.items()))


def profile_columns(tables: Tables) -> DataFrame:
    """Compute each column's row count, null count, max length and approximate distinct count in one pass per table."""
    return union_by_name(*(_profile_table(name, df) for name, df in tables.items()))


def _record(table: str) -> list[Column]:
    return [
        F.lit(table).alias("table_name"),
        F.col(CORE_TABLES[table].id_column).alias("record_id"),
    ]


def _rollup_by_table(df: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in df.columns if name != "table_name")
    return df.rollup("table_name").agg(*sums).fillna({"table_name": TOTAL})


def _build_raw_and_clean_checks(
    raw: Tables, table: str, df: DataFrame, linked: Column, kept: Column
) -> DataFrame:
    """Build one table's integrity report rows. An input row may represent `extra_copies` duplicates that cleaning drops."""
    keys = CORE_TABLES[table]
    raw_row_count = (
        F.col("extra_copies") + 1 if "extra_copies" in df.columns else F.lit(1)
    )
    weights = {"raw": raw_row_count, "clean": kept.cast("int")}
    sums = [
        *(F.sum(weight).alias(stage) for stage, weight in weights.items()),
        *(
            F.sum(F.when(~linked, weight)).alias(f"{stage}_orphans")
            for stage, weight in weights.items()
        ),
    ]
    per_id = aggregate_per_key(
        df,
        keys.id_column,
        lambda subset: subset.groupBy(keys.id_column).agg(*sums),
        sample_for_skew(raw[table]),
    )

    def build_check(stage: str, check_kind: str, violations: Column) -> Column:
        return F.struct(
            F.lit(stage),
            F.lit(table),
            F.lit(check_kind),
            coalesce_zero(F.sum(stage)),
            coalesce_zero(violations),
        )

    checks = []
    for stage in weights:
        distinct_ids = F.count_if(
            (F.col(stage) > 0) & F.col(keys.id_column).isNotNull()
        )
        checks.append(build_check(stage, "primary_key", F.sum(stage) - distinct_ids))
        if keys.parent:
            checks.append(build_check(stage, "foreign_key", F.sum(f"{stage}_orphans")))
    report = per_id.agg(F.array(*checks).alias("lines")).select(F.inline("lines"))
    return report.toDF(
        "stage", "table_name", "check_kind", "rows_checked", "violations"
    )


def _find_duplicate_customer_rows(customers: DataFrame) -> DataFrame:
    duplicate_ids = (
        customers.groupBy("customer_id")
        .agg(F.min("line_no").alias("first_line"), F.count("*").alias("lines"))
        .where(F.col("lines") > 1)
    )
    return join_parent(customers, duplicate_ids, "customer_id").where(
        F.col("line_no") > F.col("first_line")
    )


def _build_key_checks(tables: Tables, table: str) -> DataFrame:
    keys, df = CORE_TABLES[table], tables[table]

    def build_check_columns(
        check_kind: str, rows_checked: Column, violations: Column
    ) -> list[Column]:
        return [
            F.lit(table).alias("table_name"),
            F.lit(check_kind).alias("check_kind"),
            coalesce_zero(rows_checked).alias("rows_checked"),
            coalesce_zero(violations).alias("violations"),
        ]

    per_id = aggregate_per_key(
        df, keys.id_column, lambda subset: subset.groupBy(keys.id_column).count()
    )
    pk_check = per_id.agg(
        *build_check_columns(
            "primary_key", F.sum("count"), F.sum("count") - F.count(keys.id_column)
        )
    )
    if keys.parent is None:
        return pk_check

    parent_keys = (
        tables[keys.parent]
        .select(keys.parent_key)
        .distinct()
        .withColumn("linked", F.lit(True))
    )
    per_parent = (
        df.groupBy(keys.parent_key).count().join(parent_keys, keys.parent_key, "left")
    )
    orphan_count = F.sum(F.when(F.col("linked").isNull(), F.col("count")))
    return union_by_name(
        pk_check,
        per_parent.agg(
            *build_check_columns("foreign_key", F.sum("count"), orphan_count)
        ),
    )


def _profile_table(table: str, df: DataFrame) -> DataFrame:
    """Profile a table's columns with a two-stage aggregation, so no task receives a sketch from every input split."""

    def partial_stats(column: str, data_type: str) -> Column:
        max_length = (
            F.max(F.char_length(column))
            if data_type == "string"
            else F.lit(None).cast("int")
        )
        aggs = [
            F.count(column).alias("filled"),
            max_length.alias("longest"),
            hll_sketch(column).alias("sketch"),
        ]
        return F.struct(*aggs).alias(column)

    def merge_stats(column: str) -> Column:
        return F.struct(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            coalesce_zero(F.sum("_rows")).alias("row_count"),
            coalesce_zero(F.sum("_rows") - F.sum(f"{column}.filled")).alias(
                "null_count"
            ),
            F.max(f"{column}.longest").alias("max_length"),
            F.hll_sketch_estimate(F.hll_union_agg(f"{column}.sketch")).alias(
                "approx_distinct"
            ),
        )

    return (
        df.withColumn(
            "_merge_group", F.pmod(F.spark_partition_id(), F.lit(_MERGE_GROUPS))
        )
        .groupBy("_merge_group")
        .agg(
            F.count("*").alias("_rows"), *(partial_stats(*field) for field in df.dtypes)
        )
        .agg(F.array(*map(merge_stats, df.columns)).alias("columns"))
        .select(F.inline("columns"))
    )
