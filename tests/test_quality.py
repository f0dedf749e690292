"""Tests for the data quality outputs of cleaning: the log, the report and the quarantine table."""

import json
from pathlib import Path

import pytest

from recurra.errors import DataQualityError
from recurra.jobs.quality import (
    QUALITY_REPORT_FILE,
    publish_quality_log,
    quarantine_dropped_rows,
)
from recurra.operators import rules
from recurra.plans import data_quality
from tests.helpers import (
    assert_matches_sql,
    make_billing_lines,
    customer,
    make_invoice,
    collect_rows,
    make_subscription,
    make_ticket,
)


def test_quality_log_counts_match_sql_and_appear_in_report(spark, messy, output):
    log_df = publish_quality_log(spark, messy, output)
    report = Path(output, QUALITY_REPORT_FILE).read_text()
    checks = log_df.collect()

    assert_matches_sql(log_df.drop("issue", "action"), messy, "quality_counts")
    assert [check.seq for check in checks] == list(range(1, 18))
    assert all(
        f"| {check.issue} | {check.rows_affected} | {check.action} |" in report
        for check in checks
    )
    assert (
        f"17 checks touched {sum(check.rows_affected for check in checks)} rows"
        in report
    )


def test_quality_log_reports_none_found_for_empty_input(spark, empty):
    checks = publish_quality_log(spark, empty).collect()

    assert [check.rows_affected for check in checks] == [0] * 17
    assert {check.action for check in checks[:16]} == {"None found"}


def test_imputed_median_uses_only_valid_tickets_and_is_logged(spark, exports):
    ticket_values = [
        ("a", 1, 2),
        ("a", 5, 5),
        ("a", 3, None),
        ("a", 7, 100),
        ("a", None, 100),
        ("x", 3, 100),
    ]
    tickets = [
        make_ticket(
            f"t{n}", customer_id, "2025-01-01", csat_score=score, resolution_hours=hours
        )
        for n, (customer_id, score, hours) in enumerate(ticket_values)
    ]
    export_dir = exports(customers=[customer("a")], support_tickets=tickets)

    cleaned_df = data_quality.clean_support_tickets(spark, export_dir)

    assert sorted(collect_rows(cleaned_df, "ticket_id", "resolution_hours")) == [
        ("t0", 2.0),
        ("t1", 5.0),
        ("t2", 3.5),
    ]
    assert (
        publish_quality_log(spark, export_dir).collect()[-1].action
        == "Filled with the median: 4 hours"
    )


def test_quarantine_stores_raw_values_of_each_dropped_row(spark, exports, output):
    orphan_invoice = make_invoice("i1", "gone", "2025-03-01", amount_due="$5")
    same_id_invoices = [
        make_invoice("i2", "s", "2025-03-01", amount_due=due)
        for due in ("49.0", "$49.0")
    ]
    exports(customers=[customer("a")], subscriptions=[make_subscription("s", "a")])
    export_dir = exports(invoices=[orphan_invoice] * 3 + same_id_invoices)

    quarantined_df = quarantine_dropped_rows(spark, export_dir, output)
    raw_values = [
        json.loads(row.raw_values)
        for row in spark.read.parquet(f"{output}/quarantine").collect()
    ]

    assert sorted(collect_rows(quarantined_df)) == [
        ("invoices", "i1", "exact_copy")
    ] * 2 + [("invoices", "i1", "orphan")]
    assert raw_values == [{**orphan_invoice, "discount_pct": None}] * 3


def test_assert_unique_raises_on_duplicate_key(spark):
    with pytest.raises(DataQualityError, match="twice"):
        rules.assert_unique(
            spark.sql("VALUES ('once'), ('twice'), ('twice') AS t(id)"), ["id"]
        )


def test_dates_are_parsed_strictly(spark):
    parsed_df = rules.parse_dates(
        spark.sql("VALUES ('2025-03-01'), (NULL) AS t(day)"), ["day"]
    )

    assert (parsed_df.dtypes, collect_rows(parsed_df)) == (
        [("day", "date")],
        [("2025-03-01",), (None,)],
    )
    with pytest.raises(Exception, match="Malformed date in column day: 01/03/2025"):
        rules.parse_dates(
            spark.sql("VALUES ('01/03/2025') AS t(day)"), ["day"]
        ).collect()


def test_billing_lines_are_classified_by_first_matching_rule(spark, exports):
    # The malformed lines are synthetic test data.
    expected_verdicts = {
        "": "blank",
        '"i,s,2026-01-05,1,1,Paid,0': "bad_shape",
        "i,s,2026-01-05,1,1,Paid": "bad_shape",
        'i,s,2026-01-05,1,1,Pa"id,0': "bad_shape",
        '"invoice_id",,,,,,': "header",
        '"NA",s,never,1,1,Paid,0': "missing_id",
        "i,s,2026-02-30,1,one,Paid,0": "bad_date",
        "i,s,2026-01-05,1,1,Paid,1000": "bad_number",
        'i,,2026-01-05,"$1,000",n/a,"say ""hi""",': "ok",
    }

    validated_df = data_quality.validate_billing_files(
        spark, exports(billing_export_lines=make_billing_lines(*expected_verdicts))
    )

    assert [line.verdict for line in sorted(validated_df.collect())] == list(
        expected_verdicts.values()
    )
