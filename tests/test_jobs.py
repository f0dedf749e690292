"""Tests that batch jobs recover from failures, are idempotent and rewrite only the affected data."""

from dataclasses import replace
from datetime import date, datetime
from pathlib import Path
from unittest import mock

import pytest

from recurra.errors import DataQualityError
from recurra.jobs import (
    billing_files,
    full_refresh,
    publishing,
    subscription_feed,
    usage_summaries,
    warehouse,
)
from recurra.operators import changes, cleaning, revenue, rules
from recurra.sources.files import HadoopDirectory
from recurra.sources.schemas import CORE_TABLES
from recurra.sources.tables import read_exports
from tests.helpers import (
    assert_matches_sql,
    make_billing_lines,
    customer,
    make_invoice,
    get_modification_times,
    make_usage_event,
    collect_rows,
    stopping_at,
    crash_before_commit,
    make_subscription,
    update,
    write_exports,
)

ONE_ACCOUNT = {
    "customers": [customer("a")],
    "subscriptions": [make_subscription("s", "a")],
}


def overwrite_export_in_place(export_dir, tmp_dir, **table_rows):
    """Overwrite an export's first part file with different rows, keeping the file size identical."""
    (table_name,) = table_rows
    corrected_dir = write_exports(tmp_dir / "corrected", **table_rows)
    old_file, new_file = (
        Path(root, f"{table_name}.parquet", "part-001.parquet")
        for root in (export_dir, corrected_dir)
    )
    assert old_file.stat().st_size == new_file.stat().st_size
    old_file.write_bytes(new_file.read_bytes())


def test_full_refresh_resumes_after_crash_and_recomputes_on_new_exports(
    spark, exports, output
):
    export_dir = exports(
        **ONE_ACCOUNT, invoices=[make_invoice("i1", "s", "2025-12-01", "Failed")]
    )
    run_dir = f"{output}/as_of=2025-12-31"

    with stopping_at(
        HadoopDirectory,
        "write_text",
        lambda stage, *_: stage.uri.endswith("/mrr_by_tier"),
    ):
        full_refresh.full_refresh(spark, export_dir, output)
    completed_mtimes = get_modification_times(
        f"{run_dir}/clean"
    ) | get_modification_times(f"{run_dir}/reports/arr_snapshot")

    assert_matches_sql(
        full_refresh.full_refresh(spark, export_dir, output), export_dir, "full_refresh"
    )
    assert completed_mtimes.items() <= get_modification_times(run_dir).items()

    exports(invoices=[make_invoice("i2", "s", "2025-11-01", "Refunded")])
    assert_matches_sql(
        full_refresh.full_refresh(spark, export_dir, output), export_dir, "full_refresh"
    )
    for report in full_refresh.STANDARD_REPORTS:
        assert_matches_sql(
            spark.read.parquet(f"{run_dir}/reports/{report}"), export_dir, report
        )


def test_reconcile_fails_when_invoices_are_missing(spark, exports):
    export_dir = exports(
        **ONE_ACCOUNT,
        invoices=[
            make_invoice("i1", "s", "2025-11-01"),
            make_invoice("i2", "s", "2025-12-01"),
        ],
    )
    raw = read_exports(spark, export_dir)
    clean = cleaning.clean_all_tables(raw)
    triaged_df = cleaning.triage_invoices(raw.invoices, clean.subscriptions)
    incomplete = replace(clean, invoices=clean.invoices.where("invoice_id = 'i1'"))

    full_refresh.reconcile(raw, triaged_df, clean)
    with pytest.raises(DataQualityError, match="loaded invoices"):
        full_refresh.reconcile(raw, triaged_df, incomplete)
    with pytest.raises(DataQualityError, match="cleaning accounts for 1"):
        full_refresh.reconcile(raw, triaged_df.where("invoice_id = 'i1'"), incomplete)


def test_full_refresh_detects_same_size_file_change_and_deduplicates_once(
    spark, exports, output, tmp_path
):
    export_dir = exports(**ONE_ACCOUNT)
    full_refresh.full_refresh(spark, export_dir, output)
    overwrite_export_in_place(
        export_dir,
        tmp_path,
        subscriptions=[make_subscription("s", "a", mrr_amount=149)],
    )

    with mock.patch.object(
        rules, "count_copies", wraps=rules.count_copies
    ) as dedup_spy:
        with mock.patch.object(rules, "dedup_exact", side_effect=AssertionError):
            totals_df = full_refresh.full_refresh(spark, export_dir, output)

    assert ("arr_snapshot", 1, 149) in collect_rows(totals_df)
    assert dedup_spy.call_count == 1


def test_warehouse_load_overwrites_keeps_duplicate_keys_and_rejects_orphans(
    spark, exports, output, caplog
):
    same_id_invoices = [
        make_invoice("i", "s", "2025-03-01", amount_due=due) for due in ("49", "$49")
    ]
    export_dir = exports(
        **ONE_ACCOUNT,
        invoices=same_id_invoices,
        usage_events=[make_usage_event("e", "nobody", "2025-03-01")],
    )

    for _ in range(2):
        warehouse.load_warehouse(spark, export_dir, output, database="books")
    with pytest.raises(DataQualityError, match="1 rows of usage_events have no parent"):
        warehouse.publish_tables(read_exports(spark, export_dir), output, "books")

    assert collect_rows(
        spark.sql("SELECT count(*), sum(amount_due) FROM books.invoices")
    ) == [(2, 98)]
    assert spark.table("books.usage_events").isEmpty()
    assert collect_rows(
        spark.table("books.key_violations").where("violations > 0")
    ) == [("invoices", "primary_key", 2, 1)]
    assert "1 rows of invoices repeat a primary key" in caplog.text


def test_warehouse_tables_stay_readable_after_interrupted_load(spark, exports, output):
    warehouse.load_warehouse(spark, exports(**ONE_ACCOUNT), output, database="halfway")
    export_dir = exports(
        customers=[customer("b", line_no=2)],
        subscriptions=[make_subscription("t", "b")],
    )

    with stopping_at(
        warehouse, "_point_at", lambda table, *_: table.endswith("subscriptions")
    ):
        warehouse.load_warehouse(spark, export_dir, output, database="halfway")

    assert [
        df.count() for _, df in warehouse.read_warehouse(spark, "halfway").items()
    ] == [2, 1, 0, 0, 0]


def test_ingest_loads_each_line_exactly_once_across_crashes_and_new_files(
    spark, exports, output
):
    header = "invoice_id,subscription_id,invoice_date,amount_due,amount_paid,payment_status,discount_pct"
    valid_line = '"i1",s,2026-01-05,"$1,000.005",-0.005,NULL,12.25'
    invalid_line = "i2,s,soon,1,1,Paid,0"
    export_dir = exports(
        billing_export_lines=make_billing_lines(header, valid_line, invalid_line, "")
    )

    with crash_before_commit("invoice_lines"):
        billing_files.ingest_billing_files(spark, export_dir, output)
    billing_files.ingest_billing_files(spark, export_dir, output)
    exports(billing_export_lines=make_billing_lines(valid_line, first_id=0))
    loaded_df = billing_files.ingest_billing_files(spark, export_dir, output)

    expected_values = ("i1", "s", "2026-01-05", 1000.01, -0.01, None, 12.3)
    assert sorted(collect_rows(loaded_df)) == [
        (0, *expected_values),
        (2, *expected_values),
    ]
    assert collect_rows(billing_files.rejected_lines(spark, output).read()) == [
        (3, "week.csv", invalid_line, "bad_date")
    ]


def test_merge_is_atomic_and_rewrites_only_affected_partitions(spark, exports, output):
    export_dir = exports(
        **ONE_ACCOUNT,
        invoices=[
            make_invoice("stays", "s", "2025-10-01"),
            make_invoice("moves", "s", "2025-11-01"),
        ],
        billing_export_lines=make_billing_lines(
            "moves,s,2025-11-01,1,1,Paid,0",
            "moves,s,2025-12-01,2,,,",
            "new,s,2026-01-01,3,3,Paid,0",
            "stays,unknown,2025-10-01,4,4,Paid,0",
        ),
    )
    table = billing_files.get_invoices_table(spark, output)

    with crash_before_commit("invoices", batch="0000000001"):
        billing_files.merge_invoice_corrections(spark, export_dir, output)
    assert collect_rows(table.read(), "outcome") == [("kept",)] * 2
    october_files = table.read(["2025-10"]).inputFiles()

    billing_files.merge_invoice_corrections(spark, export_dir, output)
    merged_dirs = table.folders()
    rerun_df = billing_files.merge_invoice_corrections(spark, export_dir, output)

    assert sorted(
        collect_rows(
            rerun_df,
            "invoice_id",
            "invoice_date",
            "amount_due",
            "amount_paid",
            "outcome",
        )
    ) == [
        ("moves", "2025-12-01", 2, None, "updated"),
        ("new", "2026-01-01", 3, 3, "inserted"),
        ("stays", "2025-10-01", 100, 100, "kept"),
    ]
    assert table.folders() == merged_dirs
    assert table.read(["2025-10"]).inputFiles() == october_files
    assert collect_rows(
        billing_files.get_pending_changes_table(spark, output).read(), "line_id"
    ) == [(4,)]

    exports(subscriptions=[make_subscription("unknown", "a")])
    with mock.patch.object(
        billing_files, "upsert_invoices", wraps=billing_files.upsert_invoices
    ) as upsert_spy:
        updated_df = billing_files.merge_invoice_corrections(spark, export_dir, output)
    assert collect_rows(upsert_spy.call_args.args[1], "line_id") == [(4,)]
    assert collect_rows(
        updated_df.where("invoice_id = 'stays'"), "amount_due", "outcome"
    ) == [(4, "updated")]
    assert billing_files.get_pending_changes_table(spark, output).read().isEmpty()


def test_stale_updates_do_not_overwrite_newer_rows_or_restore_deleted_rows(
    spark, exports, output
):
    export_dir = exports(
        customers=[customer("a")],
        subscriptions=[
            make_subscription("changed", "a"),
            make_subscription("deleted", "a"),
        ],
        subscription_updates=[
            update(1, "2026-01-10", make_subscription("changed", "a", mrr_amount=10)),
            update(9, "2026-01-10", make_subscription("deleted", "a"), is_deleted=True),
        ],
    )

    with crash_before_commit("subscriptions", batch="0000000002"):
        subscription_feed.upsert_subscriptions(spark, export_dir, output)
    assert_matches_sql(
        subscription_feed.upsert_subscriptions(spark, export_dir, output),
        export_dir,
        "upsert_subscriptions",
    )

    mtimes_before_rerun = get_modification_times(output)
    subscription_feed.upsert_subscriptions(spark, export_dir, output)
    assert get_modification_times(output) == mtimes_before_rerun

    late_updates = [
        update(n, "2026-01-02", make_subscription(name, "a"))
        for n, name in enumerate(["changed", "deleted", "new"], 2)
    ]
    current_df = subscription_feed.upsert_subscriptions(
        spark, exports(subscription_updates=late_updates), output
    )
    assert sorted(
        collect_rows(current_df, "subscription_id", "mrr_amount", "last_update_id")
    ) == [
        ("changed", 10, 1),
        ("new", 199, 4),
    ]


def test_subscription_versions_support_point_in_time_queries(spark, exports, output):
    updates = [
        update(1, "2026-01-10", make_subscription("s", "a", mrr_amount=10)),
        update(2, "2026-01-20", make_subscription("s", "a"), is_deleted=True),
    ]
    subscription_feed.publish_subscription_versions(
        spark, exports(**ONE_ACCOUNT, subscription_updates=updates), output
    )
    versions_df = spark.read.parquet(f"{output}/subscription_versions")

    snapshots = [
        changes.get_subscriptions_as_of(versions_df, datetime(2026, 1, day))
        for day in (9, 10, 20)
    ]

    assert [
        collect_rows(revenue.arr_snapshot(df), "current_mrr") for df in snapshots
    ] == [[(199,)], [(10,)], [(None,)]]


def test_usage_load_resumes_loads_late_events_and_skips_unaffected_partitions(
    spark, exports, output
):
    events = [
        make_usage_event("e1", "a", "2025-05-01", 1),
        make_usage_event("e2", "a", "2025-06-01", 2),
        make_usage_event("e3", "a", "2025-06-02", 4, received_date="2025-12-31"),
        make_usage_event("e4", "a", "2025-12-25", 8, received_date="2026-01-01"),
    ]
    export_dir = exports(customers=[customer("a")], usage_events=events)
    summary_table = usage_summaries.get_monthly_usage_table(spark, output)

    with crash_before_commit("monthly_usage", batch="0000000001"):
        usage_summaries.incremental_usage_load(spark, export_dir, output)
    may_files = summary_table.read(["2025-05"]).inputFiles()

    for _ in range(2):
        assert sorted(
            collect_rows(
                usage_summaries.incremental_usage_load(spark, export_dir, output)
            )
        ) == [
            ("a", "2025-05", 1, 1, None, 0),
            ("a", "2025-06", 2, 6, None, 1),
            ("a", "2025-12", 1, 8, None, 0),
        ]
    exports(
        usage_events=[
            make_usage_event("e5", "a", "2025-12-26", 16, received_date="2026-01-20")
        ]
    )
    updated_df = usage_summaries.incremental_usage_load(spark, export_dir, output)

    assert max(collect_rows(updated_df)) == ("a", "2025-12", 2, 24, None, 1)
    assert may_files and summary_table.read(["2025-05"]).inputFiles() == may_files


def test_usage_load_ingests_every_new_file_regardless_of_received_date(
    spark, exports, output
):
    misdated_event = make_usage_event(
        "e", "a", "2025-05-01", received_date="2026-07-01"
    )
    export_dir = exports(customers=[customer("a")], usage_events=[misdated_event])
    usage_summaries.incremental_usage_load(spark, export_dir, output)

    for event_count, received_date in enumerate(
        ["2025-05-02", "2026-07-01", "2099-01-01", None], start=2
    ):
        exports(
            usage_events=[
                make_usage_event(
                    f"e{event_count}", "a", "2025-05-01", received_date=received_date
                )
            ]
        )
        summary_df = usage_summaries.incremental_usage_load(spark, export_dir, output)
        assert collect_rows(summary_df, "readings") == [(event_count,)]
    assert_matches_sql(summary_df, export_dir, "incremental_usage_load")


def test_usage_load_handles_changed_as_of_date_late_customer_and_corrected_file(
    spark, exports, output, tmp_path
):
    def make_events(logins):
        return [
            make_usage_event("e1", "a", "2025-11-01", logins),
            make_usage_event("e2", "a", "2025-12-01", 2),
        ]

    export_dir = exports(usage_events=make_events(1))
    with crash_before_commit("monthly_usage", batch="during"):
        usage_summaries.incremental_usage_load(spark, export_dir, output)
    exports(customers=[customer("a")])
    resumed_df = usage_summaries.incremental_usage_load(
        spark, export_dir, output, as_of=date(2026, 3, 1)
    )
    assert sorted(collect_rows(resumed_df, "month", "logins")) == [
        ("2025-11", 1),
        ("2025-12", 2),
    ]

    overwrite_export_in_place(export_dir, tmp_path, usage_events=make_events(7))
    rebuilt_df = usage_summaries.incremental_usage_load(spark, export_dir, output)
    assert sorted(collect_rows(rebuilt_df, "month", "logins")) == [
        ("2025-11", 7),
        ("2025-12", 2),
    ]


def test_weekly_action_list_rerun_overwrites_only_its_own_partition(
    spark, messy, output
):
    publishing.publish_weekly_action_list(
        spark, messy, output, as_of=date(2025, 12, 24)
    )
    previous_week_mtimes = get_modification_times(output)

    for _ in range(2):
        current_week_df = publishing.publish_weekly_action_list(spark, messy, output)

    assert_matches_sql(current_week_df, messy, "weekly_action_list")
    assert previous_week_mtimes.items() <= get_modification_times(output).items()
    all_weeks_df = spark.read.parquet(f"{output}/weekly_action_list")
    assert set(collect_rows(all_weeks_df, "as_of")) == {
        ("2025-12-24",),
        ("2025-12-31",),
    }


def test_publish_slice_applies_filters_and_preserves_schema(spark, exports, output):
    export_dir = exports(
        customers=[
            customer("a", country="norland"),
            customer("b", country="Norland"),
            customer("c"),
        ],
        subscriptions=[
            make_subscription("a1", "a", "Starter"),
            make_subscription("a2", "a"),
            make_subscription("c1", "c", "Starter"),
        ],
        invoices=[
            make_invoice("i1", "a1", "2025-01-01"),
            make_invoice("i2", "a2", "2025-01-01"),
        ],
        usage_events=[
            make_usage_event("e1", "a", "2025-01-01"),
            make_usage_event("e2", "b", "2025-01-01"),
        ],
    )
    clean = cleaning.clean_all_tables(read_exports(spark, export_dir))

    slice_df = publishing.publish_slice(
        spark, export_dir, output, "country = 'Norland'", "plan_tier = 'Starter'"
    )

    assert sorted(collect_rows(slice_df, "record_id")) == [
        ("a",),
        ("a1",),
        ("e1",),
        ("i1",),
    ]
    assert all(
        spark.read.parquet(f"{output}/slice/{name}").dtypes == clean[name].dtypes
        for name in CORE_TABLES
    )
