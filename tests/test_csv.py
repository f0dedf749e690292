"""Tests for lossless CSV reads and writes, and for the import and cleaning jobs that use them."""

import gzip
import random
from pathlib import Path

import pyarrow as pa
import pytest

from recurra.errors import DataQualityError
from recurra.jobs.cleaning_run import csv_path, import_raw_exports, run_cleaning
from recurra.jobs.quality import QUALITY_REPORT_FILE
from recurra.operators import cleaning
from recurra.plans import revenue
from recurra.sources.csv_files import read_csv, read_raw_csv, write_csv
from recurra.sources.schemas import RAW_SCHEMAS
from recurra.sources.tables import read_exports
from tests.helpers import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    assert_report,
    assert_same_rows,
    get_modification_times,
    collect_rows,
    session_settings,
)

CUSTOMER_HEADER = "customer_id,company_name,industry,company_size_band,country,signup_date,acquisition_channel,assigned_csm"

# Single-file CSVs as third-party tools write them: no line_no or received_date, a byte order mark, integers like 12.0.
HANDWRITTEN_CSVS = {
    "customers": f'{CUSTOMER_HEADER}\na,"First, Inc.",NA,SMB,x,2025-01-01,Paid,\na,Second,y,SMB,x,2025-01-01,Paid,\n',
    "subscriptions": (
        "\ufeff"
        "subscription_id,customer_id,plan_tier,start_date,end_date,billing_cycle,mrr_amount,status,change_type\r\n"
        "s,a,Growth,2025-01-01,,Monthly,-199.0,Active,New\r\n"
    ),
    "invoices": "invoice_id,subscription_id,invoice_date,amount_due,amount_paid,payment_status,discount_pct\n",
    "usage_events": (
        "event_id,customer_id,event_date,feature_used,active_users_count,login_count\ne,a,2025-01-01,,1,2\n"
    ),
    "support_tickets": (
        "csat_score,ticket_id,customer_id,created_date,priority,category,resolution_hours\n5,t,a,2025-01-01,Low,,12.0\n"
    ),
}


def write_files(directory: Path, **contents) -> str:
    directory.mkdir(exist_ok=True)
    for name, text in contents.items():
        Path(csv_path(directory, name)).write_bytes(text.encode())
    return str(directory)


def export_as_csv(spark, parquet_dir: str, csv_dir: Path) -> str:
    for name, df in read_exports(spark, parquet_dir).items():
        write_csv(df, csv_path(csv_dir, name))
    return str(csv_dir)


def make_edge_case_texts(*columns: str) -> pa.Table:
    """Return a table of synthetic strings that need CSV quoting or could be misparsed."""
    rng = random.Random(0)
    fragments = [*'a \t,"\\\n\r#\0é😀\u00a0\u2028\ufeff', '""', "\r\n", "null", "NA"]
    texts = [None, ""] * 200 + [
        "".join(rng.choices(fragments, k=rng.randint(1, 5))) for _ in range(3000)
    ]
    texts += ["x" * 50_000, "line\n" * 10_000]
    return pa.table({name: rng.sample(texts, len(texts)) for name in columns})


def test_csv_round_trip_preserves_edge_case_strings(spark, output):
    df = spark.createDataFrame(make_edge_case_texts("a", "b", "c"))

    write_csv(df, output)

    assert_same_rows(read_csv(spark, output, dict(df.dtypes)).collect(), df.collect())


def test_cleaning_run_writes_clean_tables_and_overwrites_on_rerun(
    spark, messy, empty, tmp_path, output
):
    schemas = {
        name: dict(df.dtypes)
        for name, df in cleaning.clean_all_tables(read_exports(spark, messy)).items()
    }

    counts_df = run_cleaning(
        spark, export_as_csv(spark, messy, tmp_path / "raw"), output
    )
    assert_matches_sql(counts_df, messy, "cleaning_run")
    for name, schema in schemas.items():
        assert_matches_sql(
            read_csv(spark, csv_path(output, name), schema), messy, f"clean_{name}"
        )

    counts_df = run_cleaning(
        spark, export_as_csv(spark, empty, tmp_path / "none"), output
    )
    assert_matches_sql(counts_df, empty, "cleaning_run")
    assert "touched 0 rows" in Path(output, QUALITY_REPORT_FILE).read_text()


def test_cleaning_output_is_compressed_by_default(spark, tmp_path, output):
    lines = "".join(f"e{n},a,2025-01-01,Forms,1,{n % 9}\n" for n in range(2000))
    raw_dir = write_files(
        tmp_path / "raw",
        **HANDWRITTEN_CSVS | {"usage_events": HANDWRITTEN_CSVS["usage_events"] + lines},
    )

    def clean_and_read_usage(**options) -> bytes:
        run_cleaning(spark, raw_dir, output, **options)
        return b"".join(
            path.read_bytes()
            for path in sorted(Path(csv_path(output, "usage_events")).glob("part-*"))
        )

    compressed = clean_and_read_usage()
    uncompressed = clean_and_read_usage(compression="none")

    assert (
        gzip.decompress(compressed) == uncompressed
        and len(compressed) < len(uncompressed) / 4
    )
    assert (
        uncompressed.startswith(b"event_id,customer_id,")
        and uncompressed.count(b"\n") == 2002
    )


def test_gzip_round_trip_preserves_edge_case_strings(spark, output):
    schema = RAW_SCHEMAS["customers"]
    texts_df = spark.createDataFrame(
        make_edge_case_texts(
            *(name for name, dtype in schema.items() if dtype == "string")
        )
    )
    customers_df = texts_df.selectExpr(
        "*", "1L AS line_no", "DATE'2025-01-01' AS signup_date"
    ).select(*schema)

    write_csv(customers_df, output, compression="gzip")

    assert_same_rows(
        read_raw_csv(spark, output, "customers").collect(), customers_df.collect()
    )
    assert_same_rows(read_csv(spark, output, schema).collect(), customers_df.collect())


def test_malformed_date_fails_before_modifying_output(spark, tmp_path):
    malformed_csvs = HANDWRITTEN_CSVS | {
        "usage_events": HANDWRITTEN_CSVS["usage_events"].replace(
            "2025-01-01", "2025-02-30"
        )
    }
    output = write_files(tmp_path / "clean", customers="from an earlier run")
    mtimes_before = get_modification_times(output)

    with pytest.raises(
        Exception, match="Malformed date in column event_date: 2025-02-30"
    ):
        run_cleaning(spark, write_files(tmp_path / "raw", **malformed_csvs), output)
    assert get_modification_times(output) == mtimes_before


def test_rejects_input_directory_as_output(spark, tmp_path):
    with pytest.raises(ValueError, match="another output folder"):
        run_cleaning(spark, str(tmp_path), f"file:{tmp_path}/")


@pytest.mark.parametrize(
    "job, name",
    [(run_cleaning, "invoices.csv"), (import_raw_exports, "invoices.parquet")],
)
def test_does_not_overwrite_externally_written_table(
    spark, tmp_path, output, job, name
):
    external_file = Path(output, name, "only-copy")
    external_file.parent.mkdir(parents=True)
    external_file.write_text("somebody's own data")

    with pytest.raises(FileExistsError, match=f"{name} was not written by a job"):
        job(spark, write_files(tmp_path / "raw", **HANDWRITTEN_CSVS), output)

    assert [
        path for path in get_modification_times(output) if not path.name.startswith(".")
    ] == [external_file]


def test_imported_exports_are_typed_and_usable_by_reports(spark, tmp_path, output):
    counts_df = import_raw_exports(
        spark,
        write_files(tmp_path / "raw", **HANDWRITTEN_CSVS),
        output,
        missing_text=True,
    )
    raw = read_exports(spark, output)

    assert dict(collect_rows(counts_df, "table_name", "row_count"))["customers"] == 2
    assert collect_rows(
        cleaning.clean_customers(raw.customers), "company_name", "industry"
    ) == [("First, Inc.", "Unknown")]
    assert collect_rows(raw.subscriptions, "end_date", "change_type") == [(None, "New")]
    assert collect_rows(raw.support_tickets, "resolution_hours", "csat_score") == [
        (12, 5)
    ]
    assert collect_rows(revenue.arr_snapshot(spark, output)) == [(2388, 199, 1)]


def test_multiline_file_is_read_correctly_across_splits(spark, output):
    schema = RAW_SCHEMAS["customers"]
    texts_df = spark.createDataFrame(
        make_edge_case_texts(
            *(name for name, dtype in schema.items() if dtype == "string")
        )
    )
    customers_df = texts_df.selectExpr("*", "DATE'2025-01-01' AS signup_date").select(
        *list(schema)[1:]
    )
    write_csv(customers_df.coalesce(1), output)

    with session_settings(
        spark, {**LARGE_DATA_CONF, "spark.sql.files.maxPartitionBytes": "32k"}
    ):
        actual = (
            read_raw_csv(spark, output, "customers")
            .orderBy("line_no")
            .drop("line_no")
            .collect()
        )

    assert actual == customers_df.collect()


def test_large_file_without_multiline_fields_is_split_without_shuffle(
    spark, tmp_path, capsys
):
    lines = "".join(f'e{n},a,2025-01-01,"Forms, new",NA,{n}.0\n' for n in range(2000))
    path = csv_path(
        write_files(tmp_path, usage_events=HANDWRITTEN_CSVS["usage_events"] + lines),
        "usage_events",
    )

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        usage_df = read_raw_csv(spark, path, "usage_events")
        usage_df.explain()
        rows = usage_df.selectExpr("login_count", "spark_partition_id()").collect()

    assert "Exchange" not in capsys.readouterr().out
    assert len({partition for _, partition in rows}) >= 10 and sorted(
        logins for logins, _ in rows
    ) == sorted([2, *range(2000)])


def test_null_tokens_apply_only_to_numbers_and_dates_and_failed_load_preserves_output(
    spark, tmp_path, output
):
    def import_with_ticket(ticket_line):
        files = HANDWRITTEN_CSVS | {
            "support_tickets": HANDWRITTEN_CSVS["support_tickets"] + ticket_line
        }
        return import_raw_exports(spark, write_files(tmp_path / "raw", **files), output)

    totals_df = import_with_ticket('NA,u,NA,N/A,"","two\nlines",nan\n')
    assert_report(
        totals_df.where("table_name = 'support_tickets'"),
        "table_name string, row_count bigint, missing_values bigint, null_texts bigint, text_length bigint, "
        "number_total decimal(38,2), day_total bigint",
        [("support_tickets", 2, 3, 1, len("taLowuNAtwo lines"), 5 + 12, 20089)],
    )
    assert collect_rows(totals_df.where("table_name = 'total'"), "row_count") == [(6,)]

    mtimes_before = get_modification_times(output)
    with pytest.raises(Exception, match="Malformed int in column csat_score: 2.5"):
        import_with_ticket("2.5,u,a,2025-01-01,Low,,1\n")
    assert get_modification_times(output) == mtimes_before


@pytest.mark.parametrize("names", [['5" disk', '3" disk'], ['"never closed', "x"]])
def test_unescaped_quote_fails_instead_of_merging_rows(spark, tmp_path, names):
    lines = "".join(f"a,{name},,,,2025-01-01,,\n" for name in names)
    path = csv_path(
        write_files(tmp_path, customers=f"{CUSTOMER_HEADER}\n{lines}"), "customers"
    )

    with pytest.raises(Exception, match="A quote is out of place"):
        read_raw_csv(spark, path, "customers").collect()


def test_line_numbers_preserve_file_order_across_splits(spark, tmp_path):
    lines = "".join(f"c{n},,,,,2025-01-01,,\n" for n in range(1, 2001))
    path = csv_path(
        write_files(tmp_path, customers=f"{CUSTOMER_HEADER}\n{lines}"), "customers"
    )

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        customers_df = read_raw_csv(spark, path, "customers", multiline=False)

    assert sorted(collect_rows(customers_df, "line_no", "customer_id")) == [
        (n, f"c{n}") for n in range(1, 2001)
    ]


def test_missing_column_error_includes_column_name(spark, tmp_path):
    path = csv_path(
        write_files(tmp_path, customers=CUSTOMER_HEADER.replace("country,", "")),
        "customers",
    )

    with pytest.raises(DataQualityError, match="lacks the columns country"):
        read_raw_csv(spark, path, "customers")
