"""Jobs that import the five raw CSV exports, or clean them and write a data quality report."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from recurra.jobs.quality import write_quality_log
from recurra.operators import audit, cleaning, rules
from recurra.primitives.joins import drop_rare_orphans
from recurra.session import resolve_output_dir, run_concurrently
from recurra.sources.csv_files import read_csv, read_raw_csv, write_csv
from recurra.sources.files import HadoopDirectory, reserve_output_path
from recurra.sources.schemas import CORE_TABLES
from recurra.sources.tables import Tables, get_export_path, write_table


def run_cleaning(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    missing_text: bool = False,
    multiline: bool = True,
    compression: str = "gzip",
) -> DataFrame:
    """Clean the five `<table>.csv` exports into CSV directories of the same name; return input and output row counts.

    The exports are parsed once and staged in shared storage before any output is written, so a malformed date
    or number fails the job and leaves previous outputs intact. Output files are compressed unless
    `compression` is "none". See `read_raw_csv` for `missing_text` and `multiline`.
    """
    output_dir = resolve_output_dir(spark, output_dir, "clean")
    if HadoopDirectory(spark, output_dir).uri == HadoopDirectory(spark, data_dir).uri:
        raise ValueError(
            "The clean tables would replace the raw ones; choose another output folder."
        )

    raw_tables = _convert_csv_to_parquet(
        spark,
        data_dir,
        resolve_output_dir(spark, None, "typed"),
        missing_text,
        multiline,
    )
    clean_tables = cleaning.clean_all_tables(raw_tables, drop_rare_orphans)
    rules.assert_unique(clean_tables.customers, ["customer_id"])

    for name in CORE_TABLES:
        reserve_output_path(spark, csv_path(output_dir, name))
    write = partial(write_csv, compression=compression)
    write_tasks = [
        partial(write, df, csv_path(output_dir, name))
        for name, df in clean_tables.items()
    ]
    run_concurrently(
        spark, [partial(write_quality_log, raw_tables, output_dir), *write_tasks]
    )
    output_tables = Tables.build(
        lambda name: read_csv(
            spark, csv_path(output_dir, name), dict(clean_tables[name].dtypes)
        )
    )
    return audit.row_counts(raw_tables, output_tables)


def import_raw_exports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    missing_text: bool = False,
    multiline: bool = True,
) -> DataFrame:
    """Import the five CSV exports, uncleaned, as the typed tables all other commands read; return control totals.

    If the output directory contains a previous load, all five files are parsed before anything is overwritten, so a
    malformed number or date leaves that load intact. See `read_raw_csv` for `missing_text` and `multiline`.
    """
    output_dir = resolve_output_dir(spark, output_dir, "typed")
    if not HadoopDirectory(spark, output_dir).names():
        return audit.compute_control_totals(
            _convert_csv_to_parquet(
                spark, data_dir, output_dir, missing_text, multiline
            )
        )

    staged_tables = _convert_csv_to_parquet(
        spark,
        data_dir,
        resolve_output_dir(spark, None, "typed"),
        missing_text,
        multiline,
    )
    for name in CORE_TABLES:
        reserve_output_path(spark, get_export_path(output_dir, name))
    write_tasks = [
        partial(write_table, df, get_export_path(output_dir, name))
        for name, df in staged_tables.items()
    ]
    return audit.compute_control_totals(Tables(*run_concurrently(spark, write_tasks)))


def csv_path(base_dir: str, name: str) -> str:
    """Return the CSV path for a table, which may be a single file or a directory of files."""
    return f"{base_dir}/{name}.csv"


def _convert_csv_to_parquet(
    spark: SparkSession,
    csv_dir: str,
    parquet_dir: str,
    missing_text: bool,
    multiline: bool,
) -> Tables:
    def convert_table(name: str) -> DataFrame:
        df = read_raw_csv(spark, csv_path(csv_dir, name), name, missing_text, multiline)
        return write_table(df, get_export_path(parquet_dir, name))

    return Tables(
        *run_concurrently(spark, [partial(convert_table, name) for name in CORE_TABLES])
    )
