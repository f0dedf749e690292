"""Lossless reading and writing of CSV exports with a header row.

Quotes are doubled as in RFC 4180, whitespace is preserved, null is an empty field and an empty string is `""`.
"""

import uuid
from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recurra.errors import DataQualityError
from recurra.functions.text import null_if_missing, cast_strict
from recurra.operators.rules import parse_dates
from recurra.primitives.ordering import OrderedGroups
from recurra.sources.csv_records import read_records
from recurra.sources.files import reserve_output_path
from recurra.sources.schemas import RAW_SCHEMAS, Schema, to_ddl

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
}

# A `nullValue` that never occurs in the data ensures that only unquoted empty fields are read as null.
# `charToEscapeQuoteEscaping` is set because it otherwise defaults to NUL, which the parser would then drop.
_LOSSLESS_READ_OPTIONS = {
    **_CSV_OPTIONS,
    "nullValue": uuid.uuid4().hex,
    "charToEscapeQuoteEscaping": '"',
    "mode": "FAILFAST",
}

# Level 3 compresses best among gzip's fast levels.
_GZIP_OPTIONS = {"zlib.compress.level": "THREE"}

# Columns that an export may omit. `line_no` is then derived from the record order and `received_date` is null.
_OPTIONAL_COLUMNS = ("line_no", "received_date")


def write_csv(
    df: DataFrame,
    path: str,
    replace: bool = True,
    rows_per_file: int = 2_000_000,
    header: bool = True,
    compression: str = "none",
) -> None:
    """Write `df` as a directory of CSV files, overwriting a job's previous output by default.

    Most readers can't split compressed files or files with multiline values, so `rows_per_file` limits the size
    of their tasks.
    """
    mode = reserve_output_path(df.sparkSession, path) if replace else "errorifexists"
    writer = df.write.mode(mode).options(
        **_CSV_OPTIONS, **_GZIP_OPTIONS, maxRecordsPerFile=rows_per_file
    )
    writer.csv(path, header=header, compression=compression)


def read_csv(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read files written by `write_csv`. A header or type mismatch fails the job that reads the data."""
    reader = spark.read.schema(_build_string_schema(schema)).options(
        **_LOSSLESS_READ_OPTIONS
    )
    return _cast_to_schema(
        reader.csv(path, multiLine=True, enforceSchema=False), schema
    )


def read_raw_csv(
    spark: SparkSession,
    path: str,
    table: str,
    missing_text: bool = False,
    multiline: bool = True,
) -> DataFrame:
    """Read a core table's CSV export (a file of any size or a directory of files) into the table's raw schema.

    Columns are matched by header name. Tokens such as `NA` and `null` are read as null in numeric and date columns,
    but are preserved in string columns. Any other malformed date or number fails the job that reads it.

    Args:
        missing_text: Also read those tokens, and empty strings, as null in string columns.
        multiline: Allow line breaks inside values. If there are none, disabling this saves a pass over the file.
    """
    schema = RAW_SCHEMAS[table]
    header = spark.read.options(**_CSV_OPTIONS).csv(path).columns
    missing_cols = [
        name for name in schema if name not in header and name not in _OPTIONAL_COLUMNS
    ]
    if missing_cols:
        raise DataQualityError(f"{path} lacks the columns {', '.join(missing_cols)}.")

    parsed = F.from_csv(
        "record",
        _build_string_schema(header),
        {name: str(value) for name, value in _LOSSLESS_READ_OPTIONS.items()},
    )
    is_header = reduce(
        and_, (F.col(name).eqNullSafe(name) for name in schema if name in header)
    )
    raw_df = read_records(spark, path, multiline).select(
        F.col("place").alias("_source"), F.inline(F.array(parsed))
    )
    raw_df = raw_df.where(~is_header)
    if "line_no" in schema and "line_no" not in header:
        numbered_df = (
            OrderedGroups.of(raw_df, [], ["_source"])
            .with_running_totals(line_no=F.lit(1))
            .rows()
        )
        raw_df = numbered_df.withColumn("line_no", F.col("line_no").cast("string"))
    raw_df = raw_df.withColumns(
        {
            name: F.lit(None).cast("string")
            for name in schema
            if name not in raw_df.columns
        }
    )
    null_token_cols = [
        name
        for name, data_type in schema.items()
        if missing_text or data_type != "string"
    ]
    return _cast_to_schema(
        raw_df.withColumns({name: null_if_missing(name) for name in null_token_cols}),
        schema,
    )


def _build_string_schema(columns: Iterable[str]) -> str:
    return to_ddl(dict.fromkeys(columns, "string"))


def _cast_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    date_cols = [name for name, data_type in schema.items() if data_type == "date"]
    non_date_casts = {
        name: cast_strict(name, data_type)
        for name, data_type in schema.items()
        if name not in date_cols
    }
    return parse_dates(df, date_cols).withColumns(non_date_casts).select(*schema)
