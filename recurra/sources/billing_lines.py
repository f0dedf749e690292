"""Line-by-line validation and parsing of the billing system's weekly CSV files.

Spark's CSV parser silently repairs stray and unclosed quotes. These files need an explicit validation result
for every line, so each line's structure is checked against a regex before its fields are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recurra.functions.dates import parse_iso_date
from recurra.functions.numbers import MONEY_TYPE
from recurra.functions.text import null_if_missing, parse_amount
from recurra.sources.csv_records import FIELD_PATTERN
from recurra.sources.schemas import RAW_SCHEMAS, Schema

INVOICE_SCHEMA: Schema = {
    **RAW_SCHEMAS["invoices"],
    "amount_due": MONEY_TYPE,
    "amount_paid": MONEY_TYPE,
}

VERDICT_OK = "ok"

# Verdicts for lines that contain no invoice but are not errors.
IGNORABLE_VERDICTS = ("blank", "header")

# Maximum number of digits before the decimal point for each plain numeric column.
_MAX_INTEGER_DIGITS = {"amount_paid": 10, "discount_pct": 3}

_NEXT_FIELD_PATTERN = rf"\G({FIELD_PATTERN}),"
_LINE_PATTERN = (
    rf"\A(?:{FIELD_PATTERN})(?:,(?:{FIELD_PATTERN})){{{len(INVOICE_SCHEMA) - 1}}}\z"
)


def parse_billing_lines(lines: DataFrame) -> DataFrame:
    """Add a `verdict` and the seven typed invoice columns, which are null unless the verdict is `ok`.

    The verdict is the first match among `blank`, `bad_shape` (not seven well-formed fields), `header`,
    `missing_id`, `bad_date`, `bad_number` and `ok`.
    """
    classified = (
        lines.withColumn(
            "_fields",
            F.regexp_extract_all(
                F.concat("line_text", F.lit(",")), F.lit(_NEXT_FIELD_PATTERN)
            ),
        )
        .withColumns(
            {
                name: _unquote(F.get("_fields", index))
                for index, name in enumerate(INVOICE_SCHEMA)
            }
        )
        .withColumns({name: null_if_missing(name) for name in INVOICE_SCHEMA})
        .withColumn("verdict", _classify_line())
    )

    typed_cols = {
        name: F.col(name).cast(data_type) for name, data_type in INVOICE_SCHEMA.items()
    }
    typed_cols["amount_due"] = parse_amount("amount_due")
    is_valid = F.col("verdict") == VERDICT_OK
    return classified.select(
        *lines.columns,
        "verdict",
        *(F.when(is_valid, typed_cols[name]).alias(name) for name in typed_cols),
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def _classify_line() -> Column:
    verdict = (
        F.when(F.col("line_text") == "", "blank")
        .when(~F.col("line_text").rlike(_LINE_PATTERN), "bad_shape")
        .when(F.col("invoice_id") == "invoice_id", "header")
        .when(F.col("invoice_id").isNull(), "missing_id")
        .when(parse_iso_date("invoice_date").isNull(), "bad_date")
    )
    for name, max_digits in _MAX_INTEGER_DIGITS.items():
        verdict = verdict.when(
            ~F.col(name).rlike(rf"\A-?[0-9]{{1,{max_digits}}}(\.[0-9]{{1,20}})?\z"),
            "bad_number",
        )
    return verdict.otherwise(VERDICT_OK)
