"""Normalization and parsing of user-entered or externally formatted strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from recurra.functions import ColumnOrName, as_column
from recurra.functions.dates import parse_iso_date
from recurra.functions.numbers import cast_money

# Placeholders that export tools write for null values.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan")

_CASED_CHARS = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"
_OUTER_WHITESPACE_PATTERN = r"(?U)\A\s++|(?<!\s)\s++\z"


def strip_whitespace(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace; `trim` would leave tabs and non-breaking spaces."""
    return F.regexp_replace(text, _OUTER_WHITESPACE_PATTERN, "")


def title_case(text: ColumnOrName) -> Column:
    """Capitalise each run of letters, so `e-COMMERCE` becomes `E-Commerce`; `initcap` only splits on spaces."""
    tokens = F.regexp_extract_all(
        text, F.lit(f"[{_CASED_CHARS}]+|[^{_CASED_CHARS}]+"), 0
    )
    capitalised = F.transform(
        tokens,
        lambda x: F.concat(F.upper(x.substr(1, 1)), F.lower(F.substr(x, F.lit(2)))),
    )
    return F.array_join(capitalised, "")


def normalize_label(text: ColumnOrName) -> Column:
    """Strip and title-case a category label. `Nan` (case-insensitive) is a stringified missing value and becomes null."""
    return F.nullif(title_case(strip_whitespace(text)), F.lit("Nan"))


def null_if_missing(text: ColumnOrName) -> Column:
    """Replace common missing-value placeholders with null."""
    text = as_column(text)
    return F.when(~text.isin(*MISSING_TOKENS), text)


def parse_amount(text: ColumnOrName) -> Column:
    """Parse a monetary amount from a string such as `$1,234.5` or `USD 49`, keeping only digits and dots.

    Signs are stripped too. The result is rounded half up to cents, and is null if the remaining string
    is not a valid number or has more than ten digits before the decimal point.
    """
    return cast_money(F.regexp_replace(text, "[^0-9.]", "").try_cast("decimal(12,2)"))


def cast_strict(column: str, data_type: str) -> Column:
    """Cast a string column. For non-string types, empty strings become null and malformed values raise an error."""
    text = F.col(column)
    if data_type == "string":
        return text
    if data_type == "date":
        parsed = parse_iso_date(text)
    elif data_type in ("int", "bigint"):
        # DataFrame libraries write integer columns that contain nulls as floats, e.g. 12.0.
        parsed = (
            F.when(text.contains("."), F.regexp_replace(text, r"\.0+\z", ""))
            .otherwise(text)
            .try_cast(data_type)
        )
    else:
        parsed = text.try_cast(data_type)
    cast_error = F.raise_error(
        F.concat(F.lit(f"Malformed {data_type} in column {column}: "), text)
    )
    return F.when(text != "", F.coalesce(parsed, cast_error))
