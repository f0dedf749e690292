"""Parallel reader for large CSV files whose values may contain line breaks.

Spark reads a multiline CSV file in a single task, because a task that starts mid-file can't tell whether it is inside
a quoted field. A position is inside a quoted field if and only if an odd number of quotes precede it. This reader
therefore splits the file by line, counts the lines with an odd number of quotes in each split, and uses the cumulative
counts to group lines into records.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recurra.functions.numbers import coalesce_zero
from recurra.session import materialize_as_parquet

# Matches one field: either fully quoted with inner quotes doubled, or free of commas and quotes. The quantifiers are
# possessive, so matching runs in linear time and can't overflow the stack on long lines.
FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^,"]*+'

_UNCLOSED_QUOTE_PATTERN = rf'\A(?:(?:{FIELD_PATTERN}),)*+"(?:[^"]++|"")*+\z'
_COMPLETE_RECORD_PATTERN = rf"\A(?:(?:{FIELD_PATTERN}),)*+(?:{FIELD_PATTERN})\r?\z"


def read_records(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Read the files at `path` into `record` (raw text without the line ending) and `place` (a file-order sort key).

    Headers are kept and blank lines are dropped. Lines are shuffled only if a record spans multiple lines, in which
    case a misplaced quote fails the job. With `multiline=False`, each line is treated as one record.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("line"),
        F.col("value").alias("record"),
    )
    records = _merge_multiline_records(lines) if multiline else lines
    text = F.when(
        F.col("record").endswith("\r"), F.left("record", F.length("record") - 1)
    ).otherwise(F.col("record"))
    return records.select(
        F.struct("file", "split", "line").alias("place"), text.alias("record")
    ).where("record <> ''")


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    quote_count = F.octet_length("record") - F.octet_length(
        F.replace("record", F.lit('"'))
    )
    parity_df = lines.withColumn("toggles", quote_count % 2)
    if parity_df.where("toggles > 0").isEmpty():
        return lines

    # Split boundaries depend on the current executor count, so materialize to give all later steps the same scan.
    parity_df = materialize_as_parquet(parity_df, "csv-lines")
    split_totals = parity_df.groupBy("file", "split").agg(
        F.sum("toggles").alias("toggles")
    )

    def sum_preceding_toggles(order_col: str, *partition_cols: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce_zero(F.sum("toggles").over(window))

    split_offsets = split_totals.select(
        "file", "split", sum_preceding_toggles("split", "file").alias("carried")
    )
    cumulative_df = parity_df.join(split_offsets, ["file", "split"])
    cumulative_df = cumulative_df.withColumn(
        "before", F.col("carried") + sum_preceding_toggles("line", "file", "split")
    )
    is_record_start = F.col("before") % 2 == 0
    is_single_line = is_record_start & (F.col("toggles") == 0)

    fragment = F.struct(
        "split",
        "line",
        _validate_format(
            F.col("record"), ~is_record_start, _UNCLOSED_QUOTE_PATTERN
        ).alias("text"),
    )
    multiline_groups = cumulative_df.where(~is_single_line).groupBy(
        "file", F.shiftright("before", 1)
    )
    fragments_df = multiline_groups.agg(
        F.sort_array(F.collect_list(fragment)).alias("parts")
    )
    record = _validate_format(
        F.array_join("parts.text", "\n"), F.lit(False), _COMPLETE_RECORD_PATTERN
    )
    merged_df = fragments_df.select(
        "file", F.expr("parts[0].split"), F.expr("parts[0].line"), record
    )
    return cumulative_df.where(is_single_line).select(lines.columns).union(merged_df)


def _validate_format(text: Column, skip_validation: Column, pattern: str) -> Column:
    quote_error = F.raise_error(
        F.concat(
            F.lit("A quote is out of place in the CSV record: "),
            F.left(text, F.lit(200)),
        )
    )
    return F.when(skip_validation | text.rlike(pattern), text).otherwise(quote_error)
