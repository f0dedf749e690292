"""Jobs that write the audit trail for data cleaning: the quality report and the quarantine table."""

from pyspark.sql import DataFrame, SparkSession

from recurra.operators import audit
from recurra.operators.quality_log import quality_log
from recurra.session import resolve_output_dir
from recurra.sources.files import HadoopDirectory
from recurra.sources.tables import Tables, read_exports, write_table

QUALITY_REPORT_FILE = "quality_report.md"


def publish_quality_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the rows affected by each of the 17 cleaning checks, and write the counts as a table and a report."""
    return write_quality_log(
        read_exports(spark, data_dir), resolve_output_dir(spark, output_dir, "quality")
    )


def quarantine_dropped_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write rows dropped by cleaning to `quarantine/` with their raw values, and return them with the drop reason."""
    path = f"{resolve_output_dir(spark, output_dir, 'quality')}/quarantine"
    return write_table(audit.dropped_rows(read_exports(spark, data_dir)), path).drop(
        "raw_values"
    )


def write_quality_log(
    raw: Tables, output_dir: str, triaged_invoices: DataFrame | None = None
) -> DataFrame:
    """Write the `quality_log/` table and a Markdown report summarising its 17 rows."""
    log_df = write_table(
        quality_log(raw, triaged_invoices), f"{output_dir}/quality_log"
    )
    checks = sorted(log_df.collect())
    lines = [
        "# What cleaning found",
        "",
        f"{len(checks)} checks touched {sum(check.rows_affected for check in checks)} rows in all.",
        "",
        "| Check | Table | Finding | Rows | Handling |",
        "| ---: | --- | --- | ---: | --- |",
        *(f"| {' | '.join(map(str, check))} |" for check in checks),
        "",
        "Each check counts among the rows that earlier checks left. Check 2 counts spellings, not rows.",
    ]
    HadoopDirectory(log_df.sparkSession, output_dir).write_text(
        QUALITY_REPORT_FILE, "\n".join(lines) + "\n"
    )
    return log_df.orderBy("seq")
