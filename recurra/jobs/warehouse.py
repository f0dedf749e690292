"""Load the clean tables into the Spark catalog so they can be queried by name in SQL."""

import logging
import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recurra.errors import DataQualityError
from recurra.functions.dates import month_label, month_number
from recurra.operators import audit, cleaning
from recurra.primitives.frames import union_by_name
from recurra.primitives.joins import drop_rare_orphans
from recurra.primitives.partitions import aggregate_per_key
from recurra.session import default_settings, resolve_output_dir, run_concurrently
from recurra.sources.files import HadoopDirectory
from recurra.sources.schemas import CORE_TABLES
from recurra.sources.tables import Tables, read_exports, write_table

logger = logging.getLogger(__name__)

DEFAULT_DATABASE = "recurra"

# Parquet rows expand to about 20x their on-disk size during a sort. Splits of this size sort without spilling.
_SMALL_SPLIT_CONF = {"spark.sql.files.maxPartitionBytes": "16m"}

# Keep row groups small so that each one in a sorted file covers a narrow date range.
_SMALL_ROW_GROUP_OPTIONS = {"parquet.block.row.count.limit": "100000"}


def load_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str = DEFAULT_DATABASE,
) -> DataFrame:
    """Load the five clean tables as `<database>.<table>`, and return their monthly row and distinct ID counts."""
    clean_tables = cleaning.clean_all_tables(
        read_exports(spark, data_dir), drop_rare_orphans
    )
    published_tables = publish_tables(
        clean_tables, resolve_output_dir(spark, output_dir, "warehouse"), database
    )
    return union_by_name(
        *(_count_rows_by_month(name, rows) for name, rows in published_tables.items())
    )


def publish_tables(tables: Tables, location: str, database: str) -> Tables:
    """Publish `tables` to `database`, replacing the previous load, and return them as read from the catalog.

    Follows write-audit-publish: each load is written to a new directory and its keys are validated before the catalog
    is updated. Queries never see a partially written table, and a load with orphan rows leaves the previous one live.
    Duplicate primary keys are kept, logged, and counted in `key_violations`. Old loads must be cleaned up separately.
    """
    spark = tables.customers.sparkSession
    location = HadoopDirectory(spark, location).uri
    load_dir = f"{location}/load-{uuid.uuid4().hex}"

    with default_settings(spark, _SMALL_SPLIT_CONF):
        staged_tables = Tables(
            *run_concurrently(
                spark,
                [
                    partial(_write_sorted_table, name, rows, load_dir)
                    for name, rows in tables.items()
                ],
            )
        )
    violations = write_table(
        audit.key_violations(staged_tables), f"{load_dir}/key_violations"
    )
    for check in violations.where(F.col("violations") > 0).collect():
        if check.check_kind == "foreign_key":
            raise DataQualityError(
                f"{check.violations} rows of {check.table_name} have no parent."
            )
        logger.warning(
            "%d rows of %s repeat a primary key.", check.violations, check.table_name
        )

    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(?) LOCATION ?", [database, location]
    )
    for name, rows in [*staged_tables.items(), ("key_violations", violations)]:
        _point_at(f"{database}.{name}", f"{load_dir}/{name}", rows)
    return read_warehouse(spark, database)


def read_warehouse(spark: SparkSession, database: str = DEFAULT_DATABASE) -> Tables:
    """Read the warehouse tables. Operators can use them directly, so reports don't have to repeat the cleaning."""
    return Tables.build(lambda name: spark.table(f"{database}.{name}"))


def _point_at(table: str, path: str, rows: DataFrame) -> None:
    """Create the table at `path`, or switch an existing table's location in one step so it stays queryable."""
    spark = rows.sparkSession
    if spark.catalog.tableExists(table):
        spark.sql("ALTER TABLE IDENTIFIER(?) SET LOCATION ?", [table, path])
        spark.catalog.refreshTable(table)
    else:
        spark.catalog.createTable(table, path, "parquet", rows.schema)


def _write_sorted_table(name: str, rows: DataFrame, load_dir: str) -> DataFrame:
    """Write each file sorted by date, so date filters can use Parquet statistics to skip most row groups and pages.

    Unlike partitioning by month, this needs no shuffle and no extra partition column for queries to filter on.
    """
    sorted_df = rows.sortWithinPartitions(CORE_TABLES[name].date_column)
    return write_table(sorted_df, f"{load_dir}/{name}", _SMALL_ROW_GROUP_OPTIONS)


def _count_rows_by_month(name: str, rows: DataFrame) -> DataFrame:
    table_spec = CORE_TABLES[name]
    ids_df = rows.select(
        table_spec.id_column, month_number(table_spec.date_column).alias("month")
    )
    id_counts = aggregate_per_key(
        ids_df,
        table_spec.id_column,
        lambda df: df.groupBy(table_spec.id_column, "month").count(),
    )
    monthly_counts = id_counts.groupBy("month").agg(
        F.sum("count").alias("row_count"),
        F.count(table_spec.id_column).alias("distinct_ids"),
    )
    return monthly_counts.select(F.lit(name).alias("table_name"), "*").withColumn(
        "month", month_label("month")
    )
