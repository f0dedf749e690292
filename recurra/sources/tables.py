"""A container for the five core tables, and Parquet read and write helpers."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from recurra.sources.files import reserve_output_path
from recurra.sources.schemas import CORE_TABLES, RAW_SCHEMAS, to_ddl


@dataclass(frozen=True)
class Tables:
    """The five core tables at one pipeline stage."""

    customers: DataFrame
    subscriptions: DataFrame
    invoices: DataFrame
    usage_events: DataFrame
    support_tickets: DataFrame

    @classmethod
    def build(cls, table_factory: Callable[[str], DataFrame]) -> Tables:
        """Build the five tables by calling `table_factory` with each table name."""
        return cls(**{name: table_factory(name) for name in CORE_TABLES})

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    def items(self) -> list[tuple[str, DataFrame]]:
        """Return (name, DataFrame) pairs in dependency order, parent tables first."""
        return [(name, self[name]) for name in CORE_TABLES]


def get_export_path(data_dir: str, name: str) -> str:
    """Return the path of an export, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_export(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw Parquet export with its declared schema."""
    return spark.read.schema(to_ddl(RAW_SCHEMAS[name])).parquet(
        get_export_path(data_dir, name)
    )


def read_exports(spark: SparkSession, data_dir: str) -> Tables:
    """Read the five raw Parquet exports."""
    return Tables.build(lambda name: read_export(spark, data_dir, name))


def write_table(
    df: DataFrame, path: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write `df` as Parquet to `path`, overwriting any previous job output, and return the table read back."""
    df.write.mode(reserve_output_path(df.sparkSession, path)).options(
        **options or {}
    ).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
