"""Helpers for creating, combining and hashing DataFrames."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows. Unlike `createDataFrame`, this starts no Python workers."""
    structs = F.array(*(F.struct(*map(F.lit, row)) for row in rows))
    return spark.tvf.inline(structs.cast(f"array<struct<{schema}>>"))


def digest(df: DataFrame) -> str:
    """Return a short, order-independent checksum of the rows of `df` that changes when any row changes."""
    row_count, hash_sum = df.agg(
        F.count("*"), F.sum(F.xxhash64(*df.columns).cast("decimal(20,0)"))
    ).first()
    return f"{row_count}-{int(hash_sum or 0) % 2**64:016x}"
