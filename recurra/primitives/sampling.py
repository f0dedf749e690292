"""Deterministic sampling that an auditor can reproduce with any tool that supports MD5."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_rows(
    df: DataFrame,
    key: str,
    n: int | None = None,
    fraction: float | None = None,
    seed: int = 42,
) -> DataFrame:
    """Sample `n` rows, or approximately `fraction` of the rows, from a table with one row per `key`.

    Rows are selected by the MD5 hash of `<seed>:<key>`, so the result is independent of partitioning and row order.
    `n` selects the smallest hashes. `fraction` selects hashes whose first 32 bits are below `fraction * 2**32`.
    """
    if (n is None) == (fraction is None):
        raise ValueError("Give either n or fraction.")
    key_hash = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key)))
    if n is not None:
        return df.orderBy(key_hash, key).limit(n)
    return df.where(
        F.conv(key_hash.substr(1, 8), 16, 10).cast("long") < fraction * 2**32
    )
