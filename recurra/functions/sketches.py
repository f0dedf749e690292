"""Mergeable sketches for approximate distinct counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from recurra.functions import ColumnOrName, as_column

# 2^14 HyperLogLog registers: 16 KB per sketch at most, for a standard error of 0.8%.
REGISTER_BITS = 14


def hll_sketch(value: ColumnOrName) -> Column:
    """Aggregate the distinct non-null values of a column of any type into a HyperLogLog sketch."""
    value = as_column(value)
    return F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), REGISTER_BITS)
