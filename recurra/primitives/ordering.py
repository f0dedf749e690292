"""Skew-resistant ranks, running totals and next-row lookups for groups of any size.

A window function processes each group in a single task. This module range-partitions rows by group and sort order
instead, which splits a large group into evenly sized chunks. Windows run within each chunk, and a side table
carries values across chunk boundaries. Only one group can span each boundary, so that table has fewer rows than
there are partitions and is safe to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from recurra.functions import ColumnOrName
from recurra.functions.numbers import coalesce_zero
from recurra.session import materialize

_CHUNK_COLUMN = "_chunk"
_CARRY_COLUMN = "_carried"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows ordered within their groups. Create an instance with `of`, add columns, then call `rows` for the result."""

    chunks: DataFrame
    group: Sequence[str]
    order: Sequence[ColumnOrName]

    @classmethod
    def of(
        cls, df: DataFrame, group: Sequence[str], order: Sequence[ColumnOrName]
    ) -> OrderedGroups:
        """Range-partition `df` by `group` and `order`.

        `order` must not have ties within a group. An empty `group` treats the whole table as one group.
        Range boundaries come from a sample, so the chunks are checkpointed to keep them stable in later steps.
        """
        chunks = df.repartitionByRange(*group, *order).withColumn(
            _CHUNK_COLUMN, F.spark_partition_id()
        )
        return cls(materialize(chunks), group, order)

    def rows(self) -> DataFrame:
        """Return the DataFrame with all columns added so far."""
        return self.chunks.drop(_CHUNK_COLUMN)

    def with_running_totals(self, **exprs: Column) -> OrderedGroups:
        """Add an inclusive cumulative sum for each named, non-null expression. Summing 1 gives a row number."""
        preceding_chunks = self._across_chunks().rowsBetween(
            Window.unboundedPreceding, -1
        )
        offsets = F.struct(
            *(F.sum(name).over(preceding_chunks).alias(name) for name in exprs)
        )
        chunk_totals = self.chunks.groupBy(_CHUNK_COLUMN, *self.group).agg(
            *(F.sum(expr).alias(name) for name, expr in exprs.items())
        )
        joined = self._carry_in(
            chunk_totals, F.when(F.count("*").over(preceding_chunks) > 0, offsets)
        )

        running_window = self._within_chunk().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        totals = {
            name: F.sum(expr).over(running_window)
            + coalesce_zero(F.col(_CARRY_COLUMN)[name])
            for name, expr in exprs.items()
        }
        return replace(self, chunks=joined.withColumns(totals).drop(_CARRY_COLUMN))

    def with_next(self, name: str, columns: Sequence[str]) -> OrderedGroups:
        """Add a struct column `name` with `columns` from the group's next row, or null for the last row."""
        values = F.struct(*columns)
        first_rows = self.chunks.withColumn(
            "_position", F.row_number().over(self._within_chunk())
        ).where("_position = 1")
        joined = self._carry_in(first_rows, F.lead(values).over(self._across_chunks()))

        next_values = F.coalesce(
            F.lead(values).over(self._within_chunk()), _CARRY_COLUMN
        )
        return replace(
            self, chunks=joined.withColumn(name, next_values).drop(_CARRY_COLUMN)
        )

    def _within_chunk(self) -> WindowSpec:
        return Window.partitionBy(_CHUNK_COLUMN, *self.group).orderBy(*self.order)

    def _across_chunks(self) -> WindowSpec:
        return Window.partitionBy(*self.group).orderBy(_CHUNK_COLUMN)

    def _carry_in(self, chunk_summary: DataFrame, carry_value: Column) -> DataFrame:
        """Broadcast-join `carry_value` by chunk and group. It is null unless the group spans a chunk boundary."""
        join_key = F.struct(_CHUNK_COLUMN, *self.group)
        boundaries = chunk_summary.select(
            join_key.alias("_place"), carry_value.alias(_CARRY_COLUMN)
        ).where(F.col(_CARRY_COLUMN).isNotNull())
        return self.chunks.join(
            F.broadcast(boundaries), join_key == F.col("_place"), "left"
        ).drop("_place")
