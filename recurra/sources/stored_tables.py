"""Parquet tables with atomic commits, for incremental and streaming jobs.

Plain Parquet can't be overwritten while it is being read, and an interrupted write leaves partial output. Each write
therefore creates a new directory under `data/`, then publishes a commit file under `commits/` that lists the active
directories. A run that fails before committing leaves the table unchanged. A write may specify a batch name; batches
that are already committed are skipped, which makes replays idempotent.

A table supports one writer at a time. Files are never deleted; `unused_folders` lists what can be cleaned up.
"""

import json
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterable
from itertools import count
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession

from recurra.sources.files import HadoopDirectory

# Maximum number of directories per partition and compaction level before they are compacted into one.
MAX_DELTAS = 16

_PARTITION_COLUMN = "part"

CombineFn = Callable[[DataFrame], DataFrame]


class StoredTable:
    """A Parquet table that commits each batch atomically.

    `partition_by` is an optional expression that yields short partition values, such as months. It allows individual
    partitions to be read or overwritten without touching the files of the others.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Column | None = None,
    ):
        self._spark = spark
        self.path = path
        self._data_dir = f"{path}/data"
        self._commits = HadoopDirectory(spark, f"{path}/commits")
        self._claims = HadoopDirectory(spark, f"{path}/batches")
        self._schema = schema
        self._partition_by = partition_by
        self._known_commits = 0

    def commits(self) -> int:
        """Return the number of commits, using exponential search over the consecutively numbered commit files."""
        step = 1
        while step:
            if self._commits.has(_commit_file_name(self._known_commits + step - 1)):
                self._known_commits += step
                step *= 2
            else:
                step //= 2
        return self._known_commits

    def has(self, batch_name: str | None) -> bool:
        """Return whether the batch was committed. Its marker, written before the commit, names the commit file to check."""
        if batch_name is None or not self._claims.has(_batch_marker_name(batch_name)):
            return False
        commit_file = self._claims.read_text(_batch_marker_name(batch_name))
        return (
            bool(commit_file)
            and self._commits.has(commit_file)
            and self._record(commit_file)["batch"] == batch_name
        )

    def folders(self) -> dict[str, int]:
        """Return the active directories under `data/`, mapped to their compaction levels."""
        num_commits = self.commits()
        return (
            self._record(_commit_file_name(num_commits - 1))["folders"]
            if num_commits
            else {}
        )

    def unused_folders(self) -> list[str]:
        """Return superseded or uncommitted directories. They are safe to delete once no reader or writer is active."""
        active_folders = {folder.partition("/")[0] for folder in self.folders()}
        all_folders = HadoopDirectory(self._spark, self._data_dir).names()
        return [
            f"{self._data_dir}/{name}"
            for name in all_folders
            if name not in active_folders
        ]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table, optionally pruned to `partitions`. Later commits don't affect the result."""
        return self._scan(
            f
            for f in self.folders()
            if partitions is None or _parse_partition_value(f) in partitions
        )

    def append(
        self,
        df: DataFrame,
        batch_name: str | None = None,
        combine: CombineFn | None = None,
        max_deltas: int = MAX_DELTAS,
    ) -> None:
        """Append rows, compacting a partition's directories when more than `max_deltas` share a compaction level.

        Tiered compaction keeps both the directory count and write amplification logarithmic in the number of batches.
        If given, `combine` reduces the rows being compacted.
        """
        if self.has(batch_name):
            return
        folders = self.folders() | self._write(df)
        for level in count():
            level_folders = [
                folder
                for folder, folder_level in folders.items()
                if folder_level == level
            ]
            folders_per_partition = Counter(map(_parse_partition_value, level_folders))
            to_compact = [
                folder
                for folder in level_folders
                if folders_per_partition[_parse_partition_value(folder)] > max_deltas
            ]
            if not to_compact:
                break
            compacted_df = (
                combine(self._scan(to_compact))
                if combine
                else self._scan(to_compact).hint("rebalance")
            )
            folders = {
                f: n for f, n in folders.items() if f not in to_compact
            } | self._write(compacted_df, level + 1)
        self._commit(folders, batch_name)

    def replace(
        self,
        df: DataFrame,
        batch_name: str | None = None,
        partitions: Collection[str] | None = None,
    ) -> None:
        """Overwrite the whole table, or only the given partitions, with `df`."""
        if not self.has(batch_name):
            retained = {
                f: n
                for f, n in self.folders().items()
                if _parse_partition_value(f) not in (partitions or ())
            }
            self._commit(
                ({} if partitions is None else retained) | self._write(df), batch_name
            )

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(
            *(f"{self._data_dir}/{folder}" for folder in folders)
        )

    def _write(self, df: DataFrame, level: int = 0) -> dict[str, int]:
        folder = uuid.uuid4().hex
        path = f"{self._data_dir}/{folder}"
        if self._partition_by is None:
            df.write.parquet(path)
            return {folder: level}
        # Rebalance so that a small partition is written as one file and a large one is split across tasks.
        partitioned_df = df.withColumn(_PARTITION_COLUMN, self._partition_by).hint(
            "rebalance", _PARTITION_COLUMN
        )
        partitioned_df.write.partitionBy(_PARTITION_COLUMN).parquet(path)
        return {
            f"{folder}/{partition}": level
            for partition in HadoopDirectory(self._spark, path).names()
        }

    def _record(self, name: str) -> dict:
        return json.loads(self._commits.read_text(name))

    def _commit(self, folders: dict[str, int], batch_name: str | None) -> None:
        commit_file = _commit_file_name(self.commits())
        if batch_name is not None:
            self._claims.write_text(_batch_marker_name(batch_name), commit_file)
        self._commits.publish_text(
            commit_file, json.dumps({"batch": batch_name, "folders": folders}, indent=1)
        )


class UpsertTable:
    """A table with one row per key that upserts batches using a `combine` function.

    `combine` reduces any mix of existing and new rows to one row per key, for example by summing them or keeping the
    latest. A key must not move between partitions. By default every batch rewrites the table (copy-on-write), which
    suits small tables. With `max_deltas`, batches are appended and combined at read time (merge-on-read), so write
    cost depends only on the batch size.
    """

    def __init__(self, table: StoredTable, combine: CombineFn, max_deltas: int = 0):
        self.table = table
        self._combine = combine
        self._max_deltas = max_deltas

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        df = self.table.read()
        return self._combine(df) if self._has_deltas() else df

    def merge(self, df: DataFrame, batch_name: str) -> None:
        """Upsert a batch, skipping it if it is already committed."""
        if self._max_deltas:
            self.table.append(
                self._combine(df), batch_name, self._combine, self._max_deltas
            )
        else:
            self.table.replace(
                self._combine(self.table.read().unionByName(df)), batch_name
            )

    def compact(self) -> None:
        """Rewrite the table with all deltas merged, so that reads need no shuffle."""
        if self._has_deltas():
            self.table.replace(self.read())

    def _has_deltas(self) -> bool:
        folders = self.table.folders()
        return len(set(map(_parse_partition_value, folders))) < len(folders)


def _commit_file_name(version: int) -> str:
    return f"{version:010d}.json"


def _batch_marker_name(batch_name: str) -> str:
    return f"{quote(batch_name, safe='')}.txt"


def _parse_partition_value(folder: str) -> str:
    return folder.partition(f"/{_PARTITION_COLUMN}=")[2]
