"""Check that batch writes to stored tables are atomic and idempotent."""

from unittest import mock

import pytest
from pyspark.sql import functions as F

from recurra.sources.files import HadoopDirectory
from recurra.sources.stored_tables import UpsertTable, StoredTable
from tests.helpers import collect_rows, crash_before_commit

SCHEMA = "month string, amount bigint"


@pytest.fixture
def rows(spark):
    def build_df(**amounts):
        values = ", ".join(
            f"('{month}', {amount}L)" for month, amount in amounts.items()
        )
        return spark.sql(f"VALUES {values} AS t(month, amount)")

    return build_df


def test_new_table_is_empty_with_declared_columns(spark, output):
    df = StoredTable(spark, output, SCHEMA).read()

    assert (df.columns, df.count()) == (["month", "amount"], 0)


def test_append_is_idempotent_per_batch_id(spark, output, rows):
    table = StoredTable(spark, output, SCHEMA)

    for batch_id in ("week 1/a", "week 1/a", "1/a", None, None):
        table.append(rows(jan=1), batch_id)

    assert table.read().count() == 4


def test_crash_before_commit_leaves_table_unchanged(spark, output, rows):
    table = StoredTable(spark, output, SCHEMA)
    table.append(rows(jan=1), "first")

    with crash_before_commit("output"):
        table.replace(rows(jan=2), "second")
    assert (
        collect_rows(table.read()),
        table.has("second"),
        len(table.unused_folders()),
    ) == ([("jan", 1)], False, 1)

    table.replace(rows(jan=2), "second")
    assert collect_rows(table.read()) == [("jan", 2)]


def test_replace_overwrites_only_listed_partitions_even_without_new_rows(
    spark, output, rows
):
    table = StoredTable(spark, output, SCHEMA, partition_by=F.col("month"))
    table.append(rows(jan=1, feb=2, mar=3))
    snapshot_df = table.read()
    january_files = table.read(["jan"]).inputFiles()

    table.replace(rows(feb=20), partitions=["feb", "mar"])

    assert dict(collect_rows(table.read())) == {"jan": 1, "feb": 20}
    assert table.read(["jan"]).inputFiles() == january_files
    assert dict(collect_rows(snapshot_df)) == {"jan": 1, "feb": 2, "mar": 3}


@pytest.mark.parametrize("max_deltas", [0, 2])
def test_compaction_preserves_merged_results(spark, output, rows, max_deltas):
    def sum_by_month(df):
        return df.groupBy("month").agg(F.sum("amount").alias("amount"))

    totals = UpsertTable(StoredTable(spark, output, SCHEMA), sum_by_month, max_deltas)

    for batch_id in range(1, 6):
        totals.merge(rows(jan=1), str(batch_id))
        totals.merge(rows(jan=1), str(batch_id))
        assert collect_rows(totals.read()) == [("jan", batch_id)]
        assert len(totals.table.folders()) <= max_deltas + 1


def test_appends_are_compacted_by_partition_without_listing_commits_or_rewriting_old_rows(
    spark, output, rows
):
    table = StoredTable(spark, output, SCHEMA, partition_by=F.col("month"))
    table.append(rows(jan=1, feb=0))
    january_files = table.read(["jan"]).inputFiles()

    for batch_id in range(1, 8):
        table.append(rows(feb=batch_id), str(batch_id), max_deltas=2)

    with mock.patch.object(HadoopDirectory, "names", side_effect=AssertionError):
        reopened_table = StoredTable(spark, output, SCHEMA, partition_by=F.col("month"))
        assert (
            reopened_table.commits(),
            reopened_table.has("3"),
            reopened_table.has("8"),
        ) == (8, True, False)
        assert sorted(collect_rows(reopened_table.read(["feb"]), "amount")) == [
            (amount,) for amount in range(8)
        ]
    assert sorted(table.folders().values()) == [0, 0, 0, 1, 1]
    assert table.read(["jan"]).inputFiles() == january_files


def test_crashed_batch_stays_uncommitted_when_another_batch_reuses_its_commit_number(
    spark, output, rows
):
    table = StoredTable(spark, output, SCHEMA)
    with crash_before_commit("output"):
        table.append(rows(jan=1), "stopped")
    table.append(rows(jan=2), "other")

    assert not table.has("stopped")


def test_publish_text_does_not_overwrite_existing_file(spark, output):
    directory = HadoopDirectory(spark, output)
    directory.publish_text("record", "première")

    with pytest.raises(FileExistsError):
        directory.publish_text("record", "second")
    assert (directory.names(), directory.read_text("record")) == (
        ["record"],
        "première",
    )
