"""Tests that skew-safe primitives match their naive equivalents and spread hot keys across partitions."""

import random
import statistics
from datetime import date

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from recurra.functions.dates import month_label, month_number
from recurra.primitives import joins
from recurra.primitives.groups import last_per_key, repeat_rows
from recurra.primitives.joins import join_parent, filter_by_batch_keys
from recurra.primitives.median import exact_median
from recurra.primitives.months import running_balance, aggregate_monthly_changes
from recurra.primitives.ordering import OrderedGroups
from recurra.primitives.sampling import sample_rows
from tests.helpers import (
    LARGE_DATA_CONF,
    assert_same_rows,
    collect_rows,
    session_settings,
)

ROWS = 6000


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with session_settings(
        spark, {**LARGE_DATA_CONF, "spark.sql.shuffle.partitions": "12"}
    ):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame split into thirds: one hot key, null keys and many low-frequency keys."""
    key = F.expr("CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN concat('k', id % 500) END")
    return spark.range(ROWS).select(
        "id", key.alias("key"), (F.col("id") % 7).alias("value")
    )


def largest_partition_fraction(df) -> float:
    partition_ids = [
        row.task
        for row in df.select("*", F.spark_partition_id().alias("task")).collect()
    ]
    return partition_ids.count(statistics.mode(partition_ids)) / len(partition_ids)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_and_spreads_hot_keys(spark, skewed, how):
    parent_df = (
        skewed.where("id < 300")
        .select("key")
        .distinct()
        .withColumn("detail", F.length("key"))
    )

    joined_df = join_parent(skewed, parent_df, "key", how)

    assert joined_df.columns[:3] == skewed.columns
    assert_same_rows(
        joined_df.collect(),
        skewed.join(parent_df, "key", how).select(joined_df.columns).collect(),
    )
    assert largest_partition_fraction(joined_df) < 0.2


def test_salted_join_spreads_distinct_rows_with_same_invoice_id(spark):
    invoices_df = spark.range(ROWS).selectExpr(
        "string(id DIV 9999) AS invoice_id", "id DIV 9999 AS key", "id AS amount"
    )

    assert (
        largest_partition_fraction(
            join_parent(invoices_df, spark.range(5).toDF("key"), "key")
        )
        < 0.25
    )


def test_filter_by_batch_keys_avoids_shuffle_for_small_batch(skewed, capsys):
    filtered_df = filter_by_batch_keys(skewed, skewed.where("id IN (1, 2)"), "key")
    filtered_df.explain()

    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    assert_same_rows(filtered_df.collect(), skewed.where("key = 'k1'").collect())


@pytest.mark.parametrize("few", [True, False])
def test_drop_rare_orphans_shuffles_only_when_many_keys_are_unmatched(
    skewed, capsys, monkeypatch, few
):
    parent_df = skewed.where("id < 1200").select("key")
    if not few:
        monkeypatch.setattr(joins, "_MAX_BATCH_KEY_BYTES", 100)

    matched_df = joins.drop_rare_orphans(skewed, parent_df, "key")
    matched_df.explain()

    assert ("Exchange hashpartitioning" not in capsys.readouterr().out) == few
    assert_same_rows(
        matched_df.collect(),
        skewed.join(parent_df, "key", "left_semi").select(skewed.columns).collect(),
    )


def test_join_without_hot_keys_is_not_salted(spark, capsys):
    child_df = spark.range(ROWS).withColumn("key", F.col("id") + 1)

    join_parent(child_df, spark.range(ROWS).toDF("key"), "key").explain()

    assert "salt" not in capsys.readouterr().out


@pytest.mark.parametrize("group", [["key"], []])
def test_ordered_groups_match_window_functions_and_split_large_groups(skewed, group):
    order_by = [F.desc("value"), "id"]
    window = Window.partitionBy(*group).orderBy(*order_by)
    expected_df = skewed.select(
        "*",
        F.row_number().over(window),
        F.sum("value").over(window),
        F.lead(F.struct("id")).over(window),
    )

    ordered_groups = OrderedGroups.of(skewed, group, order_by)
    actual_df = (
        ordered_groups.with_running_totals(rank=F.lit(1), total=F.col("value"))
        .with_next("next", ["id"])
        .rows()
    )

    assert_same_rows(actual_df.collect(), expected_df.collect())
    assert largest_partition_fraction(ordered_groups.rows()) < 0.2


@pytest.mark.parametrize(
    "values",
    [
        [None],
        [5],
        [2, 5, None],
        [1, 1, 1, 9],
        [-(2**31), 2**31 - 1],
        [65_535, 65_536, -3, 70_000],
        random.Random(1).choices(range(-300_000, 300_000), k=1000),
        random.Random(2).choices(range(9), k=1001),
    ],
)
def test_exact_median(spark, values):
    non_null = [value for value in values if value is not None]
    df = spark.createDataFrame(pa.table({"hours": pa.array(values, pa.int32())}))

    assert spark.range(1).select(exact_median(df, "hours")).first()[0] == (
        statistics.median(non_null) if non_null else None
    )


def test_last_per_key_keeps_whole_rows_and_ranks_null_lowest(spark):
    df = spark.sql(
        "VALUES (2, 'a', NULL), (NULL, 'a', 'x'), (1, 'a', 'y'), (1, NULL, 'z') AS t(place, key, note)"
    )

    assert set(collect_rows(last_per_key(df, ["key"], ["place"]))) == {
        (2, "a", None),
        (1, None, "z"),
    }


def test_repeat_rows_spreads_large_counts_across_partitions(spark):
    counts_df = spark.sql(
        "VALUES ('many', 1001), ('one', 1), ('none', 0) AS t(name, times)"
    )

    repeated_df = repeat_rows(counts_df, "times", slice_size=50)

    assert dict(collect_rows(repeated_df.groupBy("name").count())) == {
        "many": 1001,
        "one": 1,
    }
    assert largest_partition_fraction(repeated_df) < 0.2


def test_running_balance_carries_forward_through_months_without_changes(spark):
    changes_df = spark.sql(
        "VALUES (DATE'2025-01-05', 5), (DATE'2025-03-09', -2), (DATE'2025-05-01', 9) AS t(day, amount)"
    )

    monthly_df = aggregate_monthly_changes(
        changes_df.select(month_number("day").alias("month_no"), "amount"),
        [],
        date(2025, 4, 15),
    )

    actual = collect_rows(
        monthly_df, month_label("month_no"), running_balance("amount", [])
    )
    assert actual == [("2025-01", 5), ("2025-02", 5), ("2025-03", 3), ("2025-04", 3)]


def test_sample_rows_depends_on_seed_but_not_on_partitioning(skewed):
    def sample_ids(df, **options):
        return set(collect_rows(sample_rows(df, "id", **options), "id"))

    assert len(sample_ids(skewed, n=25)) == 25
    assert (
        sample_ids(skewed, n=25)
        == sample_ids(skewed.repartition(7), n=25)
        != sample_ids(skewed, n=25, seed=1)
    )
    assert len(sample_ids(skewed, fraction=0.1)) == pytest.approx(ROWS / 10, rel=0.15)
    with pytest.raises(ValueError):
        sample_rows(skewed, "id", n=1, fraction=0.1)


def test_join_parent_preserves_partitioning_of_small_single_key_child_table(spark):
    child_df = spark.range(0, 400, 1, 4).selectExpr("id AS child", "id DIV 400 AS key")
    parent_df = spark.range(0, 20_000, 1, 4).selectExpr("id AS key", "-id AS detail")

    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        partition_counts_df = (
            join_parent(child_df, parent_df, "key")
            .groupBy(F.spark_partition_id())
            .count()
        )
        assert collect_rows(partition_counts_df, "count") == [(100,)] * 4
