"""Check that high-cardinality aggregations scale their task count with input size without changing results."""

import re
from dataclasses import replace
from datetime import date
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from recurra import catalog
from recurra.jobs import warehouse
from recurra.primitives.joins import join_parent
from recurra.primitives.partitions import aggregate_per_key, repartition_scan_by_keys
from recurra.sources.tables import read_exports
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    customer,
    make_invoice,
    session_settings,
    make_subscription,
)

SHUFFLE_PARTITIONS = 2


@pytest.fixture(autouse=True)
def small_shares(spark, messy):
    """Lower the advisory partition size so that invoices and usage events each need at least four tasks."""
    min_table_bytes = min(
        get_table_size_bytes(messy, table) for table in ("invoices", "usage_events")
    )
    settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(2 * min_table_bytes),
        "spark.sql.shuffle.partitions": str(SHUFFLE_PARTITIONS),
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with session_settings(spark, settings):
        yield


def get_table_size_bytes(data_dir: str, table: str) -> int:
    return sum(
        path.stat().st_size for path in Path(data_dir, f"{table}.parquet").iterdir()
    )


def assert_repartitioned_before_aggregation(df, key: str, table: str) -> None:
    """Assert that `key` is hashed into more partitions than the default and `table` has no map-side aggregation."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    (scan,) = (
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table}.parquet" in line
    )

    assert (
        max(map(int, re.findall(rf"hashpartitioning\({key}#\d+, (\d+)\)", plan)))
        > SHUFFLE_PARTITIONS
    )
    assert "Aggregate" not in plan[: plan.index(scan)].rpartition("Exchange")[2]


def test_backtest_repartitions_by_customer_before_aggregation(spark, messy):
    backtest_df = catalog.QUERIES["risk_score_backtest"](spark, messy)

    assert_repartitioned_before_aggregation(backtest_df, "customer_id", "usage_events")
    assert_matches_sql(backtest_df, messy, "risk_score_backtest")


def test_hot_keys_are_pre_aggregated_before_shuffle(spark, output):
    keys_df = spark.range(30_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id DIV 6) END AS key"
    )
    keys_df.write.parquet(output)
    captured_dfs = []

    def count_by_key(df):
        captured_dfs.append(df)
        return df.groupBy("key").count()

    counts_df = aggregate_per_key(spark.read.parquet(output), "key", count_by_key)

    shuffled_keys, hot_keys = ({row.key for row in df.collect()} for df in captured_dfs)
    assert hot_keys == {"hot", None} and not hot_keys & shuffled_keys
    assert_same_rows(counts_df.collect(), keys_df.groupBy("key").count().collect())


def test_warehouse_writes_usage_events_without_shuffle_and_repartitions_to_count_ids(
    spark, messy, output
):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with mock.patch.object(
            warehouse, "write_table", wraps=warehouse.write_table
        ) as write_spy:
            counts_df = warehouse.load_warehouse(
                spark, messy, output, database="unshuffled"
            )
        (usage_df,) = (
            call.args[0]
            for call in write_spy.call_args_list
            if call.args[1].endswith("/usage_events")
        )

        assert not re.search(
            r"Exchange \w+artitioning",
            usage_df._jdf.queryExecution().executedPlan().toString(),
        )
        assert re.search(
            r"event_id#\d+, \d+\), REPARTITION_BY_NUM",
            counts_df._jdf.queryExecution().toString(),
        )
        assert_matches_sql(counts_df, messy, "load_warehouse")
        for name, table_df in warehouse.read_warehouse(spark, "unshuffled").items():
            assert_matches_sql(table_df, messy, f"clean_{name}")


def test_date_filter_can_skip_most_warehouse_row_groups(spark, exports, output):
    usage_df = spark.range(0, 500_000, 1, 1).select(
        F.col("id").cast("string").alias("event_id"),
        F.lit("a").alias("customer_id"),
        F.expr("DATE'2025-01-01' + int(id % 365)").alias("event_date"),
    )
    tables = replace(
        read_exports(spark, exports(customers=[customer("a")])), usage_events=usage_df
    )

    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64m"}
    ):
        warehouse.publish_tables(tables, output, "by_day")

    footers = [
        pq.read_metadata(path)
        for path in Path(output).glob("load-*/usage_events/*.parquet")
    ]
    date_stats = [
        footer.row_group(n).column(2).statistics
        for footer in footers
        for n in range(footer.num_row_groups)
    ]
    assert (
        sum(
            stats.num_values
            for stats in date_stats
            if stats.min <= date(2025, 7, 1) <= stats.max
        )
        == 100_000
    )


def test_integrity_report_repartitions_by_id_before_aggregation(spark, messy):
    report_df = catalog.QUERIES["integrity_report"](spark, messy)

    assert_repartitioned_before_aggregation(report_df, "event_id", "usage_events")
    assert_repartitioned_before_aggregation(report_df, "invoice_id", "invoices")
    assert_matches_sql(report_df, messy, "integrity_report")


def test_reconciliation_repartitions_invoices_before_deduplicating_and_counting(
    spark, messy
):
    totals_df = catalog.QUERIES["reconciliation_totals"](spark, messy)

    assert_repartitioned_before_aggregation(totals_df, "invoice_id", "invoices")
    assert_matches_sql(totals_df, messy, "reconciliation_totals")


def test_score_history_repartitions_by_customer_before_aggregation(spark, messy):
    history_df = catalog.QUERIES["risk_score_history"](spark, messy)

    assert_repartitioned_before_aggregation(history_df, "customer_id", "usage_events")
    assert_matches_sql(history_df, messy, "risk_score_history")
    assert (
        len(
            {
                row.task
                for row in history_df.selectExpr(
                    "spark_partition_id() AS task"
                ).collect()
            }
        )
        > SHUFFLE_PARTITIONS
    )


def test_score_history_caps_rows_per_partition_for_small_input_files(spark, exports):
    customer_ids = [f"c{n}" for n in range(20_000)]
    data_dir = exports(
        customers=[customer(customer_id) for customer_id in customer_ids],
        subscriptions=[
            make_subscription(f"plan-{customer_id}", customer_id)
            for customer_id in customer_ids
        ],
    )

    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64m"}
    ):
        history_df = catalog.QUERIES["risk_score_history"](spark, data_dir)
        partition_sizes = [
            row_count
            for _, row_count in history_df.groupBy(F.spark_partition_id())
            .count()
            .collect()
        ]

    assert sum(partition_sizes) == 52 * len(customer_ids)
    assert max(partition_sizes) <= 500_000


def test_score_history_does_not_broadcast_many_subscriptions_from_small_files(
    spark, exports
):
    data_dir = exports(
        customers=[customer(f"c{n}") for n in range(10)],
        subscriptions=[
            make_subscription(f"s{n}", f"c{n % 10}") for n in range(110_000)
        ],
        invoices=[
            make_invoice(f"i{n}", f"s{n}", f"2025-0{n + 1}-15", "Failed")
            for n in range(5)
        ],
    )

    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64m"}
    ):
        history_df = catalog.QUERIES["risk_score_history"](spark, data_dir)
        assert_matches_sql(history_df, data_dir, "risk_score_history")

    plan = history_df._jdf.queryExecution().executedPlan().toString()
    assert set(re.findall(r"(\w+Join) \[subscription_id", plan)) == {"SortMergeJoin"}


def test_join_parent_handles_skew_without_broadcasting_large_parent(spark):
    child_df = spark.range(30_000).selectExpr("id", "IF(id % 10 = 0, id, 1) AS key")
    parent_df = spark.range(110_000).toDF("key")
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
    }

    with session_settings(spark, settings):
        joined_df = join_parent(
            child_df, parent_df, "key", parent_rows=parent_df.count()
        )
        partition_counts_df = joined_df.groupBy(F.spark_partition_id()).count()
        partition_sizes = [row_count for _, row_count in partition_counts_df.collect()]

    assert (
        "Broadcast"
        not in partition_counts_df._jdf.queryExecution().executedPlan().toString()
    )
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 10_000


@pytest.mark.parametrize(
    ("groups", "tasks"), [(50_000_000, 100), (400_000_000, 200), (1_000_000_000, 2000)]
)
def test_scan_exceeds_shuffle_bypass_threshold_only_when_it_saves_memory(
    spark, groups, tasks
):
    repartitioned_df = repartition_scan_by_keys(spark.range(10), "id", groups=groups)

    assert re.search(
        rf"hashpartitioning\(id#\d+L, {tasks}\)",
        repartitioned_df._jdf.queryExecution().executedPlan().toString(),
    )
