"""Tests that the approximate reports stay within their error bounds."""

from collections import Counter, defaultdict

import pytest

from recurra.jobs.usage_summaries import approx_active_customers
from recurra.operators.usage import estimate_active_customers
from recurra.plans.data_quality import raw_column_profile
from recurra.plans.support import approx_resolution_percentiles
from recurra.plans.usage import approx_heavy_accounts
from recurra.sources.schemas import RAW_SCHEMAS
from tests.helpers import run_sql, fetch_sql_records


@pytest.fixture(params=["medium_sample", "messy", "empty"])
def folder(request):
    return request.getfixturevalue(request.param)


def about(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def test_estimates_active_customers_at_every_grain(spark, folder):
    customers_by_group = defaultdict(set)
    for row in fetch_sql_records(folder, "clean_usage_events"):
        if row["login_count"]:
            month = f"{row['event_date']:%Y-%m}"
            feature = row["feature_used"]
            groups = [
                ("month_feature", month, feature),
                ("month", month, None),
                ("feature", None, feature),
            ]
            for group in [*groups, ("all", None, None)]:
                customers_by_group[group].add(row["customer_id"])

    estimates = {
        row[:3]: row.approx_customers
        for row in approx_active_customers(spark, folder).collect()
    }

    assert estimates == {
        group: about(len(customers)) for group, customers in customers_by_group.items()
    }


def test_stored_sketches_can_be_merged_for_any_period(spark, medium_sample, output):
    events = fetch_sql_records(medium_sample, "clean_usage_events")
    active_in_2024 = {
        row["customer_id"]
        for row in events
        if row["login_count"] and row["event_date"].year == 2024
    }
    approx_active_customers(spark, medium_sample, output)

    sketches_df = spark.read.parquet(f"{output}/active_customer_sketches").where(
        "month LIKE '2024-%'"
    )

    assert estimate_active_customers(sketches_df).where(
        "grain = 'all'"
    ).first().approx_customers == about(len(active_in_2024))


def test_resolution_percentiles_are_within_one_percent_rank_error(spark, folder):
    hours_by_group = defaultdict(list)
    for row in fetch_sql_records(folder, "drop_orphans"):
        if row["csat_score"] in range(1, 6) and row["resolution_hours"] is not None:
            hours_by_group[f"{row['created_date']:%Y-%m}", row["priority"]].append(
                row["resolution_hours"]
            )

    results = approx_resolution_percentiles(spark, folder).collect()

    assert {result[:2]: result.tickets for result in results} == {
        group: len(values) for group, values in hours_by_group.items()
    }
    for result in results:
        values = hours_by_group[result[:2]]
        for quantile, estimate in zip((0.5, 0.9, 0.99), result[3:]):
            assert estimate in values
            assert sum(value < estimate for value in values) <= (quantile + 0.01) * len(
                values
            )
            assert sum(value <= estimate for value in values) >= (
                quantile - 0.01
            ) * len(values)


def test_finds_all_heavy_hitter_accounts(spark, folder):
    event_counts = Counter(
        row[0]
        for row in run_sql(folder, "SELECT customer_id FROM usage_events").fetchall()
    )
    del event_counts[None]
    total = event_counts.total()

    actual = approx_heavy_accounts(spark, folder).collect()

    assert sorted(actual) == sorted(
        (customer_id, count, total)
        for customer_id, count in event_counts.items()
        if 500 * count >= total
    )


def test_column_profile_matches_reference_sql(spark, folder):
    profile = raw_column_profile(spark, folder).collect()

    assert len(profile) == 39
    for table, column, *stats in profile:
        max_length_expr = (
            f"max(length({column}))"
            if RAW_SCHEMAS[table][column] == "string"
            else "NULL"
        )
        query = f"SELECT count(*), count(*) - count({column}), {max_length_expr}, count(DISTINCT {column}) FROM {table}"
        *exact_stats, distinct_count = run_sql(folder, query).fetchall()[0]
        assert stats == [*exact_stats, about(distinct_count)]
