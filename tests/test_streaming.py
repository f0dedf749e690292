"""Check that streams converge to the batch result regardless of arrival order, micro-batching and restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from recurra import catalog
from recurra.streaming.current_mrr import stream_current_mrr
from recurra.streaming.escalations import stream_tickets_after_failed_payment
from recurra.streaming.risk_flags import stream_risk_flags
from recurra.streaming.runner import TriggerOptions
from recurra.streaming.ticket_alerts import stream_ticket_alerts
from recurra.streaming.weekly_usage import open_weekly_usage_table, stream_weekly_usage
from tests.helpers import (
    assert_matches_sql,
    customer,
    make_usage_event,
    collect_rows,
    session_settings,
    crash_after_commit,
    crash_before_commit,
    make_subscription,
    make_ticket,
    update,
)
from tests.messy_company import generate_messy_company

STREAMED_EXPORTS = (
    "invoices",
    "usage_events",
    "support_tickets",
    "subscription_updates",
)

# The last table each stream commits to in a micro-batch.
FINAL_TABLE_BY_STREAM = {
    "stream_weekly_usage": "weekly_usage",
    "stream_payment_leakage": "payment_leakage",
    "stream_ticket_alerts": "ticket_alerts",
    "stream_tickets_after_failed_payment": "escalation_events",
    "stream_current_mrr": "mrr_shares",
    "stream_risk_flags": "as_of=2025-12-31",
}

ONE_FILE_PER_BATCH = TriggerOptions(files_per_batch=1)


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def deliver(exports):
    """Return a function that delivers the next third of the shuffled streaming rows and returns the data directory."""
    tables = generate_messy_company(seed=2)
    exports(
        **{name: rows for name, rows in tables.items() if name not in STREAMED_EXPORTS},
        **_take_third(tables, 0),
    )
    pending_batches = iter([{}, _take_third(tables, 1), _take_third(tables, 2)])
    return lambda: exports(**next(pending_batches))


def _take_third(tables: dict, offset: int) -> dict:
    return {
        name: random.Random(0).sample(tables[name], len(tables[name]))[offset::3]
        for name in STREAMED_EXPORTS
    }


@pytest.mark.parametrize("name", FINAL_TABLE_BY_STREAM)
def test_stream_recovers_from_crashes_before_and_after_commit(
    spark, deliver, output, name
):
    def run_stream():
        return catalog.STREAMS[name](spark, data_dir, output, pace=ONE_FILE_PER_BATCH)

    deliver()
    data_dir = deliver()
    with crash_before_commit(FINAL_TABLE_BY_STREAM[name], batch="batch-000000000001"):
        run_stream()
    with crash_after_commit(FINAL_TABLE_BY_STREAM[name], batch="batch-000000000001"):
        run_stream()
    deliver()

    assert_matches_sql(run_stream(), data_dir, name.removeprefix("stream_"))


@pytest.mark.parametrize(
    "name", ["stream_ticket_alerts", "stream_current_mrr", "stream_risk_flags"]
)
def test_mid_stream_compaction_preserves_results(spark, deliver, monkeypatch, name):
    stream = catalog.STREAMS[name]
    monkeypatch.setattr(f"{stream.__module__}.MAX_DELTAS", 1)
    *_, data_dir = (deliver() for _ in range(3))

    assert_matches_sql(
        stream(spark, data_dir, pace=ONE_FILE_PER_BATCH),
        data_dir,
        name.removeprefix("stream_"),
    )


def test_polling_stream_ingests_new_files_until_stopped(spark, exports, output):
    data_dir = exports(
        customers=[customer("a")],
        usage_events=[make_usage_event("e1", "a", "2025-12-01", 1)],
    )

    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            stream_weekly_usage,
            spark,
            data_dir,
            output,
            pace=TriggerOptions(poll_interval="100 milliseconds"),
        )
        while not (future.done() or spark.streams.active):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            assert collect_rows(open_weekly_usage_table(spark, output).read()) == [
                ("2025-12-01", "Forms", 1, 1, 0)
            ]
            exports(usage_events=[make_usage_event("e2", "a", "2025-12-07", 2)])
            query.processAllAvailable()
        finally:
            query.stop()

    assert collect_rows(future.result()) == [("2025-12-01", "Forms", 2, 3, 0)]


def test_escalations_join_across_runs_regardless_of_arrival_order(
    spark, deliver, output
):
    for _ in range(3):
        data_dir = deliver()
        escalations_df = stream_tickets_after_failed_payment(spark, data_dir, output)
        assert_matches_sql(escalations_df, data_dir, "tickets_after_failed_payment")


def test_late_ticket_adds_alert_and_updates_subsequent_alert(spark, exports, output):
    tickets = [
        make_ticket("t1", "a", "2025-03-02", csat_score=5),
        make_ticket("t2", "a", "2025-05-01", csat_score=3),
    ]
    data_dir = exports(customers=[customer("a")], support_tickets=tickets)
    assert collect_rows(stream_ticket_alerts(spark, data_dir, output)) == [
        ("a", "2025-05-01", 2, 4.0)
    ]

    exports(support_tickets=[make_ticket("t3", "a", "2025-04-01", csat_score=1)])

    updated_alerts_df = stream_ticket_alerts(spark, data_dir, output)
    assert sorted(collect_rows(updated_alerts_df)) == [
        ("a", "2025-04-01", 2, 3.0),
        ("a", "2025-05-01", 3, 3.0),
    ]


def test_late_usage_event_clears_risk_flag(spark, exports, output):
    declining_usage = [
        make_usage_event("e1", "a", "2025-10-01", 10),
        make_usage_event("e2", "a", "2025-12-01", 1),
    ]
    data_dir = exports(customers=[customer("a")], usage_events=declining_usage)
    assert collect_rows(stream_risk_flags(spark, data_dir, output)) == [
        ("a", True, False, False, False, 1)
    ]

    exports(usage_events=[make_usage_event("e3", "a", "2025-11-20", 13)])

    assert collect_rows(stream_risk_flags(spark, data_dir, output)) == []


def test_current_mrr_drops_tier_with_no_remaining_subscriptions(spark, exports, output):
    upgrade = update(
        1, "2026-01-05", make_subscription("s", "a", "Enterprise", mrr_amount=899)
    )
    data_dir = exports(
        customers=[customer("a")],
        subscriptions=[make_subscription("s", "a")],
        subscription_updates=[upgrade],
    )

    assert collect_rows(stream_current_mrr(spark, data_dir, output)) == [
        ("Enterprise", 1, 899, 10788)
    ]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
