"""Test helpers for building small exports and comparing results."""

import math
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from recurra.definitions import get_sql_definition
from recurra.sources.files import HadoopDirectory
from recurra.sources.schemas import RAW_SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,2)": pa.decimal128(12, 2),
    "decimal(5,1)": pa.decimal128(5, 1),
}

# Force large-table query plans on small inputs by disabling automatic broadcast joins and partition coalescing.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "5",
}


def customer(customer_id, **values):
    return {"customer_id": customer_id, "signup_date": "2025-01-01", **values}


def make_subscription(
    subscription_id,
    customer_id,
    plan_tier="Growth",
    start_date="2025-01-01",
    mrr_amount=199,
    **values,
):
    base_fields = {
        "subscription_id": subscription_id,
        "customer_id": customer_id,
        "plan_tier": plan_tier,
    }
    defaults = {"status": "Active", "change_type": "New"}
    return {
        **base_fields,
        "start_date": start_date,
        "mrr_amount": mrr_amount,
        **defaults,
    } | values


def make_invoice(
    invoice_id,
    subscription_id,
    invoice_date,
    payment_status="Paid",
    amount_due="100",
    **values,
):
    base_fields = {
        "invoice_id": invoice_id,
        "subscription_id": subscription_id,
        "invoice_date": invoice_date,
    }
    amount_paid = 100 if payment_status == "Paid" else 0
    return {
        **base_fields,
        "payment_status": payment_status,
        "amount_due": amount_due,
        "amount_paid": amount_paid,
    } | values


def make_usage_event(event_id, customer_id, event_date, login_count=1, **values):
    base_fields = {
        "event_id": event_id,
        "customer_id": customer_id,
        "event_date": event_date,
    }
    return {
        **base_fields,
        "login_count": login_count,
        "feature_used": "Forms",
        "received_date": event_date,
    } | values


def make_ticket(
    ticket_id, customer_id, created_date, priority="High", csat_score=3, **values
):
    base_fields = {
        "ticket_id": ticket_id,
        "customer_id": customer_id,
        "created_date": created_date,
    }
    return {**base_fields, "priority": priority, "csat_score": csat_score} | values


def update(update_id, updated_at, row, is_deleted=False):
    return {
        "update_id": update_id,
        "updated_at": updated_at,
        "is_deleted": is_deleted,
        **row,
    }


def make_payment_attempt(
    attempt_id, invoice_id, attempt_date, amount=100, result="Succeeded"
):
    base_fields = {
        "attempt_id": attempt_id,
        "invoice_id": invoice_id,
        "attempt_date": attempt_date,
    }
    return {**base_fields, "amount": amount, "result": result}


def action(action_id, customer_id, action_date, action_type="check_in"):
    return {
        "action_id": action_id,
        "customer_id": customer_id,
        "action_date": action_date,
        "action_type": action_type,
    }


def make_billing_lines(*texts, first_id=1):
    return [
        {"line_id": first_id + i, "file_name": "week.csv", "line_text": text}
        for i, text in enumerate(texts)
    ]


def write_exports(export_dir, **tables) -> str:
    """Append one Parquet file to each given export, and create any other missing exports as empty tables."""
    for name, schema in RAW_SCHEMAS.items():
        table_dir = Path(export_dir) / f"{name}.parquet"
        if name not in tables and table_dir.exists():
            continue
        table_dir.mkdir(parents=True, exist_ok=True)
        rows = [
            {"line_no": line_no, **row}
            for line_no, row in enumerate(tables.get(name, []), start=1)
        ]
        columns = {
            column: pa.array(
                [_cast_value(row.get(column), data_type) for row in rows],
                ARROW_TYPES[data_type],
            )
            for column, data_type in schema.items()
        }
        # Write to a hidden file and rename it so that a running stream never reads a partial file.
        pq.write_table(pa.table(columns), table_dir / ".draft")
        (table_dir / ".draft").rename(
            table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
        )
    return str(export_dir)


def run_sql(export_dir: str, statement: str):
    connection = duckdb.connect()
    for name in RAW_SCHEMAS:
        path = Path(export_dir) / f"{name}.parquet"
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection.sql(statement)


def fetch_sql_records(export_dir: str, name: str) -> list[dict]:
    """Run the named SQL definition in DuckDB and return its rows as dicts."""
    result = run_sql(export_dir, get_sql_definition(name))
    return [dict(zip(result.columns, row)) for row in result.fetchall()]


def collect_rows(df, *columns) -> list[tuple]:
    """Collect rows in order, converting dates to strings and decimals to floats to keep expected values readable."""

    def normalize_value(value):
        if isinstance(value, date):
            return str(value)
        return float(value) if isinstance(value, Decimal) else value

    return [
        tuple(map(normalize_value, row))
        for row in (df.select(*columns) if columns else df).collect()
    ]


def format_schema(df) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in df.dtypes)


def assert_report(df, expected_schema: str, expected_rows: list[tuple]) -> None:
    assert format_schema(df) == expected_schema
    assert_same_rows(collect_rows(df), expected_rows)


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"found {left}, expected {right}"
    assert len(actual) == len(expected)


def assert_matches_sql(df, export_dir: str, name: str) -> None:
    expected = run_sql(export_dir, get_sql_definition(name))
    assert df.columns == list(expected.columns)
    assert_same_rows(df.collect(), expected.fetchall())


class Stopped(Exception):
    """Raised to simulate a crashed or killed process."""


@contextmanager
def stopping_at(owner, method: str, when, afterwards: bool = False):
    """Inject a failure into calls to `method` whose arguments satisfy `when`, and expect the block to raise it.

    The failure is raised before the call, or after it if `afterwards` is true.
    """
    original = getattr(owner, method)

    def inject_failure(*args):
        if afterwards or not when(*args):
            original(*args)
        if when(*args):
            raise Stopped("Stopped on purpose")

    with mock.patch.object(owner, method, inject_failure), pytest.raises(
        Exception, match="Stopped on purpose"
    ):
        yield


def crash_before_commit(table: str, batch: str = ""):
    """Simulate a crash after a table's files are written but before the commit, optionally for one batch only."""
    return stopping_at(
        HadoopDirectory, "publish_text", _make_commit_matcher(table, batch)
    )


def crash_after_commit(table: str, batch: str = ""):
    """Simulate a crash immediately after a commit, before the caller can record it."""
    return stopping_at(
        HadoopDirectory,
        "publish_text",
        _make_commit_matcher(table, batch),
        afterwards=True,
    )


def get_modification_times(directory) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


@contextmanager
def session_settings(spark, settings: dict[str, str]):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _make_commit_matcher(table: str, batch: str):
    return (
        lambda directory, file_name, text: directory.uri.endswith(f"/{table}/commits")
        and batch in file_name + text
    )


def _cast_value(value, data_type: str):
    if value is None:
        return None
    if data_type.startswith("decimal"):
        return Decimal(str(value))
    if isinstance(value, str) and data_type in ("date", "timestamp_ntz"):
        return (date if data_type == "date" else datetime).fromisoformat(value)
    return value


def _sort_key(row: tuple) -> list:
    return [
        (value is not None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7)
    return left == right
