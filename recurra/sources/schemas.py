"""Schemas, primary keys and foreign keys of the raw exports."""

from dataclasses import dataclass

# Maps column names to Spark SQL types, in export column order.
Schema = dict[str, str]

_SUBSCRIPTIONS_SCHEMA: Schema = {
    "subscription_id": "string",
    "customer_id": "string",
    "plan_tier": "string",
    "start_date": "date",
    "end_date": "date",
    "billing_cycle": "string",
    "mrr_amount": "decimal(12,2)",
    "status": "string",
    "change_type": "string",
}

RAW_SCHEMAS: dict[str, Schema] = {
    "customers": {
        "line_no": "bigint",
        "customer_id": "string",
        "company_name": "string",
        "industry": "string",
        "company_size_band": "string",
        "country": "string",
        "signup_date": "date",
        "acquisition_channel": "string",
        "assigned_csm": "string",
    },
    "subscriptions": _SUBSCRIPTIONS_SCHEMA,
    "invoices": {
        "invoice_id": "string",
        "subscription_id": "string",
        "invoice_date": "date",
        "amount_due": "string",
        "amount_paid": "decimal(12,2)",
        "payment_status": "string",
        "discount_pct": "decimal(5,1)",
    },
    "usage_events": {
        "event_id": "string",
        "customer_id": "string",
        "event_date": "date",
        "feature_used": "string",
        "active_users_count": "int",
        "login_count": "int",
        "received_date": "date",
    },
    "support_tickets": {
        "ticket_id": "string",
        "customer_id": "string",
        "created_date": "date",
        "priority": "string",
        "category": "string",
        "resolution_hours": "int",
        "csat_score": "int",
    },
    "plan_prices": {"plan_tier": "string", "list_price": "decimal(12,2)"},
    "subscription_updates": {
        "update_id": "bigint",
        "updated_at": "timestamp_ntz",
        "is_deleted": "boolean",
        **_SUBSCRIPTIONS_SCHEMA,
    },
    "billing_export_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "line_text": "string",
    },
    "payment_attempts": {
        "attempt_id": "bigint",
        "invoice_id": "string",
        "attempt_date": "date",
        "amount": "decimal(12,2)",
        "result": "string",
    },
    "retention_actions": {
        "action_id": "bigint",
        "customer_id": "string",
        "action_date": "date",
        "action_type": "string",
    },
}

# ID columns that are not guaranteed to be unique within their own table, even after cleaning.
NON_UNIQUE_IDS = ("invoice_id",)


@dataclass(frozen=True)
class TableKeys:
    """The primary key, event date column and parent table of a core table."""

    id_column: str
    date_column: str
    parent: str | None = None

    @property
    def parent_key(self) -> str:
        """The foreign key column, which has the same name as the parent's primary key."""
        return CORE_TABLES[self.parent].id_column


CORE_TABLES: dict[str, TableKeys] = {
    "customers": TableKeys("customer_id", "signup_date"),
    "subscriptions": TableKeys("subscription_id", "start_date", parent="customers"),
    "invoices": TableKeys("invoice_id", "invoice_date", parent="subscriptions"),
    "usage_events": TableKeys("event_id", "event_date", parent="customers"),
    "support_tickets": TableKeys("ticket_id", "created_date", parent="customers"),
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())
