"""Transaction schemas for each pipeline stage, as ordered maps from column name to Spark type."""

from collections.abc import Mapping
from datetime import date

ColumnTypes = Mapping[str, str]

# `trx_seconds` and `trx_days` are measured from midnight UTC on this date.
ORIGIN_DATE = date(2024, 7, 2)

# Record schema for deliveries, staging files and the topic; `trx_datetime` is in epoch ms.
RECORD_SCHEMA = {
    "trx_id": "bigint",
    "trx_datetime": "bigint",
    "client_id": "bigint",
    "terminal_id": "bigint",
    "trx_amount": "double",
    "trx_seconds": "bigint",
    "is_fraud": "double",
    "on_night": "int",
}

# The three wire-format naming schemes for record fields, and the ingestion timestamp field.
CURRENT_FIELD_NAMES = {field: field.upper() for field in RECORD_SCHEMA}
MASKED_FIELD_NAMES = {
    field: f"V{position}" for position, field in enumerate(RECORD_SCHEMA)
}
LEGACY_FIELD_NAMES = {
    "trx_id": "TRANSACTION_ID",
    "trx_datetime": "TX_DATETIME",
    "client_id": "CUSTOMER_ID",
    "terminal_id": "TERMINAL_ID",
    "trx_amount": "TX_AMOUNT",
    "trx_seconds": "TX_TIME_SECONDS",
    "is_fraud": "TX_FRAUD",
    "on_night": "TX_DURING_NIGHT",
}
INGEST_TIME_FIELD = "@timestamp"
MESSAGE_FIELD_NAMES = {**CURRENT_FIELD_NAMES, "ingested_at": INGEST_TIME_FIELD}

# An unlabelled transaction.
TRANSACTION_SCHEMA = {
    "trx_id": "bigint",
    "trx_datetime": "timestamp",
    "client_id": "bigint",
    "terminal_id": "bigint",
    "trx_amount": "double",
    "trx_seconds": "bigint",
    "trx_days": "int",
}

# A labelled transaction; also defines the column order of the training CSV files.
HISTORY_SCHEMA = {
    **TRANSACTION_SCHEMA,
    "is_fraud": "double",
    "fraud_scenario": "int",
    "on_weekend": "int",
    "on_night": "int",
}

# Columns that leak how a label was generated. They are excluded from exports and training.
INTERNAL_COLUMNS = ("trx_days", "fraud_scenario")

# A scored transaction as served to the dashboard.
SERVED_SCHEMA = {
    "trx_id": "bigint",
    "trx_datetime": "string",
    "client_id": "bigint",
    "terminal_id": "bigint",
    "trx_amount": "double",
    "trx_seconds": "bigint",
    "on_night": "int",
    "ingested_at": "timestamp",
    "prediction": "double",
}

# Schemas of the input tables in a data directory.
TABLES = {
    "cardholders": {
        "client_id": "bigint",
        "x_client_coordinate": "double",
        "y_client_coordinate": "double",
        "average_amount": "double",
        "amount_std_dev": "double",
        "avg_transactions_per_day": "double",
    },
    "terminals": {
        "terminal_id": "bigint",
        "x_terminal_coordinate": "double",
        "y_terminal_coordinate": "double",
    },
    "card_transactions": {**TRANSACTION_SCHEMA, "posted_at": "timestamp"},
    "purchase_drafts": {
        "draft_id": "bigint",
        "client_id": "bigint",
        "trx_days": "int",
        "second_of_day": "int",
        "raw_amount": "double",
    },
    "terminal_watchlist": {"start_day": "int", "terminal_id": "bigint"},
    "client_watchlist": {"start_day": "int", "client_id": "bigint"},
    "labelled_history": HISTORY_SCHEMA,
    "history_lines": {"file_id": "bigint", "line_no": "bigint", "line_text": "string"},
    "wire_payloads": {
        "delivery_id": "bigint",
        "received_at": "timestamp",
        "body": "string",
    },
    "feed_lines": {
        "source_id": "bigint",
        "line_no": "bigint",
        "channel": "string",
        "received_at": "timestamp",
        "line_text": "string",
    },
    "topic_messages": {
        "msg_offset": "bigint",
        "appended_at": "timestamp",
        "msg_value": "binary",
    },
    "served_log": {"write_seq": "bigint", "batch_id": "bigint", **SERVED_SCHEMA},
    "sender_fixes": {
        "fix_id": "bigint",
        "fixed_at": "timestamp",
        "source_id": "bigint",
        "line_no": "bigint",
        "fixed_text": "string",
    },
    "events": {
        "event_id": "bigint",
        "ts": "timestamp",
        "user_id": "bigint",
        "value": "double",
        "props": "string",
    },
}


def to_ddl(schema: ColumnTypes) -> str:
    """Convert the schema to a Spark DDL string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())
