"""Explicit schemas for all input tables. Schema inference is never used."""

from collections.abc import Mapping

LOADED_AT = "_loaded_at"
SOURCE_LOADED_AT = "_source_loaded_at"

# Columns that an incoming transaction file may contain.
TRANSACTION_FEED = {
    "trans_date_trans_time": "timestamp_ntz",
    "cc_num": "decimal(20,0)",
    "merchant": "string",
    "category": "string",
    "amt": "double",
    "first": "string",
    "last": "string",
    "gender": "string",
    "street": "string",
    "city": "string",
    "state": "string",
    "zip": "string",
    "lat": "double",
    "long": "double",
    "city_pop": "bigint",
    "job": "string",
    "dob": "date",
    "trans_num": "string",
    "unix_time": "bigint",
    "merch_lat": "double",
    "merch_long": "double",
    "is_fraud": "int",
}

INPUT_TABLES: dict[str, dict[str, str]] = {
    "raw_transactions": {**TRANSACTION_FEED, LOADED_AT: "timestamp_ntz"},
    "raw_prices": {
        "ticker": "string",
        "date": "date",
        "open": "double",
        "high": "double",
        "low": "double",
        "close": "double",
        "adj_close": "double",
        "volume": "bigint",
        LOADED_AT: "timestamp_ntz",
    },
    "raw_rates": {
        "base_currency": "string",
        "target_currency": "string",
        "date": "date",
        "rate": "double",
        LOADED_AT: "timestamp_ntz",
    },
    "txn_csv_lines": {
        "file_name": "string",
        "line_no": "bigint",
        "line_text": "string",
    },
    "price_payloads": {
        "payload_id": "bigint",
        "ticker": "string",
        "fetched_at": "timestamp_ntz",
        "body": "string",
    },
    "fx_payloads": {
        "payload_id": "bigint",
        "fetched_at": "timestamp_ntz",
        "body": "string",
    },
    "currency_codes": {
        "currency_code": "string",
        "currency_name": "string",
        "region": "string",
    },
    "security_list": {
        "ticker": "string",
        "security_name": "string",
        "sector": "string",
    },
    "market_holidays": {
        "exchange": "string",
        "holiday_date": "date",
        "holiday_name": "string",
    },
    "pool_metering": {
        "warehouse_name": "string",
        "start_time": "timestamp_ntz",
        "credits_used": "decimal(18,6)",
    },
    "compute_pools": {
        "name": "string",
        "size": "string",
        "auto_suspend": "bigint",
        "auto_resume": "boolean",
        "deleted_on": "timestamp_ntz",
    },
    "query_history": {
        "query_id": "string",
        "query_text": "string",
        "warehouse_name": "string",
        "execution_status": "string",
        "total_elapsed_time": "bigint",
        "credits_used_cloud_services": "decimal(18,6)",
        "start_time": "timestamp_ntz",
    },
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to data types into a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
