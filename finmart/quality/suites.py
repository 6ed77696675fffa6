"""Data quality check suites for the raw, staging and mart tables."""

from datetime import date

from finmart.quality.checks import (
    Check,
    accepted_values,
    count_match,
    not_null,
    relationship,
    unique,
)

# Accepted values: the currencies fetched against the euro, genders in the feed, and fraud labels.
TARGET_CURRENCIES = ("USD", "GBP", "CHF", "JPY", "CAD", "AUD")
GENDERS = ("M", "F")
FRAUD_LABELS = (0, 1)

REQUIRED_TRANSACTION_COLUMNS = (
    "trans_num",
    "transaction_at",
    "transaction_date",
    "transaction_amount",
    "merchant_name",
)

PRIMARY_KEYS = {
    "dim_dates": "date_key",
    "dim_currencies": "currency_key",
    "dim_customers": "customer_key",
    "dim_merchants": "merchant_key",
    "dim_securities": "security_key",
    "fact_transactions": "transaction_key",
    "fact_daily_prices": "price_key",
    "fact_exchange_rates": "rate_key",
}

FOREIGN_KEYS = {
    "fact_transactions": {
        "date_key": "dim_dates",
        "currency_key": "dim_currencies",
        "customer_key": "dim_customers",
        "merchant_key": "dim_merchants",
    },
    "fact_daily_prices": {
        "date_key": "dim_dates",
        "currency_key": "dim_currencies",
        "security_key": "dim_securities",
    },
    "fact_exchange_rates": {
        "date_key": "dim_dates",
        "base_currency_key": "dim_currencies",
        "target_currency_key": "dim_currencies",
    },
}

STAGING_DOMAINS = (
    accepted_values("raw_rates", "target_currency", TARGET_CURRENCIES),
    accepted_values("stg_exchange_rates", "target_currency", TARGET_CURRENCIES),
    accepted_values("stg_transactions", "gender", GENDERS),
    accepted_values("stg_transactions", "is_fraud", FRAUD_LABELS),
)
MART_DOMAINS = (
    accepted_values("dim_customers", "gender", (*GENDERS, "U")),
    accepted_values("fact_transactions", "is_fraud", FRAUD_LABELS),
)
RELATIONSHIPS = tuple(
    relationship(fact, column, dimension, PRIMARY_KEYS[dimension])
    for fact, columns in FOREIGN_KEYS.items()
    for column, dimension in columns.items()
)
POSITIVE_PRICES = Check(
    "fact_daily_prices",
    "close_price",
    "check_positive_prices",
    rows="(close_price > 0) IS NOT TRUE",
)
POSITIVE_RATES = Check(
    "fact_exchange_rates",
    "exchange_rate",
    "check_positive_rates",
    rows="(exchange_rate > 0) IS NOT TRUE",
)


def no_future_transactions(as_of: date) -> Check:
    """Build a check that no transaction is dated after the run date ``as_of``."""
    is_future = f"transaction_date > DATE '{as_of}'"
    return Check(
        "fact_transactions", "transaction_date", "check_no_future", rows=is_future
    )


def staging_checks() -> list[Check]:
    """Return the checks for the raw tables, the currency seed and the staging tables."""
    return [
        *not_null("raw_transactions", "trans_num"),
        *not_null("raw_prices", "ticker", "date", "close"),
        *not_null("raw_rates", "base_currency", "target_currency", "date", "rate"),
        *not_null("currency_codes", "currency_code", "currency_name", "region"),
        *not_null("stg_transactions", *REQUIRED_TRANSACTION_COLUMNS),
        *not_null("stg_market_prices", "ticker_symbol", "price_date", "close_price"),
        *not_null(
            "stg_exchange_rates",
            "base_currency",
            "target_currency",
            "rate_date",
            "exchange_rate",
        ),
        unique("currency_codes", "currency_code"),
        unique("stg_transactions", "trans_num"),
        *STAGING_DOMAINS,
    ]


def mart_checks(as_of: date) -> list[Check]:
    """Return the checks for the dimensions, the facts and the customer snapshot."""
    key_checks = [
        check
        for table, key in PRIMARY_KEYS.items()
        for check in (
            unique(table, key),
            *not_null(table, key, *FOREIGN_KEYS.get(table, ())),
        )
    ]
    return [
        *key_checks,
        *not_null("dim_dates", "date_day"),
        *not_null("dim_currencies", "currency_code"),
        *not_null("dim_merchants", "merchant_name", "category"),
        *not_null("dim_securities", "ticker_symbol"),
        *not_null("fact_transactions", "trans_num", "transaction_amount", "is_fraud"),
        *not_null("fact_daily_prices", "ticker_symbol", "close_price"),
        *not_null("fact_exchange_rates", "exchange_rate"),
        *not_null("snap_customers", "card_number"),
        unique("dim_dates", "date_day"),
        *MART_DOMAINS,
        *RELATIONSHIPS,
        no_future_transactions(as_of),
        POSITIVE_PRICES,
        POSITIVE_RATES,
        count_match("fact_transactions", "stg_transactions"),
    ]
