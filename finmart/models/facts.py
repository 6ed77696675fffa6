"""Fact tables for transactions, daily prices and exchange rates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finmart.functions.keys import foreign_key, surrogate_key
from finmart.functions.numbers import exact_divide
from finmart.operators.lookup import constant_key, lookup_key
from finmart.operators.series import PREVIOUS, DailySeries
from finmart.schemas import SOURCE_LOADED_AT

TRANSACTION_CURRENCY = "USD"

_BAR_COLUMNS = (
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "adjusted_close_price",
    "volume",
)

PRICE_SERIES = DailySeries(
    keys=("ticker_symbol",),
    date="price_date",
    value="close_price",
    ranking=(SOURCE_LOADED_AT, *_BAR_COLUMNS),
)
RATE_SERIES = DailySeries(
    keys=("base_currency", "target_currency"),
    date="rate_date",
    value="exchange_rate",
    ranking=(SOURCE_LOADED_AT, "exchange_rate"),
)


def transaction_key() -> Column:
    """Return the surrogate key column for a staged transaction."""
    return surrogate_key("trans_num").alias("transaction_key")


def transaction_currency_key(currencies: DataFrame) -> Column:
    """Return the key of the single currency used for all amounts in the transaction feed."""
    return constant_key(
        currencies, "currency_code", TRANSACTION_CURRENCY, "currency_key"
    ).alias("currency_key")


def with_transaction_keys(staged: DataFrame) -> DataFrame:
    """Add the surrogate key and the customer and merchant foreign keys to staged transactions.

    Both dimensions are built from the same staged rows and use hash keys, so every card and merchant has
    a dimension row whose key can be computed without a join. This avoids two shuffles of the largest table
    on its most skewed columns. The relationship checks validate the keys after each build.
    """
    return staged.select(
        "*",
        transaction_key(),
        foreign_key("card_number").alias("customer_key"),
        foreign_key("merchant_name").alias("merchant_key"),
    )


def fact_transactions(
    staged: DataFrame, dates: DataFrame, currencies: DataFrame
) -> DataFrame:
    """Build one fact row per staged transaction, with date, currency, customer and merchant foreign keys."""
    transactions = with_date_key(
        with_transaction_keys(staged), "transaction_date", dates
    )
    return transactions.select(
        "transaction_key",
        "date_key",
        transaction_currency_key(currencies),
        "customer_key",
        "merchant_key",
        "trans_num",
        "card_number",
        "transaction_amount",
        "is_fraud",
        "transaction_at",
        "transaction_date",
        "category",
        SOURCE_LOADED_AT,
    )


def price_measures(resolved_bars: DataFrame) -> DataFrame:
    """Add the surrogate key and close-to-close daily return to bars resolved by ``PRICE_SERIES``."""
    previous_close = F.col(PREVIOUS)
    return resolved_bars.withColumns(
        {
            "price_key": surrogate_key("ticker_symbol", "price_date"),
            "daily_return": exact_divide(
                F.col("close_price") - previous_close, previous_close, 6
            ).cast("double"),
        }
    ).drop(PREVIOUS)


def fact_daily_prices(
    resolved_bars: DataFrame,
    dates: DataFrame,
    securities: DataFrame,
    currencies: DataFrame,
) -> DataFrame:
    """Build one fact row per resolved bar, with date, security and trading currency foreign keys.

    The security dimension grows with the data, so it is joined first, while the bars are still partitioned by ticker.
    """
    bars = lookup_key(
        price_measures(resolved_bars),
        "ticker_symbol",
        securities,
        "ticker_symbol",
        "security_key",
        attributes=["trading_currency"],
    )
    bars = _with_currency_key(bars, "trading_currency", currencies)
    bars = with_date_key(bars, "price_date", dates)
    return bars.select(
        "price_key",
        "date_key",
        "currency_key",
        "security_key",
        "ticker_symbol",
        *_BAR_COLUMNS,
        "daily_return",
        "price_date",
        SOURCE_LOADED_AT,
    )


def rate_measures(resolved_rates: DataFrame) -> DataFrame:
    """Add the surrogate key and the change from the previous rate to rates resolved by ``RATE_SERIES``."""
    return resolved_rates.withColumns(
        {
            "rate_key": surrogate_key("base_currency", "target_currency", "rate_date"),
            "rate_change": F.expr(f"exchange_rate - {PREVIOUS}"),
        }
    ).drop(PREVIOUS)


def fact_exchange_rates(
    resolved_rates: DataFrame, dates: DataFrame, currencies: DataFrame
) -> DataFrame:
    """Build one fact row per resolved rate, with date, base currency and target currency foreign keys."""
    rates = with_date_key(rate_measures(resolved_rates), "rate_date", dates)
    for role in ("base", "target"):
        rates = _with_currency_key(rates, f"{role}_currency", currencies, role)
    return rates.select(
        "rate_key",
        "date_key",
        "base_currency_key",
        "target_currency_key",
        "base_currency",
        "target_currency",
        "exchange_rate",
        "rate_change",
        "rate_date",
        SOURCE_LOADED_AT,
    )


def with_date_key(df: DataFrame, column: str, dates: DataFrame) -> DataFrame:
    """Add the ``date_key`` for a date column. The date dimension covers a bounded range, so it is broadcast."""
    return lookup_key(df, column, F.broadcast(dates), "date_day", "date_key")


def _with_currency_key(
    df: DataFrame, column: str, currencies: DataFrame, role: str | None = None
) -> DataFrame:
    """Add a currency key. The dimension is unbounded, so Spark decides from its file size whether to broadcast it."""
    return lookup_key(
        df, column, currencies, "currency_code", "currency_key", role=role
    )
