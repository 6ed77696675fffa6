"""The currency, customer, merchant and security dimensions. Each is fully refreshed from staging."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finmart.functions.dates import UNKNOWN_AGE_GROUP, age_group
from finmart.functions.keys import surrogate_key
from finmart.functions.text import label_by_suffix
from finmart.models.customers import PROFILE_COLUMNS, latest_profiles
from finmart.operators.lookup import with_unknown_member
from finmart.operators.ranking import most_frequent_per_key

# Exchange and trading currency by ticker suffix, with defaults for tickers without a known suffix.
LISTINGS = {
    ".L": ("LSE", "GBP"),
    ".PA": ("Euronext Paris", "EUR"),
    ".DE": ("XETRA", "EUR"),
    ".SW": ("SIX", "CHF"),
}
DEFAULT_EXCHANGE = "NYSE/NASDAQ"
DEFAULT_TRADING_CURRENCY = "USD"
EXCHANGES = (DEFAULT_EXCHANGE, *(exchange for exchange, _ in LISTINGS.values()))
TRADING_CURRENCIES = frozenset(
    {DEFAULT_TRADING_CURRENCY, *(currency for _, currency in LISTINGS.values())}
)

# Attribute values for each dimension's unknown member.
UNKNOWN_CURRENCY = {
    "currency_code": "UNK",
    "currency_name": "Unknown Currency",
    "region": "Unknown",
}
UNKNOWN_CUSTOMER = {
    "first_name": "Unknown",
    "last_name": "Customer",
    "full_name": "Unknown Customer",
    "gender": "U",
    "age_group": UNKNOWN_AGE_GROUP,
}
UNKNOWN_MERCHANT = {"merchant_name": "Unknown Merchant", "category": "unknown"}
UNKNOWN_SECURITY = {
    "ticker_symbol": "UNK",
    "security_name": "Unknown Security",
    "exchange": "Unknown",
    "sector": "Unknown",
    "trading_currency": "UNK",
}


def exchange_of(ticker_col: str) -> Column:
    """Derive the listing exchange from the ticker suffix."""
    exchanges = {suffix: exchange for suffix, (exchange, _) in LISTINGS.items()}
    return label_by_suffix(F.col(ticker_col), exchanges, DEFAULT_EXCHANGE)


def trading_currency_of(ticker_col: str) -> Column:
    """Derive the trading currency from the ticker suffix."""
    currencies = {suffix: currency for suffix, (_, currency) in LISTINGS.items()}
    return label_by_suffix(F.col(ticker_col), currencies, DEFAULT_TRADING_CURRENCY)


def dim_currencies(currency_codes: DataFrame) -> DataFrame:
    """Build the currency dimension by adding surrogate keys to the manually maintained currency list."""
    currencies = currency_codes.select(
        surrogate_key("currency_code").alias("currency_key"),
        "currency_code",
        "currency_name",
        "region",
    )
    return with_unknown_member(currencies, "currency_key", UNKNOWN_CURRENCY)


def dim_customers(staged_transactions: DataFrame, as_of: date) -> DataFrame:
    """Build the customer dimension from each card's latest profile, with the age group computed at ``as_of``."""
    name_columns = ("first_name", "last_name")
    customers = latest_profiles(staged_transactions).select(
        surrogate_key("card_number").alias("customer_key"),
        "card_number",
        *name_columns,
        F.expr("concat(first_name, ' ', last_name) AS full_name"),
        *(column for column in PROFILE_COLUMNS if column not in name_columns),
        age_group("date_of_birth", as_of).alias("age_group"),
    )
    return with_unknown_member(customers, "customer_key", UNKNOWN_CUSTOMER)


def dim_merchants(staged_transactions: DataFrame) -> DataFrame:
    """Build the merchant dimension from each merchant's most frequent combination of category and location."""
    most_frequent = most_frequent_per_key(
        staged_transactions,
        ["merchant_name"],
        ["category", "merchant_latitude", "merchant_longitude"],
    )
    merchants = most_frequent.select(
        surrogate_key("merchant_name").alias("merchant_key"), "*"
    )
    return with_unknown_member(merchants, "merchant_key", UNKNOWN_MERCHANT)


def dim_securities(staged_prices: DataFrame, security_list: DataFrame) -> DataFrame:
    """Build the security dimension from the tickers that have prices.

    For tickers missing from ``security_list``, the name defaults to the ticker symbol and the sector to 'Other'.
    """
    security_lookup = security_list.withColumnRenamed("ticker", "ticker_symbol")
    securities = (
        staged_prices.select("ticker_symbol")
        .distinct()
        .join(security_lookup, "ticker_symbol", "left")
        .select(
            surrogate_key("ticker_symbol").alias("security_key"),
            "ticker_symbol",
            F.expr("coalesce(security_name, ticker_symbol) AS security_name"),
            exchange_of("ticker_symbol").alias("exchange"),
            F.expr("coalesce(sector, 'Other') AS sector"),
            trading_currency_of("ticker_symbol").alias("trading_currency"),
        )
    )
    return with_unknown_member(securities, "security_key", UNKNOWN_SECURITY)
