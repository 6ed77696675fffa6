"""Euro conversion and currency exposure reports. Rates are quoted in currency units per euro."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finmart.functions.dates import month_start
from finmart.functions.numbers import exact_divide, exact_mean
from finmart.models.calendar import DEFAULT_CALENDAR, Calendar
from finmart.models.dimensions import TRADING_CURRENCIES, trading_currency_of
from finmart.models.facts import TRANSACTION_CURRENCY
from finmart.operators.asof import daily_asof_join

EURO = "EUR"


def with_euro_rate(
    df: DataFrame,
    rates: DataFrame,
    currency_column: str,
    date_column: str,
    currencies: Collection[str],
) -> DataFrame:
    """Add the ``rate_date`` and ``exchange_rate`` of the latest positive euro rate on or before each row's date.

    ``currencies`` lists the possible values of ``currency_column``, which limits the as-of join's lookup
    to a few rows per calendar day. The rate for the euro itself is always 1.
    """
    euro_rates = rates.filter(
        f"base_currency = '{EURO}' AND exchange_rate > 0"
    ).selectExpr(f"target_currency AS {currency_column}", "rate_date", "exchange_rate")
    return daily_asof_join(
        df, euro_rates, currency_column, currencies, on=date_column, since="rate_date"
    ).withColumns(
        {
            "rate_date": F.expr(
                f"if({currency_column} = '{EURO}', {date_column}, rate_date)"
            ),
            "exchange_rate": F.expr(
                f"if({currency_column} = '{EURO}', 1.0, exchange_rate)"
            ),
        }
    )


def transactions_in_eur(transactions: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``amount_eur`` and the rate as of each transaction's date. Both are null if no rate is available."""
    with_currency = transactions.withColumn("_currency", F.lit(TRANSACTION_CURRENCY))
    with_rate = with_euro_rate(
        with_currency, rates, "_currency", "transaction_date", [TRANSACTION_CURRENCY]
    )
    amount_eur = exact_divide(F.col("transaction_amount"), F.col("exchange_rate"), 2)
    return with_rate.select(
        *transactions.columns,
        "rate_date",
        "exchange_rate",
        amount_eur.cast("decimal(18,2)").alias("amount_eur"),
    )


def monthly_revenue_eur(transactions: DataFrame, rates: DataFrame) -> DataFrame:
    """Aggregate monthly revenue in dollars and in euros at daily rates, with a count of unconverted rows."""
    return (
        transactions_in_eur(transactions, rates)
        .groupBy(month_start("transaction_date").alias("month_start"))
        .agg(
            F.expr("count(*) AS transaction_count"),
            F.expr("count_if(amount_eur IS NULL) AS unconverted_count"),
            F.expr("sum(transaction_amount) AS revenue_usd"),
            F.expr("sum(amount_eur) AS revenue_eur"),
        )
    )


def prices_in_eur(prices: DataFrame, rates: DataFrame) -> DataFrame:
    """Convert each closing price to euros using the rate as of its price date."""
    closes = prices.select(
        "ticker_symbol",
        "price_date",
        trading_currency_of("ticker_symbol").alias("trading_currency"),
        "close_price",
    )
    close_eur = exact_divide(F.col("close_price"), F.col("exchange_rate"), 4)
    return with_euro_rate(
        closes, rates, "trading_currency", "price_date", TRADING_CURRENCIES
    ).select(
        *closes.columns,
        "rate_date",
        "exchange_rate",
        close_eur.cast("decimal(20,4)").alias("close_eur"),
    )


def currency_exposure(
    transactions: DataFrame,
    currencies: DataFrame,
    rates: DataFrame,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Sum transaction amounts by month and currency, with that currency's mean euro rate and net rate change."""
    monthly_amounts = (
        transactions.filter(calendar.holds("transaction_date"))
        .groupBy(month_start("transaction_date").alias("month_start"), "currency_key")
        .agg(F.expr("sum(transaction_amount) AS total_amount"))
        .join(currencies, "currency_key", "left")
        .select("month_start", "currency_code", "total_amount")
    )
    monthly_rates = (
        rates.filter(f"base_currency = '{EURO}'")
        .groupBy(
            month_start("rate_date").alias("month_start"),
            F.expr("target_currency AS currency_code"),
        )
        .agg(
            exact_mean("exchange_rate").alias("mean_rate"),
            F.expr("sum(rate_change) AS net_rate_change"),
        )
    )
    return monthly_amounts.join(monthly_rates, ["month_start", "currency_code"], "left")
