"""Report entry points, computed directly from the raw tables of an export."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from finmart import defaults
from finmart.models.facts import (
    transaction_currency_key,
    transaction_key,
    with_transaction_keys,
)
from finmart.models.star import StarSchema
from finmart.reports import (
    corrections,
    cross_domain,
    currency,
    customer_base,
    fraud_signals,
    markets,
    performance,
    spending,
    usage,
)
from finmart.sources.exports import read_export
from finmart.storage.scratch import Scratch

_DATED_AMOUNT = ("transaction_date", "transaction_amount")


def transaction_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction count and total amount per day and per month."""
    return spending.transaction_volume(
        StarSchema(spark, data_dir).transactions(*_DATED_AMOUNT)
    )


def fraud_rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly fraud rate for each spending category."""
    return spending.fraud_rate_trend(StarSchema(spark, data_dir).stg_transactions)


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten merchant categories by total spending."""
    star = StarSchema(spark, data_dir)
    return spending.top_categories(
        with_transaction_keys(star.stg_transactions), star.dim_merchants
    )


def geo_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spending and fraud by the state and one-degree grid cell of the customer's home."""
    star = StarSchema(spark, data_dir)
    return spending.geo_activity(
        with_transaction_keys(star.stg_transactions), star.dim_customers
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count, spending and fraud rate by age group and gender."""
    star = StarSchema(spark, data_dir)
    return spending.customer_segments(
        with_transaction_keys(star.stg_transactions), star.dim_customers
    )


def fraud_by_historic_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly fraud rate by the customer's home state at transaction time."""
    star = StarSchema(spark, data_dir)
    return spending.fraud_by_historic_state(
        star.stg_transactions, star.snap_customers, star.dim_customers
    )


def transaction_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dashboard cube over month, category and state, with exact distinct card counts."""
    star = StarSchema(spark, data_dir)
    return spending.transaction_cube(
        with_transaction_keys(star.stg_transactions), star.dim_customers
    )


def card_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with its card's rolling 1-hour and 24-hour activity, a common fraud signal."""
    columns = ("trans_num", "card_number", "transaction_at", "transaction_amount")
    return spending.card_velocity(StarSchema(spark, data_dir).transactions(*columns))


def fraud_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraud rate by distance from the customer's home to the merchant."""
    return spending.fraud_by_distance(StarSchema(spark, data_dir).stg_transactions)


def fraud_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each card's fraudulent transactions by time gap, returning one row per episode."""
    return fraud_signals.fraud_episodes(StarSchema(spark, data_dir).stg_transactions)


def impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions too far from the card's previous transaction for the cardholder to have made both."""
    return fraud_signals.impossible_travel(StarSchema(spark, data_dir).stg_transactions)


def card_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cards in each monthly cohort that are still active in later months."""
    return customer_base.card_retention(
        StarSchema(spark, data_dir).transactions("card_number", "transaction_date")
    )


def customer_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cards gained and lost per state and snapshot run."""
    return customer_base.customer_flows(StarSchema(spark, data_dir).snap_customers)


def transaction_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find resent records that changed a transaction's timestamp, amount, category or fraud label."""
    return corrections.transaction_corrections(
        read_export(spark, data_dir, "raw_transactions")
    )


def revenue_restatements(
    spark: SparkSession, data_dir: str, as_of: datetime = defaults.RUN_TIME
) -> DataFrame:
    """Return each month's revenue change since month-end close due to late-arriving and corrected transactions."""
    return corrections.revenue_restatements(
        read_export(spark, data_dir, "raw_transactions"), as_of
    )


def mask_card(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a denormalized transaction extract with masked card numbers to a new directory and read it back."""
    star = StarSchema(spark, data_dir)
    transactions = with_transaction_keys(star.stg_transactions)
    extract = spending.masked_extract(
        transactions, star.dim_customers, star.dim_merchants
    )
    output = output or Scratch(spark, "extract").path
    extract.write.parquet(output)
    return spark.read.schema(extract.schema).parquet(output)


def price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each closing price with its 20-bar moving average."""
    return markets.price_trend(StarSchema(spark, data_dir).prices)


def return_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each daily return with its rolling 20-bar standard deviation."""
    return markets.return_volatility(StarSchema(spark, data_dir).prices)


def ewma_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each price bar with its exponentially weighted moving average (EWMA) volatility."""
    return markets.ewma_volatility(StarSchema(spark, data_dir).prices)


def sector_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and dispersion of daily returns per sector and month."""
    star = StarSchema(spark, data_dir)
    return markets.sector_comparison(star.prices, star.dim_securities)


def volume_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total, mean and peak trading volume per ticker and month."""
    return markets.volume_analysis(StarSchema(spark, data_dir).prices)


def calendar_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each ticker to its exchange's trading calendar, flagging gaps and forward-filling the close."""
    star = StarSchema(spark, data_dir)
    return markets.calendar_alignment(star.prices, star.read("market_holidays"))


def ticker_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's beta against the equal-weighted market."""
    return markets.ticker_beta(StarSchema(spark, data_dir).prices)


def market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an equal-weighted index for each exchange."""
    return performance.market_index(StarSchema(spark, data_dir).prices)


def price_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's maximum drawdown and recovery date."""
    return performance.price_drawdown(StarSchema(spark, data_dir).prices)


def stock_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stock split dates, on which the daily return does not reflect a real change in value."""
    return performance.stock_splits(StarSchema(spark, data_dir).prices)


def prices_in_eur(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each closing price to EUR at the exchange rate in effect that day."""
    star = StarSchema(spark, data_dir)
    return currency.prices_in_eur(star.prices, star.rates)


def portfolio_value_eur(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily EUR value of a portfolio of all priced securities, with and without FX effects."""
    star = StarSchema(spark, data_dir)
    return performance.portfolio_value_eur(star.prices, star.rates)


def currency_convert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each transaction to EUR at the latest rate on or before its date."""
    star = StarSchema(spark, data_dir)
    transactions = star.transactions("trans_num", *_DATED_AMOUNT).select(
        transaction_key(), *_DATED_AMOUNT
    )
    return currency.transactions_in_eur(transactions, star.rates)


def monthly_revenue_eur(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue in EUR at daily rates, with a count of transactions that could not be converted."""
    star = StarSchema(spark, data_dir)
    return currency.monthly_revenue_eur(star.transactions(*_DATED_AMOUNT), star.rates)


def currency_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly amount, mean exchange rate and net rate change for each transaction currency."""
    star = StarSchema(spark, data_dir)
    transactions = star.transactions(*_DATED_AMOUNT).select(
        "*", transaction_currency_key(star.dim_currencies)
    )
    return currency.currency_exposure(transactions, star.dim_currencies, star.rates)


def drill_across(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total transaction amount, mean closing price and mean exchange rate per month."""
    star = StarSchema(spark, data_dir)
    return cross_domain.drill_across(
        star.dim_dates, star.transactions(*_DATED_AMOUNT), star.prices, star.rates
    )


def volume_vs_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily transaction volume with the equal-weighted market return."""
    star = StarSchema(spark, data_dir)
    return cross_domain.volume_vs_market(star.transactions(*_DATED_AMOUNT), star.prices)


def volatility_vs_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily market volatility and fraud rate, along with their correlation."""
    star = StarSchema(spark, data_dir)
    return cross_domain.volatility_vs_fraud(star.stg_transactions, star.prices)


def usage_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the compute credits used, their cost and the remaining budget."""
    return usage.budget_status(read_export(spark, data_dir, "pool_metering"))


def usage_by_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return credit usage, cost and the metering interval count per compute pool."""
    return usage.cost_by_pool(read_export(spark, data_dir, "pool_metering"))


def usage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily credit usage per compute pool."""
    return usage.daily_credits(read_export(spark, data_dir, "pool_metering"))


def usage_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a compute pool's credit usage exceeded its total for the preceding seven days."""
    return usage.find_usage_spikes(read_export(spark, data_dir, "pool_metering"))


def usage_idle_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each non-deleted compute pool by its idle timeout."""
    return usage.audit_idle_timeouts(read_export(spark, data_dir, "compute_pools"))


def usage_slowest_queries(
    spark: SparkSession, data_dir: str, as_of: datetime = defaults.RUN_TIME
) -> DataFrame:
    """Return the 20 longest-running statements of the last seven days."""
    return usage.slowest_queries(read_export(spark, data_dir, "query_history"), as_of)


def usage_statement_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statement and failure counts, run times and credits spent on failures per day and compute pool."""
    return usage.statement_health(read_export(spark, data_dir, "query_history"))
