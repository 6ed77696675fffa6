"""Drill-across reports that combine several fact tables on the shared calendar.

Each fact is aggregated to daily grain first. A row-level join would fan out, counting every transaction once
for each price and rate on the same date.
"""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from finmart.functions.numbers import correlation, safe_divide
from finmart.models.calendar import DEFAULT_CALENDAR, Calendar
from finmart.operators.frames import union_by_name
from finmart.reports.markets import mean_return


def drill_across(
    dates: DataFrame, transactions: DataFrame, prices: DataFrame, rates: DataFrame
) -> DataFrame:
    """Compute the total transaction amount, mean close and mean exchange rate for every calendar month."""
    daily_totals = union_by_name(
        _group_by_day(fact, date_column).agg(
            F.sum(measure).alias(f"{name}_sum"), F.count(measure).alias(f"{name}_count")
        )
        for name, fact, date_column, measure in (
            ("amount", transactions, "transaction_date", "transaction_amount"),
            ("close", prices, "price_date", "close_price"),
            ("rate", rates, "rate_date", "exchange_rate"),
        )
    )
    return (
        dates.join(daily_totals, "date_day", "left")
        .groupBy("year_number", "month_number")
        .agg(
            F.expr("CAST(sum(amount_sum) AS decimal(20,2)) AS total_amount"),
            safe_divide(F.sum("close_sum"), F.sum("close_count"), places=None).alias(
                "mean_close"
            ),
            safe_divide(F.sum("rate_sum"), F.sum("rate_count"), places=None).alias(
                "mean_rate"
            ),
        )
    )


def volume_vs_market(
    transactions: DataFrame, prices: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Join daily transaction totals to the equal-weighted market return, for calendar days in either fact."""
    spending = _group_by_day(transactions, "transaction_date").agg(
        F.expr("count(*) AS transaction_count"),
        F.expr("sum(transaction_amount) AS total_amount"),
    )
    market = _group_by_day(prices, "price_date").agg(
        F.expr("count(daily_return) AS return_count"),
        mean_return().alias("market_return"),
    )
    joined = spending.join(market, "date_day", "full").filter(
        calendar.holds("date_day")
    )
    return joined.fillna(0, ["transaction_count", "return_count"])


def volatility_vs_fraud(
    transactions: DataFrame, prices: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Compute cross-sectional return volatility and fraud rate per calendar day, and their overall correlation."""
    fraud = _group_by_day(transactions, "transaction_date").agg(
        F.expr("count_if(is_fraud = 1) / count(*) AS fraud_rate")
    )
    market = _group_by_day(prices, "price_date").agg(
        F.expr("stddev_samp(daily_return) AS market_volatility")
    )
    joined = (
        market.filter("market_volatility IS NOT NULL")
        .join(fraud, "date_day")
        .filter(calendar.holds("date_day"))
    )
    return joined.withColumn(
        "correlation",
        joined.agg(correlation("market_volatility", "fraud_rate")).scalar(),
    )


def _group_by_day(fact: DataFrame, date_column: str) -> GroupedData:
    return fact.groupBy(F.expr(f"{date_column} AS date_day"))
