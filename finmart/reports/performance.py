"""Reports on the investment performance of securities.

These reports use adjusted closes, so splits do not appear as losses, and skip bars without a positive adjusted
close. The price fact has one row per ticker and day, so every window here is bounded by the calendar.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finmart.functions.numbers import exact_divide
from finmart.models.dimensions import (
    TRADING_CURRENCIES,
    exchange_of,
    trading_currency_of,
)
from finmart.models.facts import PRICE_SERIES
from finmart.reports.currency import with_euro_rate

INDEX_BASE = 100
INITIAL_INVESTMENT_EUR = 1000
# Dividends and revised closes change the adjustment factor by a few percent; a 3-for-2 split gives a ratio of 1.5.
MIN_SPLIT_RATIO = 1.4


def market_index(prices: DataFrame) -> DataFrame:
    """Compute a daily rebalanced, equal-weighted index per exchange, at ``INDEX_BASE`` before its first return."""
    adjusted_close = F.col("adjusted_close_price").cast("double")
    daily_growth = (
        _filter_positive_prices(prices)
        .withColumn(
            "growth",
            adjusted_close / F.lag(adjusted_close).over(PRICE_SERIES.by_date()),
        )
        .filter("growth IS NOT NULL")
        .groupBy(exchange_of("ticker_symbol").alias("exchange"), "price_date")
        .agg(F.expr("count(*) AS ticker_count"), F.expr("avg(growth) AS growth"))
    )
    return daily_growth.selectExpr(
        "exchange",
        "price_date",
        "ticker_count",
        "growth - 1 AS index_return",
        f"{INDEX_BASE} * exp(sum(ln(growth)) OVER (PARTITION BY exchange ORDER BY price_date)) AS index_level",
    )


def price_drawdown(prices: DataFrame) -> DataFrame:
    """Compute each ticker's maximum drawdown and the first date on which it recovered to the peak, if any.

    Tickers with no drawdown are omitted. Ties resolve to the earliest trough and the latest peak before it.
    """
    running_peak = F.max(
        F.expr("struct(adjusted_close_price AS price, price_date AS day)")
    ).over(PRICE_SERIES.by_date())
    change_from_peak = exact_divide(
        F.col("adjusted_close_price") - F.col("high.price"), F.col("high.price"), 6
    )
    drawdown = F.struct(
        change_from_peak.alias("change"), F.col("price_date").alias("day"), "high"
    )
    return (
        _filter_positive_prices(prices)
        .withColumn("high", running_peak)
        .withColumn("worst", F.min(drawdown).over(Window.partitionBy("ticker_symbol")))
        .filter("worst.change < 0")
        .groupBy(
            "ticker_symbol",
            F.expr("CAST(worst.change AS double) AS max_drawdown"),
            F.expr("worst.high.day AS peak_date"),
            F.expr("worst.day AS trough_date"),
        )
        .agg(
            F.expr(
                "min(price_date) FILTER (WHERE price_date > worst.day AND adjusted_close_price >= worst.high.price)"
            ).alias("recovery_date")
        )
    )


def stock_splits(prices: DataFrame, min_ratio: float = MIN_SPLIT_RATIO) -> DataFrame:
    """Detect stock splits from jumps in the ratio of close to adjusted close.

    ``split_ratio`` is new shares per old share. The fact's ``daily_return`` uses the unadjusted close, so on
    split dates it does not reflect the actual return.
    """
    adjustment_factor = F.col("close_price").cast("double") / F.col(
        "adjusted_close_price"
    ).cast("double")
    ratio = F.lag(adjustment_factor).over(PRICE_SERIES.by_date()) / adjustment_factor
    bars = (
        _filter_positive_prices(prices)
        .filter("close_price > 0")
        .withColumn("ratio", ratio)
    )
    return bars.filter(f"greatest(ratio, 1 / ratio) >= {min_ratio}").selectExpr(
        "ticker_symbol", "price_date", "ratio AS split_ratio", "daily_return"
    )


def _filter_positive_prices(prices: DataFrame) -> DataFrame:
    return prices.filter("adjusted_close_price > 0")


def portfolio_value_eur(
    prices: DataFrame, rates: DataFrame, stake: float = INITIAL_INVESTMENT_EUR
) -> DataFrame:
    """Compute the daily value, per trading currency, of a buy-and-hold portfolio of ``stake`` euros per ticker.

    Each ticker is bought at its first bar with a euro rate, and its last value is carried forward when its bars end.
    The portfolio is valued at both the daily rate and the purchase-date rates; the difference is the currency effect.

    To avoid forward-filling every ticker onto every day, each bar contributes the change in its position's value.
    These deltas are accumulated as decimals, so that earlier values cancel exactly.
    """

    def add_rate(df: DataFrame) -> DataFrame:
        return with_euro_rate(
            df, rates, "trading_currency", "price_date", TRADING_CURRENCIES
        )

    bars = prices.filter("adjusted_close_price > 0").select(
        "ticker_symbol",
        "price_date",
        trading_currency_of("ticker_symbol").alias("trading_currency"),
        F.expr("double(adjusted_close_price) AS close"),
    )
    ticker_window = PRICE_SERIES.by_date()
    constant_eur = stake * F.col("close") / F.first("close").over(ticker_window)
    valuations = {
        "constant": constant_eur,
        "local": constant_eur * F.first("exchange_rate").over(ticker_window),
    }
    positions = add_rate(bars).filter("exchange_rate IS NOT NULL")
    positions = positions.withColumns(
        {name: value.cast("decimal(36,12)") for name, value in valuations.items()}
    )
    deltas = positions.select(
        "price_date",
        "trading_currency",
        (F.row_number().over(ticker_window) == 1).cast("int").alias("positions"),
        *(
            (F.col(name) - F.lag(name, default=0).over(ticker_window)).alias(name)
            for name in valuations
        ),
    )
    measures = ("positions", *valuations)
    daily_deltas = deltas.groupBy("price_date", "trading_currency").agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    currencies = F.explode(F.lit(sorted(set(TRADING_CURRENCIES))))
    date_spine = (
        daily_deltas.select("price_date")
        .distinct()
        .withColumn("trading_currency", currencies)
    )
    currency_window = Window.partitionBy("trading_currency").orderBy("price_date")
    totals = date_spine.join(daily_deltas, date_spine.columns, "left").withColumns(
        {name: F.sum(name).over(currency_window) for name in measures}
    )
    return add_rate(totals.filter("positions > 0")).selectExpr(
        "price_date AS value_date",
        "trading_currency",
        "positions AS position_count",
        "double(local) / exchange_rate AS value_eur",
        "double(constant) AS constant_rate_value_eur",
    )
