"""Reports on stock prices.

The price fact has one row per ticker and day, so a window partitioned by ticker is bounded by the calendar.
"""

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from finmart.functions.dates import is_weekday, month_start
from finmart.functions.numbers import correlation, safe_divide
from finmart.models.calendar import DEFAULT_CALENDAR, Calendar
from finmart.models.dimensions import EXCHANGES, exchange_of
from finmart.models.facts import PRICE_SERIES
from finmart.operators.lookup import drop_unknown_member

TRAILING_BARS = 20
MIN_BETA_DAYS = 20
EWMA_DECAY = 0.94


def mean_return() -> Column:
    """Build the mean daily return aggregate. Returns have six decimal places, so summing millionths is exact."""
    return F.expr(
        "try_divide(sum(rint(daily_return * 1e6)), count(daily_return) * 1e6)"
    )


def price_trend(prices: DataFrame, bars: int = TRAILING_BARS) -> DataFrame:
    """Compute the moving average of the closing price over each ticker's trailing ``bars`` rows."""
    close_count = F.count("close_price").over(_trailing_window(bars))
    return prices.select(
        "ticker_symbol",
        "price_date",
        "close_price",
        close_count.cast("int").alias("close_count"),
        safe_divide(
            F.sum("close_price").over(_trailing_window(bars)), close_count, places=None
        ).alias("moving_average"),
    )


def return_volatility(prices: DataFrame, bars: int = TRAILING_BARS) -> DataFrame:
    """Compute the rolling sample standard deviation of returns over each ticker's trailing ``bars`` rows."""
    return prices.select(
        "ticker_symbol",
        "price_date",
        "daily_return",
        F.count("daily_return")
        .over(_trailing_window(bars))
        .cast("int")
        .alias("return_count"),
        F.stddev_samp("daily_return").over(_trailing_window(bars)).alias("volatility"),
    )


def ewma_volatility(prices: DataFrame, decay: float = EWMA_DECAY) -> DataFrame:
    """Compute each ticker's exponentially weighted (EWMA) volatility as of each bar.

    The variance is initialized to the first squared return, and each later return updates it to
    ``decay * variance + (1 - decay) * daily_return ** 2``. Unrolled, this recurrence is a running sum of
    squares scaled by ``decay ** -step``, which a window function can compute. The scale factor would overflow
    in a long series, so steps are counted within blocks and each block continues from the end of the previous
    one. Older blocks are negligible, having decayed by a factor of 1e-200.
    """
    if not 0 < decay < 1:
        raise ValueError("decay must lie strictly between 0 and 1")
    block_size = max(int(-200 / math.log10(decay)), 1)
    running_frame = "ORDER BY price_date ROWS UNBOUNDED PRECEDING"
    prior_blocks_window = "PARTITION BY ticker_symbol ORDER BY block RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    weighted_square = f"if(seen = 1, 1, 1 - {decay}D) * daily_return * daily_return"
    return (
        prices.selectExpr(
            "*",
            f"count(daily_return) OVER (PARTITION BY ticker_symbol {running_frame}) AS seen",
        )
        .selectExpr(
            "*",
            f"seen div {block_size} AS block",
            f"pow({decay}D, seen % {block_size} + 1) AS fade",
        )
        .selectExpr(
            "*",
            f"fade * sum({weighted_square} / fade) OVER (PARTITION BY ticker_symbol, block {running_frame}) AS own",
        )
        .selectExpr(
            "ticker_symbol",
            "price_date",
            f"sqrt(own + fade * coalesce(max_by(own, seen) OVER ({prior_blocks_window}), 0)) AS volatility",
        )
    )


def sector_comparison(prices: DataFrame, securities: DataFrame) -> DataFrame:
    """Compute the mean and standard deviation of daily returns per sector and month, pooled over tickers and days."""
    return (
        prices.join(
            drop_unknown_member(securities, "security_key"), "ticker_symbol", "left"
        )
        .groupBy("sector", month_start("price_date").alias("month_start"))
        .agg(
            F.expr("count(DISTINCT ticker_symbol) AS ticker_count"),
            F.expr("count(daily_return) AS return_count"),
            mean_return().alias("mean_return"),
            F.expr("stddev_samp(daily_return) AS return_stddev"),
        )
    )


def volume_analysis(prices: DataFrame) -> DataFrame:
    """Compute total, mean and peak volume per ticker and month, with the earliest date of the peak."""
    with_peak = prices.withColumn("month_start", month_start("price_date")).selectExpr(
        "*", "max(volume) OVER (PARTITION BY ticker_symbol, month_start) AS peak"
    )
    return with_peak.groupBy("ticker_symbol", "month_start").agg(
        F.expr("count(*) AS bar_count"),
        F.expr("sum(volume) AS total_volume"),
        F.expr("avg(volume) AS mean_volume"),
        F.expr("max(volume) AS peak_volume"),
        F.expr("min(price_date) FILTER (WHERE volume = peak) AS peak_date"),
    )


def calendar_alignment(
    prices: DataFrame, holidays: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Forward-fill each ticker's close onto every trading day of its exchange, from its first bar to its last.

    Each bar is exploded into the dates up to the next bar, which avoids cross joining the tickers
    with the calendar.
    """
    ticker_window = PRICE_SERIES.by_date()
    quote = F.expr(
        "if(close_price IS NULL, NULL, struct(close_price, price_date AS close_date))"
    )
    date_ranges = prices.select(
        "ticker_symbol",
        exchange_of("ticker_symbol").alias("exchange"),
        F.last(quote, ignorenulls=True).over(ticker_window).alias("quote"),
        F.greatest("price_date", F.lit(calendar.start)).alias("first_day"),
        F.least(
            F.coalesce(
                F.date_sub(F.lead("price_date").over(ticker_window), 1), "price_date"
            ),
            F.lit(calendar.last_day),
        ).alias("last_day"),
    )
    # At most one row per known exchange and calendar day, so it can be broadcast.
    exchange_holidays = (
        holidays.filter(
            F.col("exchange").isin(*EXCHANGES) & calendar.holds("holiday_date")
        )
        .selectExpr("exchange", "holiday_date AS trading_date")
        .distinct()
    )
    return (
        date_ranges.filter("first_day <= last_day")
        .selectExpr("*", "explode(sequence(first_day, last_day)) AS trading_date")
        .filter(is_weekday("trading_date"))
        .join(F.broadcast(exchange_holidays), ["exchange", "trading_date"], "left_anti")
        .selectExpr(
            "ticker_symbol",
            "trading_date",
            "NOT (quote.close_date <=> trading_date) AS is_gap",
            "quote.*",
        )
    )


def ticker_beta(prices: DataFrame, min_days: int = MIN_BETA_DAYS) -> DataFrame:
    """Compute each ticker's beta and correlation against the equal-weighted market.

    Both are null if the ticker has fewer than ``min_days`` returns or the market return is constant.
    """
    returns = prices.filter("daily_return IS NOT NULL").select(
        "ticker_symbol", "price_date", "daily_return"
    )
    # One row per day. Broadcasting it leaves the returns partitioned by ticker.
    market = returns.groupBy("price_date").agg(mean_return().alias("market_return"))
    is_estimable = F.expr(
        f"count(*) >= {min_days} AND min(market_return) < max(market_return)"
    )
    beta = F.expr(
        "try_divide(covar_samp(daily_return, market_return), var_samp(market_return))"
    )
    return (
        returns.join(market, "price_date")
        .groupBy("ticker_symbol")
        .agg(
            F.expr("count(*) AS day_count"),
            F.when(is_estimable, beta).alias("beta"),
            F.when(is_estimable, correlation("daily_return", "market_return")).alias(
                "correlation"
            ),
        )
    )


def _trailing_window(bars: int) -> WindowSpec:
    return PRICE_SERIES.by_date().rowsBetween(1 - bars, Window.currentRow)
