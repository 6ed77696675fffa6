"""Backfill planning and gap detection for the price and exchange-rate feeds."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finmart.functions.dates import weekdays_between
from finmart.sources.payloads import BASE_CURRENCY

HISTORY_START = date(2020, 1, 1)
WINDOW_DAYS = 365
MIN_GAP_WEEKDAYS = 3


def get_resume_dates_by_key(
    keys_df: DataFrame, loaded: DataFrame, key: str, start: date = HISTORY_START
) -> DataFrame:
    """Return each key's latest loaded ``date`` and resume date: the next day, or ``start`` if it has no data."""
    latest_dates = loaded.groupBy(key).agg(F.max("date").alias("last_date"))
    return (
        keys_df.select(key)
        .join(latest_dates, key, "left")
        .withColumn("resume_date", _day_after_last(start))
    )


def get_resume_date(loaded: DataFrame, start: date = HISTORY_START) -> DataFrame:
    """Return one row with the table's latest ``date`` and resume date: the next day, or ``start`` if it is empty."""
    return loaded.agg(F.max("date").alias("last_date")).withColumn(
        "resume_date", _day_after_last(start)
    )


def build_fetch_windows(
    resume_dates: DataFrame, end: date, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Split the range from each row's ``resume_date`` to ``end`` into numbered windows with inclusive bounds.

    No window starts on ``end`` itself: that day is incomplete, so it is deferred to the next run.
    """
    last_start_expr = f"date_sub(DATE '{end}', 1)"
    starts_expr = (
        f"sequence(resume_date, {last_start_expr}, INTERVAL {window_days + 1} DAYS)"
    )
    passthrough_columns = [
        column
        for column in resume_dates.columns
        if column not in ("last_date", "resume_date")
    ]
    return (
        resume_dates.filter(f"resume_date <= {last_start_expr}")
        .selectExpr(
            *passthrough_columns, f"posexplode({starts_expr}) AS (place, window_start)"
        )
        .selectExpr(
            *passthrough_columns,
            "place + 1 AS window_no",
            "window_start",
            f"least(date_add(window_start, {window_days}), DATE '{end}') AS window_end",
        )
    )


def find_series_gaps(
    series_dates: DataFrame, min_weekdays: int = MIN_GAP_WEEKDAYS
) -> DataFrame:
    """Find gaps of at least ``min_weekdays`` in the ``date`` column for each ``feed`` and ``series``.

    Incremental fetches resume after a series' latest date, so gaps are never backfilled automatically.
    Shorter gaps are assumed to be holidays.
    """
    series_window = Window.partitionBy("feed", "series").orderBy("next_date")
    return (
        series_dates.selectExpr("feed", "series", "`date` AS next_date")
        .distinct()
        .select(
            "feed",
            "series",
            F.lag("next_date").over(series_window).alias("previous_date"),
            "next_date",
        )
        .withColumn("missing_weekdays", weekdays_between("previous_date", "next_date"))
        .filter(f"missing_weekdays >= {min_weekdays}")
    )


def build_feed_windows(
    security_list: DataFrame, raw_prices: DataFrame, raw_rates: DataFrame, end: date
) -> DataFrame:
    """Build fetch windows for both feeds: one series per listed ticker, and one for all exchange rates."""
    ticker_resume_dates = get_resume_dates_by_key(security_list, raw_prices, "ticker")
    resume_dates = ticker_resume_dates.selectExpr(
        "'market_prices' AS feed", "ticker AS series", "resume_date"
    ).union(
        get_resume_date(raw_rates).selectExpr(
            "'exchange_rates'", f"'{BASE_CURRENCY}'", "resume_date"
        )
    )
    return build_fetch_windows(resume_dates, end)


def feed_gaps(staged_prices: DataFrame, staged_rates: DataFrame) -> DataFrame:
    """Find date gaps for every ticker and currency pair using ``find_series_gaps``."""
    prices = staged_prices.selectExpr("'market_prices'", "ticker_symbol", "price_date")
    rates = staged_rates.selectExpr(
        "'exchange_rates'", "concat(base_currency, '/', target_currency)", "rate_date"
    )
    return find_series_gaps(prices.union(rates).toDF("feed", "series", "date"))


def _day_after_last(start: date) -> Column:
    return F.coalesce(F.date_add("last_date", 1), F.lit(start))
