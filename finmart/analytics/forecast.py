"""Forecast daily transaction counts from an exponentially smoothed weekly level and day-of-week seasonality."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HORIZON_DAYS = 28
# Decay factor for a category's level: the weight of each week relative to the following week.
WEEKLY_DECAY = 0.85
# Pseudo-count, in transactions, used to smooth a category's seasonality towards that of all categories.
PATTERN_PRIOR = 2000


def daily_counts(transactions: DataFrame) -> DataFrame:
    """Count ``transactions`` per category and date, skipping rows where either is null."""
    valid_transactions = transactions.dropna(subset=["category", "transaction_date"])
    return valid_transactions.groupBy("category", "transaction_date").agg(
        F.count("*").alias("transactions")
    )


def fit(counts: DataFrame, start: date) -> DataFrame:
    """Estimate each category's ``expected`` count per day of week from the ``daily_counts`` before ``start``."""
    weekdays = range(7)
    history = counts.filter(f"transaction_date < DATE '{start}'").selectExpr(
        "*", f"(datediff(DATE '{start}', transaction_date) - 1) div 7 AS weeks_ago"
    )
    weekday_counts = [
        f"sum(if(weekday(transaction_date) = {day}, transactions, 0))"
        for day in weekdays
    ]
    pooled_shares = ", ".join(
        f"{count} / sum(transactions)" for count in weekday_counts
    )
    # Weeks without rows count as zero, so the weights are summed as a geometric series.
    total_weight = (
        f"(1 - pow({WEEKLY_DECAY}, max(weeks_ago) + 1)) / (1 - {WEEKLY_DECAY})"
    )
    category_stats = history.groupBy("category").agg(
        F.expr(
            f"sum(transactions * pow({WEEKLY_DECAY}, weeks_ago)) / ({total_weight}) AS weekly_level"
        ),
        F.expr(f"array({', '.join(weekday_counts)}) AS by_weekday"),
        F.expr("sum(transactions) AS total"),
    )
    smoothed_share = f"(own + {PATTERN_PRIOR} * pooled) / (total + {PATTERN_PRIOR})"
    return category_stats.withColumn(
        "pattern", history.selectExpr(f"array({pooled_shares})").scalar()
    ).selectExpr(
        "category",
        f"zip_with(by_weekday, pattern, (own, pooled) -> weekly_level * {smoothed_share}) AS expected",
    )


def backtest(
    counts: DataFrame, start: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return forecast, actual and baseline counts for ``horizon_days`` days from ``start``.

    The seasonal naive baseline repeats the last week before ``start``.
    """
    forecasts = (
        fit(counts, start)
        .selectExpr("*", f"explode(sequence(0, {horizon_days - 1})) AS ahead")
        .selectExpr(
            "category",
            f"date_add(DATE '{start}', ahead) AS forecast_date",
            f"date_add(DATE '{start}', ahead % 7 - 7) AS baseline_date",
            f"expected[weekday(date_add(DATE '{start}', ahead))] AS forecast_count",
        )
    )
    for date_col, count_col in (
        ("forecast_date", "actual_count"),
        ("baseline_date", "baseline_count"),
    ):
        observed = counts.selectExpr(
            "category",
            f"transaction_date AS {date_col}",
            f"transactions AS {count_col}",
        )
        forecasts = forecasts.join(observed, ["category", date_col], "left").fillna(
            0, [count_col]
        )
    return forecasts.select(
        "category", "forecast_date", "actual_count", "baseline_count", "forecast_count"
    )
