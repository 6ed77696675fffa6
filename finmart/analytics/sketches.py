"""Approximate dashboard metrics computed from mergeable, bounded-size sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# 2**14 HyperLogLog buckets give a standard error of 0.8%.
_LOG2_BUCKETS = 14
# A quantile's rank error is at most the group size divided by this value.
_QUANTILE_ACCURACY = 10_000


def active_cards(transactions: DataFrame, days: int = 30) -> DataFrame:
    """Return daily transaction counts and approximate distinct cards for each day and the trailing ``days`` days.

    A single scan builds one HyperLogLog sketch per day. These are merged for the trailing-window estimate.
    """
    daily_sketches = (
        transactions.dropna(subset=["card_number", "transaction_date"])
        .groupBy("transaction_date")
        .agg(
            F.expr("count(*) AS transactions"),
            F.expr(
                f"hll_sketch_agg(CAST(card_number AS string), {_LOG2_BUCKETS}) AS cards"
            ),
        )
    )
    return (
        daily_sketches.selectExpr("*", f"explode(sequence(0, {days - 1})) AS age")
        .groupBy(F.expr("date_add(transaction_date, age) AS transaction_date"))
        .agg(
            F.expr("max(if(age = 0, transactions, NULL)) AS transaction_count"),
            F.expr("max(if(age = 0, hll_sketch_estimate(cards), NULL)) AS cards_1d"),
            F.expr(f"hll_sketch_estimate(hll_union_agg(cards)) AS cards_{days}d"),
        )
        .filter("transaction_count IS NOT NULL")
    )


def amount_quantiles(transactions: DataFrame) -> DataFrame:
    """Estimate amount quantiles by category and fraud status. Results are observed amounts, not interpolated."""
    probabilities = ", ".join(map(str, QUANTILES.values()))
    group_stats = (
        transactions.filter("transaction_amount IS NOT NULL")
        .groupBy("category", F.expr("is_fraud <=> 1 AS fraudulent"))
        .agg(
            F.expr("count(*) AS amount_count"),
            F.expr(
                f"percentile_approx(transaction_amount, array({probabilities}), {_QUANTILE_ACCURACY}) AS amounts"
            ),
        )
    )
    quantile_exprs = (
        f"amounts[{index}] AS {name}" for index, name in enumerate(QUANTILES)
    )
    return group_stats.selectExpr(
        "category", "fraudulent", "amount_count", *quantile_exprs
    )
