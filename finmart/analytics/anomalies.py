"""Unsupervised anomaly detection based on each transaction's deviation from its card's baseline."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from finmart.analytics.features import with_behaviour_features
from finmart.operators.skew import skew_join
from finmart.storage.scratch import Scratch

# Pseudo-count used to smooth per-card statistics towards the global statistics.
PRIOR_TRANSACTIONS = 10

_FEATURES = {
    "amount": "log_amount",
    "distance": "log_distance",
    "clock_x": "cos(clock)",
    "clock_y": "sin(clock)",
}
# Variance floor, so a small change in an otherwise constant feature cannot produce an unbounded z-score.
_MIN_VARIANCE = 0.01


def score_anomalies(staged: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each transaction's ``anomaly_score`` and its three components.

    ``amount_deviation``, ``distance_deviation`` and ``time_deviation`` are measured in standard deviations from
    the card's other transactions. The scored transaction is excluded so that an outlier cannot mask itself.
    The score is their Euclidean norm, with negative distance deviations (closer to home than usual) clipped
    to 0. Missing features have a deviation of 0, and transactions with a null card number are compared with
    the global baseline. Labels are not used.
    """
    passthrough_cols = (
        "trans_num",
        "card_number",
        "transaction_at",
        "transaction_amount",
    )
    features = scratch.store(
        with_behaviour_features(staged).selectExpr(
            *passthrough_cols, *(f"{sql} AS {name}" for name, sql in _FEATURES.items())
        )
    )
    card_stats, card_count = scratch.store_counted(
        features.groupBy("card_number").agg(*map(_feature_stats, _FEATURES))
    )
    global_moments = card_stats.agg(*map(_global_moments, _FEATURES)).first()
    z_scores = {name: _z_score(name, global_moments[name]) for name in _FEATURES}

    joined = skew_join(
        features,
        card_stats,
        ["card_number"],
        "left",
        spread_by="trans_num",
        lookup_rows=card_count,
    )
    return joined.select(
        *passthrough_cols,
        z_scores["amount"].alias("amount_deviation"),
        z_scores["distance"].alias("distance_deviation"),
        F.hypot(z_scores["clock_x"], z_scores["clock_y"]).alias("time_deviation"),
    ).selectExpr(
        "*",
        "hypot(hypot(amount_deviation, greatest(distance_deviation, 0)), time_deviation) AS anomaly_score",
    )


def _feature_stats(trait: str) -> Column:
    """Build an aggregate expression for a feature's non-null count, sum and sum of squares."""
    return F.expr(
        f"struct(count({trait}) AS n, sum({trait}) AS total, sum({trait} * {trait}) AS squares) AS {trait}_habit"
    )


def _global_moments(trait: str) -> Column:
    """Aggregate per-card statistics into a feature's global mean and mean square."""
    stats = F.col(f"{trait}_habit")
    count = F.greatest(F.sum(stats.n), F.lit(1))
    mean, mean_square = (
        F.zeroifnull(F.sum(column)) / count for column in (stats.total, stats.squares)
    )
    return F.struct(mean.alias("mean"), mean_square.alias("mean_square")).alias(trait)


def _z_score(trait: str, prior: Row) -> Column:
    """Compute a feature's leave-one-out z-score from per-card statistics smoothed with the global prior."""
    value = F.col(trait)
    stats = F.col(f"{trait}_habit")
    count = F.zeroifnull(stats.n - 1) + PRIOR_TRANSACTIONS
    mean = (F.zeroifnull(stats.total - value) + PRIOR_TRANSACTIONS * prior.mean) / count
    mean_square = (
        F.zeroifnull(stats.squares - value * value)
        + PRIOR_TRANSACTIONS * prior.mean_square
    ) / count
    variance = F.greatest(mean_square - mean * mean, F.lit(_MIN_VARIANCE))
    return F.zeroifnull((value - mean) / F.sqrt(variance))
