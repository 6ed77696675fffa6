"""Case lists for the fraud team."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finmart.functions.geo import great_circle_km, valid_coordinates_sql
from finmart.operators.previous import with_previous
from finmart.operators.sessions import merge_sessions, build_partial_sessions

EPISODE_GAP = timedelta(hours=24)

# The maximum plausible speed is an airliner's. Short distances are ignored because merchant locations are imprecise.
MAX_SPEED_KMH = 900
MIN_HOP_KM = 200


def fraud_episodes(transactions: DataFrame, gap: timedelta = EPISODE_GAP) -> DataFrame:
    """Sessionize each card's fraudulent transactions into episodes, each with its ``total_amount``.

    A new episode starts when consecutive fraudulent transactions are more than ``gap`` apart.
    """
    fraud_transactions = (
        transactions.filter("is_fraud = 1")
        .dropna(subset=["card_number", "transaction_at"])
        .withColumnRenamed("transaction_amount", "total_amount")
    )
    partial_sessions = build_partial_sessions(
        fraud_transactions, "card_number", "transaction_at", gap, ["total_amount"]
    )
    return merge_sessions(partial_sessions, "card_number", gap).selectExpr(
        "card_number",
        "first_at",
        "last_at",
        "event_count AS fraud_count",
        "CAST(total_amount AS decimal(20,2)) AS total_amount",
    )


def impossible_travel(
    staged_transactions: DataFrame,
    max_speed_kmh: float = MAX_SPEED_KMH,
    min_hop_km: float = MIN_HOP_KM,
) -> DataFrame:
    """Find transactions that imply an impossible travel speed since the card's previous one, a sign of card cloning.

    Only transactions with a card number, a timestamp and valid merchant coordinates are considered.
    """
    coordinates = ("merchant_latitude", "merchant_longitude")
    valid_transactions = (
        staged_transactions.select(
            "trans_num", "card_number", "transaction_at", "is_fraud", *coordinates
        )
        .dropna(subset=["card_number", "transaction_at"])
        .filter(valid_coordinates_sql(*coordinates))
    )
    pairs = with_previous(
        valid_transactions, "card_number", "transaction_at", ["trans_num", *coordinates]
    ).select(
        "trans_num",
        "card_number",
        "transaction_at",
        F.expr("previous.trans_num AS previous_trans_num"),
        F.expr(
            "CAST(transaction_at - previous.transaction_at AS bigint) AS seconds_apart"
        ),
        great_circle_km(
            *coordinates, *(f"previous.{column}" for column in coordinates)
        ).alias("distance_km"),
        "is_fraud",
    )
    return pairs.filter(
        f"distance_km >= {min_hop_km} AND distance_km > seconds_apart / 3600 * {max_speed_kmh}"
    )
