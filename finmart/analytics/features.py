"""Transaction features shared by the fraud and anomaly models. None is derived from the label."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finmart.functions.geo import great_circle_km


def with_behaviour_features(staged: DataFrame) -> DataFrame:
    """Add ``log_amount``, ``log_distance`` (from home) and ``clock`` (time of day in radians).

    Each feature is null when its inputs are missing.
    """
    distance_km = great_circle_km(
        "latitude", "longitude", "merchant_latitude", "merchant_longitude"
    )
    return staged.withColumns(
        {
            "log_amount": F.expr("log1p(abs(transaction_amount))"),
            "log_distance": F.log1p(distance_km),
            "clock": F.expr(
                "2 * pi() * (hour(transaction_at) + minute(transaction_at) / 60) / 24"
            ),
        }
    )
