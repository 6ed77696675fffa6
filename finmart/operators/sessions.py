"""Sessionization: group each key's events into sessions, splitting where inactivity exceeds a given gap.

A session row holds the key, ``first_at``, ``last_at``, ``event_count`` and any other summed columns. Sessions
with the same key can be merged again, so they can be built from partial sessions and extended with late events.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finmart.functions.dates import time_bucket


def build_partial_sessions(
    events: DataFrame,
    key: str,
    time_col: str,
    gap: timedelta,
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Aggregate events into one partial session per key and time bucket of width ``gap``, summing ``sum_cols``.

    Events in the same bucket always belong to the same session. This is a plain aggregation, so it spreads a
    hot key across all tasks and produces at most one row per key and bucket.
    """
    event_sessions = events.selectExpr(
        key,
        f"{time_col} AS first_at",
        f"{time_col} AS last_at",
        "1L AS event_count",
        *sum_cols,
    )
    return _aggregate_sessions(
        event_sessions,
        key,
        time_bucket(F.col("first_at"), gap),
        ["event_count", *sum_cols],
    )


def merge_sessions(sessions: DataFrame, key: str, gap: timedelta) -> DataFrame:
    """Merge each key's sessions that overlap or are at most ``gap`` apart."""
    time_window = Window.partitionBy(key).orderBy("first_at", "last_at")
    max_previous_end = F.max("last_at").over(
        time_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_session_id = sessions.withColumn(
        "_opens", F.col("first_at") > max_previous_end + F.lit(gap)
    ).withColumn("_session", F.count_if("_opens").over(time_window))
    sum_cols = [
        column
        for column in sessions.columns
        if column not in (key, "first_at", "last_at")
    ]
    return _aggregate_sessions(with_session_id, key, F.col("_session"), sum_cols)


def _aggregate_sessions(
    sessions: DataFrame, key: str, group_id: Column, sum_cols: Sequence[str]
) -> DataFrame:
    return (
        sessions.groupBy(key, group_id.alias("_group"))
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            *(F.sum(column).alias(column) for column in sum_cols),
        )
        .drop("_group")
    )
