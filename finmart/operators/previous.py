"""A skew-tolerant ``lag`` that looks up the previous event for each key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finmart.functions.dates import epoch_micros
from finmart.operators.frames import union_by_name
from finmart.operators.skew import DEFAULT_LIMITS, SkewLimits, assign_range_buckets


def with_previous(
    events: DataFrame,
    key: str,
    time_column: str,
    columns: Sequence[str],
    *,
    limits: SkewLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Add a ``previous`` struct with the ``time_column`` and ``columns`` of the key's preceding event, or null.

    Events are ordered by ``time_column`` and then by ``columns``. Keys and timestamps must not be null.

    Equivalent to ``lag``, except that hot keys are split into range buckets that are sorted independently.
    Each bucket receives a copy of the last event from the preceding bucket.
    """
    with_micros = events.withColumn("_micros", epoch_micros(F.col(time_column)))
    buckets = assign_range_buckets(with_micros, key, ["_micros", *columns], limits)
    bucketed = with_micros.select(
        *events.columns,
        F.struct(time_column, *columns).alias("_event"),
        buckets.number.alias("_block")
    )
    boundary_events = (
        bucketed.filter(buckets.is_cut)
        .groupBy(key, "_block")
        .agg(F.max("_event").alias("_event"))
        .withColumn(
            "_block", F.lead("_block").over(Window.partitionBy(key).orderBy("_block"))
        )
        .filter("_block IS NOT NULL")
    )
    previous_event = F.lag("_event").over(
        Window.partitionBy(key, "_block").orderBy("_event")
    )
    combined = union_by_name([bucketed, boundary_events]).select(
        *events.columns, previous_event.alias("previous")
    )
    return combined.filter(F.col(time_column).isNotNull())
