"""Rolling counts and sums over trailing time windows, with support for skewed keys."""

from collections.abc import Iterable, Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finmart.functions.dates import epoch_micros, micros
from finmart.operators.frames import union_by_name
from finmart.operators.skew import DEFAULT_LIMITS, SkewLimits, assign_range_buckets

# Sentinel that sorts before every timestamp and tie-breaker hash.
_MIN_ORDER_VALUE = -(2**62)


def add_rolling_aggregates(
    events: DataFrame,
    key: str,
    time_col: str,
    value_col: str,
    windows: Mapping[str, timedelta],
    *,
    limits: SkewLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Add per-key rolling aggregates to each event. Keys and timestamps must not be null.

    For each named window, add ``count_<name>`` and ``sum_<name>`` over the key's events in ``(t - duration, t]``,
    where ``t`` is the event's time. The sum is null if the window has no non-null values. Also add
    ``seconds_since_previous``, the whole seconds since the key's latest strictly earlier event.

    A sliding frame would re-aggregate a hot key's whole window for every row. Instead, each aggregate is a
    difference of running totals: the current total minus the total at the window start. Hot keys are split into
    range buckets, which cannot see earlier buckets. Their totals are therefore updated by separate delta rows,
    one per timestamp, that add events and subtract them once they leave the window. Event rows only read the
    totals, so even events with the same timestamp can be split across buckets. Each bucket starts with the
    totals carried over from earlier buckets.
    """
    if min(map(micros, windows.values())) <= 0:
        raise ValueError("trailing spans must be positive")
    prepared = events.select(
        key,
        value_col,
        epoch_micros(F.col(time_col)).alias("_micros"),
        F.expr("struct(*) AS _event"),
    )
    prepared = prepared.selectExpr(
        "*", "shiftrightunsigned(xxhash64(_event), 1) AS _tie"
    )
    # An event counts immediately, becomes the previous event a microsecond later, and expires after each duration.
    delays = F.lit(sorted({0, 1, *map(micros, windows.values())}))
    deltas = _changes(
        prepared.withColumn("_delay", F.explode(delays)), key, value_col, windows
    )
    buckets = assign_range_buckets(deltas, key, ["_at", "_tie"], limits)
    is_hot = buckets.is_cut

    hot_deltas = (
        deltas.filter(is_hot)
        .groupBy(key, "_at")
        .agg(*_sum_deltas(windows))
        .withColumn("_tie", F.lit(_MIN_ORDER_VALUE))
    )
    hot_deltas = hot_deltas.withColumn("_block", buckets.number)
    event_rows = _changes(
        prepared.withColumn("_delay", F.when(~is_hot, 0)), key, value_col, windows
    )
    timeline = union_by_name(
        [
            event_rows.withColumn("_block", buckets.number),
            hot_deltas,
            _compute_carryover_totals(hot_deltas, key, windows),
        ]
    )
    window_prefix = (
        f"PARTITION BY {key}, _block ORDER BY _at RANGE BETWEEN UNBOUNDED PRECEDING AND"
    )

    def build_rolling_sum_sql(duration: timedelta, agg_col: str) -> str:
        expired_sql = f"if(_block IS NULL, sum({agg_col}) OVER ({window_prefix} {micros(duration)} PRECEDING), NULL)"
        return f"sum({agg_col}) OVER ({window_prefix} CURRENT ROW) - coalesce({expired_sql}, 0) AS {agg_col}"

    previous_time_sql = f"if(_block IS NULL, max(_at) OVER ({window_prefix} 1 PRECEDING), max(_previous_at) OVER ({window_prefix} CURRENT ROW))"
    rolling_totals = timeline.selectExpr(
        "_event",
        *(
            build_rolling_sum_sql(duration, agg_col)
            for name, duration in windows.items()
            for agg_col in _get_aggregate_names(name)
        ),
        f"(_at - {previous_time_sql}) div 1000000 AS seconds_since_previous",
    )
    return rolling_totals.filter("_event IS NOT NULL").selectExpr(
        "_event.*",
        *(f"_events_{name} AS count_{name}" for name in windows),
        *(
            f"CASE WHEN _values_{name} > 0 THEN _sum_{name} END AS sum_{name}"
            for name in windows
        ),
        "seconds_since_previous",
    )


def _get_aggregate_names(window_name: str) -> tuple[str, str, str]:
    """Return the column names for a window's event count, non-null value count and sum."""
    return f"_events_{window_name}", f"_values_{window_name}", f"_sum_{window_name}"


def _changes(
    events: DataFrame, key: str, value_col: str, windows: Mapping[str, timedelta]
) -> DataFrame:
    """Compute each event's aggregate deltas at event time plus ``_delay``. A null delay gives a placeholder row."""
    delta_exprs = []
    for name, duration in windows.items():
        for agg_col, amount in zip(
            _get_aggregate_names(name),
            ("1", f"if({value_col} IS NULL, 0, 1)", value_col),
        ):
            delta_exprs.append(
                f"CASE _delay WHEN 0 THEN {amount} WHEN {micros(duration)} THEN -{amount} END AS {agg_col}"
            )
    return events.selectExpr(
        key,
        "_micros + coalesce(_delay, 0) AS _at",
        "_tie",
        "_event",
        "if(_delay = 1, _micros, NULL) AS _previous_at",
        *delta_exprs,
    )


def _sum_deltas(window_names: Iterable[str], over_clause: str = "") -> list[Column]:
    """Return expressions that aggregate deltas within a group, or over a window if ``over_clause`` is given."""
    agg_funcs = {
        agg_col: "sum"
        for name in window_names
        for agg_col in _get_aggregate_names(name)
    } | {"_previous_at": "max"}
    return [
        F.expr(f"{agg_func}({name}) {over_clause} AS {name}")
        for name, agg_func in agg_funcs.items()
    ]


def _compute_carryover_totals(
    deltas: DataFrame, key: str, window_names: Iterable[str]
) -> DataFrame:
    """Return an initial row for each bucket with the cumulative totals of the key's earlier buckets."""
    bucket_totals = deltas.groupBy(key, "_block").agg(*_sum_deltas(window_names))
    over_clause = f"OVER (PARTITION BY {key} ORDER BY _block)"
    next_bucket = F.expr(f"lead(_block) {over_clause} AS _next")
    cumulative_totals = bucket_totals.select(
        key, "_block", next_bucket, *_sum_deltas(window_names, over_clause)
    )
    # Intermediate buckets without delta rows hold only simultaneous events, so they get the same carryover.
    carryover = cumulative_totals.withColumn(
        "_block", F.expr("explode(sequence(_block + 1, _next))")
    )
    return carryover.drop("_next").withColumn("_at", F.lit(_MIN_ORDER_VALUE))
