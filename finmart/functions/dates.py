"""Date and time expressions.

Every timestamp in the warehouse is timezone-naive (``timestamp_ntz``). These expressions avoid Spark's
implicit casts to timezone-aware timestamps, so their results do not depend on the session time zone.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age group labels, keyed by exclusive upper bound in years.
AGE_GROUPS = {25: "18-24", 35: "25-34", 45: "35-44", 55: "45-54", 65: "55-64"}
OLDEST_AGE_GROUP = "65+"
UNKNOWN_AGE_GROUP = "Unknown"

_EPOCH = datetime(1970, 1, 1)
_REFERENCE_MONDAY = date(1970, 1, 5)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. Using ``lit`` would apply the local time zone."""
    if timestamp.tzinfo is not None:
        raise ValueError(f"expected a time without a zone, got {timestamp.isoformat()}")
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'")


def micros(span: timedelta) -> int:
    """Convert a duration to microseconds."""
    return span // timedelta(microseconds=1)


def epoch_micros(timestamp: Column) -> Column:
    """Convert a naive timestamp to microseconds since 1970-01-01 00:00."""
    return (
        (timestamp - timestamp_ntz_literal(_EPOCH)).cast("decimal(18,6)") * 1_000_000
    ).cast("bigint")


def time_bucket(timestamp: Column, width: timedelta) -> Column:
    """Return the start of the fixed-width bucket containing a timestamp, in epoch microseconds."""
    timestamp_micros = epoch_micros(timestamp)
    return timestamp_micros - F.pmod(timestamp_micros, F.lit(micros(width)))


def as_utc_timestamp(timestamp: Column) -> Column:
    """Interpret a naive timestamp as UTC, since watermarks require timezone-aware timestamps."""
    return F.timestamp_micros(epoch_micros(timestamp))


def format_timestamp(timestamp: Column) -> Column:
    """Format a naive timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return F.substring(timestamp.cast("string"), 1, 19)


def hour_start(timestamp: Column) -> Column:
    """Truncate a naive timestamp to the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def is_weekday(date_col: Column | str) -> Column:
    """Return whether a date is a weekday (Monday to Friday)."""
    return F.weekday(date_col) < 5


def weekdays_between(start_date: Column | str, end_date: Column | str) -> Column:
    """Count the weekdays between two dates, excluding both. ``start_date`` must precede ``end_date``."""

    def count_weekdays_before(date_col: Column | str) -> Column:
        weeks = F.floor(F.datediff(date_col, F.lit(_REFERENCE_MONDAY)) / 7)
        return weeks * 5 + F.least(F.weekday(date_col), F.lit(5))

    return (
        count_weekdays_before(end_date)
        - count_weekdays_before(F.date_add(start_date, 1))
    ).cast("int")


def age_group(birth_date: Column | str, as_of: date) -> Column:
    """Return the age group for the age reached in the year of ``as_of``. Minors map to the youngest group."""
    age = as_of.year - F.year(birth_date)
    group = F.when(age.isNull(), UNKNOWN_AGE_GROUP)
    for upper_bound, label in AGE_GROUPS.items():
        group = group.when(age < upper_bound, label)
    return group.otherwise(OLDEST_AGE_GROUP)
