"""The date dimension shared by all fact tables."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finmart.functions.keys import surrogate_key

# Weeks start on Monday (day 0) and use ISO 8601 numbering. is_trading_day does not account for holidays.
_DAY_ATTRIBUTES = {
    "day_of_week": "weekday(date_day)",
    "day_of_week_name": "dayname(date_day)",
    "day_of_month": "dayofmonth(date_day)",
    "day_of_year": "dayofyear(date_day)",
    "week_of_year": "weekofyear(date_day)",
    "month_number": "month(date_day)",
    "month_name": "monthname(date_day)",
    "quarter_number": "quarter(date_day)",
    "year_number": "year(date_day)",
    "is_weekend": "weekday(date_day) >= 5",
    "is_month_start": "date_day = trunc(date_day, 'month')",
    "is_month_end": "date_day = last_day(date_day)",
    "is_year_start": "dayofyear(date_day) = 1",
    "is_year_end": "dayofyear(date_add(date_day, 1)) = 1",
    "is_trading_day": "weekday(date_day) < 5",
}


@dataclass(frozen=True)
class Calendar:
    """A date range from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: date = date(2019, 1, 1)
    end: date = date(2026, 12, 31)

    def __post_init__(self):
        if self.end <= self.start:
            raise ValueError(
                f"a calendar cannot start on {self.start} and end before {self.end}"
            )

    @classmethod
    def of(cls, dates: DataFrame) -> "Calendar":
        """Create a calendar from the date range of an existing date dimension."""
        return cls(
            *dates.selectExpr("min(date_day)", "date_add(max(date_day), 1)").first()
        )

    @property
    def last_day(self) -> date:
        """The last date included in the calendar."""
        return self.end - timedelta(days=1)

    def holds(self, column: str) -> Column:
        """Return whether ``column`` is within the calendar range, and therefore has a known date key."""
        return F.expr(
            f"{column} >= DATE '{self.start}' AND {column} < DATE '{self.end}'"
        )


DEFAULT_CALENDAR = Calendar()


def dim_dates(spark: SparkSession, calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Build the date dimension with one row per calendar day.

    The unknown member is deliberately omitted: an out-of-range fact fails its referential integrity check,
    signaling that the calendar needs to be extended.
    """
    days = spark.range(
        0, (calendar.end - calendar.start).days, numPartitions=1
    ).selectExpr(f"date_add(DATE '{calendar.start}', CAST(id AS int)) AS date_day")
    keyed = days.select(surrogate_key("date_day").alias("date_key"), "date_day")
    return keyed.selectExpr(
        "*",
        *(f"{expression} AS {name}" for name, expression in _DAY_ATTRIBUTES.items()),
    )
