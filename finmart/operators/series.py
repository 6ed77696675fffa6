"""Daily time series in which each row is compared with the previous row."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from finmart.operators.ranking import latest_per_key

PREVIOUS = "_previous"


@dataclass(frozen=True)
class DailySeries:
    """Defines one time series per ``keys``, where each ``date`` may have multiple versions.

    Versions are deduplicated by key and date before any grouping by key alone. Each series then has at
    most one row per calendar day, however many duplicates were delivered, so window partitions stay small.
    """

    keys: tuple[str, ...]
    date: str
    value: str
    ranking: tuple[str, ...]

    def by_date(self) -> WindowSpec:
        """Return a window partitioned by the series keys and ordered by date."""
        return Window.partitionBy(*self.keys).orderBy(self.date)

    def resolve(self, versions: DataFrame) -> DataFrame:
        """Deduplicate to one row per series and date, and add the previous row's value as ``PREVIOUS``."""
        deduplicated = latest_per_key(versions, [*self.keys, self.date], self.ranking)
        return deduplicated.withColumn(PREVIOUS, F.lag(self.value).over(self.by_date()))

    def splice(self, existing: DataFrame, updates: DataFrame) -> DataFrame:
        """Return the rows of ``resolve`` that change when ``updates`` are merged into already resolved rows.

        These are the updates that outrank the existing rows, plus the row following each. Of the history
        before a series' earliest update, only the last row is needed, so that history shares one
        deduplication key and is reduced to a single row before the shuffle.
        """
        start_dates = updates.groupBy(*self.keys).agg(F.min(self.date).alias("_start"))
        history = existing.join(start_dates, list(self.keys)).selectExpr(
            *updates.columns,
            f"CASE WHEN {self.date} >= _start THEN {self.date} END AS _slot",
            "true AS _stored",
        )
        versions = history.unionByName(
            updates.selectExpr("*", f"{self.date} AS _slot", "false AS _stored")
        )
        deduplicated = latest_per_key(
            versions, [*self.keys, "_slot"], [self.date, *self.ranking, "_stored"]
        )
        date_window = self.by_date()
        with_previous = deduplicated.withColumns(
            {
                PREVIOUS: F.lag(self.value).over(date_window),
                "_after_stored": F.lag("_stored", default=True).over(date_window),
            }
        )
        return with_previous.filter("NOT (_stored AND _after_stored)").select(
            *updates.columns, PREVIOUS
        )
