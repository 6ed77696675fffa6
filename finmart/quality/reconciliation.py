"""Row counts across warehouse layers and reconciliation of fact tables against staging."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finmart.functions.dates import month_start
from finmart.models.facts import PRICE_SERIES, RATE_SERIES
from finmart.operators.frames import create_local_df, union_by_name
from finmart.session import try_run_concurrently
from finmart.warehouse import (
    DIMENSIONS,
    FACTS,
    LAYOUT,
    RAW_TABLES,
    STAGING_VIEWS,
    Warehouse,
)

log = logging.getLogger(__name__)

UNREADABLE_COUNT = -1
COUNTED_TABLES = (*RAW_TABLES, *STAGING_VIEWS, *DIMENSIONS, *FACTS)

# Maps each staging view to the fact table that should have the same row count.
STAGING_TO_FACT = {
    "stg_transactions": "fact_transactions",
    "stg_market_prices": "fact_daily_prices",
    "stg_exchange_rates": "fact_exchange_rates",
}
# Maps the main measure of each fact table and its staging view to its date column.
MEASURES = {
    "transaction_amount": "transaction_date",
    "close_price": "price_date",
    "exchange_rate": "rate_date",
}
# Staging views that retain every version of a daily record; the fact table keeps only one.
VERSIONED_SERIES = {
    "stg_market_prices": PRICE_SERIES,
    "stg_exchange_rates": RATE_SERIES,
}


@dataclass(frozen=True)
class RowCountComparison:
    """The row counts of a staging view and its fact table."""

    source_table: str
    target_table: str
    source_count: int
    target_count: int

    @property
    def passed(self) -> bool:
        """Whether both tables were readable and their row counts match."""
        return self.source_count == self.target_count != UNREADABLE_COUNT


def count_rows(
    warehouse: Warehouse, table_names: Sequence[str] = COUNTED_TABLES
) -> dict[str, int]:
    """Count rows in published tables and views. Unreadable ones are logged and reported as ``UNREADABLE_COUNT``.

    Each count runs as a separate job, so a corrupt file affects only its own table's count.
    """
    jobs = {name: partial(_count, warehouse, name) for name in table_names}
    counts = {}
    for name, future in try_run_concurrently(warehouse.spark, jobs).items():
        if error := future.exception():
            log.warning("cannot count %s: %s", name, str(error).partition("\n")[0])
        counts[name] = UNREADABLE_COUNT if error else future.result()
    return counts


def reconcile(counts: Mapping[str, int]) -> list[RowCountComparison]:
    """Compare row counts between each fact table and its staging view. Mismatches are logged, not raised."""
    comparisons = [
        RowCountComparison(source, fact, counts[source], counts[fact])
        for source, fact in STAGING_TO_FACT.items()
    ]
    for comparison in comparisons:
        if not comparison.passed:
            log.warning(
                "%s and %s do not reconcile: %d and %d rows", *astuple(comparison)
            )
    return comparisons


def run_status(comparisons: Sequence[RowCountComparison]) -> str:
    """Return the overall run status based on the reconciliation results."""
    return (
        "COMPLETED"
        if all(comparison.passed for comparison in comparisons)
        else "COMPLETED WITH WARNINGS"
    )


def build_row_count_report(spark: SparkSession, counts: Mapping[str, int]) -> DataFrame:
    """Return a DataFrame with each table's layer and row count."""
    rows = [(name, LAYOUT[name].layer, count) for name, count in counts.items()]
    return create_local_df(
        spark, rows, {"table_name": "string", "layer": "string", "row_count": "bigint"}
    )


def build_reconciliation_report(
    spark: SparkSession, comparisons: Sequence[RowCountComparison]
) -> DataFrame:
    """Return the comparisons as a DataFrame, with the overall run status on every row."""
    rows = [
        (*astuple(comparison), comparison.passed, run_status(comparisons))
        for comparison in comparisons
    ]
    schema = {
        "source_table": "string",
        "target_table": "string",
        "source_count": "bigint",
        "target_count": "bigint",
        "passed": "boolean",
        "run_status": "string",
    }
    return create_local_df(spark, rows, schema)


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Return the row count and main measure total, if any, for each table and view that a build publishes."""

    def compute_table_totals(name: str) -> DataFrame:
        df = warehouse.read(name)
        total_expr = next(
            (f"sum({column})" for column in MEASURES if column in df.columns), "NULL"
        )
        return df.selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS row_count",
            f"CAST({total_expr} AS decimal(30,6)) AS measure_total",
        )

    return union_by_name(
        map(
            compute_table_totals,
            ("currency_codes", *STAGING_VIEWS, "snap_customers", *DIMENSIONS, *FACTS),
        )
    )


def reconcile_months(
    warehouse: Warehouse, staging_to_fact: Mapping[str, str] = STAGING_TO_FACT
) -> DataFrame:
    """Compare monthly row counts and main measure totals between each fact table and its staging view.

    Overall row counts cannot detect a wrong amount, or a missing row offset by a stale one. This detects both
    and identifies the affected month. Only the top-ranked version of a price bar or rate is compared; the rest
    are counted as ``superseded_rows``.
    """

    def read_deduplicated(source: str) -> DataFrame:
        if not (series := VERSIONED_SERIES.get(source)):
            return warehouse.read(source).withColumn("superseded", F.lit(0))
        return (
            warehouse.read(source)
            .groupBy(*series.keys, series.date)
            .agg(
                F.max(F.struct(*series.ranking))[series.value].alias(series.value),
                F.expr("count(*) - 1 AS superseded"),
            )
        )

    def compute_monthly_totals(source: str, fact: str) -> DataFrame:
        fact_df = warehouse.read(fact).selectExpr(
            "*", "0 AS superseded", "true AS in_fact"
        )
        combined_df = union_by_name(
            [read_deduplicated(source).selectExpr("*", "false AS in_fact"), fact_df]
        )
        measure = next(column for column in MEASURES if column in combined_df.columns)
        return combined_df.groupBy(
            F.lit(fact).alias("table_name"),
            month_start(MEASURES[measure]).alias("month_start"),
        ).agg(
            F.expr("count_if(NOT in_fact) AS staged_rows"),
            F.expr("sum(superseded) AS superseded_rows"),
            F.expr("count_if(in_fact) AS fact_rows"),
            F.expr(
                f"CAST(sum({measure}) FILTER (WHERE NOT in_fact) AS decimal(30,6)) AS staged_total"
            ),
            F.expr(
                f"CAST(sum({measure}) FILTER (WHERE in_fact) AS decimal(30,6)) AS fact_total"
            ),
        )

    monthly_totals_df = union_by_name(
        compute_monthly_totals(source, fact) for source, fact in staging_to_fact.items()
    )
    return monthly_totals_df.selectExpr(
        "*", "staged_rows = fact_rows AND staged_total <=> fact_total AS passed"
    )


def count_rows_per_day(warehouse: Warehouse) -> DataFrame:
    """Return the stored date dimension with each fact table's row count per date key."""
    dates_df = warehouse.read("dim_dates")
    for fact, column in zip(FACTS, ("transaction_count", "price_count", "rate_count")):
        counts_df = (
            warehouse.read(fact).groupBy("date_key").agg(F.count("*").alias(column))
        )
        dates_df = dates_df.join(counts_df, "date_key", "left").fillna({column: 0})
    return dates_df


def _count(warehouse: Warehouse, name: str) -> int:
    if not warehouse.has(name):
        raise LookupError("it is not published")
    return warehouse.read(name).count()
