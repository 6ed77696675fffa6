"""Freshness checks, smoke tests and column profiling for the raw tables."""

import logging
from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finmart.functions.dates import timestamp_ntz_literal
from finmart.operators.frames import union_by_name
from finmart.operators.merge import schema_changes
from finmart.schemas import INPUT_TABLES, LOADED_AT

log = logging.getLogger(__name__)

WARN_AFTER = timedelta(days=7)
ERROR_AFTER = timedelta(days=30)


def check_freshness(
    tables: Mapping[str, DataFrame],
    as_of: datetime,
    warn_after: timedelta = WARN_AFTER,
    error_after: timedelta = ERROR_AFTER,
) -> DataFrame:
    """Mark each table 'pass', 'warn' or 'error' based on the age of its latest load. An empty table is an error."""
    latest_loads_df = union_by_name(
        df.selectExpr(f"'{name}' AS table_name", f"max({LOADED_AT}) AS max_loaded_at")
        for name, df in tables.items()
    )
    age_seconds = (timestamp_ntz_literal(as_of) - F.col("max_loaded_at")).cast("bigint")
    status = (
        F.when(age_seconds <= warn_after.total_seconds(), "pass")
        .when(age_seconds <= error_after.total_seconds(), "warn")
        .otherwise("error")
    )
    return latest_loads_df.withColumns({"age_seconds": age_seconds, "status": status})


def smoke_test(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Check that each raw table matches its declared schema, is non-empty and has no all-null rows."""
    results_df = union_by_name(_smoke_test(name, df) for name, df in tables.items())
    return results_df.selectExpr(
        "*", "schema_ok AND row_count > 0 AND null_rows = 0 AS passed"
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the null count, distinct count and most frequent value's share per column of each non-empty table.

    The share reveals key skew. The output contains no data values, so it is safe to distribute. Each table is
    scanned once, and values are pre-aggregated before the shuffle.
    """
    unpivoted_df = union_by_name(
        df.select(
            F.lit(name).alias("table_name"),
            *(df[column].cast("string") for column in df.columns),
        ).unpivot("table_name", None, "column_name", "value")
        for name, df in tables.items()
    )
    value_counts_df = unpivoted_df.groupBy("table_name", "column_name", "value").agg(
        F.count("*").alias("rows")
    )
    return value_counts_df.groupBy("table_name", "column_name").agg(
        F.expr("sum(rows) AS row_count"),
        F.expr("sum(if(value IS NULL, rows, 0)) AS null_count"),
        F.expr("count(value) AS distinct_count"),
        F.expr("max(if(value IS NULL, 0, rows)) / sum(rows) AS top_value_share"),
    )


def _smoke_test(name: str, df: DataFrame) -> DataFrame:
    schema_diff = schema_changes(INPUT_TABLES[name], dict(df.dtypes))
    if schema_diff:
        log.warning("%s differs from its declared schema (%s)", name, schema_diff)
    all_null_expr = " AND ".join(
        f"`{column}` IS NULL" for column in df.columns if column != LOADED_AT
    )
    return df.selectExpr(
        f"'{name}' AS table_name",
        f"{not schema_diff} AS schema_ok",
        "count(*) AS row_count",
        f"count_if({all_null_expr or 'true'}) AS null_rows",
    )
