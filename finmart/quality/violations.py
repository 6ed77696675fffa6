"""Queries for the rows or values that violate a check. An empty result means that the check passes."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finmart.operators.frames import union_by_name
from finmart.operators.skew import skew_join
from finmart.quality.checks import Check
from finmart.storage.scratch import Scratch


def find_null_values(df: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Return each row once per required column that is null, with that column's name in ``column_name``."""
    null_columns_sql = ", ".join(
        f"if(`{column}` IS NULL, '{column}', NULL)" for column in required_columns
    )
    return df.selectExpr(
        "*", f"explode(array({null_columns_sql})) AS column_name"
    ).filter("column_name IS NOT NULL")


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each duplicate key with its ``row_count``, ignoring keys that contain a null."""
    key_counts = (
        df.dropna(subset=list(keys)).groupBy(*keys).agg(F.expr("count(*) AS row_count"))
    )
    return key_counts.filter("row_count > 1")


def find_rule_violations(df: DataFrame, rule: str) -> DataFrame:
    """Return the rows where the SQL predicate ``rule`` is false. Rows where it is null pass."""
    return df.filter(f"NOT ({rule})")


def find_unaccepted_values(
    read_table: Callable[[str], DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """Return each ``bad_value`` that fails an ``accepted_values`` check, with its row count."""
    bad_values = _select_checked_values(read_table, checks, "bad_value")
    return bad_values.groupBy("table_name", "column_name", "bad_value").agg(
        F.expr("count(*) AS row_count")
    )


def find_orphan_rows(
    read_fact: Callable[[str], DataFrame],
    read_dimension: Callable[[str], DataFrame],
    relationships: Sequence[Check],
    fact_keys: Mapping[str, str],
    scratch: Scratch,
) -> DataFrame:
    """Return the ``fact_key`` and ``missing_key`` of each fact row that fails a ``relationship`` check.

    Foreign keys are highly skewed, so the distinct values are anti-joined first and the missing keys are
    materialized in ``scratch``. There are usually few, so the facts can then be filtered without a shuffle.
    """
    join_keys = ["table_name", "column_name", "missing_key"]
    fk_values = _select_checked_values(
        read_fact, relationships, "missing_key", fact_keys
    )
    dim_keys = union_by_name(
        read_dimension(check.other_table).selectExpr(
            f"'{check.table}' AS table_name",
            f"'{check.column}' AS column_name",
            f"CAST({check.other_value} AS string) AS missing_key",
        )
        for check in relationships
    )
    missing, count = scratch.store_counted(
        fk_values.select(join_keys).distinct().join(dim_keys, join_keys, "left_anti")
    )
    orphans = skew_join(
        fk_values,
        missing,
        join_keys,
        "left_semi",
        spread_by="fact_key",
        lookup_rows=count,
    )
    return orphans.select("table_name", "column_name", "fact_key", "missing_key")


def find_count_mismatch(fact: DataFrame, staging: DataFrame) -> DataFrame:
    """Return one row with the fact and staging row counts and their ``difference``, or no rows if they match."""
    tagged = fact.selectExpr("true AS in_fact").union(staging.selectExpr("false"))
    counts = tagged.selectExpr(
        "count_if(in_fact) AS fact_row_count",
        "count_if(NOT in_fact) AS staging_row_count",
    )
    return counts.selectExpr(
        "*", "fact_row_count - staging_row_count AS difference"
    ).filter("difference <> 0")


def _select_checked_values(
    read_table: Callable[[str], DataFrame],
    checks: Sequence[Check],
    value_column: str,
    fact_keys: Mapping[str, str] | None = None,
) -> DataFrame:
    """Select the checked value from every row that matches a check's filter, reading each table once."""

    def unpivot(table: str) -> DataFrame:
        structs_sql = ", ".join(
            f"if({check.rows}, struct('{check.column}' AS column_name,"
            f" CAST({check.value} AS string) AS {value_column}), NULL)"
            for check in checks
            if check.table == table
        )
        key_exprs = [f"`{fact_keys[table]}` AS fact_key"] if fact_keys else []
        return read_table(table).selectExpr(
            f"'{table}' AS table_name", f"inline(array({structs_sql}))", *key_exprs
        )

    return union_by_name(
        map(unpivot, dict.fromkeys(check.table for check in checks))
    ).filter("column_name IS NOT NULL")
