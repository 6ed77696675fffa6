"""Define data quality checks and count the failures of an entire suite in one job.

Every check follows the same pattern: filter a table, group by a value and count the rows, optionally counting
a second table's rows under the same value. Each table is therefore scanned once for all of its checks, and
one aggregation with map-side combining covers the whole suite, with no joins between tables.
Unique columns gain nothing from combining, so they are scanned separately and prefiltered to duplicate candidates.
"""

import logging
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finmart.operators.frames import create_local_df, union_by_name
from finmart.operators.sieve import build_duplicate_key_filter

log = logging.getLogger(__name__)


class ChecksFailed(RuntimeError):
    """Raised when at least one data quality check does not pass."""


@dataclass(frozen=True)
class Check:
    """A data quality assertion on a table. Use the factory functions below for the common check types."""

    table: str
    column: str
    name: str
    # SQL expressions on the table: the row filter and the grouping key.
    rows: str = "true"
    value: str = "NULL"
    # SQL for a group's failure count, given its row counts in this table (own) and the second table (other).
    failures: str = "own"
    # The optional second table and the SQL expression for its grouping key.
    other_table: str | None = None
    other_value: str = "NULL"
    # True if only duplicates can fail, so single-row groups can be skipped.
    needs_repeats: bool = False


def not_null(table: str, *columns: str) -> list[Check]:
    """Create one check per column that counts its null values."""
    return [
        Check(table, column, "not_null", rows=f"`{column}` IS NULL")
        for column in columns
    ]


def unique(table: str, column: str) -> Check:
    """Create a check that counts the non-null values occurring more than once."""
    value_expr = f"`{column}`"
    return Check(
        table,
        column,
        "unique",
        f"{value_expr} IS NOT NULL",
        value_expr,
        "if(own > 1, 1, 0)",
        needs_repeats=True,
    )


def accepted_values(table: str, column: str, values: Sequence[str | int]) -> Check:
    """Create a check that counts the distinct non-null values not in ``values``."""
    invalid_filter = f"`{column}` NOT IN ({', '.join(map(repr, values))})"
    return Check(
        table, column, "accepted_values", invalid_filter, f"`{column}`", failures="1"
    )


def relationship(table: str, column: str, dimension: str, key: str) -> Check:
    """Create a check that counts the rows whose non-null foreign key has no matching ``key`` in the dimension."""
    value_expr = f"`{column}`"
    orphan_count_expr = "if(other = 0, own, 0)"
    return Check(
        table,
        column,
        "relationships",
        f"{value_expr} IS NOT NULL",
        value_expr,
        orphan_count_expr,
        dimension,
        f"`{key}`",
    )


def count_match(table: str, source: str) -> Check:
    """Create a check that reports one failure if the two tables have different row counts."""
    return Check(
        table, "*", "count_match", failures="if(own <> other, 1, 0)", other_table=source
    )


def run_checks(
    spark: SparkSession, read_table: Callable[[str], DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """Return one row per check with its ``failures`` count and ``passed`` flag. ``read_table`` loads a table by name.

    A check on a missing table has null failures and does not pass. The remaining checks still run.
    """
    tables = read_existing_tables(read_table, checks)
    runnable_checks = {
        check_no: check
        for check_no, check in enumerate(checks)
        if check.table in tables and (check.other_table or check.table) in tables
    }
    checks_df = create_local_df(
        spark,
        [
            (check_no, c.table, c.column, c.name, check_no in runnable_checks)
            for check_no, c in enumerate(checks)
        ],
        {
            "check_no": "int",
            "table_name": "string",
            "column_name": "string",
            "check_name": "string",
            "ran": "boolean",
        },
    )
    if runnable_checks:
        checks_df = checks_df.join(
            _count_failures(tables, runnable_checks), "check_no", "left"
        )
    failures_expr = (
        "if(ran, coalesce(failures, 0), NULL)"
        if runnable_checks
        else "CAST(NULL AS bigint)"
    )
    return checks_df.selectExpr(
        "table_name",
        "column_name",
        "check_name",
        f"{failures_expr} AS failures",
        f"{failures_expr} <=> 0 AS passed",
    )


def report_failures(results_df: DataFrame) -> int:
    """Log each failed check in the output of ``run_checks`` and return the number of failed checks."""
    failed_checks = results_df.filter("NOT passed").collect()
    for row in failed_checks:
        outcome = (
            "could not run"
            if row.failures is None
            else f"found {row.failures} failures"
        )
        log.warning(
            "%s on %s.%s %s", row.check_name, row.table_name, row.column_name, outcome
        )
    return len(failed_checks)


def require_passed(results_df: DataFrame) -> None:
    """Raise ``ChecksFailed`` unless every check in the output of ``run_checks`` passed."""
    if failed_count := report_failures(results_df):
        raise ChecksFailed(f"{failed_count} data checks did not pass")


def read_existing_tables(
    read_table: Callable[[str], DataFrame], checks: Sequence[Check]
) -> dict[str, DataFrame]:
    """Read the tables referenced by the checks, logging and skipping any that are missing."""
    table_names = {
        name for check in checks for name in (check.table, check.other_table) if name
    }
    tables = {}
    for name in sorted(table_names):
        try:
            tables[name] = read_table(name)
        except AnalysisException as error:
            log.warning("cannot check %s: %s", name, error.getCondition())
    return tables


def _count_failures(
    tables: dict[str, DataFrame], checks: dict[int, Check]
) -> DataFrame:
    def build_struct_expr(check_no: int, value_expr: str, is_own: bool) -> str:
        return f"struct({check_no} AS check_no, CAST({value_expr} AS string) AS value, {is_own} AS is_own)"

    def scan_tables(exprs_by_table: dict[str, list[str]]) -> DataFrame:
        df = union_by_name(
            tables[name].selectExpr(f"inline(array({', '.join(exprs)}))")
            for name, exprs in exprs_by_table.items()
        )
        return df.filter("check_no IS NOT NULL")

    standard_exprs = defaultdict(list)
    uniqueness_exprs = defaultdict(list)
    checks_by_formula = defaultdict(list)
    for check_no, check in checks.items():
        exprs_by_table = uniqueness_exprs if check.needs_repeats else standard_exprs
        exprs_by_table[check.table].append(
            f"if({check.rows}, {build_struct_expr(check_no, check.value, True)}, NULL)"
        )
        if check.other_table:
            exprs_by_table[check.other_table].append(
                build_struct_expr(check_no, check.other_value, False)
            )
        checks_by_formula[check.failures].append(str(check_no))
    when_clauses = " ".join(
        f"WHEN check_no IN ({', '.join(check_nos)}) THEN {sql}"
        for sql, check_nos in checks_by_formula.items()
    )
    value_dfs = [scan_tables(standard_exprs)] if standard_exprs else []
    if uniqueness_exprs:
        keys_df = scan_tables(uniqueness_exprs)
        value_dfs.append(
            build_duplicate_key_filter(keys_df, ["check_no", "value"]).caught(keys_df)
        )
    return (
        union_by_name(value_dfs)
        .groupBy("check_no", "value")
        .agg(F.expr("count_if(is_own) AS own"), F.expr("count_if(NOT is_own) AS other"))
        .groupBy("check_no")
        .agg(F.expr(f"sum(CASE {when_clauses} END) AS failures"))
    )
