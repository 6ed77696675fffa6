"""Store data quality check failures so they can be investigated after the run.

Each checked table has a failures table at ``check_failures/<table>`` in the warehouse. A failure is either a
``bad_value`` with its ``row_count``, or a single ``failed_row`` with all of its columns.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finmart.operators.frames import create_empty_df, union_by_name
from finmart.operators.sieve import build_duplicate_key_filter
from finmart.operators.skew import skew_join
from finmart.quality.checks import Check, read_existing_tables
from finmart.quality.suites import PRIMARY_KEYS
from finmart.quality.violations import find_count_mismatch
from finmart.session import run_concurrently
from finmart.storage.scratch import Scratch, temporary
from finmart.warehouse import LAYOUT, Warehouse

_FOLDER = "check_failures"
_FAILURE_SCHEMA = {
    "column_name": "string",
    "check_name": "string",
    "bad_value": "string",
    "row_count": "bigint",
}

# Candidates for a row's identifier (if it has no primary key) and its date. The first column present is used.
_ENTITY_EXPRESSIONS = {
    "trans_num": "trans_num",
    "ticker": "ticker",
    "ticker_symbol": "ticker_symbol",
    "base_currency": "concat(base_currency, '/', target_currency)",
    "currency_code": "currency_code",
}
_DATE_COLUMNS = (
    "transaction_date",
    "trans_date_trans_time",
    "price_date",
    "rate_date",
    "date",
)


def store_failures(warehouse: Warehouse, checks: Sequence[Check]) -> dict[str, int]:
    """Run checks on the current warehouse, overwrite each checked table's failures, and return counts per table.

    A check on a missing table is logged and stores nothing. The remaining checks still run.
    """
    tables = read_existing_tables(warehouse.read, checks)
    checks_by_table = defaultdict(list)
    for check in checks:
        if check.table in tables and (check.other_table or check.table) in tables:
            checks_by_table[check.table].append(check)

    def write_failures(name: str) -> int:
        empty_df = create_empty_df(
            warehouse.spark,
            {**_FAILURE_SCHEMA, "failed_row": tables[name].schema.simpleString()},
        )
        with temporary(warehouse.spark, "missing-keys") as scratch:
            return warehouse.output(_FOLDER, name).overwrite(
                union_by_name(
                    [empty_df, *_find_failures(tables, checks_by_table[name], scratch)]
                )
            )

    return run_concurrently(
        warehouse.spark,
        {name: partial(write_failures, name) for name in checks_by_table},
    )


def read_failures(
    warehouse: Warehouse,
    table: str,
    column: str | None = None,
    check: str | None = None,
) -> DataFrame:
    """Read a table's stored failures, optionally filtered by column or check, with ``failed_row`` flattened."""
    failures_df = warehouse.output(_FOLDER, table).read()
    for filter_column, filter_value in (("column_name", column), ("check_name", check)):
        failures_df = (
            failures_df.filter(F.col(filter_column) == filter_value)
            if filter_value
            else failures_df
        )
    return failures_df.select(*_FAILURE_SCHEMA, "failed_row.*")


def build_failure_index(warehouse: Warehouse) -> DataFrame:
    """Union all stored failures, replacing each failed row's columns with its ``entity`` and ``row_date``."""

    def build_table_index(table: str) -> DataFrame:
        failures_df = read_failures(warehouse, table)
        natural_keys = (
            sql
            for column, sql in _ENTITY_EXPRESSIONS.items()
            if column in failures_df.columns
        )
        date_expr = next(
            (
                f"`{column}`"
                for column in _DATE_COLUMNS
                if column in failures_df.columns
            ),
            "NULL",
        )
        return failures_df.selectExpr(
            f"'{table}' AS table_name",
            f"CAST({PRIMARY_KEYS.get(table) or next(natural_keys, 'NULL')} AS string) AS entity",
            f"CAST({date_expr} AS date) AS row_date",
            *_FAILURE_SCHEMA,
        )

    label_columns = dict.fromkeys(
        ("table_name", "column_name", "check_name", "entity"), "string"
    )
    checked_tables = (
        table for table in LAYOUT if warehouse.output(_FOLDER, table).exists()
    )
    return union_by_name(
        [
            create_empty_df(
                warehouse.spark,
                {**label_columns, "row_date": "date", **_FAILURE_SCHEMA},
            ),
            *map(build_table_index, checked_tables),
        ]
    )


def _find_failures(
    tables: Mapping[str, DataFrame], checks: Sequence[Check], scratch: Scratch
) -> Iterator[DataFrame]:
    """Yield one table's check failures. Row-level checks share one scan, and accepted-values checks share another."""
    df = tables[checks[0].table]
    failed_row_exprs = (
        "1L AS row_count",
        f"struct({', '.join(f'`{column}`' for column in df.columns)}) AS failed_row",
    )
    row_check_exprs, bad_value_exprs = [], []
    for check in checks:
        labels = (f"'{check.column}' AS column_name", f"'{check.name}' AS check_name")
        if check.name == "count_match":
            yield find_count_mismatch(df, tables[check.other_table]).selectExpr(
                *labels, "abs(difference) AS row_count"
            )
        elif check.other_table:
            dimension_keys_df = tables[check.other_table].selectExpr(
                f"{check.other_value} AS {check.value}"
            )
            foreign_keys_df = df.filter(check.rows).select(check.column).distinct()
            missing_keys_df, missing_count = scratch.store_counted(
                foreign_keys_df.join(dimension_keys_df, check.column, "left_anti")
            )
            if missing_count:
                salt_column = f"`{df.columns[0]}`"
                orphans_df = skew_join(
                    df,
                    missing_keys_df,
                    [check.column],
                    "left_semi",
                    spread_by=salt_column,
                    lookup_rows=missing_count,
                )
                yield orphans_df.selectExpr(*labels, *failed_row_exprs)
        elif check.name == "unique":
            keys_df = df.filter(check.rows).selectExpr(
                *labels, f"string({check.value}) AS bad_value"
            )
            yield _count_by_value(
                build_duplicate_key_filter(keys_df, ["bad_value"]).caught(keys_df)
            ).filter("row_count > 1")
        elif check.name == "accepted_values":
            bad_value_exprs.append(
                f"if({check.rows}, struct({', '.join(labels)}, string({check.value}) AS bad_value), NULL)"
            )
        else:
            row_check_exprs.append(
                f"if({check.rows}, struct({', '.join(labels)}), NULL)"
            )
    if row_check_exprs:
        yield df.selectExpr(
            f"inline(array({', '.join(row_check_exprs)}))", *failed_row_exprs
        ).filter("check_name IS NOT NULL")
    if bad_value_exprs:
        yield _count_by_value(
            df.selectExpr(f"inline(array({', '.join(bad_value_exprs)}))").filter(
                "check_name IS NOT NULL"
            )
        )


def _count_by_value(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).agg(F.count("*").alias("row_count"))
