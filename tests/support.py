"""Helpers for building rows and comparing results."""

import math
import os
from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from finmart.definitions import definition
from finmart.plans.ingest import FEED_TABLES
from finmart.schemas import INPUT_TABLES, to_ddl

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}

# The cardholder, card number and merchant are synthetic test data.
DEFAULT_TRANSACTION = {
    "trans_date_trans_time": datetime(2025, 3, 1, 12),
    "cc_num": Decimal(9900000000000001),
    "merchant": "fraud_Corner Shop",
    "category": "food",
    "amt": 10.0,
    "first": "Ada",
    "last": "Example",
    "gender": "F",
    "street": "1 Test Lane",
    "city": "Oldtown",
    "state": "AA",
    "zip": "01234",
    "lat": 40.0,
    "long": -80.0,
    "city_pop": 1000,
    "job": "Tester",
    "dob": date(1990, 1, 1),
    "trans_num": "t1",
    "merch_lat": 40.1,
    "merch_long": -80.1,
    "is_fraud": 0,
    "_loaded_at": datetime(2025, 3, 2, 6),
}


def export_dir(name: str) -> str:
    """Return the path of the named export under ``TEST_DATA_DIR``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def make_df(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    """Create a local DataFrame from tuples or dictionaries. Columns missing from a dictionary are null."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def make_input_table(spark: SparkSession, name: str, rows: list) -> DataFrame:
    """Create a DataFrame with the declared schema of the named input table."""
    return make_df(spark, to_ddl(INPUT_TABLES[name]), rows)


def raw_transactions(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Create one raw transaction per dictionary of overrides to ``DEFAULT_TRANSACTION``."""
    return make_input_table(
        spark,
        "raw_transactions",
        [{**DEFAULT_TRANSACTION, **override} for override in overrides],
    )


def make_wide_transactions(spark: SparkSession, count: int) -> DataFrame:
    """Create synthetic raw transactions, each with a 1,024-character street that resists shuffle compression."""
    street_expr = (
        "array_join(transform(sequence(1, 8), n -> sha2(concat(id, '/', n), 512)), '')"
    )
    generated_df = spark.range(0, count, 1, 4).selectExpr(
        "md5(string(id)) AS trans_num", f"{street_expr} AS street"
    )
    defaults_df = raw_transactions(spark, {})
    return generated_df.crossJoin(defaults_df.drop(*generated_df.columns)).select(
        defaults_df.columns
    )


def to_multiset(rows: DataFrame | list) -> Counter:
    """Return a multiset of row tuples, ignoring order but preserving duplicate counts."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def open_export(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the export's tables registered as views."""
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            connection.sql(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def with_feeds_loaded(
    connection: duckdb.DuckDBPyConnection,
) -> duckdb.DuckDBPyConnection:
    """Ingest the landed feeds and point the export's raw views at the resulting tables."""
    for feed, table in FEED_TABLES.items():
        connection.sql(f"CREATE TABLE loaded_{feed} AS {definition(f'ingest_{feed}')}")
        connection.sql(f"CREATE OR REPLACE VIEW {table} AS FROM loaded_{feed}")
    return connection


def assert_same_rows(actual: DataFrame, expected: duckdb.DuckDBPyRelation) -> None:
    """Assert that columns, types and rows match, ignoring row order. Doubles are compared with a tolerance."""
    dtypes = [str(dtype).lower() for dtype in expected.types]
    assert actual.dtypes == [
        (name, _SPARK_TYPES.get(dtype, dtype))
        for name, dtype in zip(expected.columns, dtypes)
    ]
    sort_key_indices = sorted(range(len(dtypes)), key=lambda i: dtypes[i] == "double")

    def sort_rows(rows) -> list:
        return sorted(rows, key=lambda row: [repr(row[i]) for i in sort_key_indices])

    actual_rows = sort_rows(
        zip(*(column.to_pylist() for column in actual.toArrow().columns))
    )
    expected_rows = sort_rows(expected.fetchall())
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for row, expected_row in zip(actual_rows, expected_rows):
        assert row == expected_row or all(
            map(_is_close, row, expected_row)
        ), f"{row} instead of {expected_row}"


def _is_close(value, wanted) -> bool:
    if isinstance(value, float) and isinstance(wanted, float):
        return math.isclose(value, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(value) and math.isnan(wanted)
        )
    return value == wanted
