"""Helpers for creating, combining and caching DataFrames."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], column_types: Mapping[str, str]
) -> DataFrame:
    """Create a DataFrame from a small set of in-memory rows.

    Using Arrow produces a local relation of known size and avoids starting Python workers.
    """
    table = pa.table(
        {name: [row[index] for row in rows] for index, name in enumerate(column_types)}
    )
    cast_exprs = (
        f"CAST(`{name}` AS {dtype}) AS `{name}`" for name, dtype in column_types.items()
    )
    return spark.createDataFrame(table).selectExpr(*cast_exprs)


def create_empty_df(spark: SparkSession, column_types: Mapping[str, str]) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    null_exprs = (
        f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in column_types.items()
    )
    return spark.range(0).selectExpr(*null_exprs).filter("false")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on shared key columns using null-safe equality, keeping the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        and_, (F.equal_null(key, alias) for key, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition up to the default parallelism if needed, so expensive processing after a scan uses every core."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if rows.rdd.getNumPartitions() < parallelism
        else rows
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse within the context. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def materialize_locally(rows: DataFrame) -> DataFrame:
    """Collect a DataFrame to the driver and return it as a local relation.

    Use only for results whose size is bounded by configuration, such as one row per check.
    """
    return rows.sparkSession.createDataFrame(rows.toArrow(), rows.schema)
