"""Deduplication operators that select one row per key.

Spark plans ``row_number() = 1`` with a group limit before the shuffle, so each task shuffles at most one
row per key and hot keys do not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from finmart.operators.sieve import (
    KeyBloomFilter,
    Transform,
    key_hash_sql,
    build_duplicate_key_filter,
    unchanged,
)
from finmart.operators.skew import DEFAULT_LIMITS, SkewLimits


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key, sorted by the SQL expressions in ``order_by``. Null keys are grouped together."""
    rank_sql = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)})"
    return df.selectExpr("*", f"{rank_sql} AS _rank").filter("_rank = 1").drop("_rank")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], ranking: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, sorting by the ``ranking`` columns in descending order with nulls last."""
    return first_per_key(df, keys, [f"{column} DESC NULLS LAST" for column in ranking])


def latest_per_key_few_duplicates(
    df: DataFrame,
    keys: Sequence[str],
    ranking: Sequence[str],
    materialize: Transform = unchanged,
    limits: SkewLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Apply ``latest_per_key`` to wide rows with few duplicates. Rows known to be unique skip the sort and shuffle.

    If ``materialize`` persists its input, the result can be read repeatedly without another shuffle.
    """
    possible_duplicates, unique_rows = build_duplicate_key_filter(
        df, keys, materialize, limits
    ).split(df)
    return unique_rows.unionByName(
        materialize(latest_per_key(possible_duplicates, keys, ranking))
    )


def latest_per_key_many_duplicates(
    df: DataFrame,
    keys: Sequence[str],
    leading_columns: Sequence[str],
    tiebreakers: Sequence[str],
) -> DataFrame:
    """Apply ``latest_per_key`` to wide rows whose keys are duplicated across many partitions.

    Rows are ranked by ``leading_columns`` and then ``tiebreakers``. The first pass shuffles only the keys and
    leading columns of each task's top rows. Full rows are shuffled only if they can still rank first.
    """
    filter_columns = [*keys, *leading_columns]
    top_ranked = latest_per_key(df.select(filter_columns), keys, leading_columns)
    candidates = KeyBloomFilter(
        top_ranked.selectExpr(key_hash_sql(filter_columns)), filter_columns
    ).caught(df)
    return latest_per_key(candidates, keys, [*leading_columns, *tiebreakers])


def most_frequent_per_key(
    df: DataFrame, keys: Sequence[str], attributes: Sequence[str]
) -> DataFrame:
    """Return the most frequent attribute combination per key, breaking ties in ascending order with nulls last."""
    counts = df.groupBy(*keys, *attributes).count()
    order_by = [
        "count DESC",
        *(f"{attribute} ASC NULLS LAST" for attribute in attributes),
    ]
    return first_per_key(counts, keys, order_by).drop("count")
