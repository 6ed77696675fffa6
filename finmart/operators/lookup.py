"""Dimension lookups and unknown members."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finmart.functions.keys import UNKNOWN_KEY, coalesce_key
from finmart.operators.frames import create_local_df, union_by_name


def with_unknown_member(
    dimension: DataFrame, key: str, labels: Mapping[str, str]
) -> DataFrame:
    """Add the unknown member row referenced by unmatched facts. Attributes not in ``labels`` are null."""
    member = {key: UNKNOWN_KEY, **labels}
    member_df = create_local_df(
        dimension.sparkSession, [list(member.values())], dict.fromkeys(member, "string")
    )
    return union_by_name([dimension, member_df])


def drop_unknown_member(dimension: DataFrame, key: str) -> DataFrame:
    """Filter out the unknown member, whose placeholder labels must never match real data."""
    return dimension.filter(f"{key} <> '{UNKNOWN_KEY}'")


def lookup_key(
    facts: DataFrame,
    column: str,
    dimension: DataFrame,
    natural_key: str,
    key: str,
    *,
    role: str | None = None,
    attributes: Sequence[str] = (),
) -> DataFrame:
    """Add the dimension's surrogate ``key`` to the facts by joining ``column`` to ``natural_key``.

    Unmatched rows are kept and assigned the unknown key. ``role`` prefixes the new column for a
    role-playing dimension. ``attributes`` lists extra dimension columns to include for chained lookups.
    """
    key_alias = f"{role}_{key}" if role else key
    members = drop_unknown_member(dimension, key).selectExpr(
        f"{natural_key} AS {column}", f"{key} AS {key_alias}", *attributes
    )
    return facts.join(members, column, "left").withColumn(
        key_alias, coalesce_key(key_alias)
    )


def constant_key(
    dimension: DataFrame, natural_key: str, value: str, key: str
) -> Column:
    """Return a scalar subquery for one dimension member's key, falling back to the unknown key."""
    member = drop_unknown_member(dimension, key).filter(F.col(natural_key) == value)
    return member.agg(coalesce_key(F.max(key))).scalar()
