"""Salting and range bucketing to keep joins and sorts balanced on skewed keys."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finmart.operators.frames import join_null_safe

SALT = "_salt"
SALT_COUNT = "_salt_count"


@dataclass(frozen=True)
class SkewLimits:
    """Thresholds for detecting and splitting hot keys. They affect query plans, never results."""

    # A key with more rows than this is split into buckets of about this size.
    rows_per_part: int = 50_000
    # Only the largest keys are split. Any other key holds less than 1 / max_hot_keys of all rows.
    max_hot_keys: int = 10_000
    # Using more buckets than a large cluster has cores only replicates the other side further.
    max_parts: int = 10_000
    # A narrow table known to have at most this many rows is broadcast instead.
    broadcast_rows: int = 500_000
    # A row wider than this counts as multiple rows.
    narrow_row_bytes: int = 128


DEFAULT_LIMITS = SkewLimits()


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], limits: SkewLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return the keys too large for one task, with their salt counts. The result is bounded, so it is broadcast."""
    return find_hot_keys_from_counts(df.groupBy(*keys).count(), keys, limits)


def find_hot_keys_from_counts(
    counts: DataFrame, keys: Sequence[str], limits: SkewLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Like ``find_hot_keys``, but use a precomputed ``count`` per key to avoid a shuffle."""
    top_keys = (
        counts.filter(f"count > {limits.rows_per_part}")
        .orderBy(F.desc("count"), *keys)
        .limit(limits.max_hot_keys)
    )
    salt_count_sql = (
        f"CAST(least(ceil(count / {limits.rows_per_part}), {limits.max_parts}) AS int)"
    )
    return F.broadcast(top_keys.selectExpr(*keys, f"{salt_count_sql} AS {SALT_COUNT}"))


def assign_salt(spread_by: str, salt_count: str = SALT_COUNT) -> Column:
    """Return a row's salt. It is hash-based rather than random, so task retries are deterministic."""
    return F.expr(
        f"CAST(pmod(xxhash64({spread_by}), coalesce({salt_count}, 1)) AS int)"
    )


def build_salt_array(salt_count: str = SALT_COUNT) -> Column:
    """Return an array of all salts for a row's key, used to replicate the row once per salt."""
    return F.expr(f"sequence(0, coalesce({salt_count}, 1) - 1)")


def salt_hot_keys(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    hot: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Add a salt to both sides so that grouping by keys and salt splits the ``hot`` keys.

    Fact rows of a hot key are salted by a hash of the SQL expression ``spread_by``, and the key's lookup
    rows are replicated once per salt. All other rows get salt 0 and are not replicated.
    """
    salted_facts = join_null_safe(facts, hot, keys, "left").withColumn(
        SALT, assign_salt(spread_by)
    )
    replicated_lookup = join_null_safe(lookup, hot, keys, "left").withColumn(
        SALT, F.explode(build_salt_array())
    )
    return salted_facts.drop(SALT_COUNT), replicated_lookup.drop(SALT_COUNT)


def skew_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    spread_by: str,
    lookup_rows: int | None = None,
    hot: DataFrame | None = None,
    limits: SkewLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join without sending all rows of a hot key to one task.

    The lookup side is broadcast if ``lookup_rows`` is given and small enough. Otherwise this is a shuffle
    join with the hot keys salted. Detecting them takes an extra pass over the fact keys, unless the
    caller runs ``find_hot_keys`` on a cheaper source and passes the result as ``hot``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how!r} join would repeat the copied lookup rows")
    if lookup_rows is not None and lookup_rows <= limits.broadcast_rows:
        return facts.join(F.broadcast(lookup), list(keys), how)
    if hot is None:
        hot = find_hot_keys(facts, keys, limits)
    salted_facts, replicated_lookup = salt_hot_keys(facts, lookup, keys, spread_by, hot)
    return salted_facts.join(replicated_lookup, [*keys, SALT], how).drop(SALT)


@dataclass(frozen=True)
class RangeBuckets:
    """Whether a row's key is bucketed (``is_cut``) and, if so, its bucket ``number``, ascending in sort order."""

    is_cut: Column
    number: Column


def assign_range_buckets(
    df: DataFrame,
    key: str,
    order_cols: Sequence[str],
    limits: SkewLimits = DEFAULT_LIMITS,
) -> RangeBuckets:
    """Split hot keys into range buckets on ``order_cols``, however tightly the values are clustered.

    Bucket boundaries are sampled from the rows, so they follow the data distribution. The sample is hash-based,
    holds at most ``max_parts`` rows, and is collected eagerly.
    """
    sort_key = F.struct(key, *order_cols)
    sample_hash = F.xxhash64(sort_key)
    sample = (
        df.filter(sample_hash % max(limits.rows_per_part // 2, 1) == 0)
        .orderBy(sample_hash)
        .limit(limits.max_parts)
    )
    bounds = sample.agg(F.sort_array(F.collect_set(sort_key)).alias("cuts"))
    bounds_json, num_bounds, sampled_keys = bounds.select(
        F.to_json("cuts"), F.size("cuts"), F.array_distinct(f"cuts.{key}")
    ).first()
    bounds_array = F.from_json(F.lit(bounds_json), bounds.schema["cuts"].dataType)
    bucket_number = F.aggregate(
        F.lit([1 << power for power in reversed(range(num_bounds.bit_length() + 1))]),
        F.lit(0),
        lambda acc, step: F.when(
            F.get(bounds_array, acc + step - 1) <= sort_key, acc + step
        ).otherwise(acc),
    )
    is_bucketed = F.col(key).isin(sampled_keys) if sampled_keys else F.lit(False)
    return RangeBuckets(is_bucketed, F.when(is_bucketed, bucket_number))
