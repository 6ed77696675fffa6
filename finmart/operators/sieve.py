"""Bloom filters for separating out rows that do not need to be shuffled by key.

Each filter is stored as a table of 64-bit words. It has at most ``broadcast_rows`` words regardless of the number
of keys, so it can always be broadcast. There are no false negatives, but the false positive rate grows as the filter
fills. Candidate rows must therefore go through an exact check afterwards, so that results never depend on a hash.

Filtered DataFrames are evaluated more than once and must be deterministic.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finmart.operators.skew import DEFAULT_LIMITS, SkewLimits

HASH_COLUMN = "_key_hash"

# A function that returns the same rows it receives, such as ``Scratch.store``.
Transform = Callable[[DataFrame], DataFrame]

_BIT_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright({HASH_COLUMN}, {shift}) & 63))"
    for shift in (46, 52, 58)
)
_MIGHT_CONTAIN_SQL = f"(({_BIT_MASK_SQL}) & ~coalesce(_bits, 0)) = 0"


def unchanged(rows: DataFrame) -> DataFrame:
    """Return the input unchanged (the identity transform)."""
    return rows


def key_hash_sql(keys: Sequence[str]) -> str:
    """Return the SQL for ``HASH_COLUMN``. Equal keys of the same type hash identically, including nulls."""
    columns = ", ".join(f"`{key}`" for key in keys)
    return f"xxhash64({columns or 0}) AS {HASH_COLUMN}"


class KeyBloomFilter:
    """A Bloom filter on ``keys``, built from ``key_hashes``. ``keep`` can persist it for reuse across jobs."""

    def __init__(
        self,
        key_hashes: DataFrame,
        keys: Sequence[str],
        keep: Transform = unchanged,
        limits: SkewLimits = DEFAULT_LIMITS,
    ):
        self._keys = keys
        self._word = F.expr(_word(limits)).alias("_word")
        self._words = keep(
            key_hashes.groupBy(self._word).agg(
                F.expr(f"bit_or({_BIT_MASK_SQL}) AS _bits")
            )
        )

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and definite non-matches, without shuffling either."""
        hashed = rows.selectExpr("*", key_hash_sql(self._keys)).select("*", self._word)
        joined = hashed.join(F.broadcast(self._words), "_word", "left")
        helper_cols = (HASH_COLUMN, "_word", "_bits")
        return joined.filter(_MIGHT_CONTAIN_SQL).drop(*helper_cols), joined.filter(
            f"NOT ({_MIGHT_CONTAIN_SQL})"
        ).drop(*helper_cols)

    def caught(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key might be in the filter."""
        return self.split(rows)[0]


def build_duplicate_key_filter(
    rows: DataFrame,
    keys: Sequence[str],
    keep: Transform = unchanged,
    limits: SkewLimits = DEFAULT_LIMITS,
) -> KeyBloomFilter:
    """Build a Bloom filter of the duplicate keys. Only the key hashes are shuffled."""
    return KeyBloomFilter(
        rows.selectExpr(key_hash_sql(keys))
        .groupBy(HASH_COLUMN)
        .count()
        .filter("count > 1"),
        keys,
        keep,
        limits,
    )


def flag_duplicate_keys_sql(rows: str, keys: Sequence[str]) -> str:
    """Return SQL that flags possible duplicates in the query ``rows`` as ``_caught``, for use in a view."""
    hashed_sql = f"SELECT *, {key_hash_sql(keys)} FROM ({rows})"
    word_index_sql = _word(DEFAULT_LIMITS)
    duplicates_sql = f"SELECT {HASH_COLUMN} FROM ({hashed_sql}) GROUP BY {HASH_COLUMN} HAVING count(*) > 1"
    words_sql = f"SELECT {word_index_sql} AS _word, bit_or({_BIT_MASK_SQL}) AS _bits FROM ({duplicates_sql}) GROUP BY {word_index_sql}"
    return (
        f"SELECT /*+ BROADCAST(words) */ *, {_MIGHT_CONTAIN_SQL} AS _caught"
        f" FROM ({hashed_sql}) hashed LEFT JOIN ({words_sql}) words ON {word_index_sql} = _word"
    )


def get_same_type_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> list[str]:
    """Return the keys with the same type on both sides. Equal values of different types hash differently."""
    return [key for key in keys if left.select(key).dtypes == right.select(key).dtypes]


def build_common_key_filter(
    left: DataFrame, right: DataFrame, keys: Sequence[str], keep: Transform = unchanged
) -> KeyBloomFilter:
    """Build a Bloom filter of the keys present on both sides. Only the key hashes are shuffled."""
    keys = get_same_type_keys(left, right, keys)
    left_hashes, right_hashes = (
        df.selectExpr(key_hash_sql(keys)).distinct() for df in (left, right)
    )
    return KeyBloomFilter(
        left_hashes.join(right_hashes.hint("merge"), HASH_COLUMN, "left_semi"),
        keys,
        keep,
    )


def _word(limits: SkewLimits) -> str:
    return f"pmod({HASH_COLUMN}, {max(limits.broadcast_rows, 1)})"
