"""Hamming distance self-join of 64-bit fingerprints using permuted block tables (Manku, Jain and Das Sarma, 2007).

The bits are split into blocks. Two fingerprints within ``radius`` bits differ in at most that many blocks, so they
match on some combination of the rest. Each combination has a table keyed by its blocks; masking out the other bits
gives the same buckets as permuting the key blocks to the front. Only fingerprints in the same bucket are compared.

Oversized buckets are split recursively into tables over the bits not yet in the key, until every bucket is small
enough to compare. Splitting never drops a matching pair. The implementation uses only Spark SQL built-ins.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finmart.operators.frames import union_by_name
from finmart.storage.scratch import Scratch, temporary

BITS = 64
BUCKET_SIZE = 512


@dataclass(frozen=True)
class BlockTable:
    """A table keyed by the bits of ``mask``.

    It emits only pairs that differ in every skipped block (``passed_over``). Any other pair also shares a bucket
    in an earlier table, so each pair is emitted exactly once without a deduplication step.
    """

    mask: int = 0
    passed_over: tuple[int, ...] = ()

    def split(self, radius: int, key_blocks: int) -> list["BlockTable"]:
        """Return child tables that each add ``key_blocks`` of ``radius + key_blocks`` unused bit blocks to the key."""
        unused_bits = [1 << bit for bit in range(BITS) if not self.mask >> bit & 1]
        n_blocks = radius + key_blocks
        blocks = [
            sum(
                unused_bits[
                    len(unused_bits)
                    * i
                    // n_blocks : len(unused_bits)
                    * (i + 1)
                    // n_blocks
                ]
            )
            for i in range(n_blocks)
        ]
        return [
            BlockTable(
                self.mask + sum(blocks[i] for i in key_indices),
                self.passed_over
                + tuple(
                    blocks[i] for i in range(key_indices[-1]) if i not in key_indices
                ),
            )
            for key_indices in combinations(range(n_blocks), key_blocks)
        ]


def block_table_join(
    fingerprints: DataFrame,
    radius: int,
    scratch: Scratch,
    key_blocks: int = 3,
    max_bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return one row (``a``, ``b``, ``distance``) per pair of the distinct ``fingerprint`` values within ``radius`` bits.

    Increasing ``key_blocks`` gives more tables and longer keys: at radius 3, three key blocks give 20 tables with
    keys of about 32 bits. ``max_bucket_size`` caps the fingerprints compared per bucket. Neither affects the result.
    """
    if radius < 0 or key_blocks < 1 or radius + key_blocks > BITS:
        raise ValueError(
            f"{BITS} bits cannot be cut for radius {radius} and {key_blocks} key blocks"
        )
    # This minimum guarantees that an oversized bucket has enough unused bits to be split again.
    max_bucket_size = max(max_bucket_size, 2**radius)
    tables = BlockTable().split(radius, key_blocks)
    entries = fingerprints.select(
        "fingerprint", F.inline(_table_entries_array(tables, range(len(tables))))
    )
    pair_dfs = []
    with temporary(fingerprints.sparkSession, "block-tables") as temp_dir:
        while True:
            entries = entries.selectExpr(
                "fingerprint", "number", "fingerprint & mask AS key"
            )
            bucket_sizes = temp_dir.store(
                entries.groupBy("number", "key").count().filter("count > 1")
            )
            candidates = temp_dir.store(entries.join(bucket_sizes, ["number", "key"]))
            pair_dfs.append(
                _find_pairs_within_radius(
                    candidates.filter(F.col("count") <= max_bucket_size), tables, radius
                )
            )
            table_ids_to_split = (
                bucket_sizes.filter(F.col("count") > max_bucket_size)
                .select("number")
                .distinct()
                .collect()
            )
            if not table_ids_to_split:
                return scratch.store(union_by_name(pair_dfs))
            parent_tables, tables, child_map_args = tables, [], []
            for (table_id,) in sorted(table_ids_to_split):
                first_child_id = len(tables)
                tables += parent_tables[table_id].split(radius, key_blocks=1)
                child_map_args += [
                    F.lit(table_id),
                    _table_entries_array(tables, range(first_child_id, len(tables))),
                ]
            entries = candidates.filter(F.col("count") > max_bucket_size).select(
                "fingerprint", F.inline(F.create_map(*child_map_args)[F.col("number")])
            )


def _bigint_literal(bits: int) -> str:
    """Format an unsigned 64-bit pattern as a signed SQL bigint literal."""
    return f"{bits - (bits >> 63 << 64)}L"


def _table_entries_array(tables: list[BlockTable], table_ids: range) -> Column:
    entries = (
        f"struct({table_id} AS number, {_bigint_literal(tables[table_id].mask)} AS mask)"
        for table_id in table_ids
    )
    return F.expr(f"array({', '.join(entries)})")


def _find_pairs_within_radius(
    entries: DataFrame, tables: list[BlockTable], radius: int
) -> DataFrame:
    skipped_blocks = ", ".join(
        f"array({', '.join(map(_bigint_literal, table.passed_over))})"
        for table in tables
    )
    is_first_match = f"forall(CAST(array({skipped_blocks}) AS array<array<long>>)[number], block -> (a ^ b) & block <> 0)"
    left, right = (
        entries.selectExpr("number", "key", f"fingerprint AS {side}") for side in "ab"
    )
    pairs = left.join(right, ["number", "key"]).filter(
        f"a < b AND bit_count(a ^ b) <= {radius} AND {is_first_match}"
    )
    return pairs.selectExpr("a", "b", "bit_count(a ^ b) AS distance")
