"""Near-duplicate document detection using SimHash over word shingles."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finmart.llm.columns import MAX_LONG, row_key, unique_column_name, text_bytes
from finmart.llm.spanning import spanning_stars
from finmart.llm.trie_join import trie_self_join
from finmart.operators.graph import connected_components
from finmart.operators.skew import SkewLimits, skew_join
from finmart.storage.scratch import Scratch, temporary

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 65_535
# Edges and components grow with the corpus, so use salted shuffle joins instead of broadcasting.
_NO_BROADCAST_LIMITS = SkewLimits(broadcast_rows=0)


def shingle_simhash(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash of ``text``: a bit is 1 if it is set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Text shorter than a shingle is treated as
    a single shingle, and text without words gets fingerprint zero.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return simhash(text_bytes())


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_sums = np.zeros(64, np.int64)
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts = (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        bit_sums += 2 * bit_counts.astype(np.int64) - len(batch)
    return int(np.packbits(bit_sums > 0).view(np.int64)[0])


def near_duplicate_groups(
    docs: DataFrame,
    scratch: Scratch,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and ``component_id`` of each row.

    Fingerprints within ``max_distance`` bits share an edge, and each connected component is identified by its
    smallest ``doc_id``. Fingerprints are deduplicated first, so exact duplicates add no cost to the search.

    Null and empty texts get fingerprint zero and are matched normally. Duplicate rows are preserved. A row with a
    null ``doc_id`` still belongs to its component; ``component_id`` is null only if all ids in it are null.
    """
    groups = _assign_groups(docs, scratch, shingle_words, max_distance)
    return groups.selectExpr(
        "key.doc_id", "fingerprint", "leader.key.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    scratch: Scratch,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the row with the smallest ``doc_id`` from each of the ``near_duplicate_groups``, unchanged.

    Null ids sort last. Ties are broken by a hash of the text, then by a hash of the entire row.
    """
    key_col = unique_column_name(docs, "key")
    rank_col = unique_column_name(docs, "place")
    groups = _assign_groups(docs, scratch, shingle_words, max_distance)
    canonical_keys = groups.select(F.col("leader.key").alias(key_col)).distinct()
    # Cast to the stored key's exact type so the window and the join share a single shuffle of the texts.
    join_key = row_key().cast(canonical_keys.schema[key_col].dataType)
    keyed = docs.withColumns(
        {key_col: join_key, rank_col: F.xxhash64(F.struct("*").cast("string"))}
    )
    ranked = keyed.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(key_col).orderBy(rank_col))
    )
    return (
        ranked.filter(F.col(rank_col) == 1)
        .join(canonical_keys, key_col, "left_semi")
        .drop(key_col, rank_col)
    )


def _assign_groups(
    docs: DataFrame, scratch: Scratch, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``leader`` (the rank and key of its component's canonical row)."""
    hashed = scratch.store(
        docs.select(
            row_key().alias("key"), shingle_simhash(shingle_words).alias("fingerprint")
        )
    )
    rank = F.struct(F.coalesce("key.doc_id", F.lit(MAX_LONG)).alias("rank"), "key")
    with temporary(docs.sparkSession, "near-duplicates") as temp_dir:
        nodes = temp_dir.store(
            hashed.groupBy("fingerprint").agg(
                F.min(rank).alias("first"), F.count("*").alias("rows")
            )
        )
        edges = trie_self_join(nodes, max_distance, temp_dir, combine=spanning_stars)
        components = connected_components(
            edges, temp_dir, _NO_BROADCAST_LIMITS
        ).withColumnRenamed("node", "fingerprint")
        duplicates = temp_dir.store(
            nodes.join(components, "fingerprint", "left")
            .filter("rows > 1 OR component IS NOT NULL")
            .withColumn("component", F.coalesce("component", "fingerprint"))
        )
        canonical_rows = duplicates.groupBy("component").agg(
            F.min("first").alias("leader")
        )
        with_canonical = skew_join(
            duplicates, canonical_rows, ["component"], "inner", spread_by="fingerprint"
        )
        canonical_lookup = scratch.store(with_canonical.select("fingerprint", "leader"))
    joined = skew_join(
        hashed, canonical_lookup, ["fingerprint"], "left", spread_by="key"
    )
    return joined.withColumn("leader", F.coalesce("leader", rank))
