"""Document fingerprinting with weighted SimHash (Charikar, 2002), using built-in Spark SQL functions.

A term's weight grows sublinearly with its frequency and increases with its length. Length is a proxy for IDF,
so a fingerprint depends only on its own text and can be compared across corpora and over time.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finmart.llm.block_tables import BITS, block_table_join
from finmart.llm.columns import bind, lowercase_words, text_or_empty
from finmart.operators.skew import skew_join
from finmart.storage.scratch import Scratch

RADIUS = 3
# Cap on the length factor of a term's weight; longer terms are assumed to be no rarer.
_FULL_WEIGHT_BYTES = 10


def fingerprint_documents(
    docs: DataFrame, keep_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return ``keep_cols`` and a 64-bit ``fingerprint`` of the full ``text``.

    Each distinct word adds its weight to the bits set in its hash and subtracts it from the others. A bit is 1
    if its sum is positive, so ties give 0, and text that is null or has no words gets fingerprint zero.
    Rows are deduplicated on the text and ``keep_cols``, with nulls treated as equal.
    """
    terms = docs.select(
        F.struct(*keep_cols).alias("kept"),
        F.xxhash64(text_or_empty()).alias("digest"),
        "text",
    ).select("kept", "digest", F.inline_outer(_term_counts(text_or_empty())))
    weighted_hashes = terms.selectExpr(
        "kept",
        "digest",
        "xxhash64(term) AS hash",
        f"coalesce(bigint(4 * (1 + ln(count)) * least(octet_length(term), {_FULL_WEIGHT_BYTES})), 0) AS weight",
    )
    sum_exprs = (
        F.expr(f"sum((getbit(hash, {bit}) * 2 - 1) * weight) AS bit_{bit}")
        for bit in range(BITS)
    )
    fingerprint_sql = " | ".join(
        f"shiftleft(bigint(bit_{bit} > 0), {bit})" for bit in range(BITS)
    )
    bit_sums = weighted_hashes.groupBy("kept", "digest").agg(*sum_exprs)
    passthrough_cols = (
        F.col("kept")[name].alias(name)
        for name in keep_cols
        if name.lower() != "fingerprint"
    )
    return bit_sums.select(
        *passthrough_cols, F.expr(fingerprint_sql).alias("fingerprint")
    )


def hamming_similarity(fingerprint: Column, other: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts and about 0.5 for unrelated ones."""
    return 1 - F.bit_count(fingerprint.bitwiseXOR(other)) / BITS


def hamming_neighbours(
    fingerprints: DataFrame, scratch: Scratch, radius: int = RADIUS
) -> DataFrame:
    """Compute neighbour statistics for each row (``doc_id``, ``fingerprint``) of a materialized DataFrame.

    ``class_id`` is the smallest ``doc_id`` with the same fingerprint. ``n_links`` counts the other rows within
    ``radius`` bits, including duplicates and null ids. ``nearest_id`` is the closest other class within the radius
    (ties go to the smallest id), or null if there is none. All three are null for a null fingerprint.

    Fingerprints are deduplicated before the search. Use ``block_table_join`` to get the edges between classes.
    """
    docs = fingerprints.select("doc_id", "fingerprint")
    classes = scratch.store(
        docs.filter("fingerprint IS NOT NULL")
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("class_id"), F.count("*").alias("members"))
    )
    neighbour_stats = (
        block_table_join(classes, radius, scratch)
        .selectExpr("distance", "stack(2, a, b, b, a) AS (centre, fingerprint)")
        .join(classes, "fingerprint")
        .groupBy(F.col("centre").alias("fingerprint"))
        .agg(
            F.sum("members").alias("others"),
            F.expr("min_by(class_id, struct(distance, class_id)) AS nearest_id"),
        )
    )
    class_stats = classes.join(neighbour_stats, "fingerprint", "left").selectExpr(
        "fingerprint",
        "class_id",
        "members - 1 + coalesce(others, 0) AS n_links",
        "nearest_id",
    )
    joined = skew_join(docs, class_stats, ["fingerprint"], "left", spread_by="doc_id")
    return joined.select("doc_id", "fingerprint", "class_id", "n_links", "nearest_id")


def _term_counts(text: Column) -> Column:
    """Return (``term``, ``count``) per distinct word, run-length encoding the sorted words to avoid a shuffle."""

    def run_length_encode(terms: Column) -> Column:
        size = F.size(terms)
        boundaries = F.filter(
            F.sequence(F.lit(0), size),
            lambda i: ~F.get(terms, i).eqNullSafe(F.get(terms, i - 1)),
        )
        return bind(
            boundaries,
            lambda starts: F.transform(
                F.filter(starts, lambda start: start < size),
                lambda start, i: F.struct(
                    terms[start].alias("term"), (starts[i + 1] - start).alias("count")
                ),
            ),
        )

    return bind(F.sort_array(lowercase_words(text)), run_length_encode)
