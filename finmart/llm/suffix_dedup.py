"""Exact substring deduplication across documents, using a range-partitioned sparse suffix array.

1. Sample suffixes to choose splitters that range-partition them by prefix into balanced buckets.
2. Send every suffix to its bucket in a single shuffle. Keys are salted to avoid skew, so a passage that occurs
   in a third of all documents is spread over many normal-sized buckets instead of one huge one.
3. Sort each bucket with multikey quicksort and find its duplicate substrings (``suffixes.compare_bucket``).
4. Compare the unresolved windows at both ends of each bucket across bucket boundaries.
5. Join the duplicate byte ranges back to their documents and remove them.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finmart.llm.columns import (
    MAX_LONG,
    unique_column_name,
    text_bytes,
    with_struct_fields,
)
from finmart.llm.shuffles import releasing_shuffles, shuffle_partitions
from finmart.llm.suffixes import (
    BLOCKS_SCHEMA,
    FINDINGS_SCHEMA,
    Layout,
    Suffixes,
    compare_bucket,
    partition_suffixes,
)
from finmart.storage.scratch import Scratch, temporary

MIN_REPEAT_BYTES = 50
BUCKET_BYTES = 4 << 20
# Cap the bucket count to bound the size of the broadcast splitters. Larger inputs get larger buckets instead.
MAX_BUCKETS = 1 << 20

_SMALLEST_BUCKET_BYTES = 256 << 10
_SAMPLES_PER_BUCKET = 64
_DEDUP_RESULT_SCHEMA = "n_removed long, spans array<struct<start: long, end: long>>, kept binary, kept_text string"


def find_repeats(
    docs: DataFrame,
    scratch: Scratch,
    min_bytes: int = MIN_REPEAT_BYTES,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that also occurs in a document with a smaller ``doc_id``.

    Substrings are matched on the original UTF-8 bytes and never span documents. Adds ``n_bytes``, ``n_removed``,
    the maximal removed ``spans`` (``start``, ``end``), the remaining bytes as ``kept``, and ``kept_text``, which
    decodes those bytes and drops any partially removed characters.

    Null text counts as zero bytes and stays null. Text is not deduplicated within a document or between rows
    with the same ``doc_id``, and a null id is treated as the largest. ``bucket_bytes`` is the amount of text
    whose suffixes one task sorts at a time. It does not affect the result.
    """
    deduped_df, result_col = _with_dedup_results(docs, scratch, min_bytes, bucket_bytes)
    return with_struct_fields(deduped_df, F.col(result_col)).drop(result_col)


def remove_repeats(
    docs: DataFrame, scratch: Scratch, min_bytes: int = MIN_REPEAT_BYTES
) -> DataFrame:
    """Return ``docs`` with ``text`` replaced by the ``kept_text`` from ``find_repeats``.

    Rows left empty by deduplication are dropped. Rows whose text was already null or empty are kept.
    """
    deduped_df, result_col = _with_dedup_results(docs, scratch, min_bytes, BUCKET_BYTES)
    # Drop rows with explode, because predicate pushdown on a filter would evaluate the UDF twice per text.
    retained = F.filter(
        F.array(result_col),
        lambda result: (result["n_removed"] == 0) | (result["kept_text"] != ""),
    )
    return (
        deduped_df.withColumn(result_col, F.explode(retained))
        .withColumn("text", F.col(result_col)["kept_text"])
        .drop(result_col)
    )


def _with_dedup_results(
    docs: DataFrame, scratch: Scratch, min_bytes: int, bucket_bytes: int
) -> tuple[DataFrame, str]:
    """Add a struct column of deduplication results to ``docs``. Return the DataFrame and the new column's name."""
    if min_bytes < 1:
        raise ValueError("a repeat has at least one byte")
    spark = docs.sparkSession
    layout = Layout(min_bytes)
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_LONG)).alias("doc")
    sizes_df = docs.groupBy(doc).agg(
        F.count("*").alias("rows"), F.sum(F.octet_length("text")).alias("bytes")
    )
    max_rows_per_id, n_bytes = sizes_df.agg(
        F.max("rows"), F.expr("coalesce(sum(bytes), 0)")
    ).first()
    # The text hash distinguishes rows that share an id. It enlarges every suffix, so only use it if ids are duplicated.
    variant = (
        F.lit(0).cast("long") if max_rows_per_id == 1 else F.xxhash64("text")
    ).alias("variant")
    texts_df = docs.select(doc, variant, text_bytes().alias("text"))

    bytes_per_partition = max(
        n_bytes // shuffle_partitions(spark), _SMALLEST_BUCKET_BYTES
    )
    bucket_bytes = max(
        min(bucket_bytes, bytes_per_partition), math.ceil(n_bytes / MAX_BUCKETS)
    )
    join_key, ranges_col, result_col = (
        unique_column_name(docs, name) for name in ("key", "ranges", "result")
    )
    with temporary(spark, "suffixes") as temp_dir, releasing_shuffles(spark):
        findings_df = temp_dir.store(
            _compare_buckets(
                texts_df,
                _sample_splitters(texts_df, layout, bucket_bytes, temp_dir),
                layout,
            )
        )
        duplicates_df = findings_df.filter("window IS NULL").unionByName(
            _compare_boundaries(findings_df)
        )
        doc_ranges_df = scratch.store(
            duplicates_df.groupBy(F.struct("doc", "variant").alias(join_key)).agg(
                F.collect_set(F.shiftleft("start", 32) + F.col("end")).alias(ranges_col)
            )
        )
    joined_df = docs.withColumn(join_key, F.struct(doc, variant)).join(
        doc_ranges_df, join_key, "left"
    )
    return (
        joined_df.withColumn(result_col, _dedup_result(F.col(ranges_col))).drop(
            join_key, ranges_col
        ),
        result_col,
    )


def _sample_splitters(
    texts_df: DataFrame, layout: Layout, bucket_bytes: int, temp_dir: Scratch
) -> np.ndarray:
    """Sample the suffixes of evenly spaced snippets, sort them in Spark, and collect one key per bucket."""
    # This many consecutive windows contain two minimizers on average.
    n_windows = layout.slack + 2
    stride = max(2 * bucket_bytes // _SAMPLES_PER_BUCKET, n_windows)
    first_pos = f"pmod(xxhash64(doc, variant), {stride})"
    last_pos = f"length(text) - {layout.window}"
    snippet_expr = f"substring(text, int(place) + 1, {layout.window + n_windows})"
    snippets_df = texts_df.filter(f"{first_pos} <= {last_pos}").selectExpr(
        "doc",
        f"inline(transform(sequence({first_pos}, {last_pos}, {stride}), place -> (place, {snippet_expr}))) AS (variant, text)",
    )

    def extract_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for suffixes in Suffixes.of_documents(batch, layout):
                # Skip each snippet's first suffix, which belongs to the preceding text.
                yield pa.record_batch(
                    {
                        "key": pa.array(
                            suffixes.keys()[suffixes.start > 0].tolist(), pa.binary()
                        )
                    }
                )

    keys_df = temp_dir.store(
        snippets_df.mapInArrow(extract_keys, "key binary")
    ).orderBy("key")
    splitters_df = keys_df.filter(
        F.monotonically_increasing_id() % _SAMPLES_PER_BUCKET
        == _SAMPLES_PER_BUCKET // 2
    )
    return np.sort(np.array(splitters_df.toArrow()["key"].to_pylist(), layout.key_type))


def _compare_buckets(
    texts_df: DataFrame, splitters: np.ndarray, layout: Layout
) -> DataFrame:
    spark = texts_df.sparkSession
    broadcast_splitters = spark.sparkContext.broadcast(splitters)

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return partition_suffixes(batches, broadcast_splitters.value, layout)

    def find_duplicates(blocks: pa.Table) -> pa.Table:
        return compare_bucket(Suffixes.from_blocks(blocks, layout)).combine_chunks()

    n_partitions = min(len(splitters) + 1, shuffle_partitions(spark))
    blocks_df = texts_df.mapInArrow(assign_buckets, BLOCKS_SCHEMA).repartitionById(
        n_partitions, "bucket"
    )
    return blocks_df.groupBy("bucket").applyInArrow(find_duplicates, FINDINGS_SCHEMA)


def _compare_boundaries(findings_df: DataFrame) -> DataFrame:
    """Return unresolved windows that occur with a smaller ``doc`` in another bucket. Each bucket reports only its smallest."""
    unresolved_df = findings_df.filter("window IS NOT NULL")
    first_docs_df = unresolved_df.groupBy("window").agg(F.min("doc").alias("first"))
    return (
        unresolved_df.join(first_docs_df, "window").filter("doc > first").drop("first")
    )


def _dedup_result(ranges: Column) -> Column:
    """Build the deduplication result struct. Only texts with ranges to remove are sent to the Python worker."""

    @F.arrow_udf(_DEDUP_RESULT_SCHEMA)
    def remove_ranges_udf(texts: pa.Array, ranges_per_doc: pa.Array) -> pa.Array:
        span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
        fields = {
            "n_removed": pa.int64(),
            "spans": pa.list_(span_type),
            "kept": pa.binary(),
            "kept_text": pa.string(),
        }
        unchanged_result = {"n_removed": 0, "spans": []}
        rows = [
            (
                _remove_ranges(text.as_py(), doc_ranges.values.to_numpy())
                if doc_ranges.is_valid
                else unchanged_result
            )
            for text, doc_ranges in zip(texts, ranges_per_doc)
        ]
        return pa.array(rows, pa.struct(fields))

    result = remove_ranges_udf(F.when(ranges.isNotNull(), text_bytes()), ranges)
    return F.struct(
        F.length(text_bytes()).cast("long").alias("n_bytes"),
        result["n_removed"].alias("n_removed"),
        result["spans"].alias("spans"),
        F.coalesce(result["kept"], text_bytes()).alias("kept"),
        F.coalesce(result["kept_text"], "text").alias("kept_text"),
    )


def _remove_ranges(text: bytes, ranges: np.ndarray) -> dict:
    """Merge byte ranges encoded as ``start << 32 | end`` and remove them from ``text``."""
    ranges = np.sort(ranges)
    starts, max_ends = ranges >> 32, np.maximum.accumulate(ranges & 0xFFFFFFFF)
    has_gap = starts[1:] > max_ends[:-1]
    starts, ends = (
        starts[np.append(True, has_gap)].tolist(),
        max_ends[np.append(has_gap, True)].tolist(),
    )
    segments = [text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])]
    return {
        "n_removed": sum(ends) - sum(starts),
        "spans": [{"start": start, "end": end} for start, end in zip(starts, ends)],
        "kept": b"".join(segments),
        "kept_text": "".join(segment.decode(errors="ignore") for segment in segments),
    }
