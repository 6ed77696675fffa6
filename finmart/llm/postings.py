"""A positional inverted index over documents, with phrase and proximity search.

The index is partitioned by document into segments of a few megabytes of text. Each row holds one term's
posting list for one segment, so lists stay short even for frequent terms and indexing needs no shuffle. Each
segment is searched independently by the task that reads all of its ``n_rows`` rows. Positions are word offsets
within a segment, delta-encoded as ``gaps``. A header row with the empty term lists the segment's ``documents``
and stores their word counts in ``gaps``.

Tokenization matches ``columns.words``.
"""

import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from finmart.llm.arrays import lengths_to_offsets, concat_ranges, slices_by_size
from finmart.llm.columns import WORD, row_key, text_bytes
from finmart.llm.shuffles import releasing_shuffles
from finmart.operators.frames import union_by_name
from finmart.operators.merge import select_keys
from finmart.storage.scratch import Scratch

SEGMENT_BYTES = 2 << 20
# Maximum bytes of search terms per broadcast.
BLOCK_BYTES = 4 << 20

_INDEX_SCHEMA = "segment long, n_rows long, term binary, gaps array<int>, documents array<struct<doc_id: long, digest: long>>"
_MATCHES_SCHEMA = pa.schema(
    (name, pa.string() if name == "query_id" else pa.int64())
    for name in ("segment", "ordinal", "doc_id", "query_id", "start", "end", "distance")
)
# Translation table that lowercases word bytes and maps all other bytes to zero.
_WORD_BYTES = bytes(
    byte if re.match(WORD, chr(byte)) else 0 for byte in bytes(range(256)).lower()
)
_CANDIDATE_BATCH_SIZE = 500_000


def build_index(
    docs: DataFrame,
    scratch: Scratch,
    query_terms: DataFrame | None = None,
    segment_bytes: int = SEGMENT_BYTES,
) -> DataFrame:
    """Index every document and store the postings in ``scratch``.

    If ``query_terms`` is given and is small enough to broadcast, only its ``term`` values are indexed.
    Search results for those terms are the same either way.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        _collect_vocabulary_if_small(query_terms)
    )

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment_ids = count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for row_slice in slices_by_size(
                pc.binary_length(batch["text"]).to_numpy(), segment_bytes
            ):
                yield from _index_segment(
                    next(segment_ids), batch[row_slice], vocabulary.value
                )

    texts = docs.select(row_key().alias("key"), text_bytes().alias("text"))
    return scratch.store(texts.mapInArrow(index_partition, _INDEX_SCHEMA))


def indexed_documents(index: DataFrame) -> DataFrame:
    """Return each indexed document's ``segment``, ``ordinal`` within the segment, row ``key`` and ``n_words``."""
    exploded = index.where("documents IS NOT NULL").select(
        "segment",
        F.posexplode(F.arrays_zip("documents", "gaps")).alias("ordinal", "entry"),
    )
    return exploded.selectExpr(
        "segment",
        "bigint(ordinal) AS ordinal",
        "entry.documents AS key",
        "entry.gaps AS n_words",
    )


def search_phrases(
    index: DataFrame,
    phrases: DataFrame,
    scratch: Scratch,
    slop: int = 0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find every occurrence of the ``phrases`` (``query_id``, ``terms``). Empty phrases never match.

    A phrase matches at word offset ``start`` if its first term is at that position and every other term is within
    ``slop`` words of its expected position. ``distance`` is the largest such displacement (0 for an exact match),
    and ``end`` is the exclusive end offset. Offsets are 0-based, and matches never span documents.

    Phrases are broadcast in blocks of about ``block_bytes``, and the index is scanned for each block.
    """
    phrases = phrases.where(
        "size(terms) > 0 AND forall(terms, term -> length(term) > 0)"
    ).selectExpr(
        "string(query_id) AS query_id", "CAST(terms AS array<binary>) AS terms"
    )
    total_bytes = phrases.agg(
        F.sum(F.expr("aggregate(terms, 0L, (sum, term) -> sum + length(term) + 4)"))
    ).first()[0]
    n_blocks = max(1, math.ceil((total_bytes or 0) / block_bytes))
    block_id = F.pmod(F.xxhash64("query_id", "terms"), F.lit(n_blocks))
    with releasing_shuffles(index.sparkSession):
        return union_by_name(
            [
                _search_block(index, phrases.where(block_id == i), slop, scratch)
                for i in range(n_blocks)
            ]
        )


def _collect_vocabulary_if_small(terms: DataFrame | None) -> pa.Array | None:
    if terms is None:
        return None
    terms = terms.select(F.col("term").cast("binary")).distinct()
    if (terms.agg(F.sum(F.length("term") + 4)).first()[0] or 0) > BLOCK_BYTES:
        return None
    return terms.toArrow()["term"].combine_chunks().cast(pa.binary())


def _index_segment(
    segment_id: int, docs: pa.RecordBatch, vocabulary: pa.Array | None
) -> Iterator[pa.RecordBatch]:
    texts = docs["text"].to_pylist()
    normalized = b" ".join(texts).translate(_WORD_BYTES)
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(normalized, np.uint8) != 0, prepend=False, append=False)
    )
    starts, ends = boundaries[::2], boundaries[1::2]
    offsets = lengths_to_offsets(ends - starts).astype(np.int32)
    token_bytes = normalized.translate(None, b"\0")
    tokens = pa.Array.from_buffers(
        pa.binary(),
        len(starts),
        [None, pa.py_buffer(offsets), pa.py_buffer(token_bytes)],
    )

    terms = tokens.unique() if vocabulary is None else vocabulary
    token_ids = pc.index_in(tokens, terms).fill_null(-1).to_numpy().astype(np.int64)
    indexed_positions = np.flatnonzero(token_ids >= 0)
    postings = np.sort(token_ids[indexed_positions] << 32 | indexed_positions)
    term_ids = postings >> 32
    positions = postings.astype(np.int32)
    list_starts = np.flatnonzero(np.diff(term_ids, prepend=-1))
    gaps = np.diff(positions, prepend=0)
    gaps[list_starts] = positions[list_starts]

    def build_batch(
        row_terms: pa.Array,
        list_offsets: np.ndarray,
        values: np.ndarray,
        documents: pa.Array,
    ) -> pa.RecordBatch:
        gap_lists = pa.ListArray.from_arrays(list_offsets, values.astype(np.int32))
        segment_cols = {
            "segment": np.full(len(row_terms), segment_id),
            "n_rows": np.full(len(row_terms), 1 + len(list_starts)),
        }
        return pa.record_batch(
            {
                **segment_cols,
                "term": row_terms,
                "gaps": gap_lists,
                "documents": documents,
            }
        )

    doc_lengths = np.diff(
        np.searchsorted(starts, lengths_to_offsets([len(text) + 1 for text in texts]))
    )
    keys = pa.ListArray.from_arrays([0, len(texts)], docs["key"])
    yield build_batch(pa.array([b""]), keys.offsets, doc_lengths, keys)
    yield build_batch(
        terms.take(term_ids[list_starts]),
        np.append(list_starts, len(gaps)),
        gaps,
        pa.nulls(len(list_starts), keys.type),
    )


def _search_block(
    index: DataFrame, phrases: DataFrame, slop: int, scratch: Scratch
) -> DataFrame:
    spark = index.sparkSession
    phrase_table = phrases.toArrow()
    term_lists = phrase_table["terms"].combine_chunks()
    encoded = term_lists.flatten().dictionary_encode()
    broadcast_block = spark.sparkContext.broadcast(
        (
            phrase_table["query_id"],
            encoded.dictionary,
            encoded.indices.to_numpy(),
            term_lists.value_lengths().to_numpy(),
        )
    )

    def search_segment(rows: pa.Table) -> pa.Table:
        query_ids, vocabulary, term_ids, lengths = broadcast_block.value
        segment = _Segment.load(rows, vocabulary)
        hits = np.concatenate(
            [
                np.empty((5, 0), np.int64),
                *_intersect_postings(segment, term_ids, lengths, slop),
            ],
            axis=1,
        )
        phrase_idx, ordinal, start, end, distance = hits
        doc_start = segment.bounds[ordinal]
        return pa.table(
            {
                "segment": pa.repeat(rows["segment"][0], len(phrase_idx)),
                "ordinal": ordinal,
                "doc_id": segment.doc_ids.take(ordinal),
                "query_id": query_ids.take(phrase_idx),
                "start": start - doc_start,
                "end": end - doc_start,
                "distance": distance,
            }
        )

    matches = _search_segments(index, search_segment, scratch)
    broadcast_block.unpersist()
    return matches


def _search_segments(
    index: DataFrame, search_fn: Callable[[pa.Table], pa.Table], scratch: Scratch
) -> DataFrame:
    """Apply ``search_fn`` to each segment and store the matches. Only segments split by the scan are shuffled."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment_id, segment_batches in groupby(
            _split_by_segment(batches), lambda batch: batch["segment"][0].as_py()
        ):
            rows = pa.Table.from_batches(segment_batches)
            if len(rows) == rows["n_rows"][0].as_py():
                yield from search_fn(rows).to_batches()
            else:
                yield pa.RecordBatch.from_pylist(
                    [{"segment": segment_id}], _MATCHES_SCHEMA
                )

    schema = from_arrow_schema(_MATCHES_SCHEMA)
    results = scratch.store(index.mapInArrow(search_partition, schema))
    matches = results.where("ordinal IS NOT NULL")
    split_segments, n_split = scratch.store_counted(
        results.where("ordinal IS NULL").select("segment").distinct()
    )
    if not n_split:
        return matches
    split_rows = index.join(
        select_keys(split_segments, ["segment"], n_split), "segment", "left_semi"
    )
    return matches.unionByName(
        scratch.store(split_rows.groupBy("segment").applyInArrow(search_fn, schema))
    )


def _split_by_segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches of index rows at segment boundaries."""
    for batch in batches:
        starts = np.flatnonzero(np.diff(batch["segment"].to_numpy(), prepend=-1))
        yield from (
            batch[start:stop]
            for start, stop in pairwise([*starts.tolist(), len(batch)])
        )


@dataclass
class _Segment:
    """A segment's postings for one block's terms, as sorted ``term_id << 32 | position`` between two sentinels."""

    postings: np.ndarray
    list_starts: np.ndarray
    # Start offset of each document, followed by the total word count.
    bounds: np.ndarray
    doc_ids: pa.Array

    @classmethod
    def load(cls, rows: pa.Table, vocabulary: pa.Array) -> "_Segment":
        header = rows.filter(rows["documents"].is_valid())
        term_rows = rows.filter(pc.is_in(rows["term"], vocabulary))
        gaps = term_rows["gaps"].combine_chunks()
        lengths = gaps.value_lengths().to_numpy()
        prefix_sums = lengths_to_offsets(gaps.flatten().to_numpy())
        term_ids = (
            pc.index_in(term_rows["term"], vocabulary).to_numpy().astype(np.int64)
        )
        postings = np.sort(
            prefix_sums[1:]
            + np.repeat(
                (term_ids << 32) - prefix_sums[lengths_to_offsets(lengths)[:-1]],
                lengths,
            )
        )
        postings = np.concatenate([[-1], postings, [len(vocabulary) << 32]])
        return cls(
            postings,
            np.searchsorted(postings, np.arange(len(vocabulary) + 1) << 32),
            lengths_to_offsets(header["gaps"][0].values.to_numpy()),
            header["documents"][0].values.field("doc_id"),
        )

    def nearest(
        self, term_ids: np.ndarray, target: np.ndarray, ordinal: np.ndarray
    ) -> np.ndarray:
        """Return each term's position closest to ``target`` in its document, or a large negative value if absent."""
        base = term_ids.astype(np.int64) << 32
        doc_start = self.bounds[ordinal]
        doc_end = self.bounds[ordinal + 1]
        idx = np.searchsorted(self.postings, base + np.minimum(target, doc_end))
        before = self.postings[idx - 1] - base
        after = self.postings[idx] - base
        before = np.where(before >= doc_start, before, -(1 << 40))
        after = np.where(after < doc_end, after, -(1 << 40))
        return np.where(abs(after - target) < target - before, after, before)


def _intersect_postings(
    segment: _Segment, term_ids: np.ndarray, lengths: np.ndarray, slop: int
) -> Iterator[np.ndarray]:
    """Yield arrays of matches whose rows are phrase index, ordinal, start, end and distance.

    Candidate start positions come from each phrase's shortest posting list, shifted by that term's offset. The other
    lists filter them in ascending order of term frequency, so long lists are probed only for the few that remain.
    """
    phrase_starts = lengths_to_offsets(lengths)[:-1]
    frequencies = np.diff(segment.list_starts)[term_ids]
    probe_order = np.argsort(
        np.repeat(np.arange(len(lengths)), lengths) << 32 | frequencies
    )
    candidate_counts = frequencies[probe_order[phrase_starts]]
    shifts = np.arange(-slop, slop + 1)
    for batch in slices_by_size(candidate_counts * len(shifts), _CANDIDATE_BATCH_SIZE):
        rarest_idx = probe_order[phrase_starts[batch]]
        sizes = candidate_counts[batch]
        positions = (
            segment.postings[
                concat_ranges(segment.list_starts[term_ids[rarest_idx]], sizes)
            ]
            & 0xFFFFFFFF
        )
        start = (positions - np.repeat(rarest_idx - phrase_starts[batch], sizes))[
            :, None
        ] + shifts
        phrase_idx = np.repeat(np.arange(batch.start, batch.stop), sizes)[:, None]
        candidate_keys = np.sort(
            (phrase_idx << 32 | start)[(start >= 0) & (start < segment.bounds[-1])]
        )
        candidate_keys = candidate_keys[np.diff(candidate_keys, prepend=-1) != 0]
        start = candidate_keys & 0xFFFFFFFF
        ordinal = np.searchsorted(segment.bounds, start, "right") - 1
        candidates = np.stack(
            [candidate_keys >> 32, ordinal, start, start, np.zeros_like(start)]
        )
        for step in count():
            if not candidates.size:
                break
            phrase_idx, ordinal, start, end, distance = candidates
            term_idx = probe_order[phrase_starts[phrase_idx] + step]
            offset = term_idx - phrase_starts[phrase_idx]
            nearest_position = segment.nearest(
                term_ids[term_idx], start + offset, ordinal
            )
            shift = abs(nearest_position - start - offset)
            np.maximum(end, nearest_position + 1, out=end)
            np.maximum(distance, shift, out=distance)
            within_slop = shift <= np.where(offset == 0, 0, slop)
            is_last_term = lengths[phrase_idx] == step + 1
            yield candidates[:, within_slop & is_last_term]
            candidates = candidates[:, within_slop & ~is_last_term]
