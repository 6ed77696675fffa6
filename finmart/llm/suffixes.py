"""Sparse suffix array operations: suffix selection, shuffle serialization and per-bucket duplicate detection.

A *window* is any substring of the minimum duplicate length. Its *minimizer* (of length ``Layout.lead``) is the
short substring within it that has the smallest hash, so identical windows have the same minimizer at the same
offset. Only suffixes that start at a minimizer are sorted, about one in 18 for 50-byte windows. Each suffix
carries a *context*, the bytes of all windows that share its minimizer, so every window of every document is
still compared byte for byte with all of its duplicates.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from finmart.llm.arrays import (
    flat_bytes,
    batch_by_size,
    lengths_to_offsets,
    slices_by_size,
)
from finmart.llm.string_sort import byte_words, multikey_quicksort, string_keys

BLOCKS_SCHEMA = "bucket int, fields binary, contexts binary"
FINDINGS_SCHEMA = "doc long, variant long, start long, end long, window binary"

_BYTES_AT_ONCE = 4 << 20
_WINDOWS_AT_ONCE = 1 << 15
_CONTEXTS_AT_ONCE = 1 << 16
# Smaller blocks compress poorly, so each task buffers this many suffixes per bucket, within the total limits below.
_SUFFIXES_PER_BLOCK = 256
_FEWEST_HELD, _MOST_HELD = 1 << 18, 1 << 21
_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
_FIELD_COUNT = 5


@dataclass(frozen=True)
class Layout:
    """Sizes derived from the ``window`` length, in bytes."""

    window: int

    @property
    def lead(self) -> int:
        """The minimizer length."""
        return min(16, max(1, self.window // 3))

    @property
    def slack(self) -> int:
        """The maximum offset of a minimizer within its window."""
        return self.window - self.lead

    @property
    def key_type(self) -> str:
        """The numpy dtype of a partition key: a minimizer followed by a four-byte salt."""
        return f"S{self.lead + 4}"


@dataclass
class Suffixes:
    """A columnar batch of suffixes. ``at`` holds the offset of each suffix's context in ``data``.

    A context is the ``length`` bytes at offset ``start`` of the document (``doc``, ``variant``). Its suffix begins
    ``before`` bytes into the context.
    """

    layout: Layout
    data: np.ndarray
    at: np.ndarray
    doc: np.ndarray
    variant: np.ndarray
    start: np.ndarray
    before: np.ndarray
    length: np.ndarray

    @classmethod
    def of_documents(cls, docs: pa.RecordBatch, layout: Layout) -> Iterator["Suffixes"]:
        """Yield the suffixes of a batch (``doc``, ``variant``, ``text``), a few megabytes of text at a time."""
        text, doc_offsets = flat_bytes(docs["text"])
        # The first (inclusive) and last (exclusive) window start offsets of each document.
        boundaries = np.concatenate(
            [
                doc_offsets,
                np.maximum(doc_offsets[:-1], doc_offsets[1:] - layout.window + 1),
            ]
        )
        n_windows = len(text) - layout.window + 1
        for low in range(0, n_windows, _BYTES_AT_ONCE):
            high = min(low + _BYTES_AT_ONCE, n_windows)
            data = np.concatenate(
                [text[low : high + layout.window - 1], np.zeros(layout.slack, np.uint8)]
            )
            minimizer_pos = _minimizer_positions(data, high - low, layout)
            is_context_start = np.diff(minimizer_pos, prepend=np.int32(-1)) != 0
            is_context_start[
                boundaries[(boundaries >= low) & (boundaries < high)] - low
            ] = True
            offsets = np.flatnonzero(is_context_start)
            length = np.diff(offsets, append=high - low) + layout.window - 1
            rows = np.searchsorted(doc_offsets, low + offsets, "right") - 1
            within_doc = low + offsets + length <= doc_offsets[rows + 1]
            offsets = offsets[within_doc]
            length = length[within_doc]
            rows = rows[within_doc]
            doc = docs["doc"].to_numpy()[rows]
            variant = docs["variant"].to_numpy()[rows]
            yield cls(
                layout,
                data,
                offsets,
                doc,
                variant,
                low + offsets - doc_offsets[rows],
                minimizer_pos[offsets] - offsets,
                length,
            )

    @classmethod
    def joined(cls, chunks: Sequence["Suffixes"]) -> "Suffixes":
        """Concatenate chunks of suffixes in order."""
        chunk_offsets = lengths_to_offsets([len(chunk.data) for chunk in chunks])
        columns = [
            (
                chunk.data,
                chunk.at + offset,
                chunk.doc,
                chunk.variant,
                chunk.start,
                chunk.before,
                chunk.length,
            )
            for chunk, offset in zip(chunks, chunk_offsets)
        ]
        return cls(chunks[0].layout, *map(np.concatenate, zip(*columns)))

    def __len__(self) -> int:
        return len(self.at)

    def keys(self) -> np.ndarray:
        """Return partition keys: each minimizer salted with a hash of its position, so a hot key can span buckets."""
        minimizers = sliding_window_view(self.data, self.layout.lead)[
            self.at + self.before
        ]
        position_hash = (self.doc ^ self.variant).view(np.uint64) * _MULTIPLIERS[
            0
        ] + self.start.view(np.uint64)
        salt = (
            (position_hash * _MULTIPLIERS[1] >> 32)
            .astype(">u4")
            .view(np.uint8)
            .reshape(-1, 4)
        )
        return np.hstack([minimizers, salt]).view(self.layout.key_type).ravel()

    def to_blocks(self, splitters: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Range-partition the suffixes by ``splitters`` and serialize each non-empty bucket as one compressed row."""
        bucket_ids = np.searchsorted(splitters, self.keys()).astype(np.int32)
        order = np.argsort(bucket_ids, kind="stable")
        buckets, sizes = np.unique(bucket_ids, return_counts=True)
        offsets = lengths_to_offsets(sizes)
        for chunk in slices_by_size(sizes, _CONTEXTS_AT_ONCE):
            yield self._blocks(
                buckets[chunk],
                sizes[chunk],
                order[offsets[chunk.start] : offsets[chunk.stop]],
            )

    def _blocks(
        self, buckets: np.ndarray, sizes: np.ndarray, rows: np.ndarray
    ) -> pa.RecordBatch:
        """Serialize the suffixes at indices ``rows`` into consecutive blocks of the given ``sizes``."""
        length = self.length[rows]
        max_length = self.layout.window + self.layout.slack
        contexts = sliding_window_view(self.data, max_length)[self.at[rows]][
            np.arange(max_length) < length[:, None]
        ]
        fields = np.stack(
            [
                column[rows]
                for column in (
                    self.doc,
                    self.variant,
                    self.start,
                    self.before,
                    self.length,
                )
            ]
        )
        offsets = lengths_to_offsets(length)
        block_ranges = list(pairwise(lengths_to_offsets(sizes)))
        compress = zstandard.ZstdCompressor(level=1).compress
        return pa.record_batch(
            {
                "bucket": buckets,
                "fields": pa.array(
                    [compress(_pack_fields(fields[:, a:b])) for a, b in block_ranges],
                    pa.binary(),
                ),
                "contexts": pa.array(
                    [
                        compress(contexts[offsets[a] : offsets[b]])
                        for a, b in block_ranges
                    ],
                    pa.binary(),
                ),
            }
        )

    @classmethod
    def from_blocks(cls, blocks: pa.Table, layout: Layout) -> "Suffixes":
        """Deserialize suffixes from rows produced by ``to_blocks``."""
        decompress = zstandard.ZstdDecompressor().decompress
        fields = np.hstack(
            [_unpack_fields(decompress(block.as_py())) for block in blocks["fields"]]
        )
        data = np.frombuffer(
            b"".join(decompress(block.as_py()) for block in blocks["contexts"]),
            np.uint8,
        )
        return cls(layout, data, lengths_to_offsets(fields[-1])[:-1], *fields)


def partition_suffixes(
    docs: Iterable[pa.RecordBatch], splitters: np.ndarray, layout: Layout
) -> Iterator[pa.RecordBatch]:
    """Range-partition a task's document suffixes by ``splitters`` into ``BLOCKS_SCHEMA`` rows, each for one bucket."""
    buffer_size = min(
        max(_SUFFIXES_PER_BLOCK * len(splitters), _FEWEST_HELD), _MOST_HELD
    )
    for chunks in batch_by_size(
        (chunk for batch in docs for chunk in Suffixes.of_documents(batch, layout)),
        buffer_size,
    ):
        blocks = Suffixes.joined(chunks).to_blocks(splitters)
        chunks.clear()
        yield from blocks


def _minimizer_positions(
    data: np.ndarray, n_windows: int, layout: Layout
) -> np.ndarray:
    """Return each window's minimizer position, using a sliding minimum over hashes with the position in their low bits."""
    words = byte_words(data)
    n_candidates = layout.slack + 1
    positions = np.empty(n_windows, np.int32)
    for low in range(0, n_windows, _WINDOWS_AT_ONCE):
        high = min(low + _WINDOWS_AT_ONCE, n_windows)
        stop = high + layout.slack
        tail_bytes = layout.lead - 8
        hashes = (words[low:stop] >> max(0, -8 * tail_bytes)) * _MULTIPLIERS[0]
        if tail_bytes > 0:
            hashes = (
                hashes ^ words[low + tail_bytes : stop + tail_bytes]
            ) * _MULTIPLIERS[1]
        minima = hashes >> 32 << 32 | np.arange(low, stop, dtype=np.uint64)
        width = 1
        while width < n_candidates:
            step = min(width, n_candidates - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        positions[low:high] = minima.astype(np.int32)
    return positions


def _pack_fields(fields: np.ndarray) -> bytes:
    """Serialize fields with delta-encoded document ids and byte stream splitting, to improve compression."""
    fields = np.array(fields, order="C")
    fields[0, 1:] = np.diff(fields[0])
    return fields.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack_fields(packed: bytes) -> np.ndarray:
    fields = (
        np.frombuffer(packed, np.uint8)
        .reshape(8, -1)
        .T.copy()
        .view(np.int64)
        .reshape(_FIELD_COUNT, -1)
    )
    fields[0] = np.cumsum(fields[0])
    return fields


def compare_bucket(suffixes: Suffixes) -> pa.Table:
    """Sort one bucket and return the byte ranges that also occur in a smaller ``doc``, as ``FINDINGS_SCHEMA`` rows.

    A bucket's first and last minimizers may also occur in adjacent buckets. Their windows with no earlier match
    in this bucket are returned too, with their bytes in ``window``, for comparison across bucket boundaries.
    """
    layout = suffixes.layout
    doc = suffixes.doc
    start = suffixes.start
    left_length = suffixes.before
    length = suffixes.length
    minimizer_pos = suffixes.at + suffixes.before
    words = byte_words(suffixes.data, padding=layout.window)
    minimizer_ranks = multikey_quicksort(
        np.zeros(len(doc), np.int64), string_keys(words, minimizer_pos, layout.lead)
    )
    at_boundary = (minimizer_ranks == 0) | (minimizer_ranks == minimizer_ranks.max())

    def rank_substrings(rows: np.ndarray, offset: int, size: int) -> np.ndarray:
        return multikey_quicksort(
            minimizer_ranks[rows],
            string_keys(words, minimizer_pos[rows] + offset, size),
        )

    # Fast path: most duplicates match on the whole context, so they need no per-window comparison.
    rows = np.flatnonzero(_spans_documents(minimizer_ranks, doc))
    shape_key = (left_length[rows] << 32) + length[rows]
    context_ranks = multikey_quicksort(
        minimizer_ranks[rows],
        chain([shape_key.take], string_keys(words, suffixes.at[rows], length[rows])),
    )
    is_duplicate_context = doc[rows] > _min_per_rank(context_ranks, doc[rows])
    duplicates, rows = rows[is_duplicate_context], rows[~is_duplicate_context]
    findings = [
        _build_findings(
            suffixes,
            duplicates,
            start[duplicates],
            start[duplicates] + length[duplicates],
        )
    ]

    # Prune candidates: a window extends at least slack // 2 bytes to one side of its minimizer, so duplicates must match there.
    is_candidate = at_boundary.copy()
    half_slack = layout.slack // 2
    is_candidate[duplicates] = False
    for offset, available_bytes in (
        (-half_slack, left_length),
        (layout.lead, length - left_length - layout.lead),
    ):
        eligible = rows[available_bytes[rows] >= half_slack]
        is_candidate[
            eligible[
                _spans_documents(
                    rank_substrings(eligible, offset, half_slack), doc[eligible]
                )
            ]
        ] = True

    # All windows of a suffix overlap, so its first and last duplicate windows define the full range to remove.
    rows = np.flatnonzero(is_candidate)
    first_start = np.full(len(doc), -1)
    last_start = np.full(len(doc), -1)
    for offset in range(layout.slack + 1):
        candidates = rows[
            (offset <= left_length[rows])
            & (left_length[rows] - offset + layout.window <= length[rows])
        ]
        is_duplicate = doc[candidates] > _min_per_rank(
            rank_substrings(candidates, -offset, layout.window), doc[candidates]
        )
        matched, unresolved = (
            candidates[is_duplicate],
            candidates[~is_duplicate & at_boundary[candidates]],
        )
        first_start[matched] = start[matched] + left_length[matched] - offset
        last_start[matched] = np.maximum(last_start[matched], first_start[matched])
        window_starts = start[unresolved] + left_length[unresolved] - offset
        windows = [
            suffixes.data[pos : pos + layout.window].tobytes()
            for pos in minimizer_pos[unresolved] - offset
        ]
        findings.append(
            _build_findings(
                suffixes,
                unresolved,
                window_starts,
                window_starts + layout.window,
                windows,
            )
        )
    rows = np.flatnonzero(first_start >= 0)
    return pa.concat_tables(
        [
            *findings,
            _build_findings(
                suffixes, rows, first_start[rows], last_start[rows] + layout.window
            ),
        ]
    )


def _min_per_rank(ranks: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each row, return the minimum value among rows with the same rank."""
    minima = np.empty(ranks.max(initial=0) + 1, values.dtype)
    minima[ranks] = values
    np.minimum.at(minima, ranks, values)
    return minima[ranks]


def _spans_documents(ranks: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """For each row, return whether rows with the same rank come from more than one document."""
    return _min_per_rank(ranks, doc) != ~_min_per_rank(ranks, ~doc)


def _build_findings(
    suffixes: Suffixes,
    rows: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    windows: Sequence[bytes] | None = None,
) -> pa.Table:
    window = (
        pa.nulls(len(rows), pa.binary())
        if windows is None
        else pa.array(windows, pa.binary())
    )
    columns = {
        "doc": suffixes.doc[rows],
        "variant": suffixes.variant[rows],
        "start": start,
        "end": end,
    }
    return pa.table({**columns, "window": window})
