"""Multikey quicksort (Bentley and Sedgewick, 1997) on numpy arrays.

Rows are three-way partitioned around a pivot on their first key. Rows less than or greater than the pivot are
partitioned again on the same key, and equal rows move on to the next, so a key is only read for rows that are
still tied. All partitions are processed in one vectorized pass. Instead of moving rows, the sort tracks each
row's rank: the start offset of its partition in sorted order.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np

# Maps row indices to their values for one sort key.
Key = Callable[[np.ndarray], np.ndarray]

_PREFIX_MASKS = np.array(
    [(1 << 64) - (1 << (64 - 8 * n_bytes)) for n_bytes in range(9)], np.uint64
)


def byte_words(data: np.ndarray, padding: int = 0) -> np.ndarray:
    """Return the big-endian 64-bit word at each byte offset of ``data``, followed by ``padding`` zero words."""
    padded = np.concatenate([data, np.zeros(padding + 8, np.uint8)])
    return np.ndarray(len(data) + padding, ">u8", padded, strides=(1,))


def string_keys(
    words: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> Iterator[Key]:
    """Yield sort keys for strings in a ``byte_words`` array, eight bytes per key. Shorter strings are zero-padded."""
    max_length = int(np.max(lengths, initial=0))
    lengths = np.broadcast_to(lengths, starts.shape)
    for depth in range(0, max_length, 8):
        yield lambda rows, offset=depth: words[
            starts[rows] + offset
        ] & _PREFIX_MASKS.take(lengths[rows] - offset, mode="clip")


def multikey_quicksort(ranks: np.ndarray, keys: Iterable[Key]) -> np.ndarray:
    """Break ties in ``ranks`` using ``keys`` and return the new ranks. Rows equal on every key stay tied.

    With all-zero input ranks, each output rank is the number of smaller rows. Any subset of a result can be sorted further.
    """
    ranks = ranks.copy()
    # The last row of each partition is its pivot, so permute the rows to randomize pivot selection.
    tied_rows = np.random.default_rng(0).permutation(len(ranks))
    for key in keys:
        if not len(tied_rows):
            break
        tied_rows = _sort_by_key(ranks, tied_rows, key(tied_rows))
    return ranks


def _sort_by_key(ranks: np.ndarray, rows: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Partition until every row has matched a pivot. Update ``ranks`` in place and return the rows still tied."""
    partitions, tied_rows = ranks[rows], []
    size = partitions.max() + len(rows)
    pivots = np.empty(size, values.dtype)
    counts = np.empty(3 * size, np.int32)
    while len(rows):
        pivots[partitions] = values
        pivot = pivots[partitions]
        ge_pivot = values >= pivot
        gt_pivot = values > pivot
        less_bins = 3 * partitions
        equal_bins = 3 * partitions + 1
        counts[less_bins] = counts[equal_bins] = 0
        np.add.at(counts, less_bins + ge_pivot + gt_pivot, np.int32(1))
        n_equal = counts[equal_bins]
        partitions = partitions + counts[less_bins] * ge_pivot + n_equal * gt_pivot
        equal = np.flatnonzero(ge_pivot != gt_pivot)
        remaining = np.flatnonzero(ge_pivot == gt_pivot)
        ranks[rows[equal]] = partitions[equal]
        tied_rows.append(rows[equal[n_equal[equal] > 1]])
        rows = rows[remaining]
        values = values[remaining]
        partitions = partitions[remaining]
    return np.concatenate(tied_rows)
