"""Helpers for the numpy and Arrow code inside tasks."""

from collections.abc import Iterable, Iterator, Sized
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa

Piece = TypeVar("Piece", bound=Sized)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive pieces of these lengths start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of each range ``start, start + 1, ...`` of the given length, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a sequence into slices whose sizes, without that of their last element, sum to less than ``limit``."""
    cuts = np.flatnonzero(np.diff(lengths_to_offsets(sizes)[:-1] // limit, prepend=-1))
    return (
        slice(start, stop) for start, stop in pairwise([*cuts.tolist(), len(sizes)])
    )


def batch_by_size(pieces: Iterable[Piece], limit: int) -> Iterator[list[Piece]]:
    """Group consecutive pieces while their lengths sum to at most ``limit``. A longer piece stays alone."""
    held, length = [], 0
    for piece in pieces:
        if held and length + len(piece) > limit:
            yield held
            held, length = [], 0
        held.append(piece)
        length += len(piece)
    if held:
        yield held


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of an Arrow array without nulls, end to end, and each value's offsets in them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
