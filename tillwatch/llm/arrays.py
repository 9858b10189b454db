"""NumPy idioms for rows of uneven length, and hashing, for use inside tasks."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where rows of these sizes begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ragged_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each element of rows of these sizes: the number of its row, and its place in that row."""
    rows = np.repeat(np.arange(len(sizes)), sizes)
    return rows, np.arange(len(rows)) - sizes_to_offsets(sizes)[rows]


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices of rows, each smaller than `limit` in total but for its last row."""
    cuts = np.flatnonzero(is_run_start(sizes_to_offsets(sizes)[:-1] // limit))
    return (
        slice(start, stop) for start, stop in pairwise([*cuts.tolist(), len(sizes)])
    )


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it; true for the first."""
    opens = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=opens[1:])
    return opens


def count_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in ascending order, and how often each occurs."""
    ordered = np.sort(values)
    firsts = np.flatnonzero(is_run_start(ordered))
    return ordered[firsts], np.diff(firsts, append=len(ordered))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A well-spread permutation of the unsigned 64-bit numbers (the SplitMix64 finaliser)."""
    mixed = values.astype(np.uint64) + _GOLDEN_RATIO
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(factor)
    mixed ^= mixed >> 31
    return mixed


def combine_hashes(earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
    """The hash of a sequence, from the hashes of its beginning and of its last element."""
    return earlier * _GOLDEN_RATIO + later


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each non-empty `data[start:end]`, read eight bytes at a time."""
    eight_bytes_from = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    lane_counts = (ends - starts + 7) >> 3
    span, lane = ragged_indices(lane_counts)
    at = starts[span] + (lane << 3)
    lanes = eight_bytes_from[at] & _LOW_BYTES[np.minimum(ends[span] - at, 8)]
    mixed = splitmix64(combine_hashes(splitmix64(lanes), lane.view(np.uint64)))
    total = np.add.reduceat(mixed, sizes_to_offsets(lane_counts)[:-1])
    return splitmix64(total + (ends - starts).view(np.uint64))
