"""Texts stored in one contiguous buffer, for vectorized tokenization without Python loops.

Tasks process their rows in slices of a few megabytes, so memory usage scales with the slice size or
the longest single text rather than the partition size.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwatch.llm.arrays import hash_spans, sizes_to_offsets, chunk_by_size

SLICE_BYTES = 2**20


@dataclass(frozen=True)
class Texts:
    """A batch of texts in one buffer. Text i is `data[offsets[i]:offsets[i + 1]]`."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Build from an Arrow string or binary column, treating null as empty."""
        values = column.cast(pa.large_binary()).fill_null(b"")
        if not len(values):
            return cls(b"", np.zeros(1, np.int64))
        _, offsets, data = values.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
        return cls(data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def as_array(self, translation: bytes | None = None) -> np.ndarray:
        """Return all bytes as an array, optionally mapped through a 256-entry translation table."""
        return np.frombuffer(self.data.translate(translation), np.uint8)

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def words(self, byte_classes: np.ndarray) -> "Words":
        """Tokenize each text into maximal runs of one byte class. Class 0 marks delimiters."""
        is_boundary = np.ones(len(byte_classes) + 1, bool)
        np.not_equal(byte_classes[1:], byte_classes[:-1], out=is_boundary[1:-1])
        is_boundary[self.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        word_runs = np.flatnonzero(byte_classes[boundaries[:-1]])
        starts = boundaries[word_runs]
        return Words(
            self.data,
            starts,
            boundaries[word_runs + 1],
            np.searchsorted(starts, self.offsets),
        )

    def ascii_lower(self) -> "Texts":
        return Texts(self.data.lower(), self.offsets)


@dataclass(frozen=True)
class Words:
    """Word spans for a batch of texts.

    Word j is `data[starts[j]:ends[j]]`; text i contains words `offsets[i]:offsets[i + 1]`.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def per_text(self) -> np.ndarray:
        return np.diff(self.offsets)

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.per_text())

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def to_arrow(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        return (
            Texts(self.data, boundaries).to_arrow().take(np.arange(0, 2 * len(self), 2))
        )


def make_byte_table(map_byte: Callable[[bytes], int]) -> bytes:
    """Build a translation table for `Texts.as_array` by applying `map_byte` to every byte value."""
    return bytes(map_byte(bytes([byte])) for byte in range(256))


def is_alphanumeric(byte: bytes) -> bool:
    """Check whether a byte is an ASCII digit or letter, or part of a non-ASCII character."""
    return byte.isalnum() or not byte.isascii()


def make_list_array(sizes: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Split `values` into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), values)


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about `slice_bytes` of a string or binary column."""
    for batch in batches:
        for chunk in _slice_by_bytes(batch[column], slice_bytes):
            yield batch[chunk]


def per_text(
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies `func` to slices of a text column."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in _slice_by_bytes(texts, slice_bytes)]
        )

    return F.arrow_udf(apply_in_slices, result_type)


def _slice_by_bytes(column: pa.Array, slice_bytes: int) -> Iterator[slice]:
    return chunk_by_size(
        pc.binary_length(column).fill_null(0).to_numpy() + 1, slice_bytes
    )
