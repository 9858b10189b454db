"""Sorting suffixes by hashed comparisons, and reading repeats off the order. Runs inside tasks.

Two suffixes are compared by finding their longest common extension, through a binary search on
polynomial hashes of their prefixes, and looking at the byte after it. A collision can only cause
a wrong order, which a check of all neighbours against the bytes themselves reveals.
"""

from collections.abc import Iterable, Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillwatch.llm.arrays import ragged_indices

_HASH_MODULUS = 2**31 - 1
_BUCKET_START = -1


class Suffixes:
    """Suffix number i is `data[starts[i]:]`, cut off after `lengths[i]` bytes."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        width = int(lengths.max(initial=0)) + 1
        self.data = np.concatenate([data, np.zeros(width, np.uint8)])
        self.starts, self.lengths = starts, lengths
        self._bytes_from = sliding_window_view(self.data, width)

    def common_length(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """How many bytes each pair has in common, by comparing the bytes."""
        differs = (
            self._bytes_from[self.starts[left]] != self._bytes_from[self.starts[right]]
        )
        differs[:, -1] = True
        return np.minimum(differs.argmax(axis=1), self.shorter_length(left, right))

    def shorter_length(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.minimum(self.lengths[left], self.lengths[right])

    def in_order(
        self, left: np.ndarray, right: np.ndarray, common: np.ndarray
    ) -> np.ndarray:
        """Whether left <= right, given that they part after `common` bytes."""
        return self._symbol(left, common) <= self._symbol(right, common)

    def _symbol(self, suffix: np.ndarray, depth: np.ndarray) -> np.ndarray:
        byte = self.data[self.starts[suffix] + depth].astype(np.int16)
        return np.where(depth < self.lengths[suffix], byte, -1)


class PrefixHashes:
    """Compares suffixes in a number of steps that is logarithmic in their length."""

    def __init__(self, suffixes: Suffixes, base: int):
        self._suffixes = suffixes
        self._powers = _powers(base, len(suffixes.data))
        # The sums may wrap around; the difference over one suffix is small enough to be exact.
        self._sums = np.zeros(len(suffixes.data) + 1, np.uint64)
        np.cumsum(self._powers * suffixes.data, out=self._sums[1:])

    def in_order(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._suffixes.in_order(left, right, self.common_length(left, right))

    def common_length(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The longest length at which the hashes agree. The full length is tried first."""
        first = self._suffixes.starts[left]
        second = self._suffixes.starts[right]
        high = self._suffixes.shorter_length(left, right)
        low = np.where(self._agree(first, second, high), high, 0)
        while len(pairs := np.flatnonzero(high - low > 1)):
            middle = (low[pairs] + high[pairs]) >> 1
            agree = self._agree(first[pairs], second[pairs], middle)
            low[pairs[agree]] = middle[agree]
            high[pairs[~agree]] = middle[~agree]
        return low

    def _agree(
        self, first: np.ndarray, second: np.ndarray, length: np.ndarray
    ) -> np.ndarray:
        return self._hash(first, length, second) == self._hash(second, length, first)

    def _hash(
        self, start: np.ndarray, length: np.ndarray, shift: np.ndarray
    ) -> np.ndarray:
        """Each side is moved up by the other's position, which gives both the same powers."""
        total = (self._sums[start + length] - self._sums[start]) % _HASH_MODULUS
        return total * self._powers[shift] % _HASH_MODULUS


def sort_suffixes(
    suffixes: Suffixes, bucket_sizes: np.ndarray, bases: Iterable[int] | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """The suffix array of each bucket of consecutive suffixes, and its longest common prefixes.

    The second array tells how many bytes each entry shares with the one before it, and has -1
    where a bucket begins. After a collision the sort is repeated with the next of `bases`.
    """
    _, place = ragged_indices(bucket_sizes)
    later = np.flatnonzero(place)
    for base in bases or _random_bases():
        order = _merge_sort(PrefixHashes(suffixes, base), place)
        common = np.full(len(order), _BUCKET_START)
        common[later] = suffixes.common_length(order[later - 1], order[later])
        if suffixes.in_order(order[later - 1], order[later], common[later]).all():
            return order, common
    raise ValueError("The hashes collided with every base.")


def compute_match_extents(
    before: Suffixes, after: Suffixes, bucket_sizes: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """How far back and ahead of each anchor a match of at least `length` bytes reaches.

    `after` holds the text from each anchor on, and `before` the text up to it, reversed. A match
    extends both ways from two anchors of one bucket. The intervals of the suffix array of `after`
    are visited from the widest to the narrowest. All members of an interval share its depth, so
    each one's best partner there is a neighbour in the suffix array of `before`.
    """
    order, common = sort_suffixes(after, bucket_sizes)
    rank_before = np.argsort(sort_suffixes(before, bucket_sizes)[0])
    back, ahead = np.zeros((2, len(order)), np.int64)
    while (common != _BUCKET_START).any():
        has_company = (common != _BUCKET_START) | (
            np.append(common[1:], _BUCKET_START) != _BUCKET_START
        )
        order = order[has_company]
        common = common[has_company]
        opens = common == _BUCKET_START
        interval = np.cumsum(opens) - 1
        depths = np.minimum.reduceat(
            np.where(opens, common.max(), common), np.flatnonzero(opens)
        )

        members = order[np.argsort(interval * len(rank_before) + rank_before[order])]
        later = np.flatnonzero(~opens)
        shared_after = depths[interval[later]]
        shared_before = before.common_length(members[later - 1], members[later])
        matches = shared_before + shared_after >= length
        for anchor in (members[later[matches] - 1], members[later[matches]]):
            back[anchor] = np.maximum(back[anchor], shared_before[matches])
            ahead[anchor] = np.maximum(ahead[anchor], shared_after[matches])

        common = np.where(common == depths[interval], _BUCKET_START, common)
    return back, ahead


def _merge_sort(hashes: PrefixHashes, place: np.ndarray) -> np.ndarray:
    """Bottom-up mergesort of all buckets at once; `place` is each position within its bucket."""
    order, width = np.arange(len(place)), 1
    while width <= place.max(initial=0):
        in_right_run = (place & width) > 0
        right = np.flatnonzero(in_right_run)
        into_run = place[right] & (width - 1)
        high = right - into_run
        low = high - width
        while len(searching := np.flatnonzero(low < high)):
            middle = (low[searching] + high[searching]) >> 1
            goes_after = hashes.in_order(order[middle], order[right[searching]])
            low[searching[goes_after]] = middle[goes_after] + 1
            high[searching[~goes_after]] = middle[~goes_after]

        # The running maximum keeps this a permutation even if a collision misled a search.
        from_right_run = np.zeros(len(order), bool)
        from_right_run[np.maximum.accumulate(low) + into_run] = True
        merged = np.empty_like(order)
        merged[from_right_run] = order[in_right_run]
        merged[~from_right_run] = order[~in_right_run]
        order, width = merged, 2 * width
    return order


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.ones(1, np.uint64)
    while len(powers) < count:
        further = powers[: count - len(powers)] * np.uint64(
            pow(base, len(powers), _HASH_MODULUS)
        )
        powers = np.concatenate([powers, further % _HASH_MODULUS])
    return powers


def _random_bases() -> Iterator[int]:
    generator = np.random.default_rng()
    while True:
        yield int(generator.integers(256, _HASH_MODULUS))
