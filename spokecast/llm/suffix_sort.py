"""Suffix mergesort that compares prefix hashes instead of bytes."""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

MODULUS = (1 << 31) - 1
MAX_ATTEMPTS = 50


class SuffixOrder(NamedTuple):
    """An inverse sparse suffix array and its longest common prefix (LCP) array."""

    places: np.ndarray  # indexed by suffix: rank in sorted order
    common: (
        np.ndarray
    )  # indexed by rank: LCP with the previous suffix, or -1 at a group start

    def classes(self, prefix_length: int, suffixes: np.ndarray) -> np.ndarray:
        """Return equivalence class IDs for suffixes, by group and first `prefix_length` bytes."""
        return np.cumsum(self.common < prefix_length)[self.places[suffixes]]


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    is_group_start: np.ndarray,
    modulus: int = MODULUS,
) -> SuffixOrder:
    """Sort the suffixes of `data` at `starts`, truncated to `lengths`, within contiguous groups.

    A hash collision can misplace a suffix, so adjacent results are compared byte by byte to verify
    the order and the LCP values. If verification fails, the sort is retried with another hash base.
    """
    non_start_idx = np.flatnonzero(~is_group_start)
    for base in np.random.default_rng(0).integers(2, modulus, MAX_ATTEMPTS).tolist():
        suffixes = HashedSuffixes(data, starts, lengths, base, modulus)
        order = _mergesort(suffixes, is_group_start)
        previous = order[non_start_idx - 1]
        current = order[non_start_idx]
        lcp = np.full(len(order), -1)
        lcp[non_start_idx] = suffixes.common_extension(previous, current)
        if suffixes.verify(previous, current, lcp[non_start_idx]):
            return SuffixOrder(np.argsort(order), lcp)
    raise RuntimeError(f"hashes modulo {modulus} collided under {MAX_ATTEMPTS} bases")


class HashedSuffixes:
    """Indexed suffixes that support vectorised pairwise comparison in logarithmic time."""

    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        base: int,
        modulus: int,
    ):
        self._starts = starts
        self._lengths = lengths
        self._modulus = modulus
        self._width = int(lengths.max(initial=0)) + 1
        self._data = np.concatenate((data, np.zeros(self._width, np.uint8)))
        powers = np.ones(1, np.int64)
        while len(powers) <= len(data):
            next_powers = powers[: len(data) + 1 - len(powers)] * pow(
                base, len(powers), modulus
            )
            powers = np.concatenate((powers, next_powers % modulus))
        self._scales = powers[starts]
        # The prefix sums may overflow, but differences over a suffix's length remain exact.
        self._sums = np.zeros(len(powers), np.int64)
        np.cumsum(powers[:-1] * data, out=self._sums[1:])

    def _agree(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        def scaled_hash(suffix: np.ndarray, other: np.ndarray) -> np.ndarray:
            start = self._starts[suffix]
            prefix_hash = (
                self._sums[start + length] - self._sums[start]
            ) % self._modulus
            return prefix_hash * self._scales[other]

        return (scaled_hash(a, b) - scaled_hash(b, a)) % self._modulus == 0

    def common_extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return each pair's LCP length, using binary search over prefix hashes."""
        high = np.minimum(self._lengths[a], self._lengths[b])
        low = np.where(self._agree(a, b, high), high, 0)
        while len(active := np.flatnonzero(high - low > 1)):
            middle = (low[active] + high[active]) >> 1
            matches = self._agree(a[active], b[active], middle)
            low[active[matches]], high[active[~matches]] = (
                middle[matches],
                middle[~matches],
            )
        return low

    def in_order(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return a mask that is true where suffix `a` is less than or equal to suffix `b`."""
        return self._in_order_after(a, b, self.common_extension(a, b))

    def _in_order_after(
        self, a: np.ndarray, b: np.ndarray, lcp: np.ndarray
    ) -> np.ndarray:
        is_less = self._data[self._starts[a] + lcp] < self._data[self._starts[b] + lcp]
        return (lcp == self._lengths[a]) | ((lcp < self._lengths[b]) & is_less)

    def verify(self, a: np.ndarray, b: np.ndarray, lcp: np.ndarray) -> bool:
        """Check byte by byte that all pairs are ordered and share exactly `lcp` leading bytes."""
        windows = sliding_window_view(self._data, self._width)
        mismatches = windows[self._starts[a]] != windows[self._starts[b]]
        mismatches[
            np.arange(len(a)), np.minimum(self._lengths[a], self._lengths[b])
        ] = True
        lcp_matches = np.array_equal(mismatches.argmax(axis=1), lcp)
        return lcp_matches and bool(self._in_order_after(a, b, lcp).all())


def _mergesort(suffixes: HashedSuffixes, is_group_start: np.ndarray) -> np.ndarray:
    """Run a stable bottom-up mergesort, vectorising each level's merges across all groups."""
    positions = np.arange(len(is_group_start))
    pos_in_group = positions - np.maximum.accumulate(
        np.where(is_group_start, positions, 0)
    )
    order, width = positions.copy(), 1
    while len(right := np.flatnonzero(pos_in_group & width)):
        run_start = right - pos_in_group[right] % width
        # Runs that are already in order, such as runs of duplicates, need only one comparison.
        boundaries = right[right == run_start]
        needs_merge = np.zeros(len(order), bool)
        needs_merge[boundaries] = ~suffixes.in_order(
            order[boundaries - 1], order[boundaries]
        )
        right = right[needs_merge[run_start]]
        run_start = run_start[needs_merge[run_start]]

        low, high = run_start - width, run_start.copy()
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) >> 1
            in_order = suffixes.in_order(order[middle], order[right[active]])
            low[active[in_order]], high[active[~in_order]] = (
                middle[in_order] + 1,
                middle[~in_order],
            )

        # The running maximum guarantees a valid permutation even after a hash collision.
        targets = np.maximum.accumulate(low) + right - run_start
        merged = np.empty_like(order)
        merged[targets] = order[right]
        merged[np.delete(positions, targets)] = np.delete(order, right)
        order, width = merged, 2 * width
    return order
