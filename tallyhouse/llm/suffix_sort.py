"""Suffix array construction using hash-based comparisons.

To compare two suffixes, binary search over polynomial hashes finds their longest common prefix (LCP), and the next
byte determines the order. The merge sort vectorizes all comparisons at each level. The result is validated against
the raw bytes, and the sort is retried with another hash base if a collision corrupted it.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallyhouse.llm.hashing import DEFAULT_BASE, PrefixHashes

BASES = (DEFAULT_BASE, 0xD1342543DE82EF95, 0xAF251AF3B0F025B5, 0x5851F42D4C957F2D)


class SuffixArray(NamedTuple):
    """Suffix indices in sorted order (``order``) and each entry's LCP length with its predecessor (``common``)."""

    order: np.ndarray
    common: np.ndarray

    def classes(self, depth: int) -> np.ndarray:
        """Return a class id per suffix, shared by suffixes in the same group whose first ``depth`` bytes match."""
        class_ids = np.empty_like(self.order)
        class_ids[self.order] = np.cumsum(self.common < depth)
        return class_ids


class _Suffixes:
    def __init__(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int
    ):
        self.starts, self.lengths = starts, ends - starts
        self.longest = int(self.lengths.max(initial=0))
        self.data = np.pad(data, (0, self.longest + 1))
        self.prefixes = PrefixHashes(data, base)

    def common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        max_lcp = np.minimum(self.lengths[left], self.lengths[right])
        left = self.starts[left]
        right = self.starts[right]
        lcp = np.zeros_like(max_lcp)
        for bit in reversed(range(self.longest.bit_length())):
            candidate_lcp = np.minimum(lcp + (1 << bit), max_lcp)
            is_match = self.prefixes.of(left, left + candidate_lcp) == self.prefixes.of(
                right, right + candidate_lcp
            )
            lcp = np.where(is_match, candidate_lcp, lcp)
        return lcp

    def byte_at(self, suffixes: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """Return the byte at offset ``depth`` of each suffix, or -1 past its end."""
        return np.where(
            depth < self.lengths[suffixes],
            self.data[self.starts[suffixes] + depth],
            np.int16(-1),
        )

    def precedes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        lcp = self.common_extension(left, right)
        difference = self.byte_at(left, lcp) - self.byte_at(right, lcp)
        return np.where(difference == 0, left < right, difference < 0)

    def is_truly_ordered(
        self, left: np.ndarray, right: np.ndarray, lcp: np.ndarray
    ) -> bool:
        """Check against the raw bytes that every pair is in ascending order with an LCP of exactly ``lcp``."""
        windows = sliding_window_view(self.data, self.longest + 1)
        is_mismatch = windows[self.starts[left]] != windows[self.starts[right]]
        is_mismatch[
            np.arange(len(left)), np.minimum(self.lengths[left], self.lengths[right])
        ] = True
        is_ascending = self.byte_at(left, lcp) <= self.byte_at(right, lcp)
        return bool(np.all(is_ascending & (is_mismatch.argmax(axis=1) == lcp)))


def _mergesort(suffixes: _Suffixes, groups: np.ndarray) -> np.ndarray:
    """Run a bottom-up merge sort within each group, ranking each suffix by binary search in the other run."""
    order = np.arange(len(groups))
    group_start = np.searchsorted(groups, groups)
    group_end = np.searchsorted(groups, groups, "right")
    width = 1
    while len(positions := np.flatnonzero(group_end - group_start > width)):
        pair_offset = (positions - group_start[positions]) % (2 * width)
        pair_start = positions - pair_offset
        other_start = np.minimum(
            np.where(pair_offset < width, pair_start + width, pair_start),
            group_end[positions],
        )
        low = other_start.copy()
        high = np.minimum(other_start + width, group_end[positions])
        suffix_ids = order[positions]
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            is_after = suffixes.precedes(order[middle], suffix_ids[active])
            low[active[is_after]] = middle[is_after] + 1
            high[active[~is_after]] = middle[~is_after]
        order[pair_start + pair_offset % width + low - other_start] = suffix_ids
        width *= 2
    return order


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    groups: np.ndarray,
    bases: Iterable[int] = BASES,
) -> SuffixArray:
    """Sort the suffixes ``data[start:end]`` within each group. ``groups`` must be in ascending order.

    The first suffix of each group has an LCP length of -1.
    """
    non_first_positions = np.flatnonzero(groups[1:] == groups[:-1]) + 1
    for base in bases:
        suffixes = _Suffixes(data, starts, ends, base)
        order = _mergesort(suffixes, groups)
        adjacent_pairs = order[non_first_positions - 1], order[non_first_positions]
        lcp = np.full(len(order), -1)
        lcp[non_first_positions] = suffixes.common_extension(*adjacent_pairs)
        is_permutation = np.bincount(order, minlength=len(order)).all()
        if is_permutation and suffixes.is_truly_ordered(
            *adjacent_pairs, lcp[non_first_positions]
        ):
            return SuffixArray(order, lcp)
    raise ArithmeticError("the hashes of different suffixes collide under every base")
