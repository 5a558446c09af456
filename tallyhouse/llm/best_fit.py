"""Best-fit decreasing bin packing, planned from a histogram of piece lengths.

Pieces of equal length are interchangeable, as are bins with equal remaining capacity. A single segment tree lookup
therefore assigns a range of pieces to a range of bins, with the same result as placing them one by one. The plan size
depends only on the capacity, not on the number of pieces.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple


class Placement(NamedTuple):
    """Assignment of the pieces of ``length`` with ranks in ``[first_rank, end_rank)`` to consecutive bins starting at
    ``first_bin``. Each bin is already filled up to ``first_offset`` and receives ``per_bin`` pieces.
    """

    length: int
    first_rank: int
    end_rank: int
    first_bin: int
    per_bin: int
    first_offset: int


class OpenBins:
    """Ranges of bins grouped by remaining capacity and indexed by a max segment tree over those capacities."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._runs: dict[int, list[range]] = defaultdict(list)

    def add(self, free_space: int, bins: range) -> None:
        if free_space and bins:
            self._runs[free_space].append(bins)
            self._update(free_space)

    def take_tightest(self, length: int) -> tuple[int, range]:
        """Pop a range of bins with the least free space that still fits ``length``. Such a range must exist."""
        node = 1
        while node < self._leaves:
            node = 2 * node if self._most_room[2 * node] >= length else 2 * node + 1
        free_space = node - self._leaves
        bins = self._runs[free_space].pop()
        self._update(free_space)
        return free_space, bins

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._most_room[node] = free_space if self._runs[free_space] else 0
        while node := node // 2:
            self._most_room[node] = max(
                self._most_room[2 * node], self._most_room[2 * node + 1]
            )


def plan_placements(
    piece_counts: Mapping[int, int], capacity: int
) -> Iterator[Placement]:
    """Assign each piece to its best-fit bin, longest first. Bins are numbered consecutively from 0."""
    if not all(
        length is not None and 0 < length <= capacity for length in piece_counts
    ):
        raise ValueError(f"the length of every piece must be from 1 to {capacity}")
    open_bins = OpenBins(capacity)
    open_bins.add(capacity, range(sum(piece_counts.values())))
    for length, count in sorted(piece_counts.items(), reverse=True):
        n_placed = 0
        while n_placed < count:
            free_space, bins = open_bins.take_tightest(length)
            per_bin = min(free_space // length, count - n_placed)
            n_bins = min(len(bins), (count - n_placed) // per_bin)
            yield Placement(
                length,
                n_placed,
                n_placed + n_bins * per_bin,
                bins.start,
                per_bin,
                capacity - free_space,
            )
            n_placed += n_bins * per_bin
            open_bins.add(free_space, bins[n_bins:])
            open_bins.add(free_space - per_bin * length, bins[:n_bins])
