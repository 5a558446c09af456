"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993).

Repeatedly finds the longest common run of unmarked tokens in two sequences, records it as a tile and marks it in both.
Tiles can appear in any order, so a passage still matches after its parts have been reordered.
"""

from bisect import bisect_left
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.arrays import lengths_to_offsets, offsets_to_row_indices
from tallyhouse.llm.hashing import DEFAULT_BASE, PrefixHashes


class Tile(NamedTuple):
    item_start: int
    doc_start: int
    length: int


class _MarkedTokens:
    """A token sequence with a mask of the tokens that are unavailable for new tiles."""

    def __init__(self, tokens: np.ndarray, base: int):
        self.is_marked = np.zeros(len(tokens), bool)
        self._prefixes = PrefixHashes(tokens, base)

    def free_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and Karp-Rabin hashes of the windows with no marked tokens."""
        cumulative_marks = lengths_to_offsets(self.is_marked)
        starts = np.flatnonzero(cumulative_marks[length:] == cumulative_marks[:-length])
        return starts, self._prefixes.of(starts, starts + length)


def find_greedy_tiles(
    item: np.ndarray, doc: np.ndarray, min_length: int, base: int = DEFAULT_BASE
) -> list[Tile]:
    """Return tiles of at least ``min_length`` tokens, longest first. Ties break by item offset, then doc offset."""
    item_state = _MarkedTokens(item, base)
    doc_state = _MarkedTokens(doc, base)
    doc_state.is_marked = ~np.isin(doc, item)

    def has_no_match(length: int) -> bool:
        return set(item_state.free_windows(length)[1].tolist()).isdisjoint(
            doc_state.free_windows(length)[1].tolist()
        )

    tiles, length = [], min(len(item), len(doc)) + 1
    while (
        length := bisect_left(range(length), True, min_length, key=has_no_match) - 1
    ) >= min_length:
        doc_starts, doc_hashes = doc_state.free_windows(length)
        for item_start, window_hash in zip(*item_state.free_windows(length)):
            item_span = slice(item_start, item_start + length)
            for doc_start in doc_starts[doc_hashes == window_hash]:
                doc_span = slice(doc_start, doc_start + length)
                if item_state.is_marked[item_span].any():
                    break
                if not doc_state.is_marked[doc_span].any() and np.array_equal(
                    item[item_span], doc[doc_span]
                ):
                    item_state.is_marked[item_span] = doc_state.is_marked[doc_span] = (
                        True
                    )
                    tiles.append(Tile(int(item_start), int(doc_start), length))
    return tiles


class SeededDocument:
    """A document indexed by its seeds (hashed n-grams of ``min_length`` tokens).

    Every tile is covered by seeds that also occur in the item. Only those spans are tiled, so the cost per item
    scales with its overlap with the document rather than with the document's length.
    """

    def __init__(self, tokens: np.ndarray, min_length: int, base: int = DEFAULT_BASE):
        self._tokens = tokens
        self._min_length = min_length
        self._base = base
        seeds = self._seeds_of(tokens)
        self._starts = np.argsort(seeds)
        self._seeds = seeds[self._starts]

    def tiles(self, item: np.ndarray) -> list[Tile]:
        """Return the same tiles as ``find_greedy_tiles`` on ``item`` and the full document."""
        positions = self._under_shared_seeds(item)
        # Insert a sentinel token that is absent from the item so that tiles cannot span a gap.
        gaps = np.flatnonzero(np.diff(positions) > 1) + 1
        sentinel = np.setdiff1d(np.arange(len(item) + 1, dtype=item.dtype), item)[0]
        excerpt = np.insert(self._tokens[positions], gaps, sentinel)
        doc_positions = np.insert(positions, gaps, -1)
        tiles = find_greedy_tiles(item, excerpt, self._min_length, self._base)
        return [
            tile._replace(doc_start=int(doc_positions[tile.doc_start]))
            for tile in tiles
        ]

    def _seeds_of(self, tokens: np.ndarray) -> np.ndarray:
        return PrefixHashes(tokens, self._base).of_windows(self._min_length)

    def _under_shared_seeds(self, item: np.ndarray) -> np.ndarray:
        seeds = np.unique(self._seeds_of(item))
        lower_bounds, upper_bounds = (
            np.searchsorted(self._seeds, seeds, side) for side in ("left", "right")
        )
        offsets = lengths_to_offsets(upper_bounds - lower_bounds)
        seed_indices = offsets_to_row_indices(offsets)
        starts = self._starts[
            lower_bounds[seed_indices]
            + np.arange(len(seed_indices))
            - offsets[seed_indices]
        ]
        return np.unique(starts[:, None] + np.arange(self._min_length))
