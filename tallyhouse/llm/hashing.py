"""Polynomial rolling hashes for hashing any slice of a sequence in constant time."""

from functools import lru_cache

import numpy as np

DEFAULT_BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=4)
def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, out=powers)


class PrefixHashes:
    """Polynomial hashes of all prefixes of ``symbols``, modulo 2**64. ``base`` must be odd.

    Equal slices have the same hash regardless of position, even across sequences.
    """

    def __init__(self, symbols: np.ndarray, base: int = DEFAULT_BASE):
        # Round the size up so that most sequences share one cached table of powers.
        table_size = (len(symbols) + 1 | (1 << 19) - 1) + 1
        self._inverse_powers = _powers(pow(base, -1, 1 << 64), table_size)
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        terms = self._sums[1:]
        terms[:] = symbols
        terms *= _powers(base, table_size)[1 : len(symbols) + 1]
        np.cumsum(terms, out=terms)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the hash of each slice ``symbols[start:end]``."""
        return (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]

    def of_windows(self, window_size: int) -> np.ndarray:
        """Return the hash of every full sliding window of ``window_size`` symbols."""
        hashes = self._sums[window_size:] - self._sums[:-window_size]
        hashes *= self._inverse_powers[: len(hashes)]
        return hashes


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer so that every output bit depends on all input bits."""
    hashes = (hashes ^ hashes >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ hashes >> 27) * np.uint64(0x94D049BB133111EB)
    return hashes ^ hashes >> 31


def top_bits(hashes: np.ndarray, count: int) -> np.ndarray:
    """Return the ``count`` most significant bits of each hash, which are the best mixed in a polynomial hash."""
    return (hashes >> 64 - count).view(np.int64)


class HashIndex:
    """Linear-probing hash table that maps a fixed array of distinct hashes to their indices."""

    def __init__(self, hashes: np.ndarray):
        self._bits = (4 * len(hashes) + 1).bit_length()
        self._hashes = np.append(hashes, np.uint64(0))
        order = np.argsort(hashes)
        ranks = np.arange(len(hashes))
        self._places = np.full((1 << self._bits) + len(hashes), -1, np.int32)
        self._places[
            np.maximum.accumulate(top_bits(hashes[order], self._bits) - ranks) + ranks
        ] = order

    def __len__(self) -> int:
        return len(self._hashes) - 1

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the index of each hash in the original array, or -1 if it is not found."""
        slots = top_bits(hashes, self._bits)
        indices = self._places[slots]
        pending = np.flatnonzero(indices >= 0)
        while len(
            pending := pending[
                (indices[pending] >= 0)
                & (self._hashes[indices[pending]] != hashes[pending])
            ]
        ):
            slots[pending] += 1
            indices[pending] = self._places[slots[pending]]
        return indices
