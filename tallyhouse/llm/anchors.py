"""Group the fixed-size sliding byte windows of a text by minimizer.

A window's anchor is its minimizer: the fixed-length substring with the smallest hash. It depends only on the window's
bytes, so identical windows have the same anchor at the same offset. Adjacent windows usually share an anchor,
and each such run of windows forms a piece (a super-k-mer).
"""

from typing import NamedTuple

import numpy as np

from tallyhouse.llm.hashing import PrefixHashes

_POSITION_BITS = np.uint64((1 << 32) - 1)


class Pieces(NamedTuple):
    """Parallel arrays with one entry per piece: the text's index (``row``), the anchor hash (``anchor``), the first
    window's offset in the text (``first``), the window count (``windows``), the anchor's byte offset in the piece
    (``lead``), and the number of consecutive identical pieces, including this one (``copies``).
    """

    row: np.ndarray
    anchor: np.ndarray
    first: np.ndarray
    windows: np.ndarray
    lead: np.ndarray
    copies: np.ndarray


def choose_anchor_size(window_size: int) -> int:
    """Return ceil(window_size / 3). Longer anchors match by chance less often; shorter ones produce fewer pieces."""
    return -(-window_size // 3)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while step := min(current_width, width - current_width):
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def find_pieces(data: np.ndarray, offsets: np.ndarray, window_size: int) -> Pieces:
    """Split concatenated texts into pieces. Every window contained in a single text belongs to exactly one piece."""
    prefix_hashes = PrefixHashes(data)
    hashes = prefix_hashes.of_windows(choose_anchor_size(window_size))
    sort_keys = hashes & ~_POSITION_BITS
    sort_keys |= np.arange(len(hashes), dtype=np.uint64)
    minimizers = _sliding_minimum(
        sort_keys, window_size - choose_anchor_size(window_size) + 1
    )

    window_ends = np.maximum(offsets[1:] - window_size + 1, offsets[:-1])
    splits = np.unique(
        np.concatenate(
            [
                np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1,
                offsets,
                window_ends,
            ]
        )
    )
    row = np.searchsorted(offsets, splits[:-1], "right") - 1
    in_bounds = splits[:-1] < window_ends[row]
    row = row[in_bounds]
    start = splits[:-1][in_bounds]
    n_windows = np.diff(splits)[in_bounds]
    anchor = (minimizers[start] & _POSITION_BITS).astype(np.int64)

    end = start + n_windows + window_size - 1
    run_idx = np.flatnonzero(
        ~_equals_previous_piece(data, prefix_hashes, row, start, end)
    )
    row = row[run_idx]
    start = start[run_idx]
    anchor = anchor[run_idx]
    copies = np.diff(run_idx, append=len(n_windows))
    return Pieces(
        row,
        hashes[anchor].view(np.int64),
        start - offsets[row],
        n_windows[run_idx],
        anchor - start,
        copies,
    )


def _equals_previous_piece(
    data: np.ndarray,
    prefix_hashes: PrefixHashes,
    row: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
) -> np.ndarray:
    """Flag pieces identical to the previous one, so periodic text does not produce one piece per period."""
    is_duplicate = np.zeros(len(start), bool)
    is_duplicate[1:] = (
        (np.diff(prefix_hashes.of(start, end)) == 0)
        & (np.diff(end - start) == 0)
        & (np.diff(row) == 0)
    )
    for first, last in np.flatnonzero(np.diff(is_duplicate, append=False)).reshape(
        -1, 2
    ):
        if not np.array_equal(
            data[start[first] : end[last - 1]], data[start[first + 1] : end[last]]
        ):
            is_duplicate[first + 1 : last + 1] = False
    return is_duplicate
