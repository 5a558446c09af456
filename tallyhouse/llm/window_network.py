"""A small neural network that predicts a token from its left and right context.

The context embeddings are concatenated and fed to one hidden layer. A full softmax would dominate the cost, so it is
factorized by arranging the vocabulary in a table (Li et al., 2016): one softmax predicts the row, and a second predicts
the column conditioned on the row. Larger vocabularies use more dimensions, with one softmax each, so prediction cost is
logarithmic in the vocabulary size. The product of the softmaxes is a normalized distribution over all tokens.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cache, cached_property
from itertools import count
from math import gcd, prod
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.arrays import put_rows, offsets_to_row_indices

# Additive smoothing pseudocount, which gives unseen tokens a nonzero probability.
UNSEEN_PSEUDOCOUNT = 0.1
# Softmax denominators in this range are numerically stable in float32 without subtracting the max logit.
SAFE_TOTALS = (1e-15, 1e25)
# For prefix offsets up to this magnitude, tanh is saturated wherever a hidden unit's exponential over- or underflows.
SAFE_OFFSET = 30
# Row groups are padded up to the next of these bucket sizes, so each bucket is summed in one vectorized operation.
GROUP_SIZES = (4, 16, 64)
# BLAS multiplies matrices with this few rows directly, without first packing them into its internal layout.
MATMUL_BLOCK_ROWS = 256
# NumPy broadcasts a block of this many identical rows much faster than a single short row.
SPREAD_ROWS = 256


class Layers(NamedTuple):
    """Per-layer parameters. A token's digits are its vocabulary table coordinates; a prefix is its leading digits."""

    embeddings: np.ndarray
    to_hidden: np.ndarray
    to_digit: np.ndarray
    prefix_to_hidden: np.ndarray
    digit_bias: np.ndarray


class _Softmax(NamedTuple):
    """One digit's forward pass: hidden ``states``, exponentiated logits (``odds``) and their row sums (``totals``)."""

    states: np.ndarray
    odds: np.ndarray
    totals: np.ndarray
    chosen_logits: np.ndarray

    def log_probabilities(self) -> np.ndarray:
        return self.chosen_logits - np.log(self.totals)


@dataclass(frozen=True)
class WindowNetwork:
    """Network architecture for a vocabulary of ``side ** depth`` tokens with ``reach`` context tokens on each side.

    Weights are stored as one flat vector. A batch of windows has one row per target token: the target, followed by
    its context tokens.
    """

    side: int = 96
    reach: int = 2
    embedding_size: int = 16
    hidden_size: int = 32
    depth: int = 2

    @property
    def token_count(self) -> int:
        return self.side**self.depth

    def grown_to(self, token_count: int) -> "WindowNetwork":
        """Grow to fit ``token_count`` if needed, minimizing depth and then side without widening the softmax."""
        if token_count <= self.token_count:
            return self
        depth = next(
            depth
            for depth in count(self.depth)
            if max(self.side, 2) ** depth >= token_count
        )
        return replace(
            self,
            depth=depth,
            side=next(side for side in count(2) if side**depth >= token_count),
        )

    @property
    def _shapes(self) -> Layers:
        prefix_count = sum(self.side**length for length in range(self.depth))
        return Layers(
            embeddings=(self.token_count + 1, self.embedding_size),
            to_hidden=(2 * self.reach * self.embedding_size, self.hidden_size),
            to_digit=(self.depth, self.hidden_size, self.side),
            prefix_to_hidden=(prefix_count, self.hidden_size),
            digit_bias=(prefix_count, self.side),
        )

    def layers(self, weights: np.ndarray) -> Layers:
        parts = np.split(weights, np.cumsum([prod(shape) for shape in self._shapes]))
        return Layers(
            *(part.reshape(shape) for part, shape in zip(parts, self._shapes))
        )

    def initial_weights(self, token_counts: np.ndarray, seed: int) -> np.ndarray:
        """Initialize weights to predict smoothed unigram frequencies, so training only has to learn the context."""
        rng = np.random.default_rng(seed)
        weights = np.zeros(sum(map(prod, self._shapes)), np.float32)
        layers = self.layers(weights)
        rng.standard_normal(dtype=np.float32, out=layers.embeddings)
        layers.embeddings[:] *= 0.1
        layers.to_hidden[:] = rng.normal(
            0, len(layers.to_hidden) ** -0.5, layers.to_hidden.shape
        )
        layers.prefix_to_hidden[1:] = rng.normal(
            0, 1, layers.prefix_to_hidden[1:].shape
        )
        smoothed = token_counts + UNSEEN_PSEUDOCOUNT
        tables = [
            smoothed.reshape(self.side**length, self.side, -1).sum(axis=2)
            for length in range(self.depth)
        ]
        layers.digit_bias[:] = np.log(np.concatenate(tables))
        return weights

    def windows(
        self,
        tokens: np.ndarray,
        offsets: np.ndarray,
        targets: np.ndarray | slice = slice(None),
    ) -> np.ndarray:
        """Build context windows around ``targets`` in concatenated texts, using a padding token at text boundaries."""
        positions = (
            np.arange(len(tokens)) + (offsets_to_row_indices(offsets) + 1) * self.reach
        )
        padded = np.full(
            len(tokens) + len(offsets) * self.reach, self.token_count, np.int32
        )
        padded[positions] = tokens
        window_starts = positions[targets] - self.reach
        shifts = [
            self.reach,
            *range(self.reach),
            *range(self.reach + 1, 2 * self.reach + 1),
        ]
        return np.stack(
            [padded[shift:].take(window_starts) for shift in shifts], axis=1
        )

    def _path(self, tokens: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the tokens' prefix indices and digit values at each softmax level."""
        level_offset, prefixes = 0, np.zeros_like(tokens)
        for level in range(self.depth):
            next_prefixes = tokens // self.side ** (self.depth - 1 - level)
            yield level_offset + prefixes, next_prefixes - prefixes * self.side
            level_offset = level_offset + self.side**level
            prefixes = next_prefixes

    def log_probabilities(
        self, weights: np.ndarray, windows: np.ndarray, batch_size: int = 4_096
    ) -> np.ndarray:
        """Return the natural log-probability of each target token given its context."""
        layers = self.layers(weights)
        log_probs = np.zeros(len(windows), weights.dtype)
        # Sort by target token so that, in most batches, all windows share a prefix.
        tokens, sort_indices = _sort_with_indices(windows[:, 0])
        windows = windows.take(sort_indices, axis=0)
        path = list(self._path(tokens))
        for start in range(0, len(windows), batch_size):
            batch = slice(start, start + batch_size)
            scores = 0
            hidden = _HiddenLayer(
                _concat_context_embeddings(layers, windows[batch]), layers.to_hidden
            )
            for level, (prefixes, digits) in enumerate(path):
                scores += _softmax(
                    layers, level, hidden, _RowGroups(prefixes[batch]), digits[batch]
                ).log_probabilities()
            log_probs[sort_indices[batch]] = scores
        return log_probs

    def sparse_gradient(
        self, layers: Layers, windows: np.ndarray
    ) -> tuple[Layers, Layers]:
        """Return the row indices the windows use in each layer, and their gradients. All other gradients are zero."""
        # Sorting by target token also sorts the windows by prefix at every level.
        tokens, sort_indices = _sort_with_indices(windows[:, 0])
        windows = windows.take(sort_indices, axis=0)
        context = _concat_context_embeddings(layers, windows)
        hidden = _HiddenLayer(context, layers.to_hidden)
        hidden_grad = np.zeros((len(windows), self.hidden_size), context.dtype)
        level_grads = [
            _compute_digit_gradients(
                layers, level, hidden, _RowGroups(prefixes), digits, hidden_grad
            )
            for level, (prefixes, digits) in enumerate(self._path(tokens))
        ]
        prefixes, *digit_grads = map(np.concatenate, zip(*level_grads))
        token_groups = _RowGroups(*_sort_with_indices(windows[:, 1:].ravel()))
        embedding_grad = token_groups.sums(
            _blocked_matmul(hidden_grad, layers.to_hidden.T).reshape(
                -1, self.embedding_size
            )
        )
        rows = Layers(
            token_groups.keys,
            np.arange(len(layers.to_hidden)),
            np.arange(self.depth),
            prefixes,
            prefixes,
        )
        return rows, Layers(
            embedding_grad, _sum_outer_products(context, hidden_grad), *digit_grads
        )

    def gradient(self, weights: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """Return the dense gradient of the windows' mean negative log-likelihood."""
        gradient = np.zeros_like(weights)
        for layer, rows, grads in zip(
            self.layers(gradient), *self.sparse_gradient(self.layers(weights), windows)
        ):
            layer[rows] = grads
        return gradient


def _concat_context_embeddings(layers: Layers, windows: np.ndarray) -> np.ndarray:
    return layers.embeddings.take(windows[:, 1:], axis=0).reshape(
        len(windows), len(layers.to_hidden)
    )


def _reshape_to_blocks(rows: np.ndarray, block_size: int) -> np.ndarray:
    """Return a view of ``rows`` as blocks of ``block_size`` rows, dropping the remainder."""
    return rows[: len(rows) - len(rows) % block_size].reshape(
        -1, block_size, rows.shape[1]
    )


def _blocked_matmul(rows: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    if len(rows) % MATMUL_BLOCK_ROWS:
        return rows @ matrix
    return (
        _reshape_to_blocks(rows, MATMUL_BLOCK_ROWS) @ np.ascontiguousarray(matrix)
    ).reshape(len(rows), -1)


def _sum_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    if len(left) % MATMUL_BLOCK_ROWS:
        return left.T @ right
    return (
        _reshape_to_blocks(left, MATMUL_BLOCK_ROWS).mT
        @ _reshape_to_blocks(right, MATMUL_BLOCK_ROWS)
    ).sum(axis=0)


def _get_flat_indices(matrix: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Return the flat index of the selected column in each row."""
    return np.arange(0, matrix.size, matrix.shape[1]) + columns


def _sort_with_indices(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    packed = np.sort(tokens.astype(np.int64) << 32 | np.arange(len(tokens)))
    return packed >> 32, packed & 0xFFFFFFFF


class _RowGroups:
    """Rows grouped by sorted keys. ``keys`` holds the distinct keys.

    Rows must be in key order, unless ``row_indices`` maps each sorted key to its row.
    """

    def __init__(self, sorted_keys: np.ndarray, row_indices: np.ndarray | None = None):
        offsets = np.concatenate(
            [[True], sorted_keys[1:] != sorted_keys[:-1], [True]]
        ).nonzero()[0]
        self._starts = offsets[:-1]
        self._sizes = offsets[1:] - offsets[:-1]
        self._places = row_indices
        self.keys = sorted_keys[self._starts]

    def spread(self, rows: np.ndarray) -> np.ndarray:
        """Repeat each key's row per group member and flatten. For a single key, return only a block to broadcast."""
        repeats = (
            gcd(self._sizes[0], SPREAD_ROWS) if len(self.keys) == 1 else self._sizes
        )
        return rows.repeat(repeats, axis=0).ravel()

    def _rows(self, positions: np.ndarray) -> np.ndarray:
        return positions if self._places is None else self._places.take(positions)

    @cached_property
    def _by_size(
        self,
    ) -> tuple[
        list[tuple[np.ndarray, np.ndarray, np.ndarray]], list[tuple[int, slice]]
    ]:
        """The groups, row indices and validity mask per ``GROUP_SIZES`` bucket, plus slices for oversized groups."""
        buckets = []
        remaining = (self._sizes > 1).nonzero()[0]
        for size in GROUP_SIZES:
            fits = self._sizes[remaining] <= size
            groups, remaining = remaining[fits], remaining[~fits]
            ranks, mask = (
                table.take(self._sizes[groups], axis=0)
                for table in _build_padded_ranks_and_masks(size)
            )
            ranks += self._starts[groups].repeat(size).reshape(ranks.shape)
            buckets.append((groups, self._rows(ranks), mask))
        extents = zip(
            remaining.tolist(),
            self._starts[remaining].tolist(),
            self._sizes[remaining].tolist(),
        )
        return buckets, [
            (group, slice(start, start + size)) for group, start, size in extents
        ]

    def sums(self, rows: np.ndarray, scales: np.ndarray | None = None) -> np.ndarray:
        """Sum ``rows`` by key, optionally weighted by ``scales``."""
        weights = np.ones(len(rows), rows.dtype) if scales is None else scales
        if len(self.keys) == 1:
            return (weights @ rows)[None]
        first_indices, (buckets, large_groups) = self._rows(self._starts), self._by_size
        sums = rows.take(first_indices, axis=0)
        if scales is not None:
            sums *= scales[first_indices][:, None]
        for groups, members, mask in buckets:
            masked_weights = mask if scales is None else mask * scales.take(members)
            put_rows(sums, groups, masked_weights[:, None] @ rows.take(members, axis=0))
        for group, members in large_groups:
            if self._places is None:
                np.dot(weights[members], rows[members], out=sums[group])
            else:
                np.dot(
                    weights[self._places[members]],
                    rows.take(self._places[members], axis=0),
                    out=sums[group],
                )
        return sums


@cache
def _build_padded_ranks_and_masks(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return zero-padded member ranks and validity masks for every group size up to ``size``."""
    mask = np.tri(size + 1, size, -1, bool)
    return mask * np.arange(size), mask.astype(np.float32)


class _HiddenLayer:
    """A tanh layer over the concatenated ``context`` embeddings. Each digit's prefix adds an offset to its inputs.

    Since tanh(x + y) = 2 exp(2y) / (exp(2y) + exp(-2x)) - 1, exp(-2x) is computed once and reused for all digits.
    """

    def __init__(self, context: np.ndarray, to_hidden: np.ndarray):
        self._joined = context
        self._to_hidden = to_hidden
        self._decays = _blocked_matmul(context, -2 * to_hidden)
        with np.errstate(over="ignore"):
            np.exp(self._decays, out=self._decays)

    def states(self, offsets: np.ndarray, prefixes: _RowGroups) -> np.ndarray:
        if np.abs(offsets).max() > SAFE_OFFSET:
            inputs = _blocked_matmul(self._joined, self._to_hidden)
            offsets = prefixes.spread(offsets)
            return np.tanh(inputs.reshape(-1, len(offsets)) + offsets).reshape(
                inputs.shape
            )
        exp_offsets = prefixes.spread(np.exp(2 * offsets))
        states = self._decays.reshape(-1, len(exp_offsets)) + exp_offsets
        exp_offsets *= 2
        np.divide(exp_offsets, states, out=states)
        states -= 1
        return states.reshape(self._decays.shape)


def _softmax(
    layers: Layers,
    level: int,
    hidden: _HiddenLayer,
    prefixes: _RowGroups,
    digits: np.ndarray,
) -> _Softmax:
    """Compute one digit's softmax. Subtracting the max logit doubles the cost, so do it only if stability needs it."""
    states = hidden.states(
        layers.prefix_to_hidden.take(prefixes.keys, axis=0), prefixes
    )
    biases = prefixes.spread(layers.digit_bias.take(prefixes.keys, axis=0))
    for subtract_max in (False, True):
        logits = _blocked_matmul(states, layers.to_digit[level])
        blocks = logits.reshape(-1, len(biases))
        blocks += biases
        if subtract_max:
            logits -= logits.max(axis=1, keepdims=True)
        target_logits = logits.take(_get_flat_indices(logits, digits))
        with np.errstate(over="ignore", invalid="ignore"):
            exp_logits = np.exp(logits, out=logits)
            totals = exp_logits @ np.ones(exp_logits.shape[1], exp_logits.dtype)
        if SAFE_TOTALS[0] < totals.min() and totals.max() < SAFE_TOTALS[1]:
            break
    return _Softmax(states, exp_logits, totals, target_logits)


def _compute_digit_gradients(
    layers: Layers,
    level: int,
    hidden: _HiddenLayer,
    prefixes: _RowGroups,
    digits: np.ndarray,
    hidden_grad: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return a digit's distinct prefixes and gradients for the last three layers. Accumulates into ``hidden_grad``."""
    states, logit_grad, totals, _ = _softmax(layers, level, hidden, prefixes, digits)
    logit_grad.ravel()[_get_flat_indices(logit_grad, digits)] -= totals
    # The logit gradient is the widest array, so its row scales are applied to the other operands instead.
    scales = 1 / (len(totals) * totals)
    bias_grad = prefixes.sums(logit_grad, scales)
    state_grad = _blocked_matmul(logit_grad, layers.to_digit[level].T)
    state_scales = scales.repeat(states.shape[1]).reshape(states.shape)
    scaled_states = states * state_scales
    state_scales -= np.multiply(states, scaled_states, out=states)
    state_grad *= state_scales
    hidden_grad += state_grad
    prefix_grad = prefixes.sums(state_grad)
    return (
        prefixes.keys,
        _sum_outer_products(logit_grad, scaled_states).T[None],
        prefix_grad,
        bias_grad,
    )
