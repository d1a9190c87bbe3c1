"""A small neural network that predicts a token from its left and right context.

The context window's embeddings feed one tanh layer. The output is a two-level hierarchical softmax,
so its cost grows with the square root of the vocabulary size: one softmax predicts the class, and
another the token within it. Token t is in class floor(sqrt(t)), which puts frequent tokens in small
classes.

Gathering scattered rows from memory costs more than multiplying them, so the full forward and
backward passes run on tiles of examples that fit in the CPU cache.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, pairwise

import numpy as np

from profilelens.llm import arrays

# Number of examples sorted by target at a time.
_BATCH_SIZE = 32_768
# Tile sizes, in examples or scalar values, chosen so that the arrays fit in the CPU cache.
_TRAINING_TILE_SIZE = 384
_SCORING_TILE_SIZE = 960
_TILE_VALUES = 32_768
_CACHE_LINE_BYTES = 64
# Up to this many multiplications, OpenBLAS multiplies matrices without copying them first.
_SMALL_MATMUL_THRESHOLD = 1_000_000
# Logits are computed in base 2 because exp2 is cheaper than exp.
_BITS_PER_NAT = math.log2(math.e)
# Up to this magnitude, exponentiated logits and their sums stay within float32 range.
_MAX_SAFE_LOGIT = 60
# Decay rates (beta1, beta2) of Adam's first and second moment estimates.
_DECAY_RATES = (0.9, 0.99)

# One softmax group: (level, output units, rows within the tile, flat indices of the target logits).
# Level 0 predicts the class.
_Choice = tuple[int, slice, slice, np.ndarray]


@dataclass(frozen=True)
class WindowNetwork:
    """The network architecture. Parameters are passed as one flat vector for easy averaging."""

    n_inputs: int
    n_classes: int
    reach: int
    embedding_size: int = 16
    hidden_size: int = 32

    def initial(self, counts: np.ndarray, seed: int) -> np.ndarray:
        """Return initial parameters that predict tokens in proportion to their counts."""
        rng = np.random.default_rng(seed)
        parameters = np.zeros(sum(map(math.prod, self._shapes)), np.float32)
        embeddings, hidden_weights, output_weights = self._layers(parameters)
        embeddings[:] = rng.normal(0, 0.1, embeddings.shape)
        hidden_weights[:] = rng.normal(
            0, math.prod(hidden_weights.shape[:2]) ** -0.5, hidden_weights.shape
        )
        smoothed = np.pad(counts, (0, self.n_classes**2 - len(counts))) + 0.01
        class_counts = arrays.row_sums(smoothed, np.arange(self.n_classes + 1) ** 2)
        output_weights[:, -1] = np.log(
            np.concatenate([class_counts, smoothed]) / smoothed.sum()
        )
        return parameters

    def log_probabilities(
        self, parameters: np.ndarray, windows: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the log-probability of each target given its context row in `windows`."""
        log_probs = np.zeros(len(targets))
        embeddings, hidden_weights, output_weights = self._layers(parameters)
        hidden_layer = _HiddenLayer(embeddings, hidden_weights)
        output_layer = _SoftmaxLayer(output_weights, self.n_classes, _SCORING_TILE_SIZE)
        for indices, inputs in _iter_batches(windows, targets):
            target_logits, exp_sums = np.empty((2, 2, len(indices)), parameters.dtype)
            for rows, groups in output_layer.tiles(targets.take(indices)):
                hidden = hidden_layer.units(inputs[rows].astype(np.intp))
                output_layer.evaluate(
                    hidden, groups, target_logits[:, rows], exp_sums[:, rows]
                )
            log_probs[indices] = (target_logits - np.log2(exp_sums)).sum(
                axis=0, dtype=np.float64
            ) / _BITS_PER_NAT
        return log_probs

    def gradient(
        self, parameters: np.ndarray, windows: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the total negative log-likelihood."""
        gradient = _aligned_empty(parameters.shape, parameters.dtype)
        gradient.fill(0)
        embeddings, hidden_weights, output_weights = self._layers(parameters)
        grad_embeddings, grad_hidden_weights, grad_output_weights = self._layers(
            gradient
        )
        hidden_layer = _HiddenLayer(embeddings, hidden_weights)
        embedding_acc = _RowAccumulator(grad_embeddings)
        output_layer = _SoftmaxLayer(
            output_weights, self.n_classes, _TRAINING_TILE_SIZE
        )
        for indices, inputs in _iter_batches(windows, targets):
            for rows, groups in output_layer.tiles(targets.take(indices)):
                tokens = inputs[rows].astype(np.intp)
                hidden = hidden_layer.units(tokens, keep=True)
                grad_preactivation = output_layer.pass_back(
                    hidden, groups, grad_output_weights
                )
                grad_preactivation *= np.subtract(
                    1, np.square(hidden, out=hidden), out=hidden
                )
                hidden_layer.pass_back(
                    tokens, grad_preactivation, embedding_acc, grad_hidden_weights
                )
        return gradient

    def trained(
        self,
        parameters: np.ndarray,
        windows: np.ndarray,
        targets: np.ndarray,
        n_steps: int,
        learning_rate: float,
    ) -> np.ndarray:
        """Return the parameters after one epoch of Adam, split into `n_steps` mini-batches."""
        parameters = _aligned_copy(parameters)
        exp_avg = np.zeros_like(parameters)
        exp_avg_sq = np.zeros_like(parameters)
        batches = zip(
            np.array_split(windows, n_steps), np.array_split(targets, n_steps)
        )
        for step, batch in enumerate(islice(batches, len(targets)), 1):
            gradient = self.gradient(parameters, *batch)
            step_size = (
                learning_rate
                * math.sqrt(1 - _DECAY_RATES[1] ** step)
                / (1 - _DECAY_RATES[0] ** step)
            )
            for tile in _tile_slices(0, len(parameters), _TILE_VALUES):
                exp_avg[tile] += (1 - _DECAY_RATES[0]) * (
                    gradient[tile] - exp_avg[tile]
                )
                exp_avg_sq[tile] += (1 - _DECAY_RATES[1]) * (
                    gradient[tile] ** 2 - exp_avg_sq[tile]
                )
                parameters[tile] -= (
                    step_size * exp_avg[tile] / (np.sqrt(exp_avg_sq[tile]) + 1e-3)
                )
        return parameters

    @property
    def _shapes(self) -> list[tuple[int, int]]:
        return [
            (self.n_inputs, self.embedding_size),
            (2 * self.reach, self.embedding_size, self.hidden_size),
            (self.n_classes + self.n_classes**2, self.hidden_size),
        ]

    def _layers(self, vector: np.ndarray) -> list[np.ndarray]:
        parts = np.split(vector, np.cumsum(list(map(math.prod, self._shapes))))
        return [part.reshape(shape) for part, shape in zip(parts, self._shapes)]


class _RowAccumulator:
    """Scatter-adds rows into a contiguous table, accumulating over duplicate indices."""

    def __init__(self, table: np.ndarray):
        # NumPy scatters one element at a time, so pack adjacent pairs into complex numbers.
        complex_dtype = np.promote_types(table.dtype, np.complex64)
        values = table if table.shape[1] % 2 else table.view(complex_dtype)
        flat_indices = np.arange(values.size, dtype=np.min_scalar_type(values.size))
        self.values = values.reshape(-1)
        self.cells = flat_indices.reshape(values.shape)

    def add(self, row_indices: np.ndarray, rows: np.ndarray) -> None:
        """Add `rows` to the table at `row_indices`."""
        flat_indices = self.cells.take(row_indices, axis=0)
        np.add.at(
            self.values, flat_indices.ravel(), rows.ravel().view(self.values.dtype)
        )


class _HiddenLayer:
    """The embedding lookup and tanh layer, evaluated one tile of examples at a time.

    The pre-activation is linear in the embeddings, so examples with the same token at the same
    window position can share its projection. Sharing is enabled when the projection is no wider
    than an embedding, and therefore no more expensive to fetch.
    """

    def __init__(self, embeddings: np.ndarray, weights: np.ndarray):
        self.embeddings, self.mixing = embeddings, weights
        n_positions, embedding_size, hidden_size = weights.shape
        self.shares = embedding_size >= hidden_size
        self.few = _matmul_batch_size(weights.size)
        self.forwards = _aligned_copy(weights.reshape(-1, hidden_size))
        self.backwards = _aligned_copy(self.forwards.T)
        self.vectors = _aligned_empty(
            (_TRAINING_TILE_SIZE, n_positions, embedding_size), weights.dtype
        )
        self.joined = self.vectors.reshape(_TRAINING_TILE_SIZE, -1)
        self.hidden = _aligned_empty(
            (max(_TRAINING_TILE_SIZE, _SCORING_TILE_SIZE), hidden_size), weights.dtype
        )

    def units(self, windows: np.ndarray, keep: bool = False) -> np.ndarray:
        """Return a tile's hidden activations in a buffer that the next call overwrites.

        Set `keep` to retain the tile's embeddings for `pass_back`.
        """
        hidden = self.hidden[: len(windows)]
        if self.shares:
            hidden.fill(0)
            for tokens, weights in zip(windows.T, self.mixing):
                unique_tokens, inverse = np.unique(tokens, return_inverse=True)
                hidden += (self.embeddings.take(unique_tokens, axis=0) @ weights).take(
                    inverse, axis=0
                )
        else:
            for rows in _tile_slices(
                0, len(windows), min(self.few, _TRAINING_TILE_SIZE)
            ):
                buffer_rows = rows if keep else slice(rows.stop - rows.start)
                self.embeddings.take(
                    windows[rows], axis=0, out=self.vectors[buffer_rows], mode="clip"
                )
                np.matmul(self.joined[buffer_rows], self.forwards, out=hidden[rows])
        np.tanh(hidden, out=hidden)
        # Fix the last unit at 1 so that its output weights act as biases.
        hidden[:, -1] = 1
        return hidden

    def pass_back(
        self,
        windows: np.ndarray,
        grad_preactivation: np.ndarray,
        grad_embeddings: _RowAccumulator,
        grad_hidden_weights: np.ndarray,
    ) -> None:
        """Backpropagate the latest tile, adding to `grad_embeddings` and `grad_hidden_weights`."""
        if self.shares:
            for tokens, weights, grad_weights in zip(
                windows.T, self.mixing, grad_hidden_weights
            ):
                unique_tokens, inverse = np.unique(tokens, return_inverse=True)
                grad_per_token = np.zeros_like(grad_preactivation[: len(unique_tokens)])
                _RowAccumulator(grad_per_token).add(inverse, grad_preactivation)
                grad_weights += (
                    self.embeddings.take(unique_tokens, axis=0).T @ grad_per_token
                )
                grad_embeddings.add(unique_tokens, grad_per_token @ weights.T)
        else:
            grad_weights = grad_hidden_weights.reshape(self.forwards.shape)
            for rows in _tile_slices(0, len(windows), self.few):
                vectors = self.joined[rows]
                errors = grad_preactivation[rows]
                grad_weights += vectors.T @ errors
                grad_embeddings.add(
                    windows[rows], np.matmul(errors, self.backwards, out=vectors)
                )


class _SoftmaxLayer:
    """The hierarchical softmax output layer, evaluated on tiles of examples sorted by target."""

    def __init__(self, weights: np.ndarray, n_classes: int, tile_size: int):
        self.outputs = weights
        self.n_classes = n_classes
        self.tile = tile_size
        hidden_size = weights.shape[1]
        dtype = weights.dtype
        self.ones = np.ones(2 * n_classes, dtype)
        self.to_bits = _aligned_copy(np.eye(hidden_size, dtype=dtype) * _BITS_PER_NAT).T
        self.by_unit = _aligned_empty((hidden_size, tile_size), dtype)
        self.of_hidden = _aligned_empty((2, tile_size, hidden_size), dtype)
        self.room = _aligned_empty((2 * n_classes * tile_size,), dtype)
        # Hidden activations lie in [-1, 1], so each logit is bounded by the L1 norm of its weights.
        l1_norms = np.dot(np.abs(weights), np.ones(hidden_size, dtype))
        self.is_safe = l1_norms.max() <= _MAX_SAFE_LOGIT

    def tiles(self, targets: np.ndarray) -> list[tuple[slice, list[_Choice]]]:
        """Split a batch into tiles and return each tile's row slice and softmax groups."""
        tiles = [(rows, []) for rows in _tile_slices(0, len(targets), self.tile)]
        classes = np.sqrt(targets, dtype=float).astype(np.intp)
        row_indices = np.arange(len(targets))
        max_rows = _matmul_batch_size(self.n_classes * self.outputs.shape[1])
        splits = [
            offset
            for rows, _ in tiles
            for offset in range(rows.start, rows.stop, max_rows)
        ]
        levels = [
            (classes, [len(targets)]),
            (targets - classes**2, arrays.group_bounds(classes)),
        ]
        for level, (labels, level_splits) in enumerate(levels):
            bounds = np.union1d(splits, level_splits)
            starts, sizes = bounds[:-1], np.diff(bounds)
            target_indices = labels * sizes.repeat(sizes) + (
                row_indices - starts.repeat(sizes)
            )
            for (start, end), class_id in zip(
                pairwise(bounds.tolist()), classes[starts].tolist()
            ):
                first_unit = self.n_classes + class_id**2
                units = (
                    slice(first_unit, first_unit + 2 * class_id + 1)
                    if level
                    else slice(self.n_classes)
                )
                rows, groups = tiles[start // self.tile]
                rows_in_tile = slice(start - rows.start, end - rows.start)
                groups.append((level, units, rows_in_tile, target_indices[start:end]))
        return tiles

    def evaluate(
        self,
        hidden: np.ndarray,
        groups: list[_Choice],
        target_logits: np.ndarray,
        exp_sums: np.ndarray,
    ) -> None:
        """Fill `target_logits` and the softmax denominators `exp_sums`, by level and example."""
        for (level, _, rows, target_indices), logits in self._logits(hidden, groups):
            target_logits[level, rows] = self.room[target_indices]
            exp_sums[level, rows] = self.ones[: len(logits)].dot(
                np.exp2(logits, out=logits)
            )

    def pass_back(
        self, hidden: np.ndarray, groups: list[_Choice], grad_output_weights: np.ndarray
    ) -> np.ndarray:
        """Add to `grad_output_weights` and return the gradient with respect to `hidden`."""
        for (level, units, rows, target_indices), logits in self._logits(
            hidden, groups
        ):
            grad_logits = np.exp2(logits, out=logits)
            grad_weights = grad_output_weights[units]
            grad_logits *= np.reciprocal(self.ones[: len(grad_logits)].dot(grad_logits))
            self.room[target_indices] -= 1
            grad_weights += grad_logits @ hidden[rows]
            np.matmul(
                grad_logits.T, self.outputs[units], out=self.of_hidden[level, rows]
            )
        grad_hidden = self.of_hidden[0, : len(hidden)]
        grad_hidden += self.of_hidden[1, : len(hidden)]
        return grad_hidden

    def _logits(
        self, hidden: np.ndarray, groups: list[_Choice]
    ) -> Iterator[tuple[_Choice, np.ndarray]]:
        """Yield each softmax group with its logits.

        Logits have one column per example. If they could overflow, each column's maximum is
        subtracted for numerical stability. The next group overwrites the logits buffer.
        """
        scaled_hidden = np.matmul(
            self.to_bits, hidden.T, out=self.by_unit[:, : len(hidden)]
        )
        for group in groups:
            _, units, rows, target_indices = group
            weights = self.outputs[units]
            logits = self.room[: len(weights) * len(target_indices)].reshape(
                len(weights), -1
            )
            np.matmul(weights, scaled_hidden[:, rows], out=logits)
            if not self.is_safe:
                logits -= logits.max(axis=0)
            yield group, logits


def _tile_slices(start: int, end: int, size: int) -> list[slice]:
    return [
        slice(offset, min(offset + size, end)) for offset in range(start, end, size)
    ]


def _matmul_batch_size(n_weights: int) -> int:
    """Return the batch size for the small-matmul threshold, as a positive multiple of 16."""
    return max(_SMALL_MATMUL_THRESHOLD // n_weights // 16, 1) * 16


def _iter_batches(
    windows: np.ndarray, targets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each batch's example indices and windows, sorted by target."""
    for rows in _tile_slices(0, len(targets), _BATCH_SIZE):
        order = np.argsort(targets[rows], kind="stable")
        yield rows.start + order, windows[rows].take(order, axis=0)


def _aligned_empty(shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
    """Allocate an uninitialized, cache-line-aligned array so that rows span fewer cache lines."""
    buffer = np.empty(math.prod(shape) * dtype.itemsize + _CACHE_LINE_BYTES, np.uint8)
    return np.ndarray(shape, dtype, buffer, -buffer.ctypes.data % _CACHE_LINE_BYTES)


def _aligned_copy(values: np.ndarray) -> np.ndarray:
    copy = _aligned_empty(values.shape, values.dtype)
    copy[:] = values
    return copy
