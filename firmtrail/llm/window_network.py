"""A small neural network that predicts a masked token from its left and right context.

Each window position has an embedding table. The hidden layer is the tanh of the summed embeddings,
with its last unit fixed at 1 to act as the output bias. The output is a two-level hierarchical
softmax (Goodman, 2001): first the token's group, then its index within the group.

All parameters are rows of one matrix, which lets Spark average them with a plain aggregate.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pandas as pd

from firmtrail.llm.batches import lengths_to_offsets, offsets_to_row_indices

LEARNING_RATE = 0.2
# Initial sum of squared gradients for Adagrad, which keeps its first steps small.
INITIAL_ACCUMULATOR = 16.0


class ForwardPass(NamedTuple):
    """Activations for a batch sorted by group. Probabilities have one column per example."""

    hidden: np.ndarray
    of_group: np.ndarray
    in_group: np.ndarray
    group_examples: list[slice]


@dataclass(frozen=True)
class WindowNetwork:
    """A model with vocabulary size `branching` squared and `reach` context tokens on each side."""

    reach: int
    branching: int
    weights: np.ndarray

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, reach: int, n_hidden: int
    ) -> WindowNetwork:
        """Initialize a network to predict unigram `counts`, a square matrix with a row per group."""
        n_rows = 2 * reach * (counts.size + 1) + len(counts) + counts.size
        network = cls(reach, len(counts), np.zeros((n_rows, n_hidden), np.float32))
        _, group_weights, member_weights = network._layers(network.weights)
        rng = np.random.default_rng(0)
        for layer, freqs in (
            (group_weights, counts.sum(axis=1)),
            (member_weights, counts),
        ):
            layer[:] = rng.normal(scale=0.1, size=layer.shape)
            layer[..., -1] = np.log(
                (freqs + 1e-3) / (freqs + 1e-3).max(axis=-1, keepdims=True)
            )
        return network

    def windows(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return context embedding indices, one column per token, padded at text boundaries."""
        pad_id = self.branching**2
        positions = (
            np.arange(len(tokens)) + (offsets_to_row_indices(offsets) + 1) * self.reach
        )
        padded = np.full(len(tokens) + len(offsets) * self.reach, pad_id, np.int32)
        padded[positions] = tokens
        shifts = [shift for shift in range(-self.reach, self.reach + 1) if shift]
        return np.stack(
            [
                padded[positions + shift] + n * (pad_id + 1)
                for n, shift in enumerate(shifts)
            ]
        )

    def log_probabilities(
        self, windows: np.ndarray, tokens: np.ndarray, batch_size: int = 4096
    ) -> np.ndarray:
        """Return the natural log of each token's probability given its context window."""
        probs = np.empty(len(tokens))
        for batch in self._batches(np.arange(len(tokens)), tokens, batch_size):
            group, member = np.divmod(tokens[batch], self.branching)
            activations = self._forward(windows.take(batch, axis=1), group)
            example_idx = np.arange(len(batch))
            probs[batch] = activations.of_group[group, example_idx]
            probs[batch] *= activations.in_group[member, example_idx]
        return np.log(probs)

    def train(
        self,
        windows: np.ndarray,
        tokens: np.ndarray,
        accumulator: np.ndarray,
        batch_size: int,
    ) -> None:
        """Run one shuffled Adagrad epoch in place. `accumulator` sums the squared gradients.

        Each step updates only the embeddings in its windows, since the others have zero gradient.
        """
        shuffled = np.random.default_rng(0).permutation(len(tokens))
        output_rows = np.arange(len(self._layers(self.weights)[0]), len(self.weights))
        for batch in self._batches(shuffled, tokens, batch_size):
            local_idx, embedding_rows = pd.factorize(
                windows.take(batch, axis=1).ravel()
            )
            rows = np.concatenate([embedding_rows, output_rows])
            subnetwork = replace(self, weights=self.weights.take(rows, axis=0))
            gradient = subnetwork.gradient(
                local_idx.reshape(len(windows), -1), tokens[batch]
            )
            sum_squares = accumulator.take(rows, axis=0) + np.square(gradient)
            _put_rows(accumulator, rows, sum_squares)
            sum_squares += INITIAL_ACCUMULATOR
            gradient *= LEARNING_RATE
            gradient /= np.sqrt(sum_squares, out=sum_squares)
            _put_rows(
                self.weights,
                rows,
                np.subtract(subnetwork.weights, gradient, out=gradient),
            )

    def gradient(self, windows: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return the gradient of the summed negative log-likelihood of tokens sorted by group."""
        group, member = np.divmod(tokens, self.branching)
        hidden, group_error, member_error, group_examples = self._forward(
            windows, group
        )
        group_error[group, np.arange(len(tokens))] -= 1
        member_error[member, np.arange(len(tokens))] -= 1

        gradient = np.empty_like(self.weights)
        grad_embeddings, grad_groups, grad_members = self._layers(gradient)
        _, group_weights, member_weights = self._layers(self.weights)
        grad_groups[:] = group_error @ hidden
        grad_hidden = group_error.T @ group_weights
        for n, examples in enumerate(group_examples):
            grad_members[n] = member_error[:, examples] @ hidden[examples]
            grad_hidden[examples] += member_error[:, examples].T @ member_weights[n]
        grad_preactivation = (grad_hidden * (1 - np.square(hidden))).T.astype(
            float, order="C"
        )
        rows = windows.ravel().astype(np.intp)
        for unit, grad_unit in enumerate(grad_preactivation):
            grad_tiled = np.tile(grad_unit, len(windows))
            grad_embeddings[:, unit] = np.bincount(
                rows, grad_tiled, len(grad_embeddings)
            )
        return gradient

    def _batches(
        self, examples: np.ndarray, tokens: np.ndarray, size: int
    ) -> list[np.ndarray]:
        group = (tokens // self.branching).astype(np.int16)
        batches = [
            examples[start : start + size] for start in range(0, len(examples), size)
        ]
        return [batch[np.argsort(group[batch], kind="stable")] for batch in batches]

    def _forward(self, windows: np.ndarray, group: np.ndarray) -> ForwardPass:
        embeddings, group_weights, member_weights = self._layers(self.weights)
        hidden = np.tanh(embeddings.take(windows, axis=0).sum(axis=0))
        hidden[:, -1] = 1
        starts = lengths_to_offsets(
            np.bincount(group, minlength=self.branching)
        ).tolist()
        group_examples = list(map(slice, starts, starts[1:]))
        member_logits = np.empty((self.branching, len(group)), hidden.dtype)
        for weights, examples in zip(member_weights, group_examples):
            np.matmul(weights, hidden[examples].T, out=member_logits[:, examples])
        return ForwardPass(
            hidden,
            _softmax(group_weights @ hidden.T),
            _softmax(member_logits),
            group_examples,
        )

    def _layers(self, matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return views of the embeddings, the group weights and the per-group member weights."""
        n = self.branching
        return (
            matrix[: -n * n - n],
            matrix[-n * n - n : -n * n],
            matrix[-n * n :].reshape(n, n, -1),
        )


def _put_rows(matrix: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Equivalent to `matrix[rows] = values`, but faster because each row is copied as one item."""
    row_dtype = np.dtype((np.void, matrix.strides[0]))
    matrix.view(row_dtype).put(rows, values.view(row_dtype))


def _softmax(logits: np.ndarray) -> np.ndarray:
    """Apply a column-wise softmax in place. Logits are clipped to keep probabilities above zero."""
    logits -= logits.max(axis=0)
    np.exp(np.maximum(logits, -60, out=logits), out=logits)
    logits *= 1 / logits.sum(axis=0)
    return logits
