"""A small neural network that predicts the class of a masked word from its context window.

The context embeddings feed a single tanh layer. The output is a two-level hierarchical softmax
over a square grid of classes (row, then column), so 1,024 classes need only 64 logits.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tapetone.llm import arrays

_MINIBATCH_SIZE = 1024
_MAX_LOGIT = np.float32(60)


class _Layers(NamedTuple):
    embeddings: np.ndarray
    hidden: np.ndarray
    output: np.ndarray
    row_bias: np.ndarray
    column_bias: np.ndarray


@dataclass(frozen=True)
class WindowNetwork:
    """The network architecture. Weights are a flat vector so they can be averaged across tasks."""

    reach: int = 2
    side: int = 32
    embedding: int = 12
    hidden: int = 32
    learning_rate: float = 0.05

    @property
    def classes(self) -> int:
        return self.side**2

    def initial_weights(self, class_counts: np.ndarray, seed: int) -> np.ndarray:
        """Return initial weights that predict the class frequencies regardless of context."""
        weights = np.zeros(sum(map(math.prod, self._shapes)), np.float32)
        layers = self._layers(weights)
        rng = np.random.default_rng(seed)
        layers.embeddings[:] = rng.normal(0, 0.3, layers.embeddings.shape)
        layers.hidden[:] = rng.normal(
            0, len(layers.hidden) ** -0.5, layers.hidden.shape
        )
        grid = class_counts.reshape(self.side, self.side) + 1.0
        layers.row_bias[:] = np.log(grid.sum(axis=1) / grid.sum())
        layers.column_bias[:] = np.log(grid / grid.sum(axis=1, keepdims=True))
        return weights

    def contexts(self, classes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return each word's neighbouring classes, using a padding class at text boundaries."""
        positions = np.arange(len(classes)) + self.reach * (arrays.owners(bounds) + 1)
        padded = np.full(
            len(classes) + self.reach * len(bounds), self.classes, np.int32
        )
        padded[positions] = classes
        offsets = (offset for offset in range(-self.reach, self.reach + 1) if offset)
        return np.stack([padded[positions + offset] for offset in offsets], axis=1)

    def log_probabilities(
        self, weights: np.ndarray, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log-probability of each target class given its context."""
        layers = self._layers(weights)
        result = np.empty(len(targets))
        for start in range(0, len(targets), _MINIBATCH_SIZE):
            batch = slice(start, start + _MINIBATCH_SIZE)
            *_, exp_logits, normalizers, target_indices = self._forward(
                layers, contexts[batch], targets[batch]
            )
            log_probs = np.log(exp_logits.take(target_indices) / normalizers)
            result[batch] = log_probs[0] + log_probs[1]
        return result

    def train(
        self,
        weights: np.ndarray,
        squared_grads: np.ndarray,
        contexts: np.ndarray,
        targets: np.ndarray,
    ) -> None:
        """Run one shuffled AdaGrad epoch, updating ``weights`` and ``squared_grads`` in place."""
        order = np.random.default_rng(len(targets)).permutation(len(targets))
        for start in range(0, len(order), _MINIBATCH_SIZE):
            batch = order[start : start + _MINIBATCH_SIZE]
            grads = self.gradient(weights, contexts.take(batch, axis=0), targets[batch])
            squared_grads += grads * grads
            weights -= self.learning_rate * grads / np.sqrt(squared_grads + 1)

    def gradient(
        self, weights: np.ndarray, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the summed negative log-likelihood."""
        layers = self._layers(weights)
        inputs, hidden, logit_grads, normalizers, target_indices = self._forward(
            layers, contexts, targets
        )
        logit_grads /= normalizers[:, :, None]
        logit_grads.reshape(-1)[target_indices] -= 1
        hidden_grads = (
            logit_grads[0] @ layers.output[0].T + logit_grads[1] @ layers.output[1].T
        )
        hidden_grads *= 1 - hidden * hidden
        input_grads = (hidden_grads @ layers.hidden.T).reshape(-1, self.embedding)
        context_ids = contexts.ravel().astype(np.intp)

        result = np.empty_like(weights)
        grads = self._layers(result)
        for dimension, values in enumerate(input_grads.T):
            grads.embeddings[:, dimension] = np.bincount(
                context_ids, values, self.classes + 1
            )
        grads.hidden[:] = inputs.T @ hidden_grads
        grads.output[:] = hidden.T @ logit_grads
        row_one_hot = np.eye(self.side, dtype=weights.dtype).take(
            targets // self.side, axis=0
        )
        grads_by_row = row_one_hot.T @ logit_grads
        grads.row_bias[:] = grads_by_row[0].sum(axis=0)
        grads.column_bias[:] = grads_by_row[1]
        return result

    def _forward(
        self, layers: _Layers, contexts: np.ndarray, targets: np.ndarray
    ) -> tuple:
        """Return activations, exponentiated logits, softmax normalizers and flat target indices."""
        rows, columns = np.divmod(targets, self.side)
        inputs = layers.embeddings.take(contexts, axis=0).reshape(len(targets), -1)
        hidden = np.tanh(inputs @ layers.hidden)
        logits = hidden @ layers.output
        logits[0] += layers.row_bias
        logits[1] += layers.column_bias.take(rows, axis=0)
        exp_logits = np.exp(
            logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=logits), out=logits
        )
        target_indices = np.arange(0, exp_logits.size, self.side).reshape(2, -1) + [
            rows,
            columns,
        ]
        return (
            inputs,
            hidden,
            exp_logits,
            exp_logits @ np.ones(self.side, exp_logits.dtype),
            target_indices,
        )

    @property
    def _shapes(self) -> list[tuple[int, ...]]:
        return [
            (self.classes + 1, self.embedding),
            (2 * self.reach * self.embedding, self.hidden),
            (2, self.hidden, self.side),
            (self.side,),
            (self.side, self.side),
        ]

    def _layers(self, weights: np.ndarray) -> _Layers:
        views, start = [], 0
        for shape in self._shapes:
            views.append(weights[start : start + math.prod(shape)].reshape(shape))
            start += math.prod(shape)
        return _Layers(*views)
