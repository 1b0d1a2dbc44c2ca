"""A small neural network that predicts a masked word from its context window.

The embeddings of the context words feed one ``tanh`` hidden layer. A two-level hierarchical softmax
predicts the word's class and then its index within the class, which gives exact probabilities at a
cost of about twice the square root of the vocabulary size (Goodman, 2001).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

# Logits are clipped to this magnitude so that their exponentials fit in float32.
_MAX_SCORE = 60.0


@dataclass(frozen=True)
class NetworkShape:
    """Id ``i`` is word ``i // classes`` of class ``i % classes``; id 0 marks the text boundary."""

    radius: int = 2
    embedding: int = 16
    hidden: int = 32
    classes: int = 64
    class_size: int = 128

    @property
    def ids(self) -> int:
        return self.classes * self.class_size

    @property
    def steps(self) -> list[int]:
        """Offsets of the context words relative to the masked word."""
        return [offset for offset in range(-self.radius, self.radius + 1) if offset]

    @property
    def layers(self) -> list[tuple[int, ...]]:
        return [
            (self.ids, self.embedding),
            (2 * self.radius * self.embedding, self.hidden),
            (self.hidden, self.classes),
            (self.classes, self.hidden, self.class_size),
        ]


class WindowNetwork:
    """Layers stored as views of a flat weight vector. Hidden unit 0 is the bias unit, fixed at 1."""

    def __init__(self, shape: NetworkShape, weights: np.ndarray | None = None) -> None:
        layer_ends = np.cumsum([math.prod(layer_shape) for layer_shape in shape.layers])
        self.shape = shape
        self.weights = (
            np.zeros(layer_ends[-1], np.float32) if weights is None else weights
        )
        self.embeddings, self.to_hidden, self.to_class, self.to_word = map(
            np.reshape, np.split(self.weights, layer_ends[:-1]), shape.layers
        )

    @classmethod
    def initial(cls, shape: NetworkShape, counts: np.ndarray) -> WindowNetwork:
        """Create a network that predicts the smoothed unigram distribution, regardless of context."""
        network = cls(shape)
        rng = np.random.default_rng(0)
        network.embeddings[:] = rng.normal(0, 0.3, network.embeddings.shape)
        std = len(network.to_hidden) ** -0.5
        network.to_hidden[:] = rng.normal(0, std, network.to_hidden.shape)
        counts_by_class = (counts + 0.5).reshape(shape.class_size, shape.classes).T
        network.to_class[0] = np.log(
            counts_by_class.sum(axis=1) / counts_by_class.sum()
        )
        network.to_word[:, 0] = np.log(
            counts_by_class / counts_by_class.sum(axis=1, keepdims=True)
        )
        return network

    def log_probabilities(self, windows: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the log-probability of each target word given its row of ``windows``."""
        return _ForwardPass(self, windows, targets).log_probabilities()

    def gradient(self, windows: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the gradient of the summed negative log-likelihood, laid out like ``weights``."""
        return _ForwardPass(self, windows, targets).gradient()


class _Softmax:
    """Row-wise softmax over logits, with one target index per row."""

    def __init__(self, logits: np.ndarray, targets: np.ndarray) -> None:
        self._odds = np.exp(
            np.clip(logits, -_MAX_SCORE, _MAX_SCORE, out=logits), out=logits
        )
        self._totals = self._odds @ np.ones(logits.shape[1], logits.dtype)
        self._chosen = np.arange(len(targets)), targets

    def log_probabilities(self) -> np.ndarray:
        return np.log(self._odds[self._chosen]) - np.log(self._totals)

    def errors(self) -> np.ndarray:
        errors = self._odds / self._totals[:, None]
        errors[self._chosen] -= 1
        return errors


class _ForwardPass:
    """The forward pass for one batch, with rows sorted by target class."""

    def __init__(
        self, network: WindowNetwork, windows: np.ndarray, targets: np.ndarray
    ) -> None:
        shape = network.shape
        word_indices, classes = np.divmod(targets, shape.classes)
        self._network = network
        self._order = np.argsort(classes.astype(np.uint16), kind="stable")
        class_offsets = np.searchsorted(
            classes[self._order], np.arange(shape.classes + 1)
        )
        self._class_rows = [
            slice(*bounds) for bounds in pairwise(class_offsets.tolist())
        ]

        self._windows = windows.take(self._order, axis=0)
        self._inputs = network.embeddings.take(self._windows, axis=0).reshape(
            len(targets), -1
        )
        self._hidden = np.tanh(self._inputs @ network.to_hidden)
        self._hidden[:, 0] = 1
        word_logits = np.empty((len(targets), shape.class_size), network.weights.dtype)
        for rows, layer in zip(self._class_rows, network.to_word):
            np.matmul(self._hidden[rows], layer, out=word_logits[rows])
        self._class = _Softmax(self._hidden @ network.to_class, classes[self._order])
        self._word = _Softmax(word_logits, word_indices[self._order])

    def log_probabilities(self) -> np.ndarray:
        log_probs = np.empty(len(self._order))
        log_probs[self._order] = (
            self._class.log_probabilities() + self._word.log_probabilities()
        )
        return log_probs

    def gradient(self) -> np.ndarray:
        network = self._network
        embedding_dim = self._network.shape.embedding
        grads = WindowNetwork(network.shape, np.zeros_like(network.weights))
        class_errors = self._class.errors()
        word_errors = self._word.errors()
        grads.to_class[:] = self._hidden.T @ class_errors
        hidden_grad = class_errors @ network.to_class.T
        for class_id, rows in enumerate(self._class_rows):
            grads.to_word[class_id] = self._hidden[rows].T @ word_errors[rows]
            hidden_grad[rows] += word_errors[rows] @ network.to_word[class_id].T
        hidden_grad *= 1 - self._hidden**2
        grads.to_hidden[:] = self._inputs.T @ hidden_grad
        flat_indices = self._windows.astype(np.int64)[
            :, :, None
        ] * embedding_dim + np.arange(embedding_dim)
        input_grad = hidden_grad @ network.to_hidden.T
        np.add.at(grads.embeddings.ravel(), flat_indices.ravel(), input_grad.ravel())
        return grads.weights
