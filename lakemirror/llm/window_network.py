"""A small neural network that predicts a masked token's class from its left and right context."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from lakemirror.llm.words import RaggedArray, pad_rows

# Batch size warmup: start with small batches, which are the most sample-efficient, then ramp up.
_FIRST_BATCH_TOKENS = 96
_BATCH_TOKENS = 1024
_BATCH_GROWTH = 1.003
# Each embedding appears in few of a batch's windows, so embeddings use a higher learning rate.
_EMBEDDING_SCALE = 32
# Clipping keeps the weights finite on degenerate text, such as a few words repeated endlessly.
_MAX_WEIGHT = 10.0


@dataclass(frozen=True)
class NetworkConfig:
    """Network dimensions: ``inputs`` is the vocabulary size, ``reach`` the context per side."""

    inputs: int
    classes: int
    reach: int
    embedding: int
    hidden: int

    @property
    def layers(self) -> list[tuple[int, int]]:
        """Shapes of the embeddings (with a padding row) and both layers' weights and biases."""
        return [
            (self.inputs + 1, self.embedding),
            (self.hidden, 2 * self.reach * self.embedding),
            (self.hidden, 1),
            (self.classes, self.hidden),
            (self.classes, 1),
        ]


class WindowNetwork:
    """Embedding, ReLU and softmax layers whose parameters are views of the flat ``weights``."""

    def __init__(self, config: NetworkConfig, weights: np.ndarray) -> None:
        self.shape = config
        self.weights = weights.astype(np.float32)
        ends = np.cumsum([math.prod(layer) for layer in config.layers])
        layers = map(np.reshape, np.split(self.weights, ends[:-1]), config.layers)
        (
            self._embeddings,
            self._inner,
            self._inner_bias,
            self._outer,
            self._outer_bias,
        ) = layers
        self._batch_tokens = float(_FIRST_BATCH_TOKENS)

    @classmethod
    def untrained(
        cls, config: NetworkConfig, class_counts: np.ndarray
    ) -> WindowNetwork:
        """Initialise a network that predicts roughly the class priors for any input."""
        num_weights = sum(math.prod(layer) for layer in config.layers)
        network = cls(
            config, np.random.RandomState(0).normal(scale=0.15, size=num_weights)
        )
        network._outer_bias[:, 0] = np.log(class_counts / class_counts.sum())
        return network

    def log_probabilities(self, inputs: RaggedArray, labels: np.ndarray) -> np.ndarray:
        """Return the log-probability of each token's label, given only its context."""
        padded, positions = pad_rows(inputs, self.shape.reach, self.shape.inputs)
        probs = np.empty(len(positions))
        for start in range(0, len(positions), _BATCH_TOKENS):
            batch = slice(start, start + _BATCH_TOKENS)
            *_, scores = self._forward(self._windows(padded, positions[batch]))
            probs[batch] = scores[
                labels[batch], np.arange(scores.shape[1])
            ] / scores.sum(0)
        return np.log(np.maximum(probs, np.finfo(np.float32).tiny))

    def learn(self, inputs: RaggedArray, labels: np.ndarray, rate: float) -> None:
        """Run one epoch of mini-batch SGD, masking each token once in shuffled order."""
        padded, positions = pad_rows(inputs, self.shape.reach, self.shape.inputs)
        order = np.random.default_rng(len(positions)).permutation(len(positions))
        while len(order):
            batch_size = int(self._batch_tokens)
            batch = order[:batch_size]
            order = order[batch_size:]
            self._descend(
                self._windows(padded, positions[batch]),
                labels[batch],
                rate / batch_size,
            )
            self._batch_tokens = min(self._batch_tokens * _BATCH_GROWTH, _BATCH_TOKENS)

    def _windows(self, padded: np.ndarray, positions: np.ndarray) -> np.ndarray:
        distances = np.arange(1, self.shape.reach + 1)
        return padded.take(positions[:, None] + np.concatenate([-distances, distances]))

    def _forward(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the embedded windows, hidden activations and unnormalised class probabilities.

        The last two have one column per window.
        """
        embedded = self._embeddings.take(windows, axis=0).reshape(len(windows), -1)
        hidden = self._inner @ embedded.T
        hidden += self._inner_bias
        hidden *= hidden > 0
        logits = self._outer @ hidden
        logits += self._outer_bias
        logits -= logits.max(0)
        return embedded, hidden, np.exp(logits, out=logits)

    def _descend(
        self, windows: np.ndarray, labels: np.ndarray, step_size: float
    ) -> None:
        embedded, hidden, output_grad = self._forward(windows)
        output_grad *= step_size / output_grad.sum(0)
        output_grad[labels, np.arange(len(labels))] -= step_size
        hidden_grad = self._outer.T @ output_grad
        hidden_grad *= hidden > 0
        embedding_updates = hidden_grad.T @ (self._inner * -_EMBEDDING_SCALE)

        self._outer -= output_grad @ hidden.T
        self._outer_bias -= output_grad.sum(1, keepdims=True)
        self._inner -= hidden_grad @ embedded
        self._inner_bias -= hidden_grad.sum(1, keepdims=True)
        indices = windows.reshape(-1, 1) * self.shape.embedding + np.arange(
            self.shape.embedding
        )
        np.add.at(
            self._embeddings.reshape(-1),
            indices.reshape(-1),
            embedding_updates.reshape(-1),
        )
        self.weights.clip(-_MAX_WEIGHT, _MAX_WEIGHT, out=self.weights)
