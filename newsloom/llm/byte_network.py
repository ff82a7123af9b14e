"""A convolutional network over fixed-length windows of bytes.

Bytes are embedded, convolved with filters of several widths and max-pooled over the window, then a softmax layer
produces class probabilities. All filters are stored as columns of one matrix, with the narrower ones zero-padded, so
convolving a batch of windows takes a single matrix multiplication.
"""

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from newsloom.llm.optimizer import Adam

EMBEDDING_SIZE = 8

# Windows per matrix multiplication, small enough for the activations to stay in the CPU cache.
BATCH_WINDOWS = 32


class ByteNetwork:
    def __init__(
        self,
        n_classes: int,
        widths: Sequence[int],
        filters_per_width: int,
        seed: int = 0,
    ):
        self._random = np.random.default_rng(seed)
        self._reach = max(widths)
        fan_ins = np.repeat(widths, filters_per_width) * EMBEDDING_SIZE
        self._in_filter = np.arange(self._reach * EMBEDDING_SIZE)[:, None] < fan_ins

        self.embedding = self._noise(1.0, 256, EMBEDDING_SIZE)
        self.filters = self._noise(
            self._in_filter / np.sqrt(fan_ins), *self._in_filter.shape
        )
        self.filter_bias = np.full(len(fan_ins), -1, np.float32)
        self.weights = self._noise(0.01, len(fan_ins), n_classes)
        self.class_bias = np.zeros(n_classes, np.float32)

    @property
    def parameters(self) -> list[np.ndarray]:
        return [
            self.embedding,
            self.filters,
            self.filter_bias,
            self.weights,
            self.class_bias,
        ]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Predict class probabilities for each row of a byte matrix."""
        batches = (
            windows[start : start + BATCH_WINDOWS]
            for start in range(0, len(windows), BATCH_WINDOWS)
        )
        return self._classify(
            np.concatenate([self._convolve(batch)[1].max(axis=0) for batch in batches])
        )[1]

    def fit(
        self,
        windows: np.ndarray,
        labels: np.ndarray,
        steps: int,
        batch_size: int,
        learning_rate: float,
    ) -> None:
        """Minimize cross-entropy on random mini-batches, decaying the learning rate linearly to zero."""
        optimizer = Adam(self.parameters)
        for step in range(steps):
            indices = self._random.integers(len(windows), size=batch_size)
            optimizer.step(
                self.gradients(windows[indices], labels[indices]),
                learning_rate * (1 - step / steps),
            )

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradient of the mean cross-entropy with respect to each of the ``parameters``.

        Gradients flow only through the positions selected by max pooling.
        """
        rows = np.arange(len(windows))[:, None]
        patches, activations = self._convolve(windows)
        max_positions = activations.argmax(axis=0)
        features, grad_logits = self._classify(activations.max(axis=0))
        grad_logits[rows[:, 0], labels] -= 1
        grad_logits /= len(windows)

        grad_pooled = (grad_logits @ self.weights.T) * (features > 0)
        grad_filters = (
            np.einsum("wf,wfk->kf", grad_pooled, patches[max_positions, rows])
            * self._in_filter
        )
        selected_bytes = sliding_window_view(windows, self._reach, axis=1)[
            rows, max_positions
        ].astype(np.intp)
        flat_indices = selected_bytes[..., None] * EMBEDDING_SIZE + np.arange(
            EMBEDDING_SIZE
        )
        grad_embedding = np.bincount(
            flat_indices.ravel(),
            (grad_pooled[..., None] * self.filters.T).ravel(),
            self.embedding.size,
        )
        return [
            grad_embedding.reshape(self.embedding.shape),
            grad_filters,
            grad_pooled.sum(axis=0),
            features.T @ grad_logits,
            grad_logits.sum(axis=0),
        ]

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded input patches and the filter activations, both indexed by position and then window."""
        embedded = self.embedding.take(windows, axis=0).reshape(len(windows), -1)
        patches = sliding_window_view(embedded, len(self.filters), axis=1)[
            :, ::EMBEDDING_SIZE
        ]
        patches = np.ascontiguousarray(patches.swapaxes(0, 1))
        return patches, (patches.reshape(-1, len(self.filters)) @ self.filters).reshape(
            *patches.shape[:2], -1
        )

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.filter_bias, 0)
        logits = features @ self.weights + self.class_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def _noise(self, scale: float | np.ndarray, *shape: int) -> np.ndarray:
        return (self._random.standard_normal(shape) * scale).astype(np.float32)
