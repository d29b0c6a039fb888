"""A convolutional network that classifies byte windows (based on Kim, 2014).

The network consists of a byte embedding, convolution filters of several widths, global max pooling
and a softmax output layer.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

FILTER_WIDTHS = (2, 3, 5)
_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_FILTERS_PER_WIDTH = 16
_EMBEDDING_SIZE = 8

_WINDOWS_PER_BATCH = 64
_LEARNING_RATE = 0.02


class ByteNetwork:
    """Byte-level CNN. Filters are zero-padded to equal width so one matmul applies them all."""

    def __init__(self, classes: int, seed: int = 0):
        self._random = np.random.default_rng(seed)
        widths = np.repeat(FILTER_WIDTHS, _FILTERS_PER_WIDTH)
        self._in_filter = (
            np.arange(_MAX_FILTER_WIDTH).repeat(_EMBEDDING_SIZE)[:, None] < widths
        )
        self.weights = {
            "embedding": self._drawn(0.5, 256, _EMBEDDING_SIZE),
            "filters": self._drawn(0.2, *self._in_filter.shape) * self._in_filter,
            "filter_bias": np.zeros(len(widths), np.float32),
            "output": self._drawn(0.1, len(widths), classes),
            "output_bias": np.zeros(classes, np.float32),
        }

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return one row of class probabilities per byte window."""
        pooled = [
            self._convolve(windows[start : start + _WINDOWS_PER_BATCH])[1].max(axis=0)
            for start in range(0, len(windows), _WINDOWS_PER_BATCH)
        ]
        return self._classify(np.concatenate(pooled))[1]

    def train(self, windows: np.ndarray, classes: np.ndarray, steps: int) -> None:
        """Minimize cross-entropy on random mini-batches with Adam and linear learning rate decay."""
        moment1 = dict.fromkeys(self.weights, 0.0)
        moment2 = dict.fromkeys(self.weights, 0.0)
        for step in range(1, steps + 1):
            batch = self._random.integers(len(windows), size=_WINDOWS_PER_BATCH)
            learning_rate = _LEARNING_RATE * (1 - (step - 1) / steps)
            for name, gradient in self.gradients(
                windows[batch], classes[batch]
            ).items():
                moment1[name] = 0.9 * moment1[name] + 0.1 * gradient
                moment2[name] = 0.999 * moment2[name] + 0.001 * gradient**2
                denominator = np.sqrt(moment2[name] / (1 - 0.999**step)) + 1e-8
                self.weights[name] -= (
                    learning_rate * moment1[name] / (1 - 0.9**step) / denominator
                )

    def gradients(
        self, windows: np.ndarray, classes: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean cross-entropy loss with respect to each weight array."""
        patches, conv_out = self._convolve(windows)
        features, d_logits = self._classify(conv_out.max(axis=0))
        d_logits[np.arange(len(windows)), classes] -= 1
        d_logits /= len(windows)

        d_pooled = (d_logits @ self.weights["output"].T) * (features > 0)
        d_conv_out = np.zeros_like(conv_out)
        np.put_along_axis(
            d_conv_out, conv_out.argmax(axis=0)[None], d_pooled[None], axis=0
        )
        d_patches = (d_conv_out @ self.weights["filters"].T).reshape(
            -1, _EMBEDDING_SIZE
        )
        patch_bytes = (
            sliding_window_view(windows, _MAX_FILTER_WIDTH, axis=1)
            .swapaxes(0, 1)
            .ravel()
        )
        return {
            "embedding": np.stack(
                [np.bincount(patch_bytes, grad, 256) for grad in d_patches.T], axis=1
            ),
            "filters": (patches.mT @ d_conv_out).sum(axis=0) * self._in_filter,
            "filter_bias": d_pooled.sum(axis=0),
            "output": features.T @ d_logits,
            "output_bias": d_logits.sum(axis=0),
        }

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded patches and convolution outputs, indexed by position and window."""
        embedded = (
            self.weights["embedding"].take(windows, axis=0).reshape(len(windows), -1)
        )
        views = sliding_window_view(
            embedded, _MAX_FILTER_WIDTH * _EMBEDDING_SIZE, axis=1
        )
        patches = np.ascontiguousarray(views[:, ::_EMBEDDING_SIZE].swapaxes(0, 1))
        # One small matmul per position stays single-threaded, avoiding contention on a busy host.
        return patches, patches @ self.weights["filters"]

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.weights["filter_bias"], 0)
        logits = features @ self.weights["output"] + self.weights["output_bias"]
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def _drawn(self, std: float, *shape: int) -> np.ndarray:
        return self._random.normal(0, std, shape).astype(np.float32)
