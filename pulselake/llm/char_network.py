"""A small character-level convolutional neural network (CNN), implemented in NumPy.

Symbols pass through an embedding layer and a convolution. Activations are max-pooled per segment of
the input window, so the dense layers see both which patterns occur and their approximate position.
"""

from dataclasses import dataclass

import numpy as np

SYMBOLS = 256
SEGMENT = 16

_EMBEDDING = 12
_WIDTH = 5
_FILTERS = 40
_HIDDEN = 32
_BATCH = 64


@dataclass(frozen=True)
class CharNetwork:
    """A character-level CNN over symbol windows whose length is a multiple of ``SEGMENT``."""

    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(cls, window_size: int, seed: int = 0) -> "CharNetwork":
        """Initialise a network with random weights scaled by each layer's fan-in."""
        rng = np.random.default_rng(seed)
        shapes = {
            "filters": (_WIDTH * _EMBEDDING, _FILTERS),
            "hidden": (window_size // SEGMENT * _FILTERS, _HIDDEN),
            "output": (_HIDDEN, 1),
        }
        weights = {"embedding": rng.normal(0, 0.3, (SYMBOLS, _EMBEDDING))}
        for name, shape in shapes.items():
            weights[name] = rng.normal(0, shape[0] ** -0.5, shape)
            weights[f"{name}_bias"] = np.zeros(shape[1])
        return cls(
            {name: values.astype(np.float32) for name, values in weights.items()}
        )

    @classmethod
    def fit(
        cls,
        windows: np.ndarray,
        labels: np.ndarray,
        steps: int = 900,
        learning_rate: float = 0.01,
    ) -> "CharNetwork":
        """Minimise logistic loss with Adam, decaying the learning rate linearly to zero."""
        network = cls.untrained(windows.shape[1])
        rng = np.random.default_rng(0)
        moment1 = dict.fromkeys(network.weights, 0)
        moment2 = dict.fromkeys(network.weights, 0)
        for step in range(1, steps + 1):
            batch_idx = rng.integers(len(labels), size=_BATCH)
            step_size = (
                learning_rate
                * (1 - step / steps)
                * (1 - 0.999**step) ** 0.5
                / (1 - 0.9**step)
            )
            for name, gradient in network.gradients(
                windows[batch_idx], labels[batch_idx]
            ).items():
                moment1[name] = 0.9 * moment1[name] + 0.1 * gradient
                moment2[name] = 0.999 * moment2[name] + 0.001 * gradient**2
                network.weights[name] -= (
                    step_size * moment1[name] / (np.sqrt(moment2[name]) + 1e-8)
                )
        return network

    def logits(self, windows: np.ndarray) -> np.ndarray:
        """Return the log-odds for each window."""
        batches = np.array_split(windows, 1 + len(windows) // (4 * _BATCH))
        return np.concatenate([self._forward(batch)[-1] for batch in batches])[:, 0]

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Backpropagate the mean logistic loss and return the gradient for each weight array."""
        weights = self.weights
        symbols, patches, conv_out, pooled, hidden, logits = self._forward(windows)
        grad_output = ((1 + np.tanh(logits / 2)) / 2 - labels[:, None]) / len(labels)
        grad_hidden = grad_output @ weights["output"].T * (hidden > 0)
        grad_pooled = grad_hidden @ weights["hidden"].T * (pooled > 0)
        max_idx = conv_out.argmax(axis=1, keepdims=True)
        grad_conv = np.zeros_like(conv_out)
        np.put_along_axis(
            grad_conv, max_idx, grad_pooled.reshape(max_idx.shape), axis=1
        )
        grad_conv = grad_conv.reshape(-1, _FILTERS)
        grad_patches = (grad_conv @ weights["filters"].T).reshape(
            *windows.shape, _WIDTH, -1
        )
        grad_embedded = np.zeros((*symbols.shape, _EMBEDDING), grad_patches.dtype)
        for shift in range(_WIDTH):
            grad_embedded[:, shift : shift + windows.shape[1]] += grad_patches[
                :, :, shift
            ]
        columns = grad_embedded.reshape(-1, _EMBEDDING).T
        grad_by_symbol = [
            np.bincount(symbols.ravel(), column, SYMBOLS) for column in columns
        ]
        gradients = {"embedding": np.stack(grad_by_symbol, axis=1)}
        for name, inputs, deltas in [
            ("filters", patches, grad_conv),
            ("hidden", pooled, grad_hidden),
            ("output", hidden, grad_output),
        ]:
            gradients |= {name: inputs.T @ deltas, f"{name}_bias": deltas.sum(axis=0)}
        return gradients

    def _forward(self, windows: np.ndarray) -> tuple[np.ndarray, ...]:
        """Run the forward pass and return each layer's values, from padded symbols to logits."""
        weights = self.weights
        symbols = np.pad(windows.astype(np.int64), ((0, 0), (_WIDTH // 2, _WIDTH // 2)))
        embedded = weights["embedding"].take(symbols, axis=0).reshape(len(windows), -1)
        patches = np.lib.stride_tricks.sliding_window_view(
            embedded, _WIDTH * _EMBEDDING, axis=1
        )
        patches = patches[:, ::_EMBEDDING].reshape(-1, _WIDTH * _EMBEDDING)
        conv_out = (patches @ weights["filters"]).reshape(-1, SEGMENT, _FILTERS)
        pooled = np.maximum(conv_out.max(axis=1) + weights["filters_bias"], 0)
        pooled = pooled.reshape(len(windows), -1)
        hidden = np.maximum(pooled @ weights["hidden"] + weights["hidden_bias"], 0)
        logits = hidden @ weights["output"] + weights["output_bias"]
        return symbols, patches, conv_out, pooled, hidden, logits
