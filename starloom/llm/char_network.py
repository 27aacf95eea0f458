"""A small character-level convolutional classifier, with Platt scaling for calibration."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

SYMBOLS = 128
EMBEDDING = 8
KERNEL = 5
FILTERS = 32
HIDDEN = 24
BATCH_SIZE = 64
LEARNING_RATE = 0.01

# Adam optimiser hyperparameters: beta1, beta2 and epsilon.
MOMENTUM = 0.9
SCALE_MOMENTUM = 0.999
EPSILON = 1e-8


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class CharNetwork:
    """A CNN with an embedding, a convolution, max pooling per zone, and one hidden layer.

    The input is a matrix of character codes below `SYMBOLS`, where 0 is padding.
    """

    def __init__(self, zones: Sequence[slice], seed: int = 0):
        self._zones = zones
        self._random = np.random.default_rng(seed)

        def he_normal(fan_in: int, *output_dims: int) -> np.ndarray:
            return self._random.normal(0, np.sqrt(2 / fan_in), (fan_in, *output_dims))

        weights = {
            "embedding": 4 * he_normal(SYMBOLS, EMBEDDING),
            "filters": he_normal(EMBEDDING * KERNEL, FILTERS),
            "filter_bias": np.zeros(FILTERS),
            "hidden": he_normal(len(zones) * FILTERS, HIDDEN),
            "hidden_bias": np.zeros(HIDDEN),
            "output": he_normal(HIDDEN),
            "output_bias": np.zeros(1),
        }
        # Encode character classes in the initial embedding so they don't have to be learned.
        for axis, is_in_class in enumerate((str.islower, str.isupper, str.isdigit)):
            weights["embedding"][:, axis] = [
                2 * is_in_class(chr(code)) for code in range(SYMBOLS)
            ]
        self.weights = {
            name: values.astype(np.float32) for name, values in weights.items()
        }

    def logits(self, codes: np.ndarray) -> np.ndarray:
        logits = np.zeros(len(codes))
        for start in range(0, len(codes), BATCH_SIZE):
            batch = slice(start, start + BATCH_SIZE)
            logits[batch] = self._forward(codes[batch])[-1]
        return logits

    def fit(self, codes: np.ndarray, labels: np.ndarray, epochs: int) -> None:
        """Minimise the logistic loss with Adam, decaying the learning rate linearly to zero."""
        shuffles = (self._random.permutation(len(codes)) for _ in range(epochs))
        batches = [
            s[i : i + BATCH_SIZE]
            for s in shuffles
            for i in range(0, len(s), BATCH_SIZE)
        ]
        moment1 = dict.fromkeys(self.weights, 0.0)
        moment2 = dict.fromkeys(self.weights, 0.0)
        for step, batch in enumerate(batches, start=1):
            lr = LEARNING_RATE * (1 - (step - 1) / len(batches))
            lr *= (1 - SCALE_MOMENTUM**step) ** 0.5 / (1 - MOMENTUM**step)
            for name, gradient in self.gradients(codes[batch], labels[batch]).items():
                moment1[name] += (1 - MOMENTUM) * (gradient - moment1[name])
                moment2[name] += (1 - SCALE_MOMENTUM) * (gradient**2 - moment2[name])
                self.weights[name] -= (
                    lr * moment1[name] / (np.sqrt(moment2[name]) + EPSILON)
                )

    def gradients(self, codes: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Compute the gradients of the mean logistic loss by backpropagation."""
        w = self.weights
        patches, max_indices, pooled, hidden, logits = self._forward(codes)
        d_logits = ((sigmoid(logits) - labels) / len(codes)).astype(logits.dtype)
        d_hidden = np.outer(d_logits, w["output"]) * (hidden > 0)
        d_pooled = d_hidden @ w["hidden"].T * (pooled > 0)
        d_maps = np.zeros((*codes.shape, FILTERS), logits.dtype)
        np.put_along_axis(
            d_maps, max_indices, d_pooled.reshape(max_indices.shape), axis=1
        )
        d_maps = d_maps.reshape(-1, FILTERS)
        d_patches = (d_maps @ w["filters"].T).reshape(-1, EMBEDDING)
        symbols = _conv_windows(codes).ravel()
        return {
            "embedding": np.column_stack(
                [np.bincount(symbols, d, SYMBOLS) for d in d_patches.T]
            ),
            "filters": patches.T @ d_maps,
            "filter_bias": d_pooled.reshape(-1, FILTERS).sum(axis=0),
            "hidden": pooled.T @ d_hidden,
            "hidden_bias": d_hidden.sum(axis=0),
            "output": hidden.T @ d_logits,
            "output_bias": d_logits.sum(keepdims=True),
        }

    def _forward(self, codes: np.ndarray) -> tuple[np.ndarray, ...]:
        w = self.weights
        patches = (
            w["embedding"].take(_conv_windows(codes), axis=0).reshape(codes.size, -1)
        )
        maps = (patches @ w["filters"]).reshape(*codes.shape, FILTERS)
        max_indices = np.stack(
            [z.start + maps[:, z].argmax(axis=1) for z in self._zones], axis=1
        )
        max_values = np.take_along_axis(maps, max_indices, axis=1) + w["filter_bias"]
        pooled = np.maximum(max_values, 0).reshape(len(codes), -1)
        hidden = np.maximum(pooled @ w["hidden"] + w["hidden_bias"], 0)
        return (
            patches,
            max_indices,
            pooled,
            hidden,
            hidden @ w["output"] + w["output_bias"],
        )


def _conv_windows(codes: np.ndarray) -> np.ndarray:
    return sliding_window_view(
        np.pad(codes, [(0, 0), (KERNEL // 2,) * 2]), KERNEL, axis=1
    )


def platt_scaling(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map held-out logits to calibrated log-odds.

    As in Platt's method, the targets are smoothed away from 0 and 1, which keeps the coefficients
    finite when the classes are perfectly separable.
    """
    positives = labels.sum()
    negatives = (~labels).sum()
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    design = np.column_stack([logits, np.ones(len(logits))])
    coefs = np.zeros(2)
    for _ in range(50):
        probs = sigmoid(design @ coefs)
        hessian = (design.T * (probs * (1 - probs))) @ design + 1e-3 * np.eye(2)
        coefs -= np.linalg.solve(hessian, design.T @ (probs - targets))
    return float(coefs[0]), float(coefs[1])
