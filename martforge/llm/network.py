"""A two-layer binary classifier, calibrated with temperature scaling (Guo et al., 2017)."""

from dataclasses import dataclass, replace

import numpy as np

_STEPS = 2000
_BATCH_ROWS = 256
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-3
_TEMPERATURES = np.geomspace(0.1, 100, 301)


@dataclass(frozen=True)
class Network:
    """A feed-forward network with standardised inputs, one ReLU hidden layer and one output."""

    centre: np.ndarray
    scale: np.ndarray
    weights: tuple[np.ndarray, ...]
    temperature: float = 1.0

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, hidden_dim: int = 32
    ) -> "Network":
        """Minimise cross-entropy with Adam. Deterministic for the same rows in the same order."""
        rng = np.random.default_rng(0)
        centre = features.mean(axis=0)
        scale = features.std(axis=0) + 1e-3
        inputs = (features - centre) / scale
        input_dim = features.shape[1]
        hidden_weights = rng.normal(0, input_dim**-0.5, (input_dim, hidden_dim))
        weights = (
            hidden_weights,
            np.zeros(hidden_dim),
            np.zeros(hidden_dim),
            np.zeros(1),
        )
        moments = [np.zeros((2, *weight.shape)) for weight in weights]
        for step in range(1, _STEPS + 1):
            batch_indices = rng.integers(len(inputs), size=_BATCH_ROWS)
            lr = (
                _LEARNING_RATE
                * (1 - step / _STEPS)
                * np.sqrt(1 - 0.999**step)
                / (1 - 0.9**step)
            )
            gradients = _compute_gradients(
                weights, inputs[batch_indices], labels[batch_indices]
            )
            for weight, gradient, (first_moment, second_moment) in zip(
                weights, gradients, moments
            ):
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.001 * (gradient**2 - second_moment)
                weight -= lr * first_moment / (np.sqrt(second_moment) + 1e-8)
        return cls(centre, scale, weights)

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> "Network":
        """Return the network with the temperature that minimises cross-entropy on held-out rows.

        Platt's smoothed targets prevent overconfidence on a small, perfectly classified set.
        """
        if not len(labels):
            return self
        num_pos = labels.sum()
        num_neg = (1 - labels).sum()
        targets = labels * (num_pos + 1) / (num_pos + 2) + (1 - labels) / (num_neg + 2)
        logits = self._logits(features)
        losses = [
            np.sum(np.logaddexp(0, logits / t) - targets * logits / t)
            for t in _TEMPERATURES
        ]
        return replace(self, temperature=float(_TEMPERATURES[np.argmin(losses)]))

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of the positive class (label 1) for each row."""
        return _sigmoid(self._logits(features) / self.temperature)

    def _logits(self, features: np.ndarray) -> np.ndarray:
        return _forward(self.weights, (features - self.centre) / self.scale)[1]


def _forward(
    weights: tuple[np.ndarray, ...], inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hidden_weights, hidden_bias, output_weights, output_bias = weights
    hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
    return hidden, hidden @ output_weights + output_bias


def _compute_gradients(
    weights: tuple[np.ndarray, ...], inputs: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, ...]:
    hidden_weights, _, output_weights, _ = weights
    hidden, logits = _forward(weights, inputs)
    grad_logits = (_sigmoid(logits) - labels) / len(labels)
    grad_hidden = np.outer(grad_logits, output_weights) * (hidden > 0)
    return (
        inputs.T @ grad_hidden + _WEIGHT_DECAY * hidden_weights,
        grad_hidden.sum(axis=0),
        hidden.T @ grad_logits + _WEIGHT_DECAY * output_weights,
        grad_logits.sum(keepdims=True),
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
