"""Two-layer neural network for binary classification with calibrated probabilities."""

from dataclasses import dataclass, replace

import numpy as np

HIDDEN_UNITS = 32
_TRAINING_STEPS = 2_000
_BATCH_SIZE = 128
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-4
_CALIBRATION_FRACTION = 0.2
_TEMPERATURES = np.geomspace(0.25, 16, 121)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(logits / 2))


@dataclass(frozen=True)
class Network:
    """Binary classifier. ``layers`` is (hidden weights, hidden biases, output weights, bias)."""

    layers: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
    temperature: float = 1.0

    def hidden(self, features: np.ndarray) -> np.ndarray:
        return np.maximum(features @ self.layers[0] + self.layers[1], 0)

    def logits(self, features: np.ndarray) -> np.ndarray:
        return self.hidden(features) @ self.layers[2] + self.layers[3]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(features) / self.temperature)


def _compute_gradients(
    network: Network, features: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    """Compute the gradients of the mean log loss with L2 weight decay."""
    hidden_weights, _, output_weights, output_bias = network.layers
    hidden = network.hidden(features)
    output_errors = (_sigmoid(hidden @ output_weights + output_bias) - labels) / len(
        labels
    )
    hidden_errors = np.outer(output_errors, output_weights) * (hidden > 0)
    return [
        features.T @ hidden_errors + _WEIGHT_DECAY * hidden_weights,
        hidden_errors.sum(axis=0),
        hidden.T @ output_errors + _WEIGHT_DECAY * output_weights,
        output_errors.sum(keepdims=True),
    ]


def _train_with_adam(
    features: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> Network:
    """Train with mini-batch Adam, decaying the learning rate linearly to zero."""
    hidden_weights = rng.normal(
        0, features.shape[1] ** -0.5, (features.shape[1], HIDDEN_UNITS)
    )
    output_weights = rng.normal(0, HIDDEN_UNITS**-0.5, HIDDEN_UNITS)
    network = Network(
        (hidden_weights, np.zeros(HIDDEN_UNITS), output_weights, np.zeros(1))
    )
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network.layers] for _ in range(2)
    )
    for step in range(1, _TRAINING_STEPS + 1):
        batch_indices = rng.integers(len(labels), size=_BATCH_SIZE)
        step_size = (
            _LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        grads = _compute_gradients(
            network, features[batch_indices], labels[batch_indices]
        )
        for param, grad, first_moment, second_moment in zip(
            network.layers, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes log loss on held-out logits.

    Platt's target smoothing prevents overconfidence on a small, perfectly classified sample.
    """
    n_positive = labels.sum()
    n_negative = (1 - labels).sum()
    targets = np.where(
        labels > 0, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    scaled_logits = np.outer(1 / _TEMPERATURES, logits)
    return float(
        _TEMPERATURES[
            (np.logaddexp(0, scaled_logits) - targets * scaled_logits)
            .sum(axis=1)
            .argmin()
        ]
    )


def fit_network(features: np.ndarray, labels: np.ndarray, seed: int = 0) -> Network:
    """Train on a stratified 80% split and calibrate on the held-out rows.

    If either class is missing, return a constant model that predicts the smoothed positive rate.
    """
    n_positive = labels.sum()
    n_negative = (1 - labels).sum()
    if not n_positive or not n_negative:
        log_odds = np.log([(n_positive + 1) / (n_negative + 1)])
        return Network(
            (np.zeros((features.shape[1], 1)), np.zeros(1), np.zeros(1), log_odds)
        )
    rng = np.random.default_rng(seed)
    is_holdout = np.zeros(len(labels), bool)
    for label in (0, 1):
        indices = rng.permutation(np.flatnonzero(labels == label))
        is_holdout[indices[: int(_CALIBRATION_FRACTION * len(indices))]] = True
    network = _train_with_adam(features[~is_holdout], labels[~is_holdout], rng)
    if not is_holdout.any():
        return network
    temperature = fit_temperature(
        network.logits(features[is_holdout]), labels[is_holdout]
    )
    return replace(network, temperature=temperature)
