"""Two-layer neural network for binary classification, calibrated with temperature scaling."""

from dataclasses import dataclass

import numpy as np

HIDDEN_UNITS = 32
STEPS = 2000
BATCH_ROWS = 256
LEARNING_RATE = 0.01
WEIGHT_DECAY = 1e-3

# Hold out every fifth example to calibrate the temperature.
_CALIBRATION_STRIDE = 5
_MIN_STD = 1e-3
_TEMPERATURES = np.geomspace(0.25, 16, 121)


@dataclass
class Network:
    centre: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def standardised(self, inputs: np.ndarray) -> np.ndarray:
        return (inputs - self.centre) * self.scale

    def hidden(self, inputs: np.ndarray) -> np.ndarray:
        return np.maximum(
            self.standardised(inputs) @ self.hidden_weights + self.hidden_bias, 0
        )

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        return self.hidden(inputs) @ self.output_weights + self.output_bias

    def probability(self, inputs: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(inputs) / self.temperature)


def fit_network(
    inputs: np.ndarray,
    labels: np.ndarray,
    target_std: np.ndarray | float = 1.0,
    seed: int = 0,
) -> Network:
    """Train and calibrate a network on an 80/20 split stratified by label.

    Each feature is scaled to the standard deviation ``target_std``. Unless both classes are
    present, the network predicts the smoothed positive rate for every input.
    """
    rng = np.random.default_rng(seed)
    input_dim = inputs.shape[1]
    num_positives = labels.sum()
    network = Network(
        centre=np.zeros(input_dim),
        scale=np.ones(input_dim),
        hidden_weights=rng.normal(0, np.sqrt(2 / input_dim), (input_dim, HIDDEN_UNITS)),
        hidden_bias=np.zeros(HIDDEN_UNITS),
        output_weights=np.zeros(HIDDEN_UNITS),
        output_bias=np.array(
            np.log((num_positives + 1) / (len(labels) - num_positives + 1))
        ),
    )
    if 0 < num_positives < len(labels):
        network.centre = inputs.mean(axis=0)
        network.scale = target_std / np.maximum(inputs.std(axis=0), _MIN_STD)
        rank_in_class = np.where(
            labels == 1, np.cumsum(labels == 1), np.cumsum(labels == 0)
        )
        holdout = rank_in_class % _CALIBRATION_STRIDE == 0
        _train(network, inputs[~holdout], labels[~holdout], rng)
        network.temperature = fit_temperature(
            network.logits(inputs[holdout]), labels[holdout]
        )
    return network


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss (Guo et al., 2017), or 1 if a class is absent.

    Targets use add-one smoothing to avoid overconfidence when every example is classified correctly.
    """
    if len(np.unique(labels)) < 2:
        return 1.0
    targets = (labels * len(labels) + 1) / (len(labels) + 2)
    losses = [
        (np.logaddexp(0, logits / t) - targets * logits / t).sum()
        for t in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])


def _train(
    network: Network, inputs: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> None:
    """Minimise log loss with Adam, decaying the learning rate linearly to zero."""
    parameters = [
        network.hidden_weights,
        network.hidden_bias,
        network.output_weights,
        network.output_bias,
    ]
    first_moments, second_moments = (
        [np.zeros_like(p) for p in parameters] for _ in range(2)
    )
    for step in range(1, STEPS + 1):
        batch_idx = rng.integers(len(labels), size=BATCH_ROWS)
        gradients = _gradients(network, inputs[batch_idx], labels[batch_idx])
        lr = (
            LEARNING_RATE
            * (1 - step / STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for param, gradient, m, v in zip(
            parameters, gradients, first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            param -= lr * m / (np.sqrt(v) + 1e-8)


def _gradients(
    network: Network, inputs: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    hidden = network.hidden(inputs)
    logits = hidden @ network.output_weights + network.output_bias
    grad_logits = (_sigmoid(logits) - labels) / len(labels)
    grad_hidden = np.outer(grad_logits, network.output_weights) * (hidden > 0)
    return [
        network.standardised(inputs).T @ grad_hidden
        + WEIGHT_DECAY * network.hidden_weights,
        grad_hidden.sum(axis=0),
        grad_logits @ hidden + WEIGHT_DECAY * network.output_weights,
        grad_logits.sum(),
    ]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
