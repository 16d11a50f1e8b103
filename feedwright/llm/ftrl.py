"""Logistic regression with FTRL-Proximal (McMahan et al., "Ad Click Prediction: a View from the Trenches", 2013)."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class FtrlSettings:
    """FTRL-Proximal hyperparameters.

    The per-coordinate learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``. ``l1`` keeps the weights
    sparse. ``prior_log_odds`` is the fixed intercept, i.e. the prediction when all weights are zero.
    """

    alpha: float = 4.0
    beta: float = 1.0
    l1: float = 4.0
    l2: float = 0.0
    prior_log_odds: float = -2.0


def sigmoid(margin: np.ndarray | float) -> np.ndarray | float:
    return 0.5 * (1 + np.tanh(margin / 2))


class FtrlLearner:
    """An online learner that stores two accumulators per feature and computes weights from them on demand."""

    def __init__(self, num_features: int, settings: FtrlSettings):
        self._settings = settings
        self._pull = np.zeros(num_features, np.float32)
        self._gradient_norm = np.zeros(num_features, np.float32)

    def learn(self, indices: np.ndarray, values: np.ndarray, label: int) -> None:
        """Update the model with one sparse example, given as distinct feature indices and their values."""
        z = self._pull[indices]
        norm = self._gradient_norm[indices]
        weights = self._weights(z, norm)
        predicted = sigmoid(
            self._settings.prior_log_odds + float((weights * values).sum())
        )
        gradient = np.float32(predicted - label) * values
        new_norm = np.sqrt(norm * norm + gradient * gradient)
        self._pull[indices] = (
            z + gradient - (new_norm - norm) / self._settings.alpha * weights
        )
        self._gradient_norm[indices] = new_norm

    def nonzero_weights(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted indices of the features not zeroed by the L1 penalty, and their weights."""
        active = np.flatnonzero(
            (self._pull > self._settings.l1) | (self._pull < -self._settings.l1)
        )
        return active, self._weights(self._pull[active], self._gradient_norm[active])

    def _weights(self, z: np.ndarray, norm: np.ndarray) -> np.ndarray:
        settings = self._settings
        return (z.clip(-settings.l1, settings.l1) - z) / (
            (settings.beta + norm) / settings.alpha + settings.l2
        )
