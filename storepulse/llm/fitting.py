"""Small numpy learners for features that fit in memory."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Adam:
    """Gradient steps with a rate of its own for each parameter."""

    def __init__(self, parameters: list[np.ndarray], rate: float):
        self.parameters, self.rate, self.steps = parameters, rate, 0
        self.first = [np.zeros_like(x) for x in parameters]
        self.second = [np.zeros_like(x) for x in parameters]

    def step(self, gradients: list[np.ndarray]) -> None:
        self.steps += 1
        for x, g, a, b in zip(self.parameters, gradients, self.first, self.second):
            a += 0.1 * (g - a)
            b += 0.001 * (g * g - b)
            x -= self.rate * (a / (1 - 0.9**self.steps)) / (np.sqrt(b / (1 - 0.999**self.steps)) + 1e-8)


def calibrated(scores: np.ndarray, labels: np.ndarray, even: bool = False, steps: int = 400) -> tuple[float, float]:
    """Slope and shift that turn raw scores into probabilities with the least log loss; the slope stays positive.

    With ``even``, both labels count as equally frequent.
    """
    weight = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean())) if even else 1.0
    scale = float(np.abs(scores).mean()) or 1.0
    x = scores / scale
    slope, shift = np.zeros(1), np.zeros(1)
    optimiser = Adam([slope, shift], 0.05)
    for _ in range(steps):
        error = (sigmoid(x * np.exp(slope) + shift) - labels) * weight
        optimiser.step([np.array([(error * x * np.exp(slope)).mean()]), np.array([error.mean()])])
    return float(np.exp(slope[0]) / scale), float(shift[0])


def with_both_labels(labels: np.ndarray) -> None:
    if len(np.unique(labels)) < 2:
        raise ValueError("training needs documents with label 0 and with label 1")
