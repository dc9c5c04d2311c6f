"""Gradient descent for the small NumPy models."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates parameters in place."""

    def __init__(
        self,
        parameters: Sequence[np.ndarray],
        rate: float,
        betas: tuple[float, float] = (0.9, 0.99),
    ) -> None:
        self.rate = rate
        self._parameters = parameters
        self._decays = betas
        self._steps = 0
        self._moments = [
            np.zeros((2, *param.shape), param.dtype) for param in parameters
        ]

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        self._steps += 1
        beta1, beta2 = self._decays
        for param, grad, (exp_avg, exp_avg_sq) in zip(
            self._parameters, gradients, self._moments
        ):
            exp_avg += (1 - beta1) * (grad - exp_avg)
            exp_avg_sq += (1 - beta2) * (grad**2 - exp_avg_sq)
            denominator = np.sqrt(exp_avg_sq / (1 - beta2**self._steps)) + 1e-8
            param -= self.rate / (1 - beta1**self._steps) * exp_avg / denominator
