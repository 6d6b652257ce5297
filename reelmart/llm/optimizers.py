"""Gradient descent for the small models that are fitted on a bounded sample."""

from collections.abc import Sequence

import numpy as np


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates parameters in place."""

    def __init__(self, parameters: Sequence[np.ndarray]) -> None:
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], lr: float) -> None:
        """Apply one update to each parameter with learning rate ``lr``."""
        self._steps += 1
        for (param, exp_avg, exp_avg_sq), grad in zip(
            self._state, gradients, strict=True
        ):
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.01 * (grad**2 - exp_avg_sq)
            param -= (
                lr
                * (exp_avg / (1 - 0.9**self._steps))
                / (np.sqrt(exp_avg_sq / (1 - 0.99**self._steps)) + 1e-8)
            )
