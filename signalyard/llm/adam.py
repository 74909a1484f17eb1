"""Adam optimizer (Kingma and Ba, 2015) for the small models trained in this package."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

BETA1 = 0.9
BETA2 = 0.99


class Adam:
    """Updates ``parameters`` in place. The learning rate decays linearly from ``rate`` to 0 over ``steps`` steps."""

    def __init__(
        self, parameters: Sequence[np.ndarray], rate: float, steps: int
    ) -> None:
        self._parameters = parameters
        self._rate = rate
        self._steps = steps
        self._taken = 0
        self._means = [np.zeros_like(param) for param in parameters]
        self._squares = [np.zeros_like(param) for param in parameters]

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        step_size = self._rate * (1 - self._taken / self._steps)
        self._taken += 1
        step_size *= (1 - BETA2**self._taken) ** 0.5 / (1 - BETA1**self._taken)
        for param, grad, first_moment, second_moment in zip(
            self._parameters, gradients, self._means, self._squares
        ):
            first_moment += (1 - BETA1) * (grad - first_moment)
            second_moment += (1 - BETA2) * (grad**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
