"""The Adam optimizer (Kingma and Ba, 2015)."""

import math

import numpy as np

_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.99
_TINY = 1e-7


class Adam:
    """Adam optimizer that updates a parameter array in place."""

    def __init__(self, parameters: np.ndarray):
        self.parameters, self.steps = parameters, 0
        self.sums = np.zeros_like(parameters)
        self.squares = np.zeros_like(parameters)

    def step(self, gradient: np.ndarray, learning_rate: float, l1: float = 0.0) -> None:
        """Apply one update, then soft-threshold the parameters if an `l1` penalty is set."""
        self.steps += 1
        self.sums *= _MEAN_DECAY
        self.sums += gradient
        self.squares *= _SQUARE_DECAY
        self.squares += gradient * gradient
        sqrt_correction = math.sqrt(_bias_correction(_SQUARE_DECAY, self.steps))
        step_size = (learning_rate * sqrt_correction) / (
            np.sqrt(self.squares) + _TINY * sqrt_correction
        )
        self.parameters -= (
            step_size * self.sums * (1 / _bias_correction(_MEAN_DECAY, self.steps))
        )
        if l1:
            self.parameters -= self.parameters.clip(-l1 * step_size, l1 * step_size)


def _bias_correction(decay: float, steps: int) -> float:
    """Return the divisor that converts a decayed sum of `steps` terms to a weighted mean."""
    return (1 - decay**steps) / (1 - decay)
