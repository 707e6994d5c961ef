"""Gradient descent for the small models that are fitted on bounded samples."""

from collections.abc import Callable

import numpy as np


def minimize(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    steps: int,
    learning_rate: float = 0.5,
    floor: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Run `steps` Adam updates, decaying `learning_rate` linearly to 0 and clipping parameters to at least `floor`."""
    params = initial_params
    first_moment = np.zeros_like(initial_params)
    second_moment = np.zeros_like(initial_params)
    for step in range(1, steps + 1):
        gradient = gradient_fn(params)
        first_moment = 0.8 * first_moment + 0.2 * gradient
        second_moment = 0.9 * second_moment + 0.1 * gradient**2
        direction = (
            first_moment
            / (1 - 0.8**step)
            / (np.sqrt(second_moment / (1 - 0.9**step)) + 1e-8)
        )
        params = np.maximum(
            params - learning_rate * (1 - (step - 1) / steps) * direction, floor
        )
    return params
