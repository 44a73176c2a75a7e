"""Batched L-BFGS minimisation of smooth convex functions, so one pass over the data evaluates all of them."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

from prodrome.errors import ConvergenceError

Objective = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]

_HISTORY_SIZE = 50
_SUFFICIENT_DECREASE = 1e-4
# Sums over many rows accumulate floating-point error, so smaller relative increases in the loss are ignored.
_LOSS_TOLERANCE = 1e-13


class _LbfgsState:
    """L-BFGS state for a single function (Nocedal and Wright, Numerical Optimization, chapter 7)."""

    def __init__(self, point: np.ndarray, loss: float, gradient: np.ndarray):
        self.point = point
        self.loss = loss
        self.gradient = gradient
        self._history: deque[tuple[np.ndarray, np.ndarray]] = deque(
            maxlen=_HISTORY_SIZE
        )
        self.step = self._quasi_newton_step()

    def report(self, loss: float, gradient: np.ndarray) -> None:
        """Accept the step or backtrack (Armijo condition), given the loss and gradient at ``point + step``."""
        if not loss <= self.loss + _SUFFICIENT_DECREASE * (
            self.gradient @ self.step
        ) + _LOSS_TOLERANCE * abs(self.loss):
            self.step = self.step / 4
            return
        if self.step @ (gradient - self.gradient) > 0:
            self._history.append((self.step, gradient - self.gradient))
        self.point, self.loss, self.gradient = self.point + self.step, loss, gradient
        self.step = self._quasi_newton_step()

    def _quasi_newton_step(self) -> np.ndarray:
        direction, alphas = -self.gradient, []
        for step, grad_diff in reversed(self._history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if self._history:
            step, grad_diff = self._history[-1]
            direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
        for (step, grad_diff), alpha in zip(self._history, reversed(alphas)):
            direction = (
                direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
            )
        return direction


def minimise(
    objective: Objective,
    initial_points: np.ndarray,
    tolerance: float,
    max_evaluations: int,
) -> np.ndarray:
    """Return the points, one row per function, at which the gradient's infinity norm is within ``tolerance``.

    ``objective`` takes one point per row and returns each function's loss and gradient.
    Raises `ConvergenceError` if any function fails to converge within ``max_evaluations``.
    """
    states = [
        _LbfgsState(*initial_state)
        for initial_state in zip(initial_points, *objective(initial_points))
    ]
    for _ in range(max_evaluations):
        is_unconverged = [
            not np.abs(state.gradient).max() <= tolerance for state in states
        ]
        if not any(is_unconverged):
            return np.array([state.point for state in states]).reshape(
                initial_points.shape
            )
        losses, gradients = objective(
            np.array([state.point + state.step for state in states])
        )
        for index in np.flatnonzero(is_unconverged):
            states[index].report(losses[index], gradients[index])
    raise ConvergenceError(f"the fit did not converge in {max_evaluations} passes")
