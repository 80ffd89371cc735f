"""Batched L-BFGS (Liu and Nocedal, 1989) with backtracking line search.

The optimiser only needs the loss and gradient at its ``trial`` point, so it takes the same steps
whether they are computed in a single task or aggregated across shards of the examples.
"""

from typing import NamedTuple

import numpy as np

MAX_ITERATIONS = 100
TOLERANCE = 1e-6

_HISTORY_SIZE = 5
_MAX_BACKTRACKS = 20
_SUFFICIENT_DECREASE = 1e-4


class Searches(NamedTuple):
    """Optimiser state, one array entry per search. ``history`` holds (step, gradient delta) pairs."""

    point: np.ndarray
    loss: np.ndarray
    gradient: np.ndarray
    step: np.ndarray
    history: np.ndarray
    n_moves: np.ndarray
    n_cuts: np.ndarray
    settled: np.ndarray

    @staticmethod
    def from_zero(n_searches: int, n_params: int) -> "Searches":
        point, gradient, step = np.zeros((3, n_searches, n_params))
        history = np.zeros((n_searches, _HISTORY_SIZE, 2, n_params))
        n_iterations, n_backtracks = np.zeros((2, n_searches), int)
        loss = np.full(n_searches, np.inf)
        is_finished = np.zeros(n_searches, bool)
        return Searches(
            point,
            loss,
            gradient,
            step,
            history,
            n_iterations,
            n_backtracks,
            is_finished,
        )

    @property
    def trial(self) -> np.ndarray:
        return self.point + self.step

    def take(self, selection: np.ndarray) -> "Searches":
        return Searches(*(values[selection] for values in self))

    def advance(
        self, loss: np.ndarray, gradient: np.ndarray, max_iterations: int
    ) -> "Searches":
        """Accept trial points that satisfy the Armijo condition and backtrack on the rest."""
        correction_pair = np.stack([self.step, gradient - self.gradient], axis=1)
        history = np.concatenate(
            [self.history[:, 1:], correction_pair[:, None]], axis=1
        )
        next_state = Searches(
            point=self.trial,
            loss=loss.copy(),
            gradient=gradient.copy(),
            step=-_apply_inverse_hessian(gradient, history),
            history=history,
            n_moves=self.n_moves + 1,
            n_cuts=np.zeros_like(self.n_cuts),
            settled=~(self.loss - loss > TOLERANCE) | (self.n_moves >= max_iterations),
        )
        is_rejected = ~(
            loss
            <= self.loss + _SUFFICIENT_DECREASE * np.vecdot(self.gradient, self.step)
        )
        if is_rejected.any():
            previous = self.take(is_rejected)
            limit_reached = previous.n_cuts + 1 >= _MAX_BACKTRACKS
            backtracked = previous._replace(
                step=previous.step / 4,
                n_cuts=previous.n_cuts + 1,
                settled=limit_reached,
            )
            for values, replacement in zip(next_state, backtracked):
                values[is_rejected] = replacement
        return next_state


def _apply_inverse_hessian(gradient: np.ndarray, history: np.ndarray) -> np.ndarray:
    steps, grad_deltas = history.transpose(2, 1, 0, 3)
    corrections = list(
        zip(steps, grad_deltas, _safe_reciprocal(np.vecdot(steps, grad_deltas), 0.0))
    )
    direction, alphas = gradient.copy(), []
    for step, grad_delta, inverse_curvature in reversed(corrections):
        alphas.append(inverse_curvature * np.vecdot(step, direction))
        direction -= alphas[-1][:, None] * grad_delta
    _, grad_delta, inverse_curvature = corrections[-1]
    direction *= _safe_reciprocal(
        inverse_curvature * np.vecdot(grad_delta, grad_delta), 1.0
    )[:, None]
    for step, grad_delta, inverse_curvature in corrections:
        coefficient = alphas.pop() - inverse_curvature * np.vecdot(
            grad_delta, direction
        )
        direction += coefficient[:, None] * step
    return direction


def _safe_reciprocal(values: np.ndarray, fallback: float) -> np.ndarray:
    return np.divide(
        1.0, values, out=np.full(values.shape, fallback), where=values > 1e-30
    )
