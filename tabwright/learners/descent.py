"""Vector-free L-BFGS, which optimises several models at once without collecting their coefficients.

Following Chen, Wang and Zhou (2014), a search direction is expressed as a linear combination of the
history vectors and computed from their dot products alone. Coefficient slots can therefore be sharded
freely: every function on a ``state`` of shape (model, vector, slot) works on any subset of the slots.
"""

from typing import Protocol

import numpy as np

HISTORY_SIZE = 8

# Layout of a state's vector axis. _SLOPES covers the gradient differences followed by the current gradient.
_STEPS = slice(0, HISTORY_SIZE)
_SLOPES = slice(HISTORY_SIZE, 2 * HISTORY_SIZE + 1)
_GRADIENT, _INVERSE_CURVATURE, POINT = range(2 * HISTORY_SIZE, 2 * HISTORY_SIZE + 3)
NUM_STATE_VECTORS = POINT + 1

_SUFFICIENT_DECREASE = 1e-4
_INITIAL_STEP_SIZE = 0.5


class CoefficientStore(Protocol):
    """Storage for coefficient slots. A ``direction`` of shape (model, vector) defines a trial point."""

    def measure(
        self, direction: np.ndarray, active: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Scan the rows to compute each active model's objective and number of correct validation predictions."""

    def accept(self, direction: np.ndarray, accepted: np.ndarray) -> np.ndarray:
        """Move the accepted models to the last evaluated point and return ``compute_dot_products``, by model."""


class LBFGSOptimiser:
    """Tracks each model's progress. The first step evaluates the initial point; later accepted steps are epochs."""

    def __init__(self, coefficients: CoefficientStore, num_models: int):
        self.coefficients = coefficients
        self.objective = np.full(num_models, np.inf)
        self.hits = np.zeros(num_models, dtype=np.int64)
        self.squared_gradient = np.full(num_models, np.inf)
        self._move = np.zeros((num_models, _SLOPES.stop))
        self._expected_change = np.zeros(num_models)

    def step(self, active: np.ndarray) -> np.ndarray:
        """Evaluate each active model's trial point and return the acceptance mask. Rejected models backtrack."""
        objective, num_correct = self.coefficients.measure(self._move, active)
        accepted = active & (
            objective <= self.objective + _SUFFICIENT_DECREASE * self._expected_change
        )
        dot_products = self.coefficients.accept(self._move, accepted)
        self.objective[accepted], self.hits[accepted] = (
            objective[accepted],
            num_correct[accepted],
        )
        self._move, self._expected_change = self._move / 3, self._expected_change / 3
        for model in np.flatnonzero(accepted):
            self._move[model] = _compute_search_direction(dot_products[model, :-1])
            self._expected_change[model] = (
                self._move[model] @ dot_products[model, :-1, -1]
            )
            self.squared_gradient[model] = dot_products[model, -1, -1]
        return accepted


def trial_point(state: np.ndarray, direction: np.ndarray) -> np.ndarray:
    step_term, gradient_term = (
        (direction[:, None, basis] @ state[:, basis])[:, 0]
        for basis in (_STEPS, _SLOPES)
    )
    return state[:, POINT] + step_term + state[:, _INVERSE_CURVATURE] * gradient_term


def update_state(
    state: np.ndarray, point: np.ndarray, gradient: np.ndarray, curvature: np.ndarray
) -> np.ndarray:
    """Return the state at a new point, dropping the oldest history entry."""
    updated = np.roll(state, -1, axis=1)
    updated[:, HISTORY_SIZE - 1], updated[:, _GRADIENT - 1] = (
        point - state[:, POINT],
        gradient - state[:, _GRADIENT],
    )
    updated[:, _GRADIENT], updated[:, _INVERSE_CURVATURE], updated[:, POINT] = (
        gradient,
        1 / curvature,
        point,
    )
    return updated


def compute_dot_products(state: np.ndarray) -> np.ndarray:
    """Compute the dot products of the ``_SLOPES`` vectors with the steps, their preconditioned forms and the gradient.

    Results for disjoint subsets of the slots can be summed.
    """
    preconditioned = state[:, _SLOPES] * state[:, _INVERSE_CURVATURE, None]
    return np.hstack(
        [state[:, _STEPS], preconditioned, state[:, _GRADIENT, None]]
    ) @ state[:, _SLOPES].swapaxes(1, 2)


def _compute_search_direction(dots: np.ndarray) -> np.ndarray:
    """Run the L-BFGS two-loop recursion, starting from the inverse of the Hessian's diagonal."""
    valid_pairs = [i for i in range(HISTORY_SIZE) if dots[i, i] > 0]
    direction, alphas = np.zeros(_SLOPES.stop), {}
    direction[_GRADIENT] = 1
    for i in reversed(valid_pairs):
        alphas[i] = dots[i] @ direction[_SLOPES] / dots[i, i]
        direction[HISTORY_SIZE + i] -= alphas[i]
    latest = valid_pairs[-1] if valid_pairs else None
    direction *= (
        _INITIAL_STEP_SIZE
        if latest is None
        else dots[latest, latest] / dots[HISTORY_SIZE + latest, latest]
    )
    for i in valid_pairs:
        direction[i] += alphas[i] - direction @ dots[:, i] / dots[i, i]
    return -direction
