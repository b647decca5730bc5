"""L-BFGS and non-negative least squares solvers. Problem size is bounded by a parameter, never by corpus size."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def minimize(
    loss_and_gradient: Callable[[np.ndarray], tuple[float, np.ndarray]],
    num_params: int,
    steps: int,
) -> np.ndarray:
    """Minimize a smooth convex function with L-BFGS, starting from the zero vector."""
    params = np.zeros(num_params)
    loss, gradient = loss_and_gradient(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=20)
    for _ in range(steps):
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := loss_and_gradient(params + step))[0] > loss + 1e-4 * (
            gradient @ step
        ):
            step /= 2
        if (grad_delta := trial[1] - gradient) @ step > 1e-12:
            history.append((step, grad_delta))
        params, loss_decrease, (loss, gradient) = params + step, loss - trial[0], trial
        if loss_decrease <= 1e-7 * max(abs(loss), 1):
            break
    return params


def _apply_inverse_hessian(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
    return direction


def nonnegative_least_squares(
    columns: np.ndarray, target: np.ndarray, tolerance: float
) -> np.ndarray:
    """Find the ``x >= 0`` that minimizes ``||A @ x - target||`` using the Lawson-Hanson active-set method.

    ``A`` is very sparse: column ``j`` adds 1 at each row index in ``columns[:, j]``, where the index
    ``len(target)`` is a sentinel for no entry. Iteration stops once no column's gradient exceeds
    ``tolerance``. The result has at most ``len(target)`` nonzero values.
    """
    rows = len(target)
    active_set = _ActiveSet(columns, rows)
    for _ in range(8 * rows):
        residual = np.append(target - active_set.product(), 0)
        gradient = sum(residual[row_indices] for row_indices in columns)
        best_column = int(gradient.argmax())
        if gradient[best_column] <= tolerance or not active_set.enter(
            best_column, gradient[best_column]
        ):
            break
    solution = np.zeros(columns.shape[1])
    solution[active_set.members] = active_set.values
    return solution


class _ActiveSet:
    """Active columns and their least-squares coefficients. ``factor.T @ factor`` is their inverse Gram matrix."""

    def __init__(self, columns: np.ndarray, rows: int):
        self.members = np.zeros(0, np.int64)
        self.values = np.zeros(0)
        self._columns, self._rows = columns, rows
        self._factor = np.zeros((rows + 1, rows + 1))

    def product(self) -> np.ndarray:
        row_indices = self._columns[:, self.members]
        return np.bincount(
            row_indices.ravel(), np.tile(self.values, len(row_indices)), self._rows + 1
        )[:-1]

    def enter(self, column: int, gradient: float) -> bool:
        """Add a column if it is linearly independent, then drop columns whose coefficients would become negative."""
        num_active = len(self.members)
        dense_column = np.bincount(self._columns[:, column], minlength=self._rows + 1)
        dense_column[-1] = 0
        dot_products = dense_column[self._columns[:, self.members]].sum(axis=0)
        projection = (
            self._factor[:num_active, np.flatnonzero(dot_products)]
            @ dot_products[dot_products > 0]
        )
        residual_norm_sq = dense_column @ dense_column - projection @ projection
        if residual_norm_sq < 1e-9 or num_active == self._rows:
            return False
        direction = np.append(-projection @ self._factor[:num_active, :num_active], 1)
        self._factor[:num_active, num_active] = 0
        self._factor[num_active, : num_active + 1] = direction / np.sqrt(
            residual_norm_sq
        )
        self.members, feasible = np.append(self.members, column), np.append(
            self.values, 0
        )
        self.values = feasible + direction * gradient / residual_norm_sq
        while (negative := np.flatnonzero(self.values < 0)).size:
            step_sizes = feasible[negative] / (
                feasible[negative] - self.values[negative]
            )
            blocking_index = negative[step_sizes.argmin()]
            feasible = _remove_at(
                feasible + step_sizes.min() * (self.values - feasible), blocking_index
            ).clip(0)
            self._leave(blocking_index)
        return True

    def _leave(self, index: int) -> None:
        """Remove a column: a Householder reflection moves its part of the factor to the last row, which is dropped."""
        factor = self._factor[: len(self.members), : len(self.members)]
        reflector = factor[:, index].copy()
        inv_gram_row = reflector @ factor
        signed_norm = np.copysign(np.linalg.norm(reflector), reflector[-1])
        self.values = _remove_at(
            self.values - inv_gram_row * self.values[index] / inv_gram_row[index], index
        )
        self.members = _remove_at(self.members, index)
        reflector[-1] += signed_norm
        nonzero_rows = np.flatnonzero(reflector)
        factor[nonzero_rows] -= np.outer(
            reflector[nonzero_rows],
            (inv_gram_row + signed_norm * factor[-1]) * 2 / (reflector @ reflector),
        )
        factor[:, index] = factor[:, -1]


def _remove_at(values: np.ndarray, index: int) -> np.ndarray:
    values[index] = values[-1]
    return values[:-1]
