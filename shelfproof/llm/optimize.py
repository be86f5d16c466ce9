"""Minimization of smooth loss functions for small models trained in a single process."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

LossFunction = Callable[[np.ndarray], tuple[float, np.ndarray]]

_HISTORY_SIZE = 10
_MAX_BACKTRACKING_STEPS = 30
_TOLERANCE = 1e-6


def minimize(loss_fn: LossFunction, x0: np.ndarray, max_iterations: int) -> np.ndarray:
    """Run L-BFGS with backtracking line search. `loss_fn` returns the loss and its gradient."""
    x, (loss, gradient) = x0, loss_fn(x0)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_HISTORY_SIZE)
    for _ in range(max_iterations):
        step = -_apply_inverse_hessian(gradient, history)
        for _ in range(_MAX_BACKTRACKING_STEPS):
            new_loss, new_gradient = loss_fn(x + step)
            if new_loss <= loss + 1e-4 * (gradient @ step):
                break
            step /= 2
        else:
            break
        if step @ (grad_diff := new_gradient - gradient) > 0:
            history.append((step, grad_diff))
        improvement = loss - new_loss
        x = x + step
        loss = new_loss
        gradient = new_gradient
        if improvement <= _TOLERANCE * abs(loss):
            break
    return x


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1.0)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
