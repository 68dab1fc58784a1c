"""Limited-memory BFGS (Liu and Nocedal, 1989), for a likelihood that MLlib does not support."""

import logging
from collections import deque
from collections.abc import Callable

import numpy as np

log = logging.getLogger(__name__)


def minimise(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_params: np.ndarray,
    tolerance: float = 1e-4,
    max_iterations: int = 1_000,
) -> np.ndarray:
    """Find the parameters that minimise a convex ``loss_fn``, which returns (loss, gradient).

    Stops when the relative improvement over ten iterations is at most ``tolerance``. Logs a warning
    if it has not converged after ``max_iterations``.
    """
    params = initial_params.astype(np.float64)
    loss, gradient = loss_fn(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=30)
    recent_losses = deque([np.inf], maxlen=10)
    for _ in range(max_iterations):
        step = _newton_step(gradient, history)
        while (trial := loss_fn(params + step))[0] > loss + 1e-4 * gradient @ step:
            step /= 2
        grad_diff = trial[1] - gradient
        recent_losses.append(loss)
        params, (loss, gradient) = params + step, trial
        if recent_losses[0] - loss <= tolerance * loss:
            return params
        if step @ grad_diff > 0:
            history.append((step, grad_diff))
    log.warning("the fit did not converge in %d iterations", max_iterations)
    return params


def _newton_step(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return -gradient / max(1.0, np.linalg.norm(gradient))
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction = direction - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
