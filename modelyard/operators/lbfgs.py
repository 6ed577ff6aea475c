"""Limited-memory BFGS (Liu and Nocedal, 1989) for objectives that require a full table scan."""

from collections import deque
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

HISTORY_SIZE = 10
MAX_TRIAL_STEPS = 20

# Wolfe condition constants: sufficient decrease (c1) and curvature (c2).
SUFFICIENT_DECREASE = 1e-4
WOLFE_CURVATURE = 0.9


class _Point(NamedTuple):
    position: np.ndarray
    value: float
    gradient: np.ndarray


class _Correction(NamedTuple):
    step: np.ndarray
    gradient_change: np.ndarray
    curvature: float


class OptimizerState(NamedTuple):
    """The state needed to resume optimization exactly where it stopped after ``iterations``."""

    iterations: int
    position: np.ndarray
    steps: Sequence[np.ndarray] = ()
    gradient_changes: Sequence[np.ndarray] = ()


def minimize(
    objective: Objective,
    start: np.ndarray | OptimizerState,
    *,
    max_iterations: int,
    tolerance: float,
    on_progress: Callable[[OptimizerState], None] = lambda state: None,
) -> np.ndarray:
    """Minimize ``objective`` until an iteration improves it by at most ``tolerance``.

    The tolerance is relative when the objective's magnitude exceeds one. After each iteration with
    a larger improvement, ``on_progress`` receives a state that can be saved to resume from.
    """
    start = start if isinstance(start, OptimizerState) else OptimizerState(0, start)
    current = _Point(start.position, *objective(start.position))
    corrections = deque(
        map(_build_correction, start.steps, start.gradient_changes), maxlen=HISTORY_SIZE
    )
    for iteration in range(start.iterations + 1, max_iterations + 1):
        next_point = _line_search(
            objective, current, _search_direction(current.gradient, corrections)
        )
        if next_point is None:
            break
        new_correction = _build_correction(
            next_point.position - current.position,
            next_point.gradient - current.gradient,
        )
        if new_correction.curvature > 0:
            corrections.append(new_correction)
        improvement = current.value - next_point.value
        current = next_point
        if improvement <= tolerance * max(1.0, abs(current.value)):
            break
        steps = [correction.step for correction in corrections]
        gradient_changes = [correction.gradient_change for correction in corrections]
        on_progress(
            OptimizerState(iteration, current.position, steps, gradient_changes)
        )
    return current.position


def _build_correction(step: np.ndarray, gradient_change: np.ndarray) -> _Correction:
    return _Correction(step, gradient_change, float(step @ gradient_change))


def _search_direction(
    gradient: np.ndarray, corrections: Sequence[_Correction]
) -> np.ndarray:
    """Compute the descent direction by two-loop recursion; with no history it has unit length."""
    if not corrections:
        return -gradient / (float(np.linalg.norm(gradient)) or 1.0)
    direction, alphas = -gradient, []
    for step, gradient_change, curvature in reversed(corrections):
        alphas.append(float(step @ direction) / curvature)
        direction -= alphas[-1] * gradient_change
    _, gradient_change, curvature = corrections[-1]
    direction *= curvature / float(gradient_change @ gradient_change)
    for (step, gradient_change, curvature), alpha in zip(corrections, reversed(alphas)):
        direction += (alpha - float(gradient_change @ direction) / curvature) * step
    return direction


def _line_search(
    objective: Objective, current: _Point, direction: np.ndarray
) -> _Point | None:
    """Find a point satisfying the Wolfe conditions, falling back to sufficient decrease alone."""
    slope = float(current.gradient @ direction)
    if not slope < 0:
        return None
    lower_bound = 0.0
    upper_bound = np.inf
    step_size = 1.0
    fallback = None
    for _ in range(MAX_TRIAL_STEPS):
        position = current.position + step_size * direction
        trial = _Point(position, *objective(position))
        if not trial.value <= current.value + SUFFICIENT_DECREASE * step_size * slope:
            upper_bound = step_size
        elif trial.gradient @ direction < WOLFE_CURVATURE * slope:
            lower_bound, fallback = step_size, trial
        else:
            return trial
        step_size = (
            4 * step_size if upper_bound == np.inf else (lower_bound + upper_bound) / 2
        )
    return fallback
