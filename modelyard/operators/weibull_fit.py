"""Maximum likelihood for the Weibull accelerated failure time (AFT) model with right censoring.

The log-likelihood is concave in ``shape = 1 / scale`` and ``coefficients / scale``, so Newton's
method converges in a few passes. The Hessian also provides standard errors, and failure to
converge indicates that the likelihood has no unique finite maximum.

Each row is ``[censor, features..., ln(time)]``. Its log cumulative hazard is ``w . theta``, where
``w`` is a leading 1 followed by the features and log time, centred on their means over observed
events. The last element of ``theta`` is the shape.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.errors import ConvergenceError
from modelyard.functions.weibull import WeibullModel
from modelyard.operators.blocks import Sums, cached_blocks
from modelyard.operators.fitting import MAX_ROWS_PER_TASK, Fit, fit_per_group, run_fit

MAX_PASSES = 150
STEP_TOLERANCE = 1e-9
MAX_CONDITION_NUMBER = 1e12

# Above this shape, the scale is below the precision of log time: the events are fitted exactly.
MAX_SHAPE = 1e18

# Relative summation error, which masks smaller changes in the log-likelihood near the maximum.
_LIKELIHOOD_NOISE = 1e-12
_STARTING_SHAPES = 4.0 ** np.arange(-5, 4)


@dataclass(frozen=True)
class WeibullFit:
    """The result of a fit. ``estimates`` is None if no unique finite maximum was found.

    ``std_errors`` correspond to the intercept, each coefficient and the log scale.
    ``out_of_passes`` means the fit was still improving at the pass limit, so a maximum may exist.
    """

    subjects: int
    events: int
    estimates: tuple[float, ...] | None = None
    std_errors: tuple[float, ...] | None = None
    out_of_passes: bool = False

    @property
    def parameters(self) -> tuple[float, ...] | None:
        """The intercept, coefficients and scale."""
        return self.estimates and (*self.estimates[:-1], math.exp(self.estimates[-1]))


def fitted_model(fit: WeibullFit) -> WeibullModel | None:
    """Build a ``WeibullModel`` from a fit, or return None if it has no estimates."""
    if fit.parameters is None:
        return None
    intercept, *coefficients, scale = fit.parameters
    return WeibullModel(intercept, tuple(coefficients), scale)


def parameter_names(covariates: int) -> list[str]:
    """Return the names of ``WeibullFit.parameters``, in order."""
    return ["intercept", *(f"coef_{i}" for i in range(covariates)), "scale"]


def fit_weibull(subjects: DataFrame, *, max_passes: int = MAX_PASSES) -> WeibullFit:
    """Fit a single model to valid rows of ``label``, ``censor`` and ``features``."""
    with cached_blocks(subjects, _build_fit_vector()) as blocks:
        fit = (
            run_fit(blocks, _maximize_likelihood(1, max_passes))
            if blocks.rows
            else WeibullFit(0, 0)
        )
    if fit.out_of_passes:
        raise ConvergenceError(
            f"the likelihood was still rising after {max_passes} passes"
        )
    return fit


def fit_weibull_per_group(
    subjects: DataFrame,
    key: str,
    covariates: int,
    *,
    min_events: int = 1,
    max_passes: int = MAX_PASSES,
    max_rows_per_task: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Fit one model per group. Parameters are null if a group has too few events or no maximum.

    If a fit needs more than ``max_passes``, its parameters are null and ``out_of_passes`` is set.
    """
    param_names = parameter_names(covariates)

    def fit_group() -> Fit[Sequence[tuple]]:
        fit = yield from _maximize_likelihood(min_events, max_passes)
        parameters = fit.parameters or [None] * len(param_names)
        return [(fit.subjects, fit.events, *parameters, fit.out_of_passes)]

    param_fields = ", ".join(f"{name} double" for name in param_names)
    schema = f"subjects long, events long, {param_fields}, out_of_passes boolean"
    return fit_per_group(
        subjects,
        key,
        _build_fit_vector(),
        fit_group,
        schema,
        max_rows_per_task=max_rows_per_task,
    )


def _build_fit_vector() -> Column:
    return F.concat(F.array("censor"), "features", F.array(F.log("label")))


def _maximize_likelihood(min_events: int, max_passes: int) -> Fit[WeibullFit]:
    num_subjects, num_events, event_sums = yield _event_sums
    failed_fit = WeibullFit(num_subjects, num_events)
    if num_events < max(min_events, 1):
        return failed_fit
    # At the maximum, the hazard-weighted feature mean equals the mean over events, so centring on
    # that mean gives the best-conditioned Hessian.
    origin = event_sums / num_events
    residual_sums, abs_deviations, hazards = yield partial(_starting_sums, origin)
    # Values constant across events must centre to exactly zero, or rounding looks like variance.
    origin += residual_sums / num_events
    feature_scales = np.concatenate([[1.0], abs_deviations / num_subjects])
    best_index = np.argmax(np.log(_STARTING_SHAPES) - np.log(hazards))
    theta = np.zeros(len(feature_scales))
    theta[0], theta[-1] = (
        np.log(num_events / hazards[best_index]),
        _STARTING_SHAPES[best_index],
    )

    loglik = -math.inf
    improvement = math.inf
    step = np.zeros_like(theta)
    for _ in range(max_passes):
        while theta[-1] + step[-1] <= 0:
            step /= 2
        new_loglik, gradient, information = yield partial(
            _likelihood_sums, origin, theta + step
        )
        if not new_loglik >= loglik - _LIKELIHOOD_NOISE * (abs(loglik) + num_events):
            step /= 2 if math.isfinite(new_loglik) else 16
            continue
        theta, loglik, improvement = theta + step, new_loglik, new_loglik - loglik
        covariance = _invert_information(information)
        if covariance is None or theta[-1] > MAX_SHAPE:
            return failed_fit
        step = covariance @ gradient
        if _is_negligible_step(step, theta, feature_scales):
            return WeibullFit(
                num_subjects,
                num_events,
                *_to_aft_parameters(theta + step, covariance, origin),
            )
    # Large steps with no improvement mean the parameters are diverging along a likelihood ridge.
    is_flat = improvement <= _LIKELIHOOD_NOISE * (abs(loglik) + num_events) < math.inf
    return WeibullFit(num_subjects, num_events, out_of_passes=not is_flat)


def _event_sums(rows: np.ndarray) -> Sums:
    event_rows = rows[rows[:, 0] == 1, 1:]
    return len(rows), len(event_rows), event_rows.sum(axis=0)


def _starting_sums(origin: np.ndarray, rows: np.ndarray) -> Sums:
    centered = rows[:, 1:] - origin
    with np.errstate(over="ignore"):
        hazards = np.exp(np.outer(_STARTING_SHAPES, centered[:, -1]))
        residual_sums = centered[rows[:, 0] == 1].sum(axis=0)
        return residual_sums, np.abs(centered).sum(axis=0), hazards.sum(axis=1)


def _likelihood_sums(origin: np.ndarray, theta: np.ndarray, rows: np.ndarray) -> Sums:
    """Compute the log-likelihood (up to a constant), its gradient and the observed information."""
    observed, shape = rows[:, 0], theta[-1]
    num_events = observed.sum()
    design = rows - np.concatenate([[0.0], origin])
    design[:, 0] = 1
    # An oversized step overflows; the caller detects this in the log-likelihood and backtracks.
    with np.errstate(over="ignore", invalid="ignore"):
        log_hazard = design @ theta
        hazard = np.exp(log_hazard)
        loglik = num_events * math.log(shape) + observed @ log_hazard - hazard.sum()
        gradient = (observed - hazard) @ design
        information = (design.T * hazard) @ design
    gradient[-1] += num_events / shape
    information[-1, -1] += num_events / shape**2
    return loglik, gradient, information


def _is_negligible_step(
    step: np.ndarray, theta: np.ndarray, scales: np.ndarray
) -> bool:
    """Return whether a step's changes to the log hazards and the shape are within tolerance."""
    within_tolerance = np.abs(step) * scales <= STEP_TOLERANCE * (
        1 + np.abs(theta) * scales
    )
    return within_tolerance.all() and abs(step[-1]) <= STEP_TOLERANCE * theta[-1]


def _invert_information(information: np.ndarray) -> np.ndarray | None:
    """Return the inverse, or None if the matrix is singular regardless of feature scaling."""
    diagonal = np.diag(information)
    if not (np.isfinite(information).all() and np.all(diagonal > np.finfo(float).tiny)):
        return None
    scaling = np.outer(np.sqrt(diagonal), np.sqrt(diagonal))
    eigenvalues, eigenvectors = np.linalg.eigh(information / scaling)
    if eigenvalues[0] * MAX_CONDITION_NUMBER <= eigenvalues[-1]:
        return None
    return (eigenvectors / eigenvalues) @ eigenvectors.T / scaling


def _to_aft_parameters(
    theta: np.ndarray, covariance: np.ndarray, origin: np.ndarray
) -> tuple[tuple[float, ...], tuple[float, ...]]:
    """Return the intercept, coefficients and log scale, with delta-method standard errors."""
    shape = theta[-1]
    uncenter = np.eye(len(theta) - 1)
    uncenter[0, 1:] = -origin[:-1]
    coefficients = -uncenter @ theta[:-1] / shape

    jacobian = np.zeros_like(covariance)
    jacobian[:-1, :-1] = -uncenter / shape
    jacobian[:, -1] = -np.append(coefficients, 1) / shape
    estimates = np.append(coefficients, -math.log(shape))
    estimates[0] += origin[-1]
    std_errors = np.sqrt(np.diag(jacobian @ covariance @ jacobian.T))
    return tuple(estimates.tolist()), tuple(std_errors.tolist())
