"""The Weibull accelerated failure time model as column expressions."""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from modelyard.functions.numeric import is_finite_vector


@dataclass(frozen=True)
class WeibullModel:
    """``S(t) = exp(-(t / L) ** (1 / scale))`` with ``L = exp(intercept + coefficients . x)``.

    Every expression is null unless ``features`` contains one finite number per coefficient.
    """

    intercept: float
    coefficients: tuple[float, ...]
    scale: float

    def __post_init__(self) -> None:
        if not all(
            map(math.isfinite, (self.intercept, *self.coefficients, self.scale))
        ):
            raise ValueError("the parameters of a Weibull model must be finite")
        if self.scale <= 0:
            raise ValueError(f"scale must be positive, got {self.scale}")

    def score(self, features: Column) -> Column:
        """Return ``coefficients . x``. A higher score means a longer predicted lifetime."""
        terms = (
            weight * F.get(features, index)
            for index, weight in enumerate(self.coefficients)
        )
        return F.when(
            is_finite_vector(features, len(self.coefficients)), sum(terms, F.lit(0.0))
        )

    def characteristic_life(self, features: Column) -> Column:
        """Return ``L``, the 63.2% quantile of the event time (not the mean or median)."""
        return F.exp(self.intercept + self.score(features))

    def quantile(self, features: Column, probability: float) -> Column:
        """Return the time by which the event occurs with the given probability."""
        if not 0 < probability < 1:
            raise ValueError(
                f"a quantile probability must lie between 0 and 1, got {probability}"
            )
        return (
            self.characteristic_life(features)
            * (-math.log1p(-probability)) ** self.scale
        )

    def cumulative_hazard(self, features: Column, time: Column) -> Column:
        """Return ``-ln S(time)``. Its sum over subjects is the expected number of events."""
        return F.exp(self._log_cumulative_hazard(features, time))

    def log_likelihood(
        self, features: Column, time: Column, observed: Column
    ) -> Column:
        """Return the log density for an observed event, or the log survival if censored."""
        log_hazard = self._log_cumulative_hazard(features, time)
        event_term = log_hazard - math.log(self.scale) - F.log(time)
        return F.when(observed, event_term).otherwise(0.0) - F.exp(log_hazard)

    def risk(self, features: Column, age: Column, horizon: float) -> Column:
        """Return the probability of an event within ``horizon``, given survival to ``age``."""
        # Compute the increment as a fraction of the final cumulative hazard, since subtraction
        # would cause catastrophic cancellation.
        hazard_fraction = -F.expm1(-F.log1p(horizon / age) / self.scale)
        return -F.expm1(
            -self.cumulative_hazard(features, age + horizon) * hazard_fraction
        )

    def median_remaining(self, features: Column, age: Column) -> Column:
        """Return the median residual lifetime, given survival to ``age``."""
        hazard = self.cumulative_hazard(features, age)
        early = (
            self.characteristic_life(features) * (hazard + math.log(2)) ** self.scale
            - age
        )
        late = age * F.expm1(
            self.scale * F.log1p(F.try_divide(F.lit(math.log(2)), hazard))
        )
        return F.when(hazard > 1, late).otherwise(early)

    def _log_cumulative_hazard(self, features: Column, time: Column) -> Column:
        return (F.log(time) - self.intercept - self.score(features)) / self.scale
