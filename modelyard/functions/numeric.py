"""Null-safe arithmetic and date expressions."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def is_finite(value: Column | str) -> Column:
    """Check that a value is not null, NaN or infinite. Spark orders NaN above infinity."""
    return F.coalesce(F.abs(value) < math.inf, F.lit(False))


def all_present(values: Column | str) -> Column:
    """Check that an array is non-null and contains no nulls or NaNs.

    ``array_contains`` returns null if there is no match and the array contains a null. Unlike a
    higher-order function, it supports code generation.
    """
    return F.array_contains(values, math.nan).eqNullSafe(False)


def all_finite(values: Column | str) -> Column:
    """Check that an array is non-null and contains only finite numbers."""
    has_infinity = F.array_contains(values, math.inf) | F.array_contains(
        values, -math.inf
    )
    return all_present(values) & ~has_infinity


def is_finite_vector(values: Column | str, dimension: int) -> Column:
    """Check that an array has exactly ``dimension`` elements, all finite."""
    return all_finite(values) & (F.array_size(values) == dimension)


def sum_columns(terms: Sequence[Column]) -> Column:
    """Sum one or more columns pairwise to keep the expression tree shallow."""
    return (
        terms[0]
        if len(terms) == 1
        else sum_columns(terms[::2]) + sum_columns(terms[1::2])
    )


def percent(numerator: Column, denominator: Column | int) -> Column:
    """Return ``100 * numerator / denominator`` as a double, or null on division by zero."""
    return F.try_divide(numerator * 100.0, F.lit(denominator))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
