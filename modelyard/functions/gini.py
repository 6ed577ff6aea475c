"""Gini impurity of an array of class counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Treat impurities within this tolerance as equal so floating-point error cannot break a tie.
IMPURITY_TOLERANCE = 1e-12


def total(counts: Column | str) -> Column:
    """Return the total row count across all classes."""
    return F.aggregate(counts, F.lit(0).cast("long"), lambda acc, count: acc + count)


def weighted_purity(counts: Column | str) -> Column:
    """Return the row count times ``1 - impurity``. A split's gain is the increase in this value."""
    sum_of_squares = F.aggregate(counts, F.lit(0.0), lambda acc, count: acc + count**2)
    return F.try_divide(sum_of_squares, total(counts))


def impurity(counts: Column | str) -> Column:
    """Return the Gini impurity: one minus the sum of squared class proportions."""
    return 1 - F.try_divide(weighted_purity(counts), total(counts))
