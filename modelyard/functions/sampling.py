"""Deterministic sampling based on a hash of the row key.

``rand()`` and ``DataFrame.sample`` depend on partitioning, so counting, fitting and reporting could
each see different rows. Hashing the key gives the same sample across actions and runs.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 12345


def key_hash(key: str, seed: int = DEFAULT_SEED) -> Column:
    """Return the first 32 bits of ``MD5('<seed>:<key>')`` as a long."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def uniform_from_key(key: str, seed: int = DEFAULT_SEED) -> Column:
    """Map the key to a deterministic, uniformly distributed value in [0, 1)."""
    return key_hash(key, seed) / float(2**32)


def in_sample(key: str, fraction: float, seed: int = DEFAULT_SEED) -> Column:
    """Check whether the row is sampled. A larger fraction yields a superset of a smaller one."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie from 0 to 1, got {fraction}")
    return F.lit(True) if fraction == 1 else uniform_from_key(key, seed) < fraction


def assign_fold(key: str, num_folds: int, seed: int = DEFAULT_SEED) -> Column:
    """Return the row's zero-based cross-validation fold."""
    return (key_hash(key, seed) % num_folds).cast("int")
