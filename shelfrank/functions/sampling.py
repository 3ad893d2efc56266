"""Deterministic hash-based sampling and exact sample sizes."""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, pmod, xxhash64


def seeded_hash(seed: int, *keys: Column | str) -> Column:
    """Return a uniformly distributed 64-bit hash that depends only on the seed and the keys.

    Unlike ``rand``, it is stable across repartitioning and the recomputation of a lost partition.
    """
    return xxhash64(lit(seed).cast("long"), *keys)


def bucket(n_buckets: int | Column, seed: int, *keys: Column | str) -> Column:
    """Hash the keys to a deterministic, uniformly distributed bucket from 0 to ``n_buckets - 1``."""
    return pmod(seeded_hash(seed, *keys), lit(n_buckets)).cast("int")


def as_ratio(fraction: float) -> Fraction:
    """Convert a float to a rational number, so that 29% of 100 rows is 29 and not 28.999..."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, not {fraction}")
    return Fraction(fraction).limit_denominator(1_000_000)


def floor_fraction(size: Column, fraction: float) -> Column:
    """Compute ``floor(size * fraction)`` using integer arithmetic."""
    ratio = as_ratio(fraction)
    return call_function("div", size * ratio.numerator, lit(ratio.denominator))


def round_fraction(size: Column, fraction: float) -> Column:
    """Compute ``floor(size * fraction + 0.5)`` using integer arithmetic."""
    ratio = as_ratio(fraction)
    numerator = size * (2 * ratio.numerator) + ratio.denominator
    return call_function("div", numerator, lit(2 * ratio.denominator))
