"""Deterministic numeric expressions whose results do not depend on partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the ratio if both operands are positive, otherwise 0."""
    return F.when(
        (numerator > 0) & (denominator > 0), numerator / denominator
    ).otherwise(0.0)


def int_div(numerator: Column, denominator: Column) -> Column:
    """Return the integer quotient, truncated toward zero."""
    return F.call_function("div", numerator, denominator)


def ceil_div(numerator: Column, denominator: Column) -> Column:
    """Divide positive integers, rounding up.

    Uses integer arithmetic because floating-point error can make an exact 1 round up to 2.
    """
    return int_div(numerator + denominator - 1, denominator)


def seeded_hash(seed: int, *keys: str) -> Column:
    """Return a hex digest of the seed and key columns, for reproducible pseudo-random ordering."""
    return F.md5(F.concat_ws("|", F.lit(seed), *keys))
