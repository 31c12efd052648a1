"""Approximate distinct counts using fixed-size sketches that can be merged after a shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise.functions.names import quoted

# 2**14 registers give a standard error below 1 percent; low cardinalities are exact.
_REGISTER_BITS = 14


def distinct_sketch(column: str) -> Column:
    """Aggregate the non-null values of a column into a HyperLogLog sketch."""
    # Hash the values first: sketches ignore empty strings, which must count as a distinct value.
    name = quoted(column)
    return F.expr(
        f"hll_sketch_agg(if({name} IS NULL, NULL, xxhash64({name})), {_REGISTER_BITS})"
    )
