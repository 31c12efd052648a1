"""Deduplication by key.

These operators use aggregates rather than windows: map-side partial aggregation shuffles at most
one row per key per task, regardless of the number of duplicates. Null is a valid key value.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.names import quoted


def descending_key(column: Column | str) -> Column:
    """Return a descending sort key for an integer column. Unlike negation, it cannot overflow."""
    return F.bitwise_not(column)


def deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **aggs: Column,
) -> DataFrame:
    """Keep the first full row for each key, sorted ascending by ``order_by``.

    Ties are broken by row hash, so the result is deterministic across reruns and task retries. Each
    entry in ``aggs`` replaces the named column with an aggregate over all rows for the key.
    """
    value_cols = ", ".join(
        quoted(name) for name in rows.columns if name not in (*keys, *aggs)
    )
    packed_df = rows.select(
        *keys,
        *aggs,
        F.expr(f"struct({value_cols})").alias("_row"),
        F.struct(*order_by, F.expr(f"xxhash64({value_cols})")).alias("_order"),
    )
    deduped_df = packed_df.groupBy(*keys).agg(
        F.min_by("_row", "_order").alias("_row"),
        *(agg.alias(name) for name, agg in aggs.items()),
    )
    return deduped_df.select(*keys, *aggs, "_row.*").selectExpr(
        *map(quoted, rows.columns)
    )


def get_earliest_batch_values(
    rows: DataFrame, keys: Sequence[str], batch_col: str, measures: Sequence[str]
) -> DataFrame:
    """Return each key's earliest batch and each measure's maximum non-null value in that batch."""
    sort_key = descending_key(batch_col)
    return rows.groupBy(*keys).agg(
        F.min(batch_col).alias(batch_col),
        *(
            F.max(F.struct(sort_key, measure))[measure].alias(measure)
            for measure in measures
        ),
    )
