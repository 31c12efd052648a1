"""Join and union helpers shared across jobs."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.sources.literals import literal_table


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def look_up(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a large, possibly skewed DataFrame to a computed lookup table of unknown size.

    Adaptive query execution broadcasts the lookup table if it is small, and otherwise splits skewed
    partitions. Skew handling requires a shuffle on both sides of the join, which a table just
    grouped by the join keys would skip. The rebalance hint forces that shuffle.
    """
    return df.join(lookup_df.hint("rebalance"), list(keys), how)


def filter_known_keys(
    df: DataFrame, reference_df: DataFrame, key: str, max_broadcast_keys: int = 100_000
) -> DataFrame:
    """Keep rows whose ``key`` is in ``reference_df``. Suited to large tables where most rows match.

    Only distinct keys are shuffled to find the missing ones. Up to ``max_broadcast_keys`` of those
    are broadcast for an anti join, which avoids shuffling ``df``. Otherwise a semi join is used.
    """
    df = df.filter(F.col(key).isNotNull())
    keys_df = df.select(key).distinct()
    missing_keys = keys_df.join(reference_df, key, "anti").take(max_broadcast_keys + 1)
    if len(missing_keys) > max_broadcast_keys:
        return df.join(reference_df, key, "semi")
    missing_keys_df = literal_table(df.sparkSession, missing_keys, keys_df.schema)
    return df.join(F.broadcast(missing_keys_df), key, "anti")


def force_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for the next join of ``df``, so neither side is broadcast.

    Spark picks broadcast joins from compressed file sizes and ignores rows added by ``explode``,
    so it can estimate tens of millions of rows at a few megabytes and collect them to the driver.
    """
    return df.hint("merge")


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )
