"""Ranking within groups that may be too large for one task.

A window function sends a whole group to one task. To avoid that, each group is split into *bands*:
coarse, contiguous ranges of its sort order. A row's rank is the row count of the preceding bands,
computed by a small aggregation, plus its rank within its own band.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.combine import look_up


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Because the limit is constant, Spark applies it to each group in every task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def fill_quotas(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    quota_col: str,
    *,
    is_large: Column,
    band: Column,
) -> DataFrame:
    """Return the first rows of each group, up to the limit in ``quota_col``.

    Only groups matching ``is_large`` are split into bands. ``band`` must be non-decreasing when
    rows are sorted by ``order_by``, and group columns must be non-null.
    """
    band_keys = [*group_cols, "_band"]
    banded_df = df.withColumn("_band", F.when(is_large, band))
    band_sizes = (
        banded_df.filter(is_large).groupBy(*band_keys).agg(F.count("*").alias("_rows"))
    )
    rank_in_band = F.row_number().over(
        Window.partitionBy(*band_keys).orderBy(*order_by)
    )
    return (
        banded_df.join(_compute_band_offsets(band_sizes, group_cols), band_keys, "left")
        .withColumn("_rank", F.coalesce("_before", F.lit(0)) + rank_in_band)
        .filter(F.col("_rank") <= F.col(quota_col))
        .select(*df.columns)
    )


def rank_by_fraction(
    df: DataFrame,
    group_cols: Sequence[str],
    fraction_col: str,
    rank_col: str,
    num_bands: int = 1024,
) -> DataFrame:
    """Add ``rank_col``: the SQL ``RANK`` within each group by descending ``fraction_col`` (0 to 1).

    Only distinct values are sorted, so ties collapse to a single row. Group columns must be
    non-null. ``df`` is read more than once, so it should be cheap to compute or materialised.
    """
    counts = df.groupBy(*group_cols, fraction_col).agg(F.count("*").alias("_rows"))
    counts = counts.withColumn("_band", -F.floor(F.col(fraction_col) * num_bands))
    band_sizes = counts.groupBy(*group_cols, "_band").agg(F.sum("_rows").alias("_rows"))
    running_count = F.sum("_rows").over(
        Window.partitionBy(*group_cols, "_band").orderBy(F.desc(fraction_col))
    )
    ranks = counts.join(
        _compute_band_offsets(band_sizes, group_cols), [*group_cols, "_band"]
    ).select(
        *group_cols,
        fraction_col,
        (F.col("_before") + running_count - F.col("_rows") + 1).alias(rank_col),
    )
    return look_up(df, ranks, [*group_cols, fraction_col]).select(*df.columns, rank_col)


def _compute_band_offsets(
    band_sizes: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    running_count = F.sum("_rows").over(
        Window.partitionBy(*group_cols).orderBy("_band")
    )
    return band_sizes.select(
        *group_cols, "_band", (running_count - F.col("_rows")).alias("_before")
    )
