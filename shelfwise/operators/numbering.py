"""Consecutive row numbering in sort order, without a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.sources.scratch import Scratch

# monotonically_increasing_id stores the row number in these low bits and the partition ID above.
_ROW_BITS = 33


def add_row_numbers(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[str],
    output_col: str,
    scratch: Scratch,
) -> tuple[DataFrame, int]:
    """Add ``output_col``, numbering rows consecutively from 1 per non-null ``group_col`` value.

    Range partitioning spreads even a single group evenly across tasks. Its boundaries are sampled,
    so the sorted rows are checkpointed before counting: recomputing them after losing an executor
    could move a row to another partition. Also returns the total row count.
    """
    sorted_df = df.repartitionByRange(group_col, *order_by).sortWithinPartitions(
        group_col, *order_by
    )
    sorted_df, total = scratch.keep_counting(
        sorted_df.withColumn("_id", F.monotonically_increasing_id())
    )
    sorted_df = sorted_df.withColumn("_range", F.shiftright("_id", _ROW_BITS))

    # Groups are contiguous, so this aggregate has at most (partitions + groups) rows.
    segments = sorted_df.groupBy(group_col, "_range").agg(
        F.count("*").alias("_rows"), F.max("_id").alias("_last_id")
    )
    running_count = F.sum("_rows").over(Window.partitionBy(group_col).orderBy("_range"))
    offsets = segments.select(
        group_col, "_range", (running_count - F.col("_last_id")).alias("_shift")
    )
    joined_df = sorted_df.join(F.broadcast(offsets), [group_col, "_range"])
    return (
        joined_df.select(
            *df.columns, (F.col("_id") + F.col("_shift")).alias(output_col)
        ),
        total,
    )
