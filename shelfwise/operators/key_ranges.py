"""Range partitioning by key.

A single shuffle both co-locates each key's rows and prepares the table for writing: if the key
starts with the partition columns, each task writes few output partitions, in an order that
compresses well. The task count scales with the row count, so memory per task stays bounded.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.combine import union_all

# Task sizes in sampled rows: a full task, and the minimum worth scheduling on an idle core.
_FULL_TASK, _SMALLEST_TASK = 100, 2


@dataclass(frozen=True)
class KeyRanges:
    """A range partitioning spec: the key columns and the number of partitions.

    ``crowded_keys`` holds the hashes of hot keys that would each fill a task. Range partitioning
    cannot split a key, so their rows should be pre-aggregated.
    """

    keys: Sequence[str]
    tasks: int
    crowded_keys: list[int]

    @classmethod
    def fitting(cls, keys: Sequence[str], rows_per_task: int, *dfs: DataFrame) -> Self:
        """Size the partitions from a sample of keys. Sampling affects performance, not results."""
        keys_df = union_all(df.select(*keys) for df in dfs)
        counts = (
            keys_df.sample(min(_FULL_TASK / rows_per_task, 1.0), seed=1)
            .groupBy(*keys)
            .count()
        )
        hot_keys_agg = F.collect_list(
            F.when(F.col("count") >= _FULL_TASK, F.xxhash64(*keys))
        )
        sample_size, hot_keys = counts.agg(
            F.coalesce(F.sum("count"), F.lit(0)), hot_keys_agg
        ).first()
        cores = min(
            keys_df.sparkSession.sparkContext.defaultParallelism,
            sample_size // _SMALLEST_TASK,
        )
        return cls(keys, max(math.ceil(sample_size / _FULL_TASK), cores, 1), hot_keys)

    @property
    def crowded(self) -> bool:
        return bool(self.crowded_keys)

    def deal(self, df: DataFrame) -> DataFrame:
        return df.repartitionByRange(self.tasks, *self.keys)

    def deal_counted(self, df: DataFrame) -> DataFrame:
        """Repartition with a ``count`` column to sum, pre-aggregating hot keys' duplicate rows."""
        if not self.crowded:
            return self.deal(df).withColumn("count", F.lit(1))
        is_hot_key = F.xxhash64(*self.keys).isin(self.crowded_keys)
        counts = df.filter(is_hot_key).groupBy(*df.columns).count()
        return self.deal(
            union_all([counts, df.filter(~is_hot_key).withColumn("count", F.lit(1))])
        )

    def distinct(self, df: DataFrame, known: DataFrame | None = None) -> DataFrame:
        """Return one row per key not in ``known``, sorted by key. Null is a valid key value."""
        flagged_df = df.withColumn("_new", F.lit(True))
        if known is not None:
            flagged_df = union_all(
                [flagged_df, known.select(*self.keys, F.lit(False).alias("_new"))]
            )
        row_number = F.row_number().over(Window.partitionBy(*self.keys).orderBy("_new"))
        ranked_df = self.deal(flagged_df).withColumn("_place", row_number)
        return ranked_df.filter("_place = 1 AND _new").drop("_place", "_new")
