"""Deduplicate, join a lookup table and partition the result for writing in a single shuffle.

Input and lookup rows are co-partitioned into numbered *buckets* (the ``_lane`` column), one per
task, so rows are shuffled and sorted once, before the join widens them. A *group* covers a few
output partitions. Small groups share buckets, a large group's keys are hashed across dedicated
buckets, and a hot key is salted across several buckets with its lookup row replicated to each.

Sizes are estimated by sampling about fifty rows per bucket, which affects performance, not results.
"""

import math
from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwise.operators.combine import null_safe_join, union_all
from shelfwise.sources.literals import literal_table

# Full and minimum bucket sizes in sampled rows. Hashing is uneven, so buckets target half capacity.
_FULL_LANE, _SMALLEST_LANE = 100, 4


def look_up_distinct(
    rows: DataFrame,
    table: DataFrame,
    table_keys: DataFrame,
    *,
    group: Sequence[str],
    key: Sequence[str],
    within_key: Sequence[str],
    rows_per_task: int,
    combine: Callable[[DataFrame, Sequence[str]], DataFrame] | None = None,
) -> DataFrame:
    """Deduplicate ``rows`` by ``key`` and ``within_key``, then left join ``table`` on ``key``.

    ``key`` must include ``group`` and sorts fastest with its highest-cardinality column first.
    ``table_keys`` approximates the keys of ``table`` and is sampled instead, so ``table`` is only
    computed once. If ``combine`` is given, ``table`` holds unaggregated rows. The same shuffle
    co-locates them, and ``combine`` then aggregates them by the columns passed to it.
    """
    dedup_keys = [*key, *within_key]
    keys_df = union_all([rows.select(*dedup_keys), table_keys.select(*key)])
    sample = keys_df.sample(min(_FULL_LANE / rows_per_task, 1.0), seed=1).collect()
    if max(Counter(sample).values(), default=0) >= _FULL_LANE // 2:
        # Salting cannot split duplicates of the same row, so reduce them map-side first.
        rows = rows.dropDuplicates(dedup_keys)
        table = table.distinct() if combine else table
    buckets = _SaltBuckets(
        sample, group, key, rows.sparkSession.sparkContext.defaultParallelism
    )
    rows = buckets.deal(rows, F.array(_hash_bucket(within_key, F.col("_key_lanes"))))
    table = buckets.deal(table, F.sequence(F.lit(0), F.col("_key_lanes") - 1))

    # The join reuses the window's sort order.
    join_keys = [*key, "_lane"]
    row_number = F.row_number().over(
        Window.partitionBy(*join_keys, *within_key).orderBy("_lane")
    )
    deduped_df = rows.withColumn("_place", row_number).filter("_place = 1")
    table = combine(table, join_keys) if combine else table
    return deduped_df.join(table, join_keys, "left").drop("_place", "_lane")


class _SaltBuckets:
    """Bucket ranges (start and count) for each hot key, each large group and all remaining rows."""

    def __init__(
        self, sample: Sequence, group: Sequence[str], key: Sequence[str], cores: int
    ):
        self._group = group
        self._key = key
        self._count = 0
        self._share = min(max(len(sample) // cores, _SMALLEST_LANE), _FULL_LANE // 2)
        self._of_keys, sample = self._set_apart(sample, key)
        self._of_groups, sample = self._set_apart(sample, group)
        self._shared = self._open(len(sample))

    def deal(self, rows: DataFrame, salts: Column) -> DataFrame:
        """Repartition rows by bucket. ``salts`` lists which of a hot key's buckets get the row."""
        columns = rows.columns
        rows = self._with_lanes(rows, self._key, self._of_keys, "_key")
        rows = self._with_lanes(rows, self._group, self._of_groups, "_group")
        start, count = self._shared
        bucket_id = F.coalesce(
            F.col("_key_first") + F.col("_nth"),
            F.col("_group_first") + _hash_bucket(self._key, F.col("_group_lanes")),
            start + _hash_bucket(self._group, F.lit(count)),
        )
        return (
            rows.withColumn("_nth", F.explode_outer(salts))
            .select(*columns, bucket_id.alias("_lane"))
            .repartitionById(self._count, "_lane")
        )

    def _set_apart(
        self, sample: Sequence, columns: Sequence[str]
    ) -> tuple[list[tuple], list]:
        """Allocate buckets to frequent values; return the allocations and the remaining sample."""
        values = [tuple(row[name] for name in columns) for row in sample]
        frequent = {
            value: n for value, n in Counter(values).items() if 2 * n >= self._share
        }
        remaining = [row for row, value in zip(sample, values) if value not in frequent]
        return [(*value, *self._open(n)) for value, n in frequent.items()], remaining

    def _open(self, sample_size: int) -> tuple[int, int]:
        start = self._count
        count = max(math.ceil(sample_size / self._share), 1)
        self._count += count
        return start, count

    @staticmethod
    def _with_lanes(
        rows: DataFrame, columns: Sequence[str], allocations: list, prefix: str
    ) -> DataFrame:
        schema = StructType([rows.schema[name] for name in columns]).toNullable()
        schema = schema.add(f"{prefix}_first", "integer").add(
            f"{prefix}_lanes", "integer"
        )
        allocations_df = F.broadcast(
            literal_table(rows.sparkSession, allocations, schema)
        )
        return null_safe_join(rows, allocations_df, columns, "left")


def _hash_bucket(columns: Sequence[str], num_buckets: Column) -> Column:
    return F.pmod(F.hash(*columns), num_buckets)
