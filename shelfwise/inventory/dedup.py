"""Deduplicate inventory to one row per SKU, store and day.

Later batches resend rows, sometimes with different values. The earliest batch takes precedence.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.dedup import get_earliest_batch_values, deduplicate_by_key
from shelfwise.operators.key_ranges import KeyRanges
from shelfwise.session import job_settings
from shelfwise.sources.versioned import INCOMING, VersionedTable

INVENTORY_KEY = ("retailer_sku", "store_num", "tm_dim_key")

# A row takes about 500 bytes during a sort, fifty times its size on disk.
ROWS_PER_TASK = 300_000


def deduplicate(inventory: DataFrame) -> DataFrame:
    """Keep one full row per key, from the lowest ``file_id``. Key comparison is null-safe."""
    return keep_first_by_week(inventory, ["file_id"])


def keep_first_by_week(
    rows: DataFrame, order_by: Sequence[str], **aggs: Column
) -> DataFrame:
    """Apply ``deduplicate_by_key`` per inventory key, in size-bounded partitions of a few weeks."""
    keys = ("_week", *INVENTORY_KEY)
    rows = rows.withColumn("_week", week_slice_id())
    key_ranges = KeyRanges.fitting(keys, ROWS_PER_TASK, rows)
    if key_ranges.crowded:
        return key_ranges.deal(deduplicate_by_key(rows, keys, order_by, **aggs)).drop(
            "_week"
        )
    return deduplicate_by_key(key_ranges.deal(rows), keys, order_by, **aggs).drop(
        "_week"
    )


def load_deduplicated(inventory: DataFrame, output: str) -> None:
    """Append the deduplicated rows to an unpartitioned Parquet directory."""
    with job_settings(inventory.sparkSession):
        deduplicate(inventory).write.mode("append").parquet(output)


def merge_delivery(
    table: VersionedTable, delivery_df: DataFrame, delivery_no: int
) -> None:
    """Upsert a delivery into the deduplicated table, rewriting only the affected weeks.

    An existing row is replaced only by one with a strictly lower ``file_id``, so batches can arrive
    out of order or be replayed. ``delivery_no`` increases with each new delivery; ``inserted_by``
    records the delivery that first inserted a key, and ``written_by`` the one whose row is kept.
    """
    delivery_col = F.lit(delivery_no)
    table.merge(
        delivery_df.withColumns(
            {"inserted_by": delivery_col, "written_by": delivery_col}
        ),
        lambda rows: keep_first_by_week(
            rows, ["file_id", INCOMING], inserted_by=F.min("inserted_by")
        ),
        week_slice_id(),
        arranged=True,
    )


def week_slice_id() -> Column:
    """Return a row's slice ID in the stored inventory table: one per week, -1 for a null date."""
    return F.expr("coalesce(pmod(tm_dim_key div 7, 1024), -1)")


def daily_values(inventory: DataFrame, *measures: str) -> DataFrame:
    """Return each measure's maximum in the earliest batch per non-null key, dated by ``day_key``.

    Unlike ``deduplicate``, this reads only the named columns and resolves ties deterministically.
    """
    valid_df = inventory.dropna(subset=list(INVENTORY_KEY))
    earliest_df = get_earliest_batch_values(
        valid_df, INVENTORY_KEY, "file_id", measures
    )
    return earliest_df.withColumnRenamed("tm_dim_key", "day_key").drop("file_id")
