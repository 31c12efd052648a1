"""Streaming inventory deduplication and surrogate key assignment for attribute values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelfwise.dimensions.attributes import AttributeKeys
from shelfwise.inventory.dedup import keep_first_by_week, week_slice_id
from shelfwise.sources.versioned import BatchId, VersionedTable
from shelfwise.streaming.batches import foreach_batch


def deduplicate_inventory_stream(
    inventory_df: DataFrame, table: VersionedTable, checkpoint: str
) -> DataStreamWriter:
    """Keep the row with the lowest ``file_id`` per key, counting all rows seen in ``row_count``."""

    def deduplicate(df: DataFrame) -> DataFrame:
        return keep_first_by_week(df, ["file_id"], row_count=F.sum("row_count"))

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        table.merge(batch_df, deduplicate, week_slice_id(), batch_id, arranged=True)

    counts_df = inventory_df.withColumn("row_count", F.lit(1).cast("bigint"))
    table.create_if_absent(counts_df.schema.toNullable())
    return foreach_batch(counts_df, process_batch, checkpoint)


def maintain_surrogate_keys(
    stream_df: DataFrame,
    attributes: Sequence[str],
    keys: AttributeKeys,
    checkpoint: str,
) -> DataStreamWriter:
    """Assign surrogate keys to previously unseen attribute values in each micro-batch."""

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        keys.extend(batch_df, attributes, run_no=batch_id.number + 1)

    return foreach_batch(stream_df, process_batch, checkpoint)
