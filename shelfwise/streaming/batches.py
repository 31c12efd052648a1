"""Helpers for reading file streams and processing micro-batches."""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from shelfwise.sources.filesystem import FileSystem
from shelfwise.sources.versioned import BatchId, VersionedTable


def read_file_stream(
    spark: SparkSession,
    input_path: str,
    schema: str,
    max_bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files recursively from ``input_path``, regardless of file age."""
    # By default, Spark skips files more than a week older than the newest file it has seen.
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    if max_bytes_per_batch is not None:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    return reader.parquet(input_path)


def foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, BatchId], None],
    checkpoint: str,
) -> DataStreamWriter:
    """Return a writer that calls ``process_batch`` with each micro-batch and its ID.

    A restart can replay the last batch with the same ID, so ``process_batch`` must be idempotent.
    """

    def process_with_batch_id(batch_df: DataFrame, batch_no: int) -> None:
        metadata = json.loads(
            FileSystem(stream_df.sparkSession).read_text(f"{checkpoint}/metadata")
        )
        process_batch(batch_df, BatchId(metadata["id"], batch_no))

    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint
    )
    return writer.foreachBatch(process_with_batch_id)


def merge_each_batch(
    stream_df: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
    slice_expr: Column,
    table: VersionedTable,
    checkpoint: str,
) -> DataStreamWriter:
    """Merge each micro-batch into a table exactly once; see ``VersionedTable.merge``.

    The table records the last merged batch ID and rejects batches from any other checkpoint.
    """
    table.create_if_absent(merge_fn(stream_df).schema)

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        table.merge(batch_df, merge_fn, slice_expr, batch_id)

    return foreach_batch(stream_df, process_batch, checkpoint)


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the last run, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
