"""Surrogate key lookups for fact tables, with support for late-arriving dimension members."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.dimensions.attributes import UNKNOWN_KEY
from shelfwise.sources.catalog import Table
from shelfwise.sources.partitioned import rebalance_for_write

# Maps each string column of a fact table to its surrogate key column name and a lookup
# DataFrame with ``member_value`` and ``member_key`` columns.
KeySources = Mapping[str, tuple[str, DataFrame]]


def with_surrogate_keys(df: DataFrame, key_sources: KeySources) -> DataFrame:
    """Populate each surrogate key column, using ``UNKNOWN_KEY`` for null or unmatched values.

    Members are read directly from their tables, so Spark has size estimates and broadcasts small
    dimensions. For the rest, adaptive query execution splits skewed keys and nulls across tasks.
    """
    for column, (key_column, members_df) in key_sources.items():
        lookup_df = members_df.select(F.col("member_value").alias(column), "member_key")
        df = (
            df.join(lookup_df, column, "left")
            .withColumn(key_column, F.coalesce("member_key", F.lit(UNKNOWN_KEY)))
            .drop("member_key")
        )
    return df


def write_keyed_fact(table: Table, df: DataFrame, key_sources: KeySources) -> None:
    """Write complete batches of fact rows with surrogate keys, overwriting their partitions."""
    keyed_df = with_surrogate_keys(df, key_sources).withColumn("repaired", F.lit(False))
    table.create_if_absent(keyed_df.schema, partition_by=["file_id"])
    table.replace_partitions(rebalance_for_write(keyed_df, "file_id"), "file_id")


def repair_keyed_fact(table: Table, key_sources: KeySources) -> list[int]:
    """Backfill keys for late-arriving members and flag the updated rows as ``repaired``.

    Only batches with an unknown key for a non-null value are rewritten. Returns their ids.
    """
    key_columns = [key_column for key_column, _ in key_sources.values()]
    unresolved_conditions = [
        F.isnotnull(column) & (F.col(key_column) == UNKNOWN_KEY)
        for column, (key_column, _) in key_sources.items()
    ]
    pending_df = (
        table.read()
        .filter(reduce(or_, unresolved_conditions))
        .select("file_id")
        .distinct()
    )
    batch_ids = sorted(row.file_id for row in pending_df.collect())
    if batch_ids:
        existing_df = table.read().filter(F.col("file_id").isin(batch_ids))
        # Assigned keys never change, so repeating every lookup only updates the unknown ones.
        rekeyed_df = with_surrogate_keys(
            existing_df.withColumn("old_keys", F.array(*key_columns)), key_sources
        )
        is_repaired = F.col("repaired") | (F.col("old_keys") != F.array(*key_columns))
        output_df = rebalance_for_write(
            rekeyed_df.withColumn("repaired", is_repaired), "file_id"
        )
        table.replace_partitions(output_df, "file_id")
    return batch_ids
