"""Purchase order line history: upserts, change detection and attribute cardinality growth."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.names import quoted
from shelfwise.functions.sketches import distinct_sketch
from shelfwise.operators.dedup import descending_key, deduplicate_by_key
from shelfwise.sources.schemas import PO_ATTRIBUTES
from shelfwise.sources.versioned import INCOMING, VersionedTable


def upsert_lines(table: VersionedTable, updates_df: DataFrame) -> None:
    """Upsert incoming rows into the table of current order lines.

    A line is replaced in full, and only by a row with a higher ``file_id``, so late or duplicate
    batches are safe. ``first_file_id`` is the lowest batch ID seen for the line.
    """
    # Line keys increase over time, so an upsert touches few buckets of a million consecutive keys.
    key_bucket = F.expr("pmod(po_dim_key div 1000000, 1024)")
    table.merge(
        updates_df.withColumn("first_file_id", F.col("file_id")),
        lambda df: deduplicate_by_key(
            df,
            ["po_dim_key"],
            [descending_key("file_id"), INCOMING],
            first_file_id=F.min("first_file_id"),
        ),
        key_bucket,
    )


def attribute_changes(
    lines: DataFrame, attributes: Sequence[str] = PO_ATTRIBUTES
) -> DataFrame:
    """Return one row per attribute that changed since the order line's previous batch.

    If a line has duplicates within a batch, the maximum value of each attribute is used.
    """
    max_exprs = ", ".join(f"max({quoted(name)})" for name in attributes)
    # Aggregation leaves one row per line and batch, which bounds the window partition size.
    line_window = Window.partitionBy("po_dim_key").orderBy("file_id")
    return (
        lines.groupBy("po_dim_key", "file_id")
        .agg(F.expr(f"array({max_exprs})").alias("new_values"))
        .withColumns(
            {
                "previous_file_id": F.lag("file_id").over(line_window),
                "old_values": F.lag("new_values").over(line_window),
            }
        )
        .filter(F.isnotnull("previous_file_id"))
        .select("*", F.posexplode("new_values").alias("slot", "new_value"))
        .select(
            "po_dim_key",
            "file_id",
            F.get(F.lit(list(attributes)), "slot").alias("attribute_name"),
            "previous_file_id",
            F.get("old_values", "slot").alias("old_value"),
            "new_value",
        )
        .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
    )


def attribute_growth(
    lines: DataFrame, attributes: Sequence[str] = PO_ATTRIBUTES
) -> DataFrame:
    """Estimate each attribute's per-batch and cumulative cardinality to size its key table.

    A single scan builds an HLL sketch per batch and attribute; only the sketches are shuffled.
    """
    summaries = F.array(
        *(
            F.struct(
                F.count(name).alias("values"), distinct_sketch(name).alias("sketch")
            )
            for name in attributes
        )
    )
    running_window = Window.partitionBy("slot").orderBy("file_id")
    return (
        lines.groupBy("file_id")
        .agg(summaries.alias("summaries"))
        .select("file_id", F.posexplode("summaries").alias("slot", "summary"))
        .select(
            F.get(F.lit(list(attributes)), "slot").alias("attribute_name"),
            "file_id",
            F.col("summary.values").alias("value_count"),
            F.hll_sketch_estimate("summary.sketch").alias("batch_distinct"),
            F.hll_sketch_estimate(
                F.hll_union_agg("summary.sketch").over(running_window)
            ).alias("total_distinct"),
        )
    )
