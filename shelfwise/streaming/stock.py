"""Stock labels, budgets and current state, computed from a stream of ``last_sold`` rows.

Rows are labelled as in a historical load, using the lookup versions selected by a schedule.
Lookups are reloaded for each micro-batch, so long-running streams pick up new versions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelfwise.availability.adjustment import filter_rated_rows, relabel_budget
from shelfwise.availability.classify import label_snapshot, snapshot_days
from shelfwise.availability.geography import Geography
from shelfwise.availability.jobs import FACT, fact_ranges
from shelfwise.availability.parameters import (
    FACT_KEY,
    IN_STOCK,
    ITEM_DAY,
    STORE_ITEM,
    Hierarchy,
    Rules,
    Schedule,
)
from shelfwise.session import min_shuffle_partitions
from shelfwise.sources.filesystem import FileSystem
from shelfwise.sources.partitioned import PartitionedLayout
from shelfwise.sources.scratch import Scratch
from shelfwise.sources.tables import Tables
from shelfwise.sources.versioned import BatchId, VersionedTable
from shelfwise.streaming.batches import foreach_batch

# Even a small batch lists, reads and writes one file per slice if it spans many stores.
_VENUES_PER_RUN, _STATE_SLICES = 128, 128

# Rows already counted in the budgets, partitioned by day and the batch they first arrived in.
_COUNTED_LAYOUT = PartitionedLayout(
    "venue_key bigint, item_key bigint, retailer_key bigint, day_key int, status int, batch bigint",
    ("day_key", "batch"),
)


def label_arrivals(
    snapshots: DataFrame,
    tables: Tables,
    rules: Rules,
    output: str,
    checkpoint: str,
    schedule: Schedule = Schedule(),
) -> DataStreamWriter:
    """Label incoming rows and append them to the fact table at ``output``.

    Rows already in the table are skipped, whether they are duplicates or from a replayed batch.
    """
    FileSystem(tables.spark).make_folder(output)

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        days = snapshot_days(batch_df)
        existing_df = FACT.read(tables.spark, output, {"day_key": days})
        ranges = fact_ranges(batch_df, existing_df)
        batch_tables = tables.replacing(last_sold=batch_df)
        labelled_df = _label_days(
            batch_tables, days, rules, schedule, keep_copies=not ranges.crowded
        )
        with min_shuffle_partitions(batch_df.sparkSession, ranges.tasks):
            FACT.append(
                ranges.distinct(labelled_df, known=existing_df), output, arranged=True
            )

    return foreach_batch(snapshots, process_batch, checkpoint)


def keep_budgets_current(
    snapshots: DataFrame,
    tables: Tables,
    rules: Rules,
    budgets: VersionedTable,
    checkpoint: str,
    schedule: Schedule = Schedule(),
) -> DataStreamWriter:
    """Maintain in-stock counts and the relabelling budget per item, retailer and day.

    Counted rows are stored in a side table, so duplicates in later batches are not counted twice.
    """
    spark = tables.spark
    counted_path = f"{budgets.path}/counted"
    FileSystem(spark).make_folder(counted_path)

    def aggregate_budgets(counts_df: DataFrame) -> DataFrame:
        in_stock = F.sum("total_in_stock")
        observed = F.sum("total_observed")
        return counts_df.groupBy(*ITEM_DAY).agg(
            in_stock.alias("total_in_stock"),
            observed.alias("total_observed"),
            relabel_budget(in_stock, observed).alias("budget"),
        )

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        if budgets.has_merged(batch_id):
            return
        batch_tables = tables.replacing(last_sold=batch_df)
        days = snapshot_days(batch_df)
        existing_df = _COUNTED_LAYOUT.read(
            spark, counted_path, {"day_key": days, "batch": range(batch_id.number)}
        )
        ranges = fact_ranges(batch_df, existing_df)
        labelled_df = _label_days(
            batch_tables, days, rules, schedule, keep_copies=not ranges.crowded
        )
        eligible_df = Geography.of(batch_tables).in_clusters(
            filter_rated_rows(labelled_df)
        )
        new_df = ranges.distinct(eligible_df, known=existing_df).withColumn(
            "batch", F.lit(batch_id.number)
        )
        batch_partitions = {"day_key": days, "batch": [batch_id.number]}
        with min_shuffle_partitions(batch_df.sparkSession, ranges.tasks):
            _COUNTED_LAYOUT.replace(
                new_df, counted_path, batch_partitions, arranged=True
            )
        counts_df = _COUNTED_LAYOUT.read(
            spark, counted_path, batch_partitions
        ).selectExpr(
            *ITEM_DAY,
            f"bigint(status = {IN_STOCK}) AS total_in_stock",
            "1L AS total_observed",
        )
        budgets.merge(counts_df, aggregate_budgets, F.col("day_key"), batch_id)

    return foreach_batch(snapshots, process_batch, checkpoint)


def keep_stock_state_current(
    snapshots: DataFrame,
    tables: Tables,
    rules: Rules,
    state: VersionedTable,
    checkpoint: str,
    schedule: Schedule = Schedule(),
) -> DataStreamWriter:
    """Maintain the latest label by ``day_key`` and the last in-stock day for each store item.

    Stores report individually, so the table is sliced by retailer and venue key range. A batch
    rewrites only the slices that contain its stores.
    """
    venue_bucket = F.floor(F.col("venue_key") / _VENUES_PER_RUN)
    slice_expr = F.pmod(F.xxhash64("retailer_key", venue_bucket), F.lit(_STATE_SLICES))

    def get_latest_state(df: DataFrame) -> DataFrame:
        return df.groupBy(*STORE_ITEM).agg(
            F.max("day_key").alias("day_key"),
            F.max_by("status", "day_key").alias("status"),
            F.max_by("sales_gap", "day_key").alias("sales_gap"),
            F.max("last_in_stock_day").alias("last_in_stock_day"),
        )

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        batch_tables = tables.replacing(last_sold=batch_df)
        days = snapshot_days(batch_df)
        labelled_df = _label_days(batch_tables, days, rules, schedule, keep_copies=True)
        in_stock_day = F.when(F.col("status") == IN_STOCK, F.col("day_key"))
        updates_df = labelled_df.select(
            *FACT_KEY, "status", "sales_gap", in_stock_day.alias("last_in_stock_day")
        )
        with Scratch(tables.spark) as scratch:
            state.merge(
                scratch.keep(get_latest_state(updates_df)),
                get_latest_state,
                slice_expr,
                batch_id,
            )

    return foreach_batch(snapshots, process_batch, checkpoint)


def _label_days(
    tables: Tables,
    days: list[int],
    rules: Rules,
    schedule: Schedule,
    *,
    keep_copies: bool,
) -> DataFrame:
    versions = list(map(schedule.on, days))
    return label_snapshot(
        tables, versions, rules, Hierarchy.HISTORY, keep_copies=keep_copies
    )
