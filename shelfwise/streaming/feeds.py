"""Streaming ingestion of dated feed files, with fill rate and orphan key monitoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelfwise.feeds.layouts import Layouts
from shelfwise.feeds.orphans import FEED_COLUMN, MASTER_JOIN_KEY, ForeignKeyChecks
from shelfwise.feeds.records import to_records
from shelfwise.functions.days import week_end
from shelfwise.functions.numbers import safe_ratio
from shelfwise.functions.text import key_number
from shelfwise.operators.combine import union_all
from shelfwise.sources.partitioned import PartitionedLayout, rebalance_for_write
from shelfwise.sources.schemas import DATED_FEED
from shelfwise.sources.scratch import Scratch
from shelfwise.sources.versioned import BatchId, VersionedTable
from shelfwise.streaming.batches import merge_each_batch, foreach_batch

# Master keys seen so far, partitioned by the batch they arrived in.
_MASTER_KEYS_LAYOUT = PartitionedLayout(
    "master string, key_number int, batch bigint", ("batch",)
)


def ingest_postings(
    postings_df: DataFrame, output: str, checkpoint: str
) -> DataStreamWriter:
    """Append posted rows as is, exactly once, to a table partitioned by feed type and date."""
    partition_cols = "feed_type", "calendar_dt"
    writer = (
        rebalance_for_write(postings_df, *partition_cols)
        .writeStream.format("parquet")
        .partitionBy(*partition_cols)
    )
    return writer.options(path=output, checkpointLocation=checkpoint)


def maintain_load_log(
    spark: SparkSession, ingested_path: str, load_log: VersionedTable, checkpoint: str
) -> DataStreamWriter:
    """Maintain one log row per posted file in the output of ``ingest_postings``.

    Only committed output is read, so the log never reports rows that are missing from the table.
    """
    file_key = ["feed_type", "region_name", "calendar_dt", "file_name"]

    def aggregate_by_file(df: DataFrame) -> DataFrame:
        return df.groupBy(*file_key).agg(
            F.max("posted_dt").alias("posted_dt"),
            F.date_diff(F.max("posted_dt"), "calendar_dt").alias("delay_days"),
            F.sum("row_count").alias("row_count"),
        )

    postings_df = spark.readStream.schema(DATED_FEED).parquet(ingested_path)
    counts_df = postings_df.select(*file_key, "posted_dt", F.lit(1).alias("row_count"))
    slice_expr = F.unix_date(week_end(F.col("calendar_dt")))
    return merge_each_batch(
        counts_df, aggregate_by_file, slice_expr, load_log, checkpoint
    )


def maintain_fill_rates(
    postings_df: DataFrame, fill_rates: VersionedTable, checkpoint: str
) -> DataStreamWriter:
    """Maintain the fill rate (available units / wanted units) per feed type, store and week.

    Rows with a null or negative quantity are excluded.
    """
    store_week_key = ["feed_type", "store_nbr", "week_end"]
    wanted_total = F.sum("wanted_total")
    available_total = F.sum("available_total")

    def aggregate_by_store_week(df: DataFrame) -> DataFrame:
        return df.groupBy(*store_week_key).agg(
            F.sum("row_count").alias("row_count"),
            wanted_total.alias("wanted_total"),
            available_total.alias("available_total"),
            safe_ratio(available_total, wanted_total).alias("fill_rate"),
        )

    counts_df = postings_df.filter(
        (F.col("wanted_qty") >= 0) & (F.col("available_qty") >= 0)
    ).select(
        "feed_type",
        "store_nbr",
        week_end(F.col("calendar_dt")).alias("week_end"),
        F.lit(1).alias("row_count"),
        F.col("wanted_qty").alias("wanted_total"),
        F.col("available_qty").alias("available_total"),
    )
    return merge_each_batch(
        counts_df,
        aggregate_by_store_week,
        F.unix_date("week_end"),
        fill_rates,
        checkpoint,
    )


def track_orphans(
    lines_df: DataFrame, layouts: Layouts, orphans: VersionedTable, checkpoint: str
) -> DataStreamWriter:
    """Track foreign keys with no master record yet; read them with ``read_unresolved_orphans``.

    Master keys are stored per batch in an append-only side table. The main table holds only
    unresolved orphans, which are removed when a matching master record arrives late.
    """
    spark = lines_df.sparkSession
    checks = ForeignKeyChecks(layouts)
    master_keys_path = f"{orphans.path}/members"

    def aggregate_unresolved_orphans(key_counts_df: DataFrame) -> DataFrame:
        return (
            key_counts_df.filter(F.isnotnull("feed"))
            .groupBy(*FEED_COLUMN, *MASTER_JOIN_KEY)
            .agg(F.sum("row_count").alias("row_count"))
            .join(
                _MASTER_KEYS_LAYOUT.read(spark, master_keys_path),
                list(MASTER_JOIN_KEY),
                "anti",
            )
        )

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        if orphans.has_merged(batch_id):
            return
        foreign_keys_df = checks.keys(batch_df).withColumn(
            "key_number", key_number(F.col("key_text"))
        )
        # After the union, master keys are the rows with a null feed.
        key_counts_df = (
            union_all(
                [foreign_keys_df, checks.members(batch_df).select(*MASTER_JOIN_KEY)]
            )
            .filter(F.isnotnull("key_number"))
            .groupBy(*FEED_COLUMN, *MASTER_JOIN_KEY)
            .agg(F.count("*").alias("row_count"))
        )
        with Scratch(spark) as scratch:
            key_counts_df = scratch.keep(key_counts_df)
            master_keys_df = key_counts_df.filter(F.isnull("feed")).withColumn(
                "batch", F.lit(batch_id.number)
            )
            _MASTER_KEYS_LAYOUT.replace(
                master_keys_df, master_keys_path, {"batch": [batch_id.number]}
            )
            orphans.merge(
                key_counts_df, aggregate_unresolved_orphans, F.crc32("master"), batch_id
            )

    return foreach_batch(to_records(lines_df, layouts), process_batch, checkpoint)


def read_unresolved_orphans(orphans: VersionedTable) -> DataFrame:
    """Return the unresolved orphan keys recorded by ``track_orphans``, with their row counts."""
    return orphans.read().select(*FEED_COLUMN, "key_number", "row_count")
