"""Operational reports for the dated feeds: load readiness, control totals and missed rows.

*Postings* are source rows with ``feed_type``, ``region_name``, ``calendar_dt``, ``file_name`` and
``posted_dt`` columns. Every report first aggregates them to counts per folder or date.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.ingest.windows import SHELF_FEEDS, LoadWindow, anchor_date_column
from shelfwise.operators.combine import null_safe_join
from shelfwise.sources.literals import literal_table


def window_readiness(
    postings: DataFrame,
    windows: Iterable[tuple[str, LoadWindow]],
    regions: Sequence[str],
) -> DataFrame:
    """List the folders each feed's load window requires, and flag windows that are ready."""
    required_df = literal_table(
        postings.sparkSession,
        (
            (feed_type, window.load_type.name, day, region)
            for feed_type, window in windows
            for day in window.dates
            for region in regions
        ),
        "feed_type string, load_type string, calendar_dt date, region_name string",
    )
    folder_keys = ["feed_type", "calendar_dt", "region_name"]
    posted_counts = postings.groupBy(*folder_keys).agg(
        F.count_distinct("file_name").alias("file_count"),
        F.count("*").alias("row_count"),
    )
    min_file_count = F.min("file_count").over(
        Window.partitionBy("feed_type", "load_type")
    )
    return (
        required_df.join(posted_counts, folder_keys, "left")
        .fillna(0)
        .select(
            *required_df.columns,
            "file_count",
            "row_count",
            (min_file_count > 0).alias("window_ready"),
        )
    )


def late_coverage(postings: DataFrame, window_lengths: Sequence[int]) -> DataFrame:
    """Count the late-arriving shelf rows that a refresh window of each length would miss."""
    feed_type = F.col("feed_type")
    days_late = F.date_diff(
        anchor_date_column(feed_type, F.col("posted_dt")), "calendar_dt"
    )
    is_missed = days_late >= F.col("window_days")
    return (
        postings.filter(feed_type.isin(*SHELF_FEEDS))
        .groupBy("feed_type", "calendar_dt", "posted_dt")
        .count()
        .withColumn("window_days", F.explode(F.lit(list(window_lengths))))
        .groupBy("feed_type", "window_days")
        .agg(
            F.sum("count").alias("row_count"),
            _sum_or_zero(F.when(is_missed, F.col("count"))).alias("missed_rows"),
            F.count_distinct(F.when(is_missed, F.col("calendar_dt"))).alias(
                "missed_dates"
            ),
        )
        .withColumn("missed_frac", F.col("missed_rows") / F.col("row_count"))
        .select(
            "feed_type",
            "window_days",
            "row_count",
            "missed_rows",
            "missed_frac",
            "missed_dates",
        )
    )


def reconcile(postings: DataFrame, target_df: DataFrame) -> DataFrame:
    """Compare a feed's source and target counts, marking each folder complete, stale or absent."""
    folder_keys = ["region_name", "calendar_dt"]
    posted_counts = postings.groupBy(*folder_keys).agg(
        F.count("*").alias("source_rows"), F.max("posted_dt").alias("last_posted")
    )
    table_rows = F.zeroifnull("count")
    status = (
        F.when(table_rows == 0, "absent")
        .when(table_rows == F.col("source_rows"), "complete")
        .otherwise("stale")
    )
    return null_safe_join(
        posted_counts, target_df.groupBy(*folder_keys).count(), folder_keys, "left"
    ).select(
        *folder_keys,
        "source_rows",
        table_rows.alias("table_rows"),
        status.alias("verdict"),
        "last_posted",
    )


def loaded_totals(shelf_df: DataFrame) -> DataFrame:
    """Compute control totals for a shelf table per date, region and load run."""
    return shelf_df.groupBy("calendar_dt", "region_name", "file_id").agg(
        F.count("*").alias("row_count"),
        _sum_or_zero("wanted_qty").alias("wanted_total"),
        _sum_or_zero("available_qty").alias("available_total"),
    )


def landed_totals(landing_df: DataFrame) -> DataFrame:
    """Compute control totals for the landing zone per batch and date."""
    return landing_df.groupBy("file_id", "calendar_dt").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("store_nbr").alias("store_count"),
        _sum_or_zero("wanted_qty").alias("wanted_total"),
    )


def exported_totals(log_df: DataFrame) -> DataFrame:
    """Compute log control totals per feed, date and region; ``run_no`` ranks a feed's dates."""
    folder_keys = ["feed_type", "file_date", "region_name"]
    run_no = F.dense_rank().over(Window.partitionBy("feed_type").orderBy("file_date"))
    return (
        log_df.groupBy(*folder_keys)
        .agg(F.count("*").alias("file_count"), F.sum("row_count").alias("row_count"))
        .select(*folder_keys, run_no.alias("run_no"), "file_count", "row_count")
    )


def snapshot_totals(
    snapshot: DataFrame, recovered: Iterable[Mapping[str, str]]
) -> DataFrame:
    """Compute ``last_sold`` control totals per partition, flagging newly recovered partitions."""
    partition_cols = ["day_key", "retailer_key"]
    recovered_df = literal_table(
        snapshot.sparkSession,
        ((*(int(spec[name]) for name in partition_cols), True) for spec in recovered),
        "day_key int, retailer_key bigint, recovered boolean",
    )
    return (
        snapshot.groupBy(*partition_cols)
        .agg(
            F.count("*").alias("row_count"),
            F.sum("item_net_amount").alias("amount_total"),
        )
        .join(recovered_df, partition_cols, "left")
        .fillna(False)
    )


def _sum_or_zero(column: Column | str) -> Column:
    return F.zeroifnull(F.sum(column))
