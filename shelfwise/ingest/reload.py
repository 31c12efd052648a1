"""Reload tables from a window of posted dates. Missing input leaves the table unchanged."""

import logging
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from shelfwise.ingest.config import Configuration, FeedConfig, get_feed_config
from shelfwise.ingest.folders import (
    MissingInputError,
    list_folders,
    read_folders,
    require_posted,
)
from shelfwise.ingest.windows import LoadWindow, anchor
from shelfwise.sources.catalog import Table
from shelfwise.sources.filesystem import FileSystem, literal_path
from shelfwise.sources.partitioned import rebalance_for_write

log = logging.getLogger(__name__)


def refresh_window(
    spark: SparkSession,
    configuration: Configuration,
    feed_type: str,
    run_date: date,
    day_range: int | None = None,
) -> LoadWindow:
    """Overwrite a window of date partitions in a shelf feed's table to pick up late-arriving files.

    The window starts at the configured date, defaulting to the feed's anchor date, and every region
    must have data for every date in it. Rows are tagged with the run date as ``file_id``. The table
    is partitioned by date only, so a partition is overwritten regardless of which run loaded it.
    """
    feed_type, config = get_feed_config(configuration, feed_type)
    config.require("regions", "table")
    window = config.window(config.start_date or anchor(feed_type, run_date), day_range)
    folders = list_folders(spark, config, window.dates)
    require_posted(folders)

    file_id = F.lit(int(f"{run_date:%Y%m%d}")).cast("bigint")
    df = (
        read_folders(spark, config, folders)
        .drop("source_file")
        .withColumn("file_id", file_id)
    )
    table = Table(spark, config.table).create_if_absent(
        df.schema, partition_by=["calendar_dt"]
    )
    table.replace_partitions(
        rebalance_for_write(df, "calendar_dt"), "calendar_dt", window.dates
    )
    log.info(
        "replaced %s to %s in %s", min(window.dates), max(window.dates), table.name
    )
    return window


def reload_service_level(
    spark: SparkSession,
    config: FeedConfig,
    file_date: date | None = None,
    day_range: int | None = None,
) -> list[str]:
    """Overwrite the whole table from files named for dates in the window; return the file names.

    The window starts at ``file_date``, falling back to the configured date and then today. Dates
    without a file are skipped, but a window with no files raises ``MissingInputError``.
    """
    config.require("table")
    window = config.window(file_date or config.start_date or date.today(), day_range)
    fs = FileSystem(spark)
    prefixes = tuple(f"{config.file_prefix}{day:%Y%m%d}" for day in window.dates)
    file_names = [
        name
        for name in fs.names(config.source)
        if name.startswith(prefixes) and name.endswith(config.file_extension)
    ]
    if not file_names:
        first_date = min(window.dates)
        last_date = max(window.dates)
        raise MissingInputError(
            f"{config.source} has no file for {first_date} to {last_date}"
        )

    reader = spark.read.option("recursiveFileLookup", True)
    paths = (literal_path(f"{config.source}/{name}") for name in file_names)
    source_df = (reader.schema(config.schema) if config.schema else reader).parquet(
        *paths
    )
    file_name = fs.name_below(config.source, 1)
    date_in_name = F.to_date(
        F.substring(file_name, len(config.file_prefix) + 1, 8), "yyyyMMdd"
    )
    output_df = source_df.select(
        file_name.alias("file_name"), date_in_name.alias("file_date"), "*"
    )
    Table(spark, config.table).overwrite(output_df)
    log.info("replaced %s with %d files", config.table, len(file_names))
    return file_names
