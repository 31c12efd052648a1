"""Export shelf feeds as pipe-delimited files, tracking progress in a control log."""

import logging
from collections.abc import Sequence
from datetime import date, timedelta
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.ingest.config import Configuration, get_feed_config
from shelfwise.ingest.conversion import FOLDER_COLUMNS, with_text_dates
from shelfwise.ingest.folders import (
    Folder,
    list_source_files,
    list_folders,
    read_folders,
    require_posted,
)
from shelfwise.ingest.windows import anchor, days_between_exports, next_load_dates
from shelfwise.operators.combine import union_all
from shelfwise.sources.catalog import Table
from shelfwise.sources.delimited import write_delimited_files
from shelfwise.sources.literals import literal_table

log = logging.getLogger(__name__)

CONTROL_LOG_SCHEMA = """
    feed_type string, source_file string, file_date date, region_name string, output_file string,
    process_date date, row_count bigint
"""

# On-shelf availability file name expected by downstream consumers: feed type, region and date.
OUTPUT_NAME_TEMPLATE = "osa_%s_items_%s_%s.dat"


class ShelfExport:
    """Text export job for one shelf feed and run date.

    All files for a region and date are merged into one output file with a header, overwriting any
    existing file of that name. Only one export may write to a control log at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        configuration: Configuration,
        feed_type: str,
        run_date: date,
    ):
        self.spark = spark
        self.feed_type, self.config = get_feed_config(configuration, feed_type)
        self.config.require("regions", "export_folder", "control_log")
        self.run_date = run_date
        self.control_log = Table(spark, self.config.control_log).create_if_absent(
            CONTROL_LOG_SCHEMA
        )

    def export_next_window(self) -> None:
        """Export the window from the configured start date, or else the control log's next date.

        Stops and raises at the first missing folder; the folders before it remain exported.
        """
        window = self.config.window(self.config.start_date or self._next_date())
        folders = list_folders(self.spark, self.config, window.dates)
        self.export(list(takewhile(lambda folder: folder.is_posted, folders)))
        require_posted(folders)

    def catch_up(self) -> list[date]:
        """Export dates in order until the control log reaches the anchor date; return those dates.

        Each date is derived from the persisted log, so a date left incomplete by an interrupted
        run is resumed first. If a date is missing a region, this raises before exporting that date.
        """
        exported_dates = []
        while folders := self.due_folders(
            logged_since=exported_dates[-1] if exported_dates else None
        ):
            require_posted(folders)
            self.export(folders)
            exported_dates.append(folders[0].day)
        return exported_dates

    def due_folders(self, logged_since: date | None = None) -> list[Folder]:
        """Return the unlogged region folders of the next due date, or an empty list if caught up.

        Pass ``logged_since``, a date the log is known to have reached, to skip older entries.
        """
        entries_df = self.control_log.read().filter(
            F.col("feed_type") == self.feed_type
        )
        if logged_since:
            entries_df = entries_df.filter(F.col("file_date") >= logged_since)
        latest_export = (
            entries_df.groupBy("file_date")
            .agg(F.collect_set("region_name").alias("regions"))
            .orderBy(F.desc("file_date"))
            .first()
        )
        anchor_date = anchor(self.feed_type, self.run_date)
        day, logged_regions = latest_export or (anchor_date, [])
        if set(self.config.regions) <= set(logged_regions):
            day, logged_regions = (
                day + timedelta(days_between_exports(self.feed_type)),
                [],
            )
        folders = list_folders(
            self.spark, self.config, [day] if day <= anchor_date else []
        )
        return [folder for folder in folders if folder.region not in logged_regions]

    def export(self, folders: Sequence[Folder]) -> None:
        """Write the folders' output files, then record each source file in the control log."""
        if not folders:
            return
        df = read_folders(self.spark, self.config, folders)
        self._write_files(df, folders)
        self._log(df, folders)
        log.info("exported %d folders of feed %s", len(folders), self.feed_type)

    def _write_files(self, df: DataFrame, folders: Sequence[Folder]) -> None:
        file_names = {
            (folder.region, folder.day): self._output_name(folder) for folder in folders
        }
        export_df = with_text_dates(df, self.run_date)
        write_delimited_files(
            export_df,
            FOLDER_COLUMNS,
            file_names,
            self.config.export_folder,
            header=True,
        )

    def _log(self, df: DataFrame, folders: Sequence[Folder]) -> None:
        """Append one control log entry per source file, with its row count.

        Counting Parquet rows reads no column data. The file listing adds files that have no rows.
        """
        file_keys = [*FOLDER_COLUMNS, "source_file"]
        counts_df = df.groupBy(*file_keys).count()
        output_file = F.format_string(
            OUTPUT_NAME_TEMPLATE, F.lit(self.feed_type.lower()), "region_name", "day"
        )
        entries_df = (
            union_all([counts_df, list_source_files(self.spark, self.config, folders)])
            .groupBy(*file_keys)
            .agg(F.zeroifnull(F.sum("count")).alias("row_count"))
            .withColumn("day", F.col("calendar_dt").cast("string"))
            .withColumnRenamed("calendar_dt", "file_date")
            .withColumns(
                {
                    "feed_type": F.lit(self.feed_type),
                    "process_date": F.lit(self.run_date),
                }
            )
            .withColumn("output_file", output_file)
        )
        # Write all of a folder's entries to the same file so that it is logged atomically.
        self.control_log.append(entries_df.repartition("output_file"))

    def _output_name(self, folder: Folder) -> str:
        return OUTPUT_NAME_TEMPLATE % (
            self.feed_type.lower(),
            folder.region,
            folder.day,
        )

    def _next_date(self) -> date:
        run_rows = [(self.feed_type, self.run_date)]
        runs_df = literal_table(self.spark, run_rows, "feed_type string, run_date date")
        return next_load_dates(self.control_log.read(), runs_df).first().next_date
