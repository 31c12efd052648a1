"""Convert posted Parquet files to pipe-delimited text."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.ingest.config import FeedConfig
from shelfwise.ingest.folders import list_posted_folders, read_folders
from shelfwise.sources.delimited import read_delimited, write_delimited_partitions
from shelfwise.sources.filesystem import FileSystem
from shelfwise.sources.partitioned import rebalance_for_write

FOLDER_COLUMNS = ("region_name", "calendar_dt")


def with_text_dates(df: DataFrame, run_date: date) -> DataFrame:
    """Format ``read_folders`` rows for export: drop ``source_file``, add two ``yyyyMMdd`` columns.

    ``TX_DATE`` is the business date, and ``FILE_DOWNLOAD_DATE`` is the run date.
    """
    return df.drop("source_file").withColumns(
        {
            "TX_DATE": F.date_format("calendar_dt", "yyyyMMdd"),
            "FILE_DOWNLOAD_DATE": F.lit(f"{run_date:%Y%m%d}"),
        }
    )


def convert_feed(
    spark: SparkSession, config: FeedConfig, run_date: date, output_path: str
) -> None:
    """Convert all of a shelf feed's posted data to delimited text, partitioned by region and date.

    Every file has a header, and large partitions are split into multiple files.
    """
    FileSystem(spark).make_folder(output_path)
    folders = list_posted_folders(spark, config)
    if folders:
        df = with_text_dates(read_folders(spark, config, folders), run_date)
        write_delimited_partitions(
            rebalance_for_write(df, *FOLDER_COLUMNS), FOLDER_COLUMNS, output_path
        )


def read_converted(spark: SparkSession, config: FeedConfig, path: str) -> DataFrame:
    """Read the output of ``convert_feed``, including each row's ``region_name``."""
    config.require("schema")
    extra_schema = "tx_date string, file_download_date string, region_name string, calendar_dt date"
    df = read_delimited(
        spark, path, f"{config.schema}, {extra_schema}", header=True, line_breaks=True
    )
    return df.select("region_name", *df.drop(*FOLDER_COLUMNS).columns)
