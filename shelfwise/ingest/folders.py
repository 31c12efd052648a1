"""Read posted files directly from their landing folders.

A shelf feed is laid out as ``<source>/<region>/CALENDAR_DT=<yyyy-MM-dd>/<file>``. A file may itself
be a folder of part files. Commit markers are ignored. Only folders are handled sequentially on the
driver; Spark lists their files in parallel.
"""

from collections.abc import Iterable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.ingest.config import FeedConfig
from shelfwise.operators.combine import union_all
from shelfwise.plans.concurrent import parallel_map
from shelfwise.session import temporary_settings
from shelfwise.sources.filesystem import FileSystem, list_files, literal_path

_DATE_PREFIX = "CALENDAR_DT="
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


class MissingInputError(FileNotFoundError):
    """Raised when a required input has not been posted."""


class Folder(NamedTuple):
    """A shelf feed's folder for one region and date, and whether it contains data."""

    region: str
    day: date
    path: str
    is_posted: bool


def list_folders(
    spark: SparkSession, config: FeedConfig, dates: Iterable[date]
) -> list[Folder]:
    """List the expected folders for the given dates, in date order and then region order."""
    fs = FileSystem(spark)
    return [
        _inspect_folder(fs, config, region, day)
        for day in dates
        for region in config.regions
    ]


def list_posted_folders(spark: SparkSession, config: FeedConfig) -> list[Folder]:
    """List the folders that contain data, across all regions and dates."""
    fs = FileSystem(spark)
    folders = (
        _inspect_folder(
            fs, config, region, date.fromisoformat(name.removeprefix(_DATE_PREFIX))
        )
        for region in fs.names(config.source)
        for name in fs.names(f"{config.source}/{region}")
        if name.startswith(_DATE_PREFIX)
    )
    return [folder for folder in folders if folder.is_posted]


def require_posted(folders: Iterable[Folder]) -> None:
    """Raise ``MissingInputError`` listing any folders that are missing or contain no data."""
    missing_paths = [folder.path for folder in folders if not folder.is_posted]
    if missing_paths:
        raise MissingInputError(
            f"nothing has been posted to {', '.join(missing_paths)}"
        )


def read_folders(
    spark: SparkSession, config: FeedConfig, folders: Sequence[Folder]
) -> DataFrame:
    """Read the given folders, adding ``calendar_dt``, ``region_name`` and ``source_file``.

    Raises ``ValueError`` for data files with hidden names, which Spark would silently skip.
    """
    fs = FileSystem(spark)
    hidden_paths = [
        f"{folder.path}/{name}"
        for folder in folders
        for name in fs.hidden_data(folder.path)
    ]
    if hidden_paths:
        raise ValueError(
            f"names that begin with _ or . cannot be read: {', '.join(hidden_paths)}"
        )
    paths_by_region: dict[str, list[str]] = {}
    for folder in folders:
        paths_by_region.setdefault(folder.region, []).append(literal_path(folder.path))
    source_file = fs.name_below(config.source, 3).alias("source_file")

    # Region folders are not Hive-style partitions, so read each region as a separate table.
    def read_region(region: str) -> DataFrame:
        paths = paths_by_region[region]
        reader = spark.read.option("basePath", f"{config.source}/{region}")
        region_df = (reader.schema(config.schema) if config.schema else reader).parquet(
            *paths
        )
        return region_df.select("*", F.lit(region).alias("region_name"), source_file)

    # Use one listing task per core; with the default of one per folder, startup overhead dominates.
    with temporary_settings(
        spark, {_LISTING_PARALLELISM_KEY: str(spark.sparkContext.defaultParallelism)}
    ):
        df = union_all(parallel_map(spark, read_region, paths_by_region))
    return df.withColumnRenamed("CALENDAR_DT", "calendar_dt").withColumn(
        "calendar_dt", F.col("calendar_dt").cast("date")
    )


def list_source_files(
    spark: SparkSession, config: FeedConfig, folders: Sequence[Folder]
) -> DataFrame:
    """Return ``region_name``, ``calendar_dt`` and ``source_file`` for each file or part file."""
    region, date_folder, file_name = (
        FileSystem(spark).name_below(config.source, level) for level in (1, 2, 3)
    )
    return list_files(spark, [folder.path for folder in folders]).select(
        region.alias("region_name"),
        F.substring_index(date_folder, "=", -1).cast("date").alias("calendar_dt"),
        file_name.alias("source_file"),
    )


def read_landing(
    spark: SparkSession, root: str, schema: str | None = None
) -> DataFrame:
    """Read nested ``file_id=<batch>/CALENDAR_DT=<date>`` folders, naming columns in lower case."""
    df = (spark.read.schema(schema) if schema else spark.read).parquet(
        literal_path(root)
    )
    return df.toDF(*map(str.lower, df.columns)).withColumns(
        {
            "file_id": F.col("file_id").cast("bigint"),
            "calendar_dt": F.col("calendar_dt").cast("date"),
        }
    )


def _inspect_folder(
    fs: FileSystem, config: FeedConfig, region: str, day: date
) -> Folder:
    path = f"{config.source}/{region}/{_DATE_PREFIX}{day}"
    return Folder(region, day, path, fs.has_data(path))
