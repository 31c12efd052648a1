"""Planning reports over the feed postings stored in the ``dated_feed`` table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.ingest import reports
from shelfwise.ingest.config import FeedConfig
from shelfwise.ingest.shortfalls import shortfall_causes
from shelfwise.ingest.windows import SHELF_FEEDS, LoadType, LoadWindow, anchor
from shelfwise.sources.tables import Tables

REGIONS = ("coast", "highland", "lakes", "plains")
WINDOW_DAYS = 38
HISTORY_START = date(2024, 1, 20)
RUN_DATE = date(2024, 3, 13)


def load_window_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report folder readiness for each shelf feed's history and regular windows on 2024-03-13."""
    feed_df = Tables.in_folder(spark, sf_dir)["dated_feed"].filter(
        F.col("posted_dt") <= RUN_DATE
    )
    history_window = LoadWindow(HISTORY_START, WINDOW_DAYS, LoadType.HISTORY)
    windows = [
        (feed_type, window)
        for feed_type in SHELF_FEEDS
        for window in (
            history_window,
            LoadWindow(anchor(feed_type, RUN_DATE), WINDOW_DAYS),
        )
    ]
    return reports.window_readiness(feed_df, windows, REGIONS)


def late_file_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the late-arriving rows that each of five refresh window lengths would miss."""
    feed_df = Tables.in_folder(spark, sf_dir)["dated_feed"]
    return reports.late_coverage(feed_df, (1, 7, 14, 28, WINDOW_DAYS))


def shelf_shortfall_causes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify the daily feed's shortfalls by cause, using the prior week's service-level files."""
    feed_df = Tables.in_folder(spark, sf_dir)["dated_feed"]
    file_name = F.col("file_name")
    is_complete_file = file_name.startswith(
        FeedConfig.file_prefix
    ) & file_name.endswith(FeedConfig.file_extension)
    return shortfall_causes(
        feed_df.filter("feed_type = 'KEY'"),
        feed_df.filter("feed_type = 'SL'").filter(is_complete_file),
    )
