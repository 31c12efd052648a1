"""Load windows and anchor dates that determine which dates a run loads."""

from dataclasses import dataclass
from datetime import date, timedelta
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.days import day_key, last_saturday

# Shelf feeds: key items are posted daily with a two-day lag; all items weekly, through Saturday.
DAILY_FEED = "KEY"
WEEKLY_FEED = "ALL"
SHELF_FEEDS = (WEEKLY_FEED, DAILY_FEED)
_DAILY_LAG = 2


class LoadType(Enum):
    """The direction a load window extends from its start date, as a step in days."""

    REGULAR = -1
    HISTORY = 1


@dataclass(frozen=True)
class LoadWindow:
    """A range of ``length`` consecutive dates, beginning at ``start``."""

    start: date
    length: int
    load_type: LoadType = LoadType.REGULAR

    def __post_init__(self) -> None:
        if self.length < 1:
            raise ValueError(f"a window needs at least one day, not {self.length}")

    @property
    def dates(self) -> list[date]:
        return [
            self.start + timedelta(n * self.load_type.value) for n in range(self.length)
        ]


def anchor(feed_type: str, run_date: date) -> date:
    """Return the latest date a shelf feed is expected to cover as of ``run_date``."""
    return run_date - timedelta(
        day_key(run_date) % 7 if feed_type == WEEKLY_FEED else _DAILY_LAG
    )


def anchor_date_column(feed_type: Column, run_date: Column) -> Column:
    """Return the column expression equivalent of ``anchor``."""
    weekly_anchor = F.when(feed_type == WEEKLY_FEED, last_saturday(run_date))
    return weekly_anchor.otherwise(F.date_sub(run_date, _DAILY_LAG))


def days_between_exports(feed_type: str) -> int:
    return 7 if feed_type == WEEKLY_FEED else 1


def next_load_dates(log_df: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute each run's start date from its watermark, the control log's latest ``file_date``.

    ``runs`` has a ``run_date``; its other columns, including ``feed_type``, are join keys into the
    log. A feed that is new or already at its anchor starts at the anchor date. Any other feed
    resumes one export interval after its watermark, even if that is past the anchor.
    """
    join_keys = [name for name in runs.columns if name != "run_date"]
    watermarks = log_df.groupBy(*join_keys).agg(F.max("file_date").alias("last_date"))
    feed_type = F.col("feed_type")
    last_date = F.col("last_date")
    anchor_date = anchor_date_column(feed_type, F.col("run_date"))
    step = F.when(
        feed_type == WEEKLY_FEED, days_between_exports(WEEKLY_FEED)
    ).otherwise(days_between_exports(DAILY_FEED))
    next_date = F.when(last_date != anchor_date, F.date_add(last_date, step)).otherwise(
        anchor_date
    )
    return runs.join(watermarks, join_keys, "left").select(
        *runs.columns,
        anchor_date.alias("anchor_date"),
        last_date,
        next_date.alias("next_date"),
    )
