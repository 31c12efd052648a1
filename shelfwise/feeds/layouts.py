"""Declared column layouts for text feeds."""

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.sources.literals import literal_table


class LayoutColumn(NamedTuple):
    name: str
    type: str


# Maps each feed to its columns, in field order.
Layouts = Mapping[str, Sequence[LayoutColumn]]


def collect_layouts(feed_layouts: DataFrame) -> Layouts:
    """Collect the layout table, which has one row per declared column regardless of feed size."""
    layouts: dict[str, list[LayoutColumn]] = {}
    for row in sorted(
        feed_layouts.collect(), key=lambda row: (row.feed, row.column_no)
    ):
        layouts.setdefault(row.feed, []).append(
            LayoutColumn(row.column_name, row.column_type)
        )
    return layouts


def select_layouts(layouts: Layouts, feeds: Iterable[str]) -> Layouts:
    """Return the layouts for the given feeds, raising ``ValueError`` if any is missing."""
    feeds = list(feeds)
    unknown_feeds = [feed for feed in feeds if feed not in layouts]
    if unknown_feeds:
        raise ValueError(f"no layout is declared for {', '.join(unknown_feeds)}")
    return {feed: layouts[feed] for feed in feeds}


def find_column_index(columns: Sequence[LayoutColumn], name: str) -> int | None:
    """Return a column's zero-based index in a layout (case-insensitive), or None if absent."""
    names = [column.name.lower() for column in columns]
    return names.index(name.lower()) if name.lower() in names else None


def lookup_by_feed(
    values_by_feed: Mapping[str, Column | int], default: Column
) -> Column:
    """Build a CASE expression that selects a value based on the row's ``feed``."""
    case_expr = F.when(F.lit(False), default)
    for feed, value in values_by_feed.items():
        case_expr = case_expr.when(F.col("feed") == feed, value)
    return case_expr.otherwise(default)


def column_names(spark: SparkSession, layouts: Layouts) -> DataFrame:
    """Build a lookup table from ``feed`` and ``position`` to ``column_name``."""
    rows = (
        (feed, position, column.name)
        for feed, columns in layouts.items()
        for position, column in enumerate(columns)
    )
    return literal_table(spark, rows, "feed string, position int, column_name string")
