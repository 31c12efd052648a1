"""Read text files into *lines* and parse lines into *records*.

Lines have ``feed``, ``file_name`` and ``line_text`` columns. Records replace the text with
``field_values``, an array with one value per layout column. All feeds share these two schemas, so
a single query plan can validate any number of feeds. Lines are split here because the CSV reader
would parse a malformed line on a best-effort basis instead of rejecting it.
"""

from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.feeds.layouts import LayoutColumn, Layouts, lookup_by_feed
from shelfwise.functions.names import quoted
from shelfwise.functions.text import with_pushdown_barrier, is_well_formed, split_fields
from shelfwise.operators.combine import union_all
from shelfwise.sources.filesystem import FileSystem, list_files, literal_path
from shelfwise.sources.literals import literal_table
from shelfwise.sources.scratch import Scratch

FILES_SCHEMA = "feed string, file_name string, bytes bigint, modified timestamp"
LINES_SCHEMA = "feed string, file_name string, line_text string"
RECORDS_SCHEMA = "feed string, file_name string, field_values array<string>"

# Lineage column that holds each row's source file name in the per-feed tables.
SOURCE_FILE = "_source_file"


def read_lines(
    spark: SparkSession, root: str, feeds: Iterable[str], since: Column | None = None
) -> DataFrame:
    """Read the lines of every file in ``<root>/<feed>``, skipping feeds that have no folder.

    A file may be compressed or be a folder of part files. Only commit markers and files last
    modified before ``since`` are ignored. A leading byte order mark is stripped.
    """
    fs = FileSystem(spark)
    reader = spark.read.option("recursiveFileLookup", True)
    mtime_filter = (
        F.lit(True)
        if since is None
        else F.col("_metadata.file_modification_time") >= since
    )
    line_dfs = [
        reader.text(literal_path(f"{base_path}/{feed}"))
        .filter(mtime_filter)
        .select(
            F.lit(feed).alias("feed"),
            F.substr(fs.name_below(base_path, 2), F.lit(len(prefix) + 1)).alias(
                "file_name"
            ),
            F.col("value").alias("line_text"),
        )
        for feed in _list_existing_feeds(fs, root, feeds)
        for base_path, prefix in _iter_readable_roots(spark, fs, root, feed)
    ]
    return union_all(line_dfs or [literal_table(spark, [], LINES_SCHEMA)])


def list_delivered_files(
    spark: SparkSession, root: str, feeds: Iterable[str]
) -> DataFrame:
    """List the files that ``read_lines`` reads, as a DataFrame with ``FILES_SCHEMA``.

    A multi-part file takes the modification time of its oldest part.
    """
    fs = FileSystem(spark)
    feeds = _list_existing_feeds(fs, root, feeds)
    hidden_files = [
        (feed, name, *fs.size_and_time(f"{root}/{feed}/{name}"))
        for feed in feeds
        for name in fs.hidden_data(f"{root}/{feed}")
    ]
    visible_files_df = (
        list_files(spark, [f"{root}/{feed}" for feed in feeds])
        .groupBy(fs.name_below(root, 1), fs.name_below(root, 2))
        .agg(F.sum("length"), F.min("modificationTime"))
    )
    return literal_table(spark, hidden_files, FILES_SCHEMA).union(visible_files_df)


def _list_existing_feeds(fs: FileSystem, root: str, feeds: Iterable[str]) -> list[str]:
    if not fs.exists(root):
        raise FileNotFoundError(f"there is no folder of feeds at {root}")
    return [feed for feed in feeds if fs.exists(f"{root}/{feed}")]


def _iter_readable_roots(
    spark: SparkSession, fs: FileSystem, root: str, feed: str
) -> Iterator[tuple[str, str]]:
    """Yield a ``(root, file name prefix)`` pair for each location to read a feed's files from.

    Spark ignores files whose names start with ``_`` or ``.``, so these rare files are copied to
    scratch storage under a prefixed name.
    """
    yield root, ""
    if hidden_names := fs.hidden_data(f"{root}/{feed}"):
        scratch_root = Scratch(spark).root
        prefix = "copy-"
        for name in hidden_names:
            fs.copy(f"{root}/{feed}/{name}", f"{scratch_root}/{feed}/{prefix}{name}")
        yield scratch_root, prefix


def rejection_reason(layouts: Layouts) -> Column:
    """Return the reason a line is rejected, or null if it is accepted."""
    line = F.col("line_text")
    return (
        F.when(~F.col("feed").isin(list(layouts)), "no_layout")
        .when(line == "", "empty_line")
        .when(~is_well_formed(line), "stray_quote")
    )


def with_field_values(lines_df: DataFrame, layouts: Layouts) -> DataFrame:
    """Add ``field_values``: missing and empty fields are null, and extra fields are dropped."""
    field_count = lookup_by_feed(
        {feed: len(columns) for feed, columns in layouts.items()}, F.lit(0)
    )
    padded = F.concat(
        "field_values", F.array_repeat(F.lit(None).cast("string"), field_count)
    )
    split_df = lines_df.withColumn(
        "field_values", with_pushdown_barrier(split_fields(F.col("line_text")))
    )
    return split_df.withColumn("field_values", F.slice(padded, 1, field_count))


def parse_accepted_lines(validated_df: DataFrame) -> DataFrame:
    """Keep ``line_text`` for lines with a rejection ``reason``, and ``field_values`` otherwise."""
    return validated_df.select(
        "feed",
        "file_name",
        F.when(F.isnotnull("reason"), F.col("line_text")).alias("line_text"),
        "reason",
        F.when(F.isnull("reason"), F.col("field_values")).alias("field_values"),
    )


def to_records(lines_df: DataFrame, layouts: Layouts) -> DataFrame:
    """Parse lines into records, dropping rejected lines."""
    accepted_df = lines_df.filter(
        F.col("feed").isin(list(layouts)) & is_well_formed(F.col("line_text"))
    )
    return with_field_values(accepted_df, layouts).select(
        "feed", "file_name", "field_values"
    )


def records_to_rows(
    records_df: DataFrame, columns: Sequence[LayoutColumn]
) -> DataFrame:
    """Convert a feed's records to table rows: one string column per field, plus the source file."""
    fields = (
        f"field_values[{index}] AS {quoted(name)}"
        for index, (name, _) in enumerate(columns)
    )
    return records_df.selectExpr(*fields, f"file_name AS {SOURCE_FILE}")


def rows_to_records(
    df: DataFrame, feed: str, columns: Sequence[LayoutColumn]
) -> DataFrame:
    """Convert a feed's table rows back to records; the inverse of ``records_to_rows``."""
    return df.select(
        F.lit(feed).alias("feed"),
        F.col(SOURCE_FILE).alias("file_name"),
        F.array(*(quoted(column.name) for column in columns)).alias("field_values"),
    )
