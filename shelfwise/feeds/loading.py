"""Load directories of text files into one table per feed."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType

from shelfwise.feeds.layouts import LayoutColumn, Layouts, select_layouts
from shelfwise.feeds.profile import inferred_layouts
from shelfwise.feeds.records import (
    FILES_SCHEMA,
    RECORDS_SCHEMA,
    SOURCE_FILE,
    list_delivered_files,
    read_lines,
    records_to_rows,
    rejection_reason,
    rows_to_records,
    to_records,
    parse_accepted_lines,
    with_field_values,
)
from shelfwise.functions.names import quoted
from shelfwise.functions.text import parse_as
from shelfwise.operators.combine import union_all
from shelfwise.plans.concurrent import parallel_map, run_concurrently
from shelfwise.sources.catalog import Database, Table
from shelfwise.sources.literals import literal_table
from shelfwise.sources.partitioned import rebalance_for_write
from shelfwise.sources.scratch import Scratch

REJECTED_LINES = "rejected_lines"
LOADED_FILES = "loaded_files"
CONVERSION_COUNTS_SCHEMA = """
    feed string, column_name string, column_type string, row_count bigint, converted_count bigint,
    failed_count bigint, numeric_total double
"""
_CONVERSION_METRICS = ("converted", "failed", "total")
_FILE_KEY = ["feed", "file_name"]


class ChangedFileError(ValueError):
    """Raised when a previously loaded file has a different size or modification time."""


def load_raw_feeds(
    database: Database, root: str, layouts: Layouts, feeds: Iterable[str]
) -> None:
    """Append the files in ``<root>/<feed>`` to the ``<feed>_raw`` table as string columns.

    Missing tables are created from their layouts, even for feeds with no files. Empty lines and
    lines with malformed quoting go to ``rejected_lines`` with their feed, file and reason.

    Each file is logged in ``loaded_files`` before and after loading, so a rerun reads only new
    files and resumes any interrupted load. If a file has changed since it was logged, the run
    fails before writing anything; rename the file to load it.
    """
    spark, layouts = database.spark, select_layouts(layouts, feeds)
    load_log = database.table(LOADED_FILES).create_if_absent(
        f"{FILES_SCHEMA}, is_done boolean"
    )
    with Scratch(spark) as scratch:
        pending_df, min_mtime, is_resuming = _find_pending_files(
            list_delivered_files(spark, root, layouts), load_log, scratch
        )
        lines = read_lines(spark, root, layouts, min_mtime).join(
            pending_df, _FILE_KEY, "semi"
        )
        lines = with_field_values(lines, layouts).withColumn(
            "reason", rejection_reason(layouts)
        )
        parsed_df, _ = run_concurrently(
            spark,
            lambda: scratch.keep(parse_accepted_lines(lines)),
            lambda: load_log.append(pending_df.withColumn("is_done", F.lit(False))),
        )

        def load_table(feed: str | None) -> None:
            if feed is None:
                table_name, file_key = REJECTED_LINES, _FILE_KEY
                df = rebalance_for_write(
                    parsed_df.filter(F.isnotnull("reason")).drop("field_values"), "feed"
                )
            else:
                table_name = f"{feed}_raw"
                file_key = [SOURCE_FILE]
                accepted_df = parsed_df.filter(
                    (F.col("feed") == feed) & F.isnull("reason")
                )
                df = records_to_rows(accepted_df, layouts[feed])
            table = database.table(table_name).create_if_absent(df.schema)
            if is_resuming:
                df = df.join(
                    scratch.keep(table.read().select(*file_key).distinct()),
                    file_key,
                    "anti",
                )
            table.append(df)

        parallel_map(spark, load_table, [None, *layouts])
        load_log.append(pending_df.withColumn("is_done", F.lit(True)))


def read_raw_records(database: Database, layouts: Layouts) -> DataFrame:
    """Read the raw tables of all feeds in ``layouts`` and union them as records."""
    record_dfs = [
        rows_to_records(database.table(f"{feed}_raw").read(), feed, columns)
        for feed, columns in layouts.items()
    ]
    return union_all(record_dfs or [literal_table(database.spark, [], RECORDS_SCHEMA)])


def load_typed_feeds(
    database: Database, root: str, layouts: Layouts, feeds: Iterable[str]
) -> DataFrame:
    """Overwrite each ``<feed>_typed`` table with the feed's files, cast to the declared types.

    Values that fail to convert become null, and their rows are kept. Per-column conversion metrics
    are collected during the write, saved to the ``conversion_counts`` table, and returned.
    """
    spark, layouts = database.spark, select_layouts(layouts, feeds)

    def load_feed(feed: str) -> list[tuple]:
        columns = layouts[feed]
        observation = Observation()
        records = to_records(
            read_lines(spark, root, [feed]), select_layouts(layouts, [feed])
        )
        typed_df = records.select(
            "field_values", F.struct(*_typed_columns(columns)).alias("row")
        )
        output_df = typed_df.observe(observation, *_conversion_counts(columns)).select(
            "row.*"
        )
        database.table(f"{feed}_typed").overwrite(output_df)
        metrics = observation.get
        return [
            (
                feed,
                *column,
                metrics["rows"],
                *(metrics.get(f"{metric}_{index}") for metric in _CONVERSION_METRICS),
            )
            for index, column in enumerate(columns)
        ]

    report_rows = (
        row for rows in parallel_map(spark, load_feed, layouts) for row in rows
    )
    report = literal_table(spark, report_rows, CONVERSION_COUNTS_SCHEMA)
    table = database.table("conversion_counts")
    table.create_if_absent(CONVERSION_COUNTS_SCHEMA, partition_by=["feed"])
    table.replace_partitions(report, "feed")
    return (
        table.read().filter(F.col("feed").isin(list(layouts))).select(*report.columns)
    )


def load_inferred_feeds(
    database: Database, root: str, layouts: Layouts, feeds: Iterable[str]
) -> DataFrame:
    """Like ``load_typed_feeds``, but infer the column types in a first pass over the data."""
    layouts = select_layouts(layouts, feeds)
    records = to_records(read_lines(database.spark, root, layouts), layouts)
    return load_typed_feeds(database, root, inferred_layouts(records, layouts), layouts)


def _typed_columns(columns: Sequence[LayoutColumn]) -> list[Column]:
    """Parse a record's fields into columns with their declared names and types."""
    return [
        parse_as(F.col("field_values")[index], DataType.fromDDL(column.type)).alias(
            column.name
        )
        for index, column in enumerate(columns)
    ]


def _find_pending_files(
    delivered_df: DataFrame, load_log: Table, scratch: Scratch
) -> tuple[DataFrame, Column, bool]:
    """Return pending files, their earliest mtime, and whether any has an interrupted load."""
    is_delivered = F.isnull("is_done")
    fingerprint = F.xxhash64("bytes", "modified")
    files_df = (
        union_all([delivered_df, load_log.read()])
        .groupBy(*_FILE_KEY)
        .agg(
            F.max("bytes").alias("bytes"),
            F.max("modified").alias("modified"),
            F.bool_or(is_delivered).alias("is_delivered"),
            F.max("is_done").alias("is_done"),
            (F.min(fingerprint) != F.max(fingerprint)).alias("has_changed"),
        )
        .filter("is_delivered AND (has_changed OR is_done IS NOT TRUE)")
    )
    pending_df, (changed_file, min_mtime, started_count) = scratch.keep_measuring(
        files_df,
        F.min(F.when(F.col("has_changed"), F.concat_ws("/", *_FILE_KEY))),
        F.min(F.unix_micros("modified")),
        F.count("is_done"),
    )
    if changed_file:
        raise ChangedFileError(
            f"{changed_file} is not the file that was loaded under that name"
        )
    return (
        pending_df,
        F.timestamp_micros(F.lit(min_mtime).cast("long")),
        started_count > 0,
    )


def _conversion_counts(columns: Sequence[LayoutColumn]) -> list[Column]:
    agg_exprs = ["count(*) AS rows"]
    for index, column in enumerate(columns):
        value = f"row.{quoted(column.name)}"
        agg_exprs.append(f"count({value}) AS converted_{index}")
        agg_exprs.append(
            f"count(field_values[{index}]) - count({value}) AS failed_{index}"
        )
        if isinstance(DataType.fromDDL(column.type), NumericType):
            agg_exprs.append(f"double(try_sum({value})) AS total_{index}")
    return [F.expr(expr) for expr in agg_exprs]
