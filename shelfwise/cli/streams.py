"""Structured Streaming commands that read Parquet files from a landing directory."""

from argparse import Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from shelfwise.cli.options import (
    DATABASE,
    INPUT,
    OUTPUT,
    RULES,
    SCHEDULE,
    CommandGroup,
    database,
    input_tables,
    optional,
    required,
    rules,
    schedule,
)
from shelfwise.dimensions.order_dimension import OrderDimension
from shelfwise.feeds.layouts import collect_layouts
from shelfwise.sources.tables import SCHEMAS
from shelfwise.sources.versioned import VersionedTable
from shelfwise.streaming import feeds, stock, upkeep
from shelfwise.streaming.batches import read_file_stream, run_available_now

stream = CommandGroup("stream", "Keep tables current while their input arrives.")

STREAM = (
    required("--inbox", "folder in which the files arrive"),
    required("--checkpoint", "shared folder from which the stream resumes"),
    optional(
        "--every",
        "keep running, e.g. '5 minutes'; otherwise stop when the inbox is done",
    ),
    optional(
        "--batch-bytes", "work off a backlog in batches of about this size", type=int
    ),
)


@stream.command(*STREAM, INPUT, OUTPUT, *RULES, *SCHEDULE)
def stock_labels(spark: SparkSession, args: Namespace) -> None:
    """Label incoming snapshot rows and add them to the fact table."""
    _run_on_snapshots(spark, args, stock.label_arrivals, args.output)


@stream.command(*STREAM, INPUT, OUTPUT, *RULES, *SCHEDULE)
def budgets(spark: SparkSession, args: Namespace) -> None:
    """Update the relabelling budgets as store snapshots arrive."""
    _run_on_snapshots(
        spark, args, stock.keep_budgets_current, VersionedTable(spark, args.output)
    )


@stream.command(*STREAM, INPUT, OUTPUT, *RULES, *SCHEDULE)
def stock_state(spark: SparkSession, args: Namespace) -> None:
    """Maintain the latest stock label for each store and item."""
    table = VersionedTable(spark, args.output)
    _run_on_snapshots(spark, args, stock.keep_stock_state_current, table)


@stream.command(*STREAM, OUTPUT)
def inventory(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate incoming inventory rows."""
    stream_df = _read_input_stream(spark, args, "inventory_facts")
    table = VersionedTable(spark, args.output)
    _run_stream(
        upkeep.deduplicate_inventory_stream(stream_df, table, args.checkpoint), args
    )


@stream.command(*STREAM, DATABASE)
def order_keys(spark: SparkSession, args: Namespace) -> None:
    """Assign surrogate keys to the attribute values of incoming order lines."""
    stream_df = _read_input_stream(spark, args, "po_lines")
    order_dim = OrderDimension(database(spark, args))
    _run_stream(
        upkeep.maintain_surrogate_keys(
            stream_df, order_dim.attributes, order_dim.keys, args.checkpoint
        ),
        args,
    )


@stream.command(*STREAM, OUTPUT)
def postings(spark: SparkSession, args: Namespace) -> None:
    """Ingest each dated file exactly once."""
    stream_df = _read_input_stream(spark, args, "dated_feed")
    _run_stream(feeds.ingest_postings(stream_df, args.output, args.checkpoint), args)


@stream.command(*STREAM, OUTPUT)
def load_log(spark: SparkSession, args: Namespace) -> None:
    """Maintain the log of ingested files; set --inbox to the output of the postings stream."""
    table = VersionedTable(spark, args.output)
    _run_stream(
        feeds.maintain_load_log(spark, args.inbox, table, args.checkpoint), args
    )


@stream.command(*STREAM, OUTPUT)
def fill_rates(spark: SparkSession, args: Namespace) -> None:
    """Maintain weekly fill rates per store."""
    stream_df = _read_input_stream(spark, args, "dated_feed")
    table = VersionedTable(spark, args.output)
    _run_stream(feeds.maintain_fill_rates(stream_df, table, args.checkpoint), args)


@stream.command(*STREAM, INPUT, OUTPUT)
def orphans(spark: SparkSession, args: Namespace) -> None:
    """Track orphan keys as feed and master data lines arrive."""
    stream_df = _read_input_stream(spark, args, "feed_lines")
    table = VersionedTable(spark, args.output)
    layouts = collect_layouts(input_tables(spark, args)["feed_layouts"])
    _run_stream(feeds.track_orphans(stream_df, layouts, table, args.checkpoint), args)


def _read_input_stream(
    spark: SparkSession, args: Namespace, table_name: str
) -> DataFrame:
    return read_file_stream(spark, args.inbox, SCHEMAS[table_name], args.batch_bytes)


def _run_on_snapshots(
    spark: SparkSession,
    args: Namespace,
    build_writer: Callable[..., DataStreamWriter],
    target: str | VersionedTable,
) -> None:
    stream_df = _read_input_stream(spark, args, "last_sold")
    tables = input_tables(spark, args)
    _run_stream(
        build_writer(
            stream_df, tables, rules(args), target, args.checkpoint, schedule(args)
        ),
        args,
    )


def _run_stream(writer: DataStreamWriter, args: Namespace) -> None:
    if args.every:
        writer.trigger(processingTime=args.every).start().awaitTermination()
    else:
        run_available_now(writer)
