"""Commands for the text feeds and for the dated Parquet feeds."""

from argparse import Namespace
from datetime import date

from pyspark.sql import SparkSession

from shelfwise.cli.options import (
    DATABASE,
    INPUT,
    OUTPUT,
    CommandGroup,
    database,
    input_tables,
    optional,
    required,
)
from shelfwise.feeds import loading, stock_flow, validation
from shelfwise.feeds.layouts import Layouts, collect_layouts
from shelfwise.ingest.config import Configuration, parse_configuration, get_feed_config
from shelfwise.ingest.conversion import convert_feed
from shelfwise.ingest.export import ShelfExport
from shelfwise.ingest.reload import refresh_window, reload_service_level
from shelfwise.sources.catalog import Table
from shelfwise.sources.filesystem import FileSystem

text_feeds = CommandGroup(
    "text-feeds", "Load, check and publish pipe-separated text feeds."
)
dated_feeds = CommandGroup("dated-feeds", "Reload and export dated Parquet feeds.")

ROOT = required("--root", "folder with one folder of text files per feed")
FEEDS = required("--feeds", "comma-separated feeds", type=lambda text: text.split(","))
FEED = (
    required("--config", "TOML file with one table per feed type"),
    required("--feed-type", "a feed type of the configuration, in any case"),
)
RUN_DATE = optional(
    "--run-date", "yyyy-mm-dd; today if left out", type=date.fromisoformat
)
DAY_RANGE = optional(
    "--day-range", "number of dates instead of the configured one", type=int
)


@text_feeds.command(INPUT, ROOT, FEEDS, DATABASE)
def load_raw(spark: SparkSession, args: Namespace) -> None:
    """Append the files of the selected feeds to their raw tables."""
    loading.load_raw_feeds(
        database(spark, args), args.root, _load_layouts(spark, args), args.feeds
    )


@text_feeds.command(
    INPUT,
    ROOT,
    FEEDS,
    DATABASE,
    optional("--infer-types", "take the types from the values", action="store_true"),
)
def load_typed(spark: SparkSession, args: Namespace) -> None:
    """Load the selected feeds into typed tables and count cast failures."""
    load_feeds = (
        loading.load_inferred_feeds if args.infer_types else loading.load_typed_feeds
    )
    load_feeds(database(spark, args), args.root, _load_layouts(spark, args), args.feeds)


@text_feeds.command(INPUT, ROOT, FEEDS, OUTPUT)
def profile(spark: SparkSession, args: Namespace) -> None:
    """Save a column profile of the delivered files."""
    validation.save_file_profile(
        spark, args.root, _load_layouts(spark, args), args.feeds, args.output
    )


@text_feeds.command(INPUT, FEEDS, DATABASE, OUTPUT)
def orphans(spark: SparkSession, args: Namespace) -> None:
    """Save a report of raw table keys that are missing from the master data."""
    layouts = _load_layouts(spark, args)
    validation.save_orphan_report(
        database(spark, args), layouts, args.feeds, args.output
    )


@text_feeds.command(INPUT, ROOT, DATABASE)
def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish the valid rows of every feed and quarantine the invalid ones."""
    validation.publish_feeds(
        database(spark, args), args.root, _load_layouts(spark, args)
    )


@text_feeds.command(INPUT, ROOT, DATABASE)
def weekly_flow(spark: SparkSession, args: Namespace) -> None:
    """Build the weekly fact table of units shipped to and sold by each store."""
    stock_flow.load_stock_flow(
        database(spark, args), args.root, _load_layouts(spark, args)
    )


@dated_feeds.command(*FEED, RUN_DATE, DAY_RANGE)
def refresh(spark: SparkSession, args: Namespace) -> None:
    """Overwrite a date window in a shelf feed's table."""
    run_date = args.run_date or date.today()
    refresh_window(
        spark,
        _load_configuration(spark, args),
        args.feed_type,
        run_date,
        args.day_range,
    )


@dated_feeds.command(
    *FEED,
    optional("--file-date", "first date of the window", type=date.fromisoformat),
    DAY_RANGE
)
def service_level(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the service-level table from files whose filename date is in the window."""
    _, config = get_feed_config(_load_configuration(spark, args), args.feed_type)
    reload_service_level(spark, config, args.file_date, args.day_range)


@dated_feeds.command(*FEED, RUN_DATE)
def export(spark: SparkSession, args: Namespace) -> None:
    """Export a shelf feed's next date window as text and record it in the control log."""
    _build_export(spark, args).export_next_window()


@dated_feeds.command(*FEED, RUN_DATE)
def catch_up(spark: SparkSession, args: Namespace) -> None:
    """Export pending dates in order until the control log is up to date."""
    _build_export(spark, args).catch_up()


@dated_feeds.command(*FEED, RUN_DATE, OUTPUT)
def convert(spark: SparkSession, args: Namespace) -> None:
    """Convert all of a shelf feed's files to text without updating the control log."""
    _, config = get_feed_config(_load_configuration(spark, args), args.feed_type)
    convert_feed(spark, config, args.run_date or date.today(), args.output)


@dated_feeds.command(required("--table", "catalog table"))
def recover_partitions(spark: SparkSession, args: Namespace) -> None:
    """Register a table's new partition directories in the catalog."""
    Table(spark, args.table).recover_partitions()


def _load_layouts(spark: SparkSession, args: Namespace) -> Layouts:
    return collect_layouts(input_tables(spark, args)["feed_layouts"])


def _load_configuration(spark: SparkSession, args: Namespace) -> Configuration:
    return parse_configuration(FileSystem(spark).read_text(args.config))


def _build_export(spark: SparkSession, args: Namespace) -> ShelfExport:
    run_date = args.run_date or date.today()
    return ShelfExport(
        spark, _load_configuration(spark, args), args.feed_type, run_date
    )
