"""Commands that maintain the inventory fact table and the dimension tables."""

from argparse import Namespace

from pyspark.sql import SparkSession

from shelfwise.cli.options import (
    DATABASE,
    DAYS,
    INPUT,
    OUTPUT,
    CommandGroup,
    database,
    days,
    input_tables,
    optional,
    required,
)
from shelfwise.dimensions.batches import BatchRange
from shelfwise.dimensions.loader import load_dimensions, parse_dimensions
from shelfwise.dimensions.order_dimension import OrderDimension, export_dimension
from shelfwise.dimensions.order_lines import upsert_lines
from shelfwise.dimensions.releases import OrderReleases
from shelfwise.inventory.dedup import load_deduplicated, merge_delivery
from shelfwise.inventory.detection import store_detection_inputs
from shelfwise.sources.filesystem import FileSystem
from shelfwise.sources.versioned import VersionedTable

inventory = CommandGroup(
    "inventory", "Deduplicate the inventory fact, and derive sales gaps from it."
)
dimensions = CommandGroup("dimensions", "Key, publish and export dimensions.")

_BATCH_TABLE = (
    "--batch-table",
    "table of the database whose greatest file_id is the latest batch",
)
RUN_NO = required("--run-no", "number to tag the new members with", type=int)
RUN = (
    RUN_NO,
    optional("--batch", "batch id to load instead of the latest", type=int),
    optional("--with-earlier", "also load all earlier batches", action="store_true"),
)


@inventory.command(INPUT, OUTPUT)
def dedup(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate by SKU, store and day, keeping the earliest batch, and append the result."""
    load_deduplicated(input_tables(spark, args)["inventory_facts"], args.output)


@inventory.command(
    INPUT, OUTPUT, required("--delivery-no", "rises with each delivery", type=int)
)
def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge a delivery into the deduplicated table."""
    delivery_df = input_tables(spark, args)["inventory_facts"]
    merge_delivery(VersionedTable(spark, args.output), delivery_df, args.delivery_no)


@inventory.command(
    INPUT, OUTPUT, *DAYS, required("--retailer", "the chain's key", type=int)
)
def detection_inputs(spark: SparkSession, args: Namespace) -> None:
    """Derive the snapshot, thresholds, velocities and signals that the stock jobs read."""
    store_detection_inputs(
        input_tables(spark, args), days(args), args.retailer, args.output
    )


@dimensions.command(
    DATABASE,
    required("--config", "TOML file that lists the dimensions and their queries"),
    required(*_BATCH_TABLE),
    *RUN,
)
def load(spark: SparkSession, args: Namespace) -> None:
    """Append a batch's new members to the configured dimension tables."""
    target_db = database(spark, args)
    dimension_configs = parse_dimensions(FileSystem(spark).read_text(args.config))
    load_dimensions(
        target_db, dimension_configs, _resolve_batches(spark, args), args.run_no
    )


@dimensions.command(INPUT, DATABASE, optional(*_BATCH_TABLE), *RUN)
def key_orders(spark: SparkSession, args: Namespace) -> None:
    """Assign surrogate keys to a batch's order line attributes and publish the wide dimension."""
    lines_df = input_tables(spark, args)["po_lines"]
    OrderDimension(database(spark, args)).load(
        lines_df, args.run_no, _resolve_batches(spark, args)
    )


@dimensions.command(INPUT, DATABASE, required(*_BATCH_TABLE), RUN_NO)
def release_orders(spark: SparkSession, args: Namespace) -> None:
    """Assign surrogate keys and publish batches released in the control table but never loaded."""
    target_db = database(spark, args)
    lines_df = input_tables(spark, args)["po_lines"]
    OrderReleases(target_db).run(
        lines_df, target_db.table(args.batch_table).read(), args.run_no
    )


@dimensions.command(DATABASE, required("--batch", "batch id to withdraw", type=int))
def withdraw_orders(spark: SparkSession, args: Namespace) -> None:
    """Remove a bad batch from the order dimension without changing any surrogate keys."""
    OrderReleases(database(spark, args)).withdraw(args.batch)


@dimensions.command(
    DATABASE,
    required("--output", "file to write; an earlier export is replaced"),
    optional("--limit", "export only this many rows", type=int),
    optional(
        "--parts",
        "write a new folder of parts instead of one file",
        action="store_true",
    ),
)
def export_orders(spark: SparkSession, args: Namespace) -> None:
    """Export the published order dimension as pipe-separated text."""
    published_df = OrderDimension(database(spark, args)).read_published()
    export_dimension(published_df, args.output, args.limit, single_file=not args.parts)


@dimensions.command(INPUT, OUTPUT)
def upsert_orders(spark: SparkSession, args: Namespace) -> None:
    """Upsert a delivery into the table of current order lines."""
    upsert_lines(
        VersionedTable(spark, args.output), input_tables(spark, args)["po_lines"]
    )


def _resolve_batches(spark: SparkSession, args: Namespace) -> BatchRange:
    if args.batch is not None:
        batch = BatchRange(args.batch, args.batch)
    elif args.batch_table:
        batch = BatchRange.released(
            database(spark, args).table(args.batch_table).read()
        )
    else:
        batch = BatchRange.latest(input_tables(spark, args)["po_lines"])
    return BatchRange.through(batch.last) if args.with_earlier else batch
