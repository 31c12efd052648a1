"""End-to-end dimension jobs that run on a directory of input tables.

Each job starts with empty tables in its own database. Run 1 loads all batches before the latest
together, and run 2 loads the latest batch.
"""

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.dimensions import facts, loader, order_lines, vendors
from shelfwise.dimensions.attributes import AttributeKeys
from shelfwise.dimensions.batches import BatchRange
from shelfwise.dimensions.order_dimension import OrderDimension, export_dimension
from shelfwise.sources.catalog import Database
from shelfwise.sources.delimited import read_delimited
from shelfwise.sources.schemas import INVENTORY_FACTS, PO_ATTRIBUTES
from shelfwise.sources.scratch import Scratch
from shelfwise.sources.tables import Tables
from shelfwise.sources.versioned import VersionedTable

INVENTORY_KEY_COLUMNS = {
    "retailer_sku": "sku_key",
    "upc": "upc_key",
    "vendor_num_raw": "vendor_key",
    "item_loc_nbr": "location_key",
}


def dimension_batch_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the five configured inventory dimensions in two runs, then repeat the second run."""
    config_file = resources.files(__package__) / "inventory_dimensions.toml"
    dimensions = loader.parse_dimensions(config_file.read_text())
    database = Database.fresh(spark)
    location = f"{sf_dir}/inventory_facts.parquet"
    source = database.table("inventory_facts").create_if_absent(
        INVENTORY_FACTS, location=location
    )
    latest = BatchRange.latest(source.read())
    for run_no, batches in [(1, latest.earlier()), (2, latest), (2, latest)]:
        loader.load_dimensions(database, dimensions, batches, run_no)
    return loader.read_dimensions(database, dimensions)


def inventory_fact_keying(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all inventory facts with run 1's keys, then backfill unknown keys after run 2."""
    inventory = Tables.in_folder(spark, sf_dir)["inventory_facts"]
    database = Database.fresh(spark)
    keys = AttributeKeys(database.table("inventory_keys"))
    fact = database.table("keyed_inventory")
    attributes = list(INVENTORY_KEY_COLUMNS)
    latest = BatchRange.latest(inventory)

    def get_key_sources() -> facts.KeySources:
        return {
            name: (key, keys.members(name))
            for name, key in INVENTORY_KEY_COLUMNS.items()
        }

    keys.extend(latest.earlier().rows_of(inventory), attributes, run_no=1)
    source_df = inventory.select(*attributes, "store_num", "tm_dim_key", "file_id")
    facts.write_keyed_fact(fact, source_df, get_key_sources())
    keys.extend(latest.rows_of(inventory), attributes, run_no=2)
    facts.repair_keyed_fact(fact, get_key_sources())
    passthrough_cols = ["retailer_sku", "store_num", "tm_dim_key", "file_id"]
    return fact.read().select(
        *passthrough_cols, *INVENTORY_KEY_COLUMNS.values(), "repaired"
    )


def po_attribute_keying(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign keys for the 43 order line attributes in two runs; return the published dimension."""
    lines, dimension, latest = _set_up_initial_load(spark, sf_dir)
    dimension.load(lines, run_no=2, batches=latest)
    return dimension.read_published()


def po_keying_restart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Interrupt run 2 after keying half of the attributes, restart it, and return all keys."""
    lines, dimension, latest = _set_up_initial_load(spark, sf_dir)
    dimension.stage(lines, latest)
    dimension.extend_attributes(
        run_no=2, attributes=PO_ATTRIBUTES[: len(PO_ATTRIBUTES) // 2]
    )
    dimension.load(lines, run_no=2, batches=latest)
    return dimension.keys.read()


def po_key_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign attribute keys in two runs, then audit each key table and report its maximum key."""
    lines = _read_order_lines(spark, sf_dir)
    keys = AttributeKeys(Database.fresh(spark).table("keys"))
    latest = BatchRange.latest(lines)
    for run_no, batches in enumerate([latest.earlier(), latest], 1):
        keys.extend(batches.rows_of(lines), PO_ATTRIBUTES, run_no)
    return keys.audit()


def po_dimension_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the published order dimension to a single text file and read it back."""
    dimension = po_attribute_keying(spark, sf_dir)
    path = Scratch(spark).path("po_dimension.txt")
    export_dimension(dimension, path)
    return read_delimited(spark, path, dimension.drop("file_id").schema)


def po_current_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the middle batches, then the latest, then the earliest twice; return the lines."""
    lines = _read_order_lines(spark, sf_dir)
    table = VersionedTable(spark, Scratch(spark).root)
    batch = F.col("file_id")
    min_id, max_id = map(F.lit, lines.agg(F.min(batch), F.max(batch)).first())
    middle = (batch > min_id) & (batch < max_id)
    latest = batch == max_id
    earliest = batch == min_id
    for batch_filter in (middle, latest, earliest, earliest):
        order_lines.upsert_lines(table, lines.filter(batch_filter))
    return table.read().select("po_dim_key", "file_id", "first_file_id", *PO_ATTRIBUTES)


def po_attribute_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the attribute changes between consecutive batches of each order line."""
    return order_lines.attribute_changes(_read_order_lines(spark, sf_dir))


def approx_attribute_growth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate per-batch and cumulative distinct counts for each attribute."""
    return order_lines.attribute_growth(_read_order_lines(spark, sf_dir))


def vendor_delivery_scorecard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return cancellations, on-time rate and lead time per vendor."""
    return vendors.delivery_scorecard(_read_order_lines(spark, sf_dir))


def _read_order_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    return Tables.in_folder(spark, sf_dir)["po_lines"]


def _set_up_initial_load(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, OrderDimension, BatchRange]:
    lines = _read_order_lines(spark, sf_dir)
    dimension = OrderDimension(Database.fresh(spark))
    latest = BatchRange.latest(lines)
    dimension.load(lines, run_no=1, batches=latest.earlier())
    return lines, dimension, latest
