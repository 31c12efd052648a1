"""Inventory jobs and reports, run end to end on a directory of input tables.

Snapshots cover the two weeks ending 2024-03-12; weekly versions cover the Saturdays they depend on.
"""

from datetime import date
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.availability import jobs
from shelfwise.availability.classify import label_snapshot, weekly_schedule
from shelfwise.availability.parameters import STANDARD_RULES, Hierarchy, day_range
from shelfwise.functions.days import day_key
from shelfwise.inventory import dedup, detection, lineage, reports, spikes
from shelfwise.inventory.sales import Sales
from shelfwise.operators.profile import find_frequent_values, profile_columns
from shelfwise.plans.templates import append_extract
from shelfwise.sources.partitioned import select_rows
from shelfwise.sources.scratch import Scratch
from shelfwise.sources.tables import Tables
from shelfwise.sources.versioned import VersionedTable

SNAPSHOT_DAYS = day_range(day_key(date(2024, 2, 28)), day_key(date(2024, 3, 12)))
VERSION_DAYS = detection.version_days(SNAPSHOT_DAYS)
CURRENT_PERIOD = (day_key(date(2024, 3, 2)), day_key(date(2024, 3, 12)))
PRIOR_PERIOD = (day_key(date(2024, 2, 20)), day_key(date(2024, 3, 1)))

# The inventory comes from a single chain and has no retailer column, so its signals use this key.
CHAIN_RETAILER_KEY = 1

STORE_UNITS_SCHEMA = """
    process_date date, store_num bigint, row_count bigint, current_units bigint, prior_units bigint
"""


def inventory_dedup_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the inventory deduplicated by SKU, store and day, keeping the earliest batch."""
    inventory = _read_inventory(spark, sf_dir)
    output = Scratch(spark).path("inventory")
    dedup.load_deduplicated(inventory, output)
    return spark.read.schema(inventory.schema).parquet(output)


def inventory_incremental_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the February 2024 files, then the later files, then the earlier files twice."""
    inventory = _read_inventory(spark, sf_dir)
    table = VersionedTable(spark, Scratch(spark).root)
    file_date = F.col("file_date")
    start = date(2024, 2, 1)
    end = date(2024, 2, 29)
    delivery_filters = {
        1: file_date.between(start, end),
        2: file_date > end,
        3: file_date < start,
    }
    for delivery_no in (1, 2, 3, 3):
        dedup.merge_delivery(
            table, inventory.filter(delivery_filters[delivery_no]), delivery_no
        )
    output_cols = [
        "file_id",
        "unit_qty",
        "onsite_onhand_qty",
        "inserted_by",
        "written_by",
    ]
    return table.read().select(*dedup.INVENTORY_KEY, *output_cols)


def templated_store_extract(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the store-units SQL template for two periods and read back the extract."""
    output = Scratch(spark).path("extract")
    tables = {"inventory_facts": _read_inventory(spark, sf_dir)}
    with resources.as_file(resources.files(__package__) / "store_units.sql") as path:
        append_extract(
            spark, f"file:{path}", CURRENT_PERIOD + PRIOR_PERIOD, output, tables=tables
        )
    extract_df = spark.read.schema(STORE_UNITS_SCHEMA).parquet(output)
    return extract_df.select("process_date", *extract_df.drop("process_date").columns)


def inventory_column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile each column's data type and its non-null, negative, positive and zero fractions."""
    return profile_columns(_read_inventory(spark, sf_dir))


def approx_dominant_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the frequent values in each string column, such as default codes and hot keys."""
    return find_frequent_values(_read_inventory(spark, sf_dir))


def inventory_restatement_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report keys sent in multiple batches and what earliest-batch deduplication discards."""
    return reports.find_restatements(_read_inventory(spark, sf_dir))


def weekly_inventory_position(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute units sold and closing stock per store and week."""
    return reports.compute_weekly_position(_read_inventory(spark, sf_dir))


def phantom_stock_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find store items whose sales gap indicates a stockout while the system still shows stock."""
    tables = Tables.in_folder(spark, sf_dir)
    schedule = weekly_schedule(tables["last_sold"])
    fact_df = label_snapshot(tables, schedule, STANDARD_RULES, Hierarchy.HISTORY)
    day_filter = {"tm_dim_key": [lookup_days.day for lookup_days in schedule]}
    return reports.find_phantom_stock(
        fact_df, select_rows(tables["inventory_facts"], day_filter)
    )


def last_sold_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build daily snapshots of days since the last sale per store and SKU."""
    return _read_sales(spark, sf_dir).last_sold(SNAPSHOT_DAYS)


def gap_threshold_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build weekly versions of each SKU's exact 95th-percentile sales gap."""
    return _read_sales(spark, sf_dir).gap_thresholds(VERSION_DAYS)


def approx_gap_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate sales gap percentiles over each SKU's full history."""
    return _read_sales(spark, sf_dir).estimated_gap_percentiles()


def velocity_ratio_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build weekly versions of each SKU's ratio of ten-day units to those four weeks earlier."""
    return _read_sales(spark, sf_dir).velocity_ratios(
        VERSION_DAYS, detection.VELOCITY_BASE_OFFSET
    )


def demand_spike_detection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build daily snapshots of demand spikes and their resets, by item and by subcategory."""
    tables = Tables.in_folder(spark, sf_dir)
    return spikes.demand_signals(
        tables["inventory_facts"], tables["item_dim"], SNAPSHOT_DAYS, CHAIN_RETAILER_KEY
    )


def inventory_oos_detection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label stock status directly from raw inventory, deriving gaps and thresholds on the fly."""
    sales = _read_sales(spark, sf_dir).kept_in(Scratch(spark))
    return detection.label_sales(sales, SNAPSHOT_DAYS, STANDARD_RULES)


def inventory_label_accuracy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate the daily stock labels against the on-hand stock in the same inventory data."""
    return reports.compute_label_accuracy(
        inventory_oos_detection(spark, sf_dir), _read_inventory(spark, sf_dir)
    )


def inventory_availability_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build and write all detection inputs for the last day, then run the five jobs on them."""
    days = SNAPSHOT_DAYS[-1:]
    output = Scratch(spark).root
    tables = Tables.in_folder(spark, sf_dir)
    tables = detection.store_detection_inputs(tables, days, CHAIN_RETAILER_KEY, output)
    lookup_days = detection.SCHEDULE.on(days[0])
    jobs.run_day(tables, lookup_days, STANDARD_RULES, None, output, run_id="nightly")
    return jobs.ADJUSTED_FACT.read(spark, jobs.OutputPaths.under(output).adjusted_fact)


def sku_replacement_chains(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resolve each SKU to its final replacement and flag replacement cycles."""
    return lineage.replacement_chains(_read_inventory(spark, sf_dir), Scratch(spark))


def product_families(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group SKUs that are connected through shared barcodes or merchandise families."""
    return lineage.product_families(_read_inventory(spark, sf_dir), Scratch(spark))


def _read_inventory(spark: SparkSession, sf_dir: str) -> DataFrame:
    return Tables.in_folder(spark, sf_dir)["inventory_facts"]


def _read_sales(spark: SparkSession, sf_dir: str) -> Sales:
    return Sales.by_sku(_read_inventory(spark, sf_dir))
