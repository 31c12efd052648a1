"""Out-of-stock detection for a retail chain that provides only its inventory and sales fact."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwise.availability.classify import stock_status
from shelfwise.availability.parameters import Rules, Schedule
from shelfwise.availability.thresholds import velocity_threshold
from shelfwise.functions.days import last_saturday_key
from shelfwise.inventory.sales import Sales
from shelfwise.inventory.spikes import demand_signals
from shelfwise.operators.combine import look_up
from shelfwise.plans.concurrent import parallel_map
from shelfwise.sources.partitioned import PartitionedLayout
from shelfwise.sources.scratch import Scratch
from shelfwise.sources.tables import SCHEMAS, Tables

# The velocity baseline is four weeks earlier, so a new chain does not need a year of history.
VELOCITY_BASE_OFFSET = 28

# Maps each day to the applicable versions of the derived lookup tables.
SCHEDULE = Schedule(velocity_base_lag=VELOCITY_BASE_OFFSET)


def version_days(days: range) -> list[int]:
    """Return the threshold and velocity version days (Saturdays) required for ``days``."""
    return sorted({SCHEDULE.on(day).threshold_day for day in days})


def label_sales(sales: Sales, days: range, rules: Rules) -> DataFrame:
    """Label stock status from sales alone, using the thresholds of each day's latest Saturday.

    Demand spikes are ignored. ``sales`` is read three times, so it should be materialized first.
    """
    versions = version_days(days)
    join_keys = [sales.item, "end_day"]
    ratios = sales.velocity_ratios(versions, VELOCITY_BASE_OFFSET)
    threshold = velocity_threshold(
        F.col("gap_p95").cast("double"), F.col("velocity_ratio")
    )
    thresholds = (
        sales.gap_thresholds(versions)
        .join(ratios.withColumnRenamed("curr_day", "end_day"), join_keys, "left")
        .select(*join_keys, threshold.alias("threshold"))
    )
    gaps = (
        sales.last_sold(days)
        .withColumnRenamed("days_not_sold", "sales_gap")
        .filter(F.col("sales_gap") <= rules.history_limit)
        .withColumn("end_day", last_saturday_key(F.col("day_key")))
    )
    null_spike_age = F.lit(None).cast("int")
    return (
        look_up(gaps, thresholds, join_keys)
        .withColumns(
            {"item_spike_age": null_spike_age, "subcategory_spike_age": null_spike_age}
        )
        .withColumn("status", stock_status(rules))
        .select(sales.item, sales.store, "day_key", "sales_gap", "threshold", "status")
    )


def store_detection_inputs(
    tables: Tables, days: range, retailer_key: int, output: str
) -> Tables:
    """Build and write the snapshot and the three lookup tables that the out-of-stock jobs read.

    Writes to ``<output>/<name>.parquet``, overwriting only this retailer's days and versions.
    Returns ``tables`` with those four tables replaced; run the jobs on them with ``SCHEDULE``.
    """
    spark = tables.spark
    inventory = tables["inventory_facts"]
    versions = version_days(days)
    with Scratch(spark) as scratch:
        sales = Sales.by_dimension_key(inventory).kept_in(scratch)
        velocities = sales.velocity_ratios(versions, VELOCITY_BASE_OFFSET)
        signals = demand_signals(inventory, tables["item_dim"], days, retailer_key)
        derived_tables = {
            "last_sold": (sales.last_sold(days), "day_key", days),
            "gap_thresholds": (sales.gap_thresholds(versions), "end_day", versions),
            "velocity_ratios": (velocities, "curr_day", versions),
            "demand_signals": (signals, "exec_day", days),
        }

        def write_table(name: str) -> None:
            df, day_column, partition_days = derived_tables[name]
            df = df.withColumn("retailer_key", F.lit(retailer_key))
            layout = PartitionedLayout(SCHEMAS[name], (day_column, "retailer_key"))
            layout.replace(
                df.to(StructType.fromDDL(layout.schema)),
                f"{output}/{name}.parquet",
                {day_column: partition_days, "retailer_key": [retailer_key]},
            )

        parallel_map(spark, write_table, derived_tables)
    output_tables = Tables.in_folder(spark, output)
    return tables.replacing(**{name: output_tables[name] for name in derived_tables})
