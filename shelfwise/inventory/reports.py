"""Reports on the raw inventory fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.availability.adjustment import filter_rated_rows
from shelfwise.availability.parameters import FACT_KEY, OUT_OF_STOCK
from shelfwise.functions.days import week_end_key
from shelfwise.inventory.dedup import INVENTORY_KEY, daily_values
from shelfwise.operators.dedup import get_earliest_batch_values


def find_restatements(inventory: DataFrame) -> DataFrame:
    """Return keys that appear in multiple batches, with their first- and last-batch units."""
    return (
        inventory.groupBy(*INVENTORY_KEY, "file_id")
        .agg(F.count("*").alias("rows"), F.max("unit_qty").alias("units"))
        .groupBy(*INVENTORY_KEY)
        .agg(
            F.sum("rows").alias("row_count"),
            F.count("*").alias("file_count"),
            F.min("file_id").alias("first_file_id"),
            F.max("file_id").alias("last_file_id"),
            F.min_by("units", "file_id").alias("first_units"),
            F.max_by("units", "file_id").alias("last_units"),
        )
        .filter(F.col("file_count") > 1)
        .withColumn(
            "units_changed", ~F.col("first_units").eqNullSafe(F.col("last_units"))
        )
    )


def compute_weekly_position(inventory: DataFrame) -> DataFrame:
    """Sum units sold and closing stock (from each SKU's last reported day) per store and week."""
    group_keys = ["store_num", "week_end_day"]
    return (
        daily_values(
            inventory, "unit_qty", "onsite_onhand_qty", "onsite_onhand_ext_cost"
        )
        .withColumn("week_end_day", week_end_key(F.col("day_key")))
        .groupBy(*group_keys, "retailer_sku")
        .agg(
            F.sum("unit_qty").alias("units"),
            F.max_by("onsite_onhand_qty", "day_key").alias("quantity"),
            F.max_by("onsite_onhand_ext_cost", "day_key").alias("cost"),
        )
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("sku_count"),
            F.zeroifnull(F.sum("units")).alias("units_sold"),
            F.zeroifnull(F.sum("quantity")).alias("closing_qty"),
            F.zeroifnull(F.sum("cost")).alias("closing_cost"),
        )
    )


def find_phantom_stock(fact_df: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return out-of-stock rows for which the inventory system still shows on-hand stock.

    Such stock is usually misplaced or lost, and it prevents the store from reordering.
    """
    join_keys = ["venue_key", "item_key", "day_key"]
    raw_stock_df = inventory.selectExpr(
        "venue_dim_key AS venue_key",
        "item_dim_key AS item_key",
        "tm_dim_key AS day_key",
        "file_id",
        "onsite_onhand_qty AS onhand_qty",
    )
    stock_df = get_earliest_batch_values(
        raw_stock_df, join_keys, "file_id", ["onhand_qty"]
    )
    return (
        fact_df.filter(F.col("status") == OUT_OF_STOCK)
        .join(stock_df.filter(F.col("onhand_qty") > 0), join_keys)
        .select(*FACT_KEY, "sales_gap", "threshold", "file_id", "onhand_qty")
    )


def compute_label_accuracy(labels: DataFrame, inventory: DataFrame) -> DataFrame:
    """Evaluate the rated store-SKU labels against reported on-hand stock, per day.

    ``precision`` is the fraction of out-of-stock labels with no stock on hand; ``recall`` is the
    fraction of actual stockouts that were flagged. Rows with no reported quantity are excluded.
    """
    stock_df = daily_values(inventory, "onsite_onhand_qty").dropna()
    is_flagged = F.col("status") == OUT_OF_STOCK
    is_stockout = F.col("onsite_onhand_qty") <= 0
    return (
        filter_rated_rows(labels)
        .join(stock_df, ["retailer_sku", "store_num", "day_key"])
        .groupBy("day_key")
        .agg(
            F.count("*").alias("checked_count"),
            F.count_if(is_flagged).alias("flagged_count"),
            F.count_if(is_stockout).alias("empty_count"),
            F.count_if(is_flagged & is_stockout).alias("caught_count"),
        )
        .withColumns(
            {
                "precision": F.try_divide("caught_count", "flagged_count"),
                "recall": F.try_divide("caught_count", "empty_count"),
            }
        )
    )
