"""Build a weekly fact table of shipments and sales per store and item from delivered text files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from shelfwise.feeds.layouts import (
    Layouts,
    select_layouts,
    lookup_by_feed,
    find_column_index,
)
from shelfwise.feeds.records import read_lines, rejection_reason, with_field_values
from shelfwise.functions.days import week_end
from shelfwise.functions.text import key_number, parse_as
from shelfwise.operators.combine import look_up
from shelfwise.plans.concurrent import run_concurrently
from shelfwise.sources.catalog import Database
from shelfwise.sources.scratch import Scratch

SALES = "club_pos"
SHIPMENTS = "dc_shipments"
ITEMS = "item_master"
STOCK_FLOW = "weekly_stock_flow"
SET_ASIDE = "stock_flow_set_aside"


def load_stock_flow(database: Database, root: str, layouts: Layouts) -> DataFrame:
    """Overwrite the ``weekly_stock_flow`` table from the three feeds in ``root`` and return it.

    ``stock_change`` is units shipped minus units sold, and shows where inventory rises or falls.
    Cases are converted to units using the item's largest pack size; without one, shipped units are
    unknown. Malformed lines, and sales or shipments missing a store, item or date, overwrite the
    ``stock_flow_set_aside`` table, each with its rejection reason. The files are scanned once.
    """
    spark = database.spark
    layouts = select_layouts(layouts, [SALES, SHIPMENTS, ITEMS])
    fact_table = database.table(STOCK_FLOW)
    is_valid = F.isnull("reason")
    with Scratch(spark) as scratch:
        typed_df = scratch.keep(_typed_rows(read_lines(spark, root, layouts), layouts))
        rejected_df = typed_df.filter(~is_valid).select(
            "feed", "file_name", "line_text", "reason"
        )
        run_concurrently(
            spark,
            lambda: database.table(SET_ASIDE).overwrite(rejected_df),
            lambda: fact_table.overwrite(_weekly_flow(typed_df.filter(is_valid))),
        )
    return fact_table.read()


def _typed_rows(lines_df: DataFrame, layouts: Layouts) -> DataFrame:
    """Parse all three feeds into a common schema, with nulls for the columns a feed lacks."""

    def parse_field(name_by_feed: dict[str, str], as_key: bool = False) -> Column:
        value_by_feed = {}
        for feed, name in name_by_feed.items():
            index = find_column_index(layouts[feed], name)
            if index is None:
                raise ValueError(f"the layout of {feed} has no column {name}")
            text = F.col("field_values")[index]
            declared_type = layouts[feed][index].type
            data_type = DataType.fromDDL(declared_type)
            value_by_feed[feed] = (
                key_number(text) if as_key else parse_as(text, data_type)
            )
        return lookup_by_feed(value_by_feed, F.lit(None))

    columns = {
        "store_nbr": parse_field(
            {SALES: "club_nbr", SHIPMENTS: "store_nbr"}, as_key=True
        ),
        "item_nbr": parse_field(dict.fromkeys(layouts, "item_nbr"), as_key=True),
        "day": parse_field({SALES: "sale_date", SHIPMENTS: "ship_date"}),
        "units": parse_field({SALES: "unit_qty"}),
        "amount": parse_field({SALES: "net_amount"}),
        "cases": parse_field({SHIPMENTS: "case_qty"}),
        "pack_qty": parse_field({ITEMS: "pack_qty"}),
    }
    null_checks = (
        F.when(F.isnull(name), f"no_{name}")
        for name in ("store_nbr", "item_nbr", "day")
    )
    missing_key_reason = F.when(F.col("feed") != ITEMS, F.coalesce(*null_checks))
    return (
        with_field_values(lines_df, layouts)
        .withColumns(columns)
        .withColumn("reason", F.coalesce(rejection_reason(layouts), missing_key_reason))
        .withColumn("line_text", F.when(F.isnotnull("reason"), F.col("line_text")))
        .drop("field_values")
    )


def _weekly_flow(df: DataFrame) -> DataFrame:
    pack_sizes_df = (
        df.filter("pack_qty > 0")
        .groupBy("item_nbr")
        .agg(F.max("pack_qty").alias("pack_qty"))
    )
    weekly_df = (
        df.filter(F.col("feed") != ITEMS)
        .groupBy("store_nbr", "item_nbr", week_end(F.col("day")).alias("week_end"))
        .agg(
            F.zeroifnull(F.sum("units")).alias("sold_units"),
            F.zeroifnull(F.sum("amount")).alias("sold_amount"),
            F.zeroifnull(F.sum("cases")).alias("shipped_cases"),
        )
    )
    cases = F.col("shipped_cases")
    shipped_units = F.when(cases == 0, 0).otherwise(cases * F.col("pack_qty"))
    return look_up(weekly_df, pack_sizes_df, ["item_nbr"]).select(
        *weekly_df.columns,
        shipped_units.alias("shipped_units"),
        (shipped_units - F.col("sold_units")).alias("stock_change"),
    )
