"""Root-cause analysis of shelf shortfalls: under-ordering, short shipments or in-store issues."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_STORE_ITEM = ("store_nbr", "item_nbr")


def shortfall_causes(
    shelf_df: DataFrame, orders_df: DataFrame, lead_days: int = 7
) -> DataFrame:
    """Return each store, item and day with a shelf shortfall, along with its likely ``cause``.

    The cause is inferred from orders in the preceding ``lead_days``: ``unknown`` if there are none,
    ``not_ordered``, ``short_shipped``, or otherwise ``in_store``. Rows with a null key or a null or
    negative quantity are excluded. Both feeds are first aggregated to one row per store, item and
    day, so a date-range window can replace a range join.
    """
    wanted = F.col("wanted_qty")
    available = F.col("available_qty")

    def filter_valid_rows(df: DataFrame) -> DataFrame:
        return df.dropna(subset=list(_STORE_ITEM)).filter(
            (wanted >= 0) & (available >= 0)
        )

    keys = [*_STORE_ITEM, "calendar_dt"]
    shortfalls = filter_valid_rows(shelf_df).select(
        *keys, (wanted - available).alias("missing_qty")
    )
    shipments = filter_valid_rows(orders_df).select(
        *keys, wanted.alias("ordered_qty"), available.alias("shipped_qty")
    )
    date_window = Window.partitionBy(*_STORE_ITEM).orderBy(F.unix_date("calendar_dt"))
    lookback_window = date_window.rangeBetween(-lead_days, -1)
    ordered = F.col("ordered_qty")
    order_qty_cols = ("ordered_qty", "shipped_qty")
    cause = (
        F.when(ordered.isNull(), "unknown")
        .when(ordered == 0, "not_ordered")
        .when(F.col("shipped_qty") < ordered, "short_shipped")
        .otherwise("in_store")
    )
    return (
        shortfalls.unionByName(shipments, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in ("missing_qty", *order_qty_cols)))
        .withColumns(
            {name: F.sum(name).over(lookback_window) for name in order_qty_cols}
        )
        .filter(F.col("missing_qty") > 0)
        .withColumn("cause", cause)
    )
