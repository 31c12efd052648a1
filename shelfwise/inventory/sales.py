"""Sales gaps, thresholds and velocities, derived from daily unit sales.

Windows over sales are partitioned by item and store, so their size is bounded by the number of
days. Cross-store calculations use aggregations, so best-selling items do not cause data skew.
"""

from collections.abc import Iterable
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfwise.inventory.dedup import daily_values
from shelfwise.sources.scratch import Scratch


@dataclass(frozen=True)
class Sales:
    """Daily sales per item and store, excluding returns and days with no units sold.

    Attributes:
        rows: one row per item, store and ``day_key``, with a positive ``unit_qty`` and an optional
            ``item_net_amount``.
        item: the name of the item column.
        store: the name of the store column.
    """

    rows: DataFrame
    item: str
    store: str

    @classmethod
    def by_sku(cls, inventory: DataFrame) -> Self:
        """Build sales keyed by the chain's own SKU and store numbers."""
        sales_df = daily_values(inventory, "unit_qty").filter(F.col("unit_qty") > 0)
        return cls(sales_df, "retailer_sku", "store_num")

    @classmethod
    def by_dimension_key(cls, inventory: DataFrame) -> Self:
        """Build sales keyed by the item and venue dimension keys, summing each item's SKUs.

        The amount is units times selling price, or null if any of the SKUs has no price.
        """
        amount = F.when(
            F.every(F.isnotnull("unit_sell")), F.sum(F.expr("unit_qty * unit_sell"))
        )
        sales_df = (
            daily_values(
                inventory, "unit_qty", "unit_sell", "item_dim_key", "venue_dim_key"
            )
            .filter(F.col("unit_qty") > 0)
            .withColumnsRenamed(
                {"item_dim_key": "item_key", "venue_dim_key": "venue_key"}
            )
            .groupBy("item_key", "venue_key", "day_key")
            .agg(
                F.sum("unit_qty").alias("unit_qty"),
                amount.try_cast("decimal(18,2)").alias("item_net_amount"),
            )
        )
        return cls(
            sales_df.dropna(subset=["item_key", "venue_key"]), "item_key", "venue_key"
        )

    def kept_in(self, scratch: Scratch) -> Self:
        """Return a copy with its rows materialized in ``scratch`` for reuse."""
        return replace(self, rows=scratch.keep(self.rows))

    def last_sold(self, days: range) -> DataFrame:
        """For each of ``days``, compute days since the last sale of every item a store has sold.

        Each sale is exploded into snapshot days until the next sale, avoiding a calendar join.
        """
        sale_day = F.col("day_key")
        amount_cols = [name for name in self.rows.columns if name == "item_net_amount"]
        intervals = self.rows.select(
            self.item,
            self.store,
            sale_day.alias("sale_day"),
            "unit_qty",
            *amount_cols,
            F.greatest(sale_day, F.lit(days[0])).alias("first_day"),
            F.least(F.lead(sale_day).over(self._by_day()) - 1, F.lit(days[-1])).alias(
                "last_day"
            ),
        )
        return (
            intervals.filter(F.col("first_day") <= F.col("last_day"))
            .withColumn("day_key", F.explode(F.sequence("first_day", "last_day")))
            .select(
                self.item,
                self.store,
                "day_key",
                (F.col("day_key") - F.col("sale_day")).alias("days_not_sold"),
                F.col("unit_qty").alias("item_quantity"),
                *amount_cols,
            )
        )

    def gaps(self) -> DataFrame:
        """Return the ``gap`` in days between a store item's successive sales, at the later date."""
        gap = F.col("day_key") - F.lag("day_key").over(self._by_day())
        return self.rows.select(self.item, "day_key", gap.alias("gap")).dropna(
            subset=["gap"]
        )

    def gap_thresholds(self, end_days: Iterable[int]) -> DataFrame:
        """Compute each item's exact 95th-percentile gap across all stores, as of each end day.

        Gaps are whole days, so the percentile comes from a histogram instead of a sorted list.
        """
        window = Window.partitionBy(self.item, "end_day")
        histogram = (
            self.gaps()
            .withColumn("end_day", F.explode(F.lit(sorted(set(end_days)))))
            .filter(F.col("day_key") <= F.col("end_day"))
            .groupBy(self.item, "end_day", "gap")
            .count()
        )
        reaches_p95 = (
            F.sum("count").over(window.orderBy("gap")) * 100 >= F.col("gap_count") * 95
        )
        return (
            histogram.withColumn("gap_count", F.sum("count").over(window))
            .withColumn("reaches_p95", reaches_p95)
            .filter("reaches_p95")
            .groupBy(self.item, "end_day", "gap_count")
            .agg(F.min("gap").alias("gap_p95"))
        )

    def estimated_gap_percentiles(self, accuracy: int = 1000) -> DataFrame:
        """Estimate each item's p50, p95 and p99 gap, with relative rank error ``1 / accuracy``."""
        percentiles = (50, 95, 99)
        quantiles = F.percentile_approx(
            "gap", [pct / 100 for pct in percentiles], accuracy
        )
        percentile_cols = (
            quantiles[i].alias(f"gap_p{pct}") for i, pct in enumerate(percentiles)
        )
        return (
            self.gaps()
            .groupBy(self.item)
            .agg(F.count("*").alias("gap_count"), *percentile_cols)
        )

    def velocity_ratios(
        self, current_days: Iterable[int], base_offset: int, period_days: int = 10
    ) -> DataFrame:
        """Divide each item's trailing ``period_days`` units by those ``base_offset`` days earlier.

        The ratio is null if nothing was sold in the base period.
        """
        age_days = F.col("curr_day") - F.col("day_key")
        in_current = age_days.between(0, period_days - 1)
        in_base = age_days.between(base_offset, base_offset + period_days - 1)
        return (
            self.rows.withColumn(
                "curr_day", F.explode(F.lit(sorted(set(current_days))))
            )
            .filter(in_current | in_base)
            .groupBy(
                self.item,
                "curr_day",
                (F.col("curr_day") - base_offset).alias("base_day"),
            )
            .agg(
                F.sum(F.when(in_current, F.col("unit_qty")).otherwise(0)).alias(
                    "curr_units"
                ),
                F.sum(F.when(in_base, F.col("unit_qty")).otherwise(0)).alias(
                    "base_units"
                ),
            )
            .withColumn("velocity_ratio", F.try_divide("curr_units", "base_units"))
        )

    def _by_day(self) -> WindowSpec:
        return Window.partitionBy(self.item, self.store).orderBy("day_key")
