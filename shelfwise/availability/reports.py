"""Reports on the out-of-stock fact table for store operations teams."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.availability.adjustment import filter_rated_rows
from shelfwise.availability.geography import Geography
from shelfwise.availability.parameters import (
    IN_STOCK,
    OUT_OF_STOCK,
    STORE_ITEM,
    UNRATED,
)
from shelfwise.functions.days import week_end_key
from shelfwise.functions.sketches import distinct_sketch
from shelfwise.operators.ranking import rank_by_fraction, top_n_per_group
from shelfwise.sources.scratch import Scratch

NO_ROW = 0


def availability_rollup(
    adjusted_fact: DataFrame, geography: Geography, items: DataFrame
) -> DataFrame:
    """Compute daily in-stock rates before and after adjustment, at four grains.

    ``grain`` is ``day``, ``retailer``, or within a retailer ``cluster`` or ``subcategory``. An
    unknown cluster or subcategory forms its own group, so totals reconcile across grains.
    """
    dimensions = ["day_key", "retailer_key", "cluster_id", "subcategory_key"]
    measures = ["observed_count", "in_stock_before", "in_stock_after"]
    # Pre-aggregate the fact rows, because grouping sets replicate their input once per grain.
    base_counts = (
        geography.locate(filter_rated_rows(adjusted_fact))
        .join(items.select("item_key", "subcategory_key"), "item_key", "left")
        .groupBy(*dimensions)
        .agg(
            F.count("*").alias("observed_count"),
            F.count_if(F.col("original_status") == IN_STOCK).alias("in_stock_before"),
            F.count_if(F.col("status") == IN_STOCK).alias("in_stock_after"),
        )
    )
    day, retailer, cluster, subcategory = dimensions
    grouping_sets = [
        [day],
        [day, retailer],
        [day, retailer, cluster],
        [day, retailer, subcategory],
    ]
    grain = (
        F.when(F.grouping(subcategory) == 0, "subcategory")
        .when(F.grouping(cluster) == 0, "cluster")
        .when(F.grouping(retailer) == 0, "retailer")
        .otherwise("day")
    )
    totals = base_counts.groupingSets(grouping_sets, *dimensions).agg(
        grain.alias("grain"), *(F.sum(name).alias(name) for name in measures)
    )
    return totals.select(
        "grain",
        *dimensions,
        *measures,
        (F.col("in_stock_before") / F.col("observed_count")).alias("rate_before"),
        (F.col("in_stock_after") / F.col("observed_count")).alias("rate_after"),
    )


def out_of_stock_episodes(fact: DataFrame) -> DataFrame:
    """Return runs of consecutive out-of-stock days per store and item, with their outcomes."""
    day = F.col("day_key")
    # Each store-item pair has one row per day, so the number of days bounds each window partition.
    window = Window.partitionBy(*STORE_ITEM).orderBy("day_key")
    next_status = F.when(
        F.lead(day).over(window) == day + 1, F.lead("status").over(window)
    )
    status_after = F.max_by("next_status", "day_key")
    return (
        fact.select(
            *STORE_ITEM, day, "status", "sales_gap", next_status.alias("next_status")
        )
        .filter(F.col("status") == OUT_OF_STOCK)
        .withColumn("episode", day - F.row_number().over(window))
        .groupBy(*STORE_ITEM, "episode")
        .agg(
            F.min(day).alias("start_day"),
            F.max(day).alias("end_day"),
            F.count("*").cast("int").alias("day_count"),
            F.max("sales_gap").alias("max_gap"),
            F.when(status_after == IN_STOCK, "recovered")
            .when(status_after == UNRATED, "unrated")
            .otherwise("unknown")
            .alias("ending"),
        )
        .drop("episode")
    )


def daily_status_changes(
    fact: DataFrame, scratch: Scratch, days: Collection[int] | None = None
) -> DataFrame:
    """Count store-item pairs for each day-over-day status transition.

    Status 0 represents a missing row. The report covers ``days`` if given; otherwise it covers
    every day in the fact table except the first, which has no previous day to compare with.
    """
    day = F.col("day_key")
    status = F.col("status")
    missing_status = F.lit(NO_ROW)
    window = Window.partitionBy(*STORE_ITEM).orderBy("day_key")
    previous_status = F.when(
        F.lag(day).over(window) == day - 1, F.lag(status).over(window)
    )
    with_adjacent_days = fact.select(
        day,
        "retailer_key",
        status,
        F.coalesce(previous_status, missing_status).alias("yesterday"),
        F.lead(day).over(window).eqNullSafe(day + 1).alias("continues"),
    )
    incoming = F.array(day, "yesterday", status)
    outgoing = F.array(day + 1, status, missing_status)
    transitions = F.when(F.col("continues"), F.array(incoming)).otherwise(
        F.array(incoming, outgoing)
    )
    transition = F.col("move")
    counts = scratch.keep(
        with_adjacent_days.select("retailer_key", F.explode(transitions).alias("move"))
        .groupBy(
            transition[0].alias("day_key"),
            "retailer_key",
            transition[1].alias("old_status"),
            transition[2].alias("new_status"),
        )
        .agg(F.count("*").alias("pair_count"))
    )
    if days is not None:
        return counts.filter(day.isin(list(days)))
    # Drop boundary days: every pair appears to enter on the first day and exit after the last.
    first_day, after_last_day = counts.agg(F.min(day), F.max(day)).first()
    return counts.filter((day > F.lit(first_day)) & (day < F.lit(after_last_day)))


def lost_sales(fact: DataFrame) -> DataFrame:
    """Estimate the units and revenue lost to stockouts per retailer and item.

    Each out-of-stock store-day is valued at the item's average sales per in-stock store-day. Rows
    with a gap of 0 hold that day's sales; returns are excluded. Without in-stock days there is no
    baseline, so the estimates are null. Missing amounts are imputed with the mean of the other
    sales; if all amounts are missing, the revenue estimate is null.
    """
    is_in_stock = F.col("status") == IN_STOCK
    sold_today = is_in_stock & (F.col("sales_gap") == 0) & (F.col("item_quantity") > 0)
    oos_to_in_stock_ratio = F.try_divide(
        F.count_if(~is_in_stock), F.count_if(is_in_stock)
    )

    def estimate_loss(measure: str) -> Column:
        sale_count = F.count_if(sold_today)
        avg_per_sale = F.avg(F.when(sold_today, F.col(measure).cast("double")))
        return (
            F.when(sale_count > 0, sale_count * avg_per_sale).otherwise(0.0)
            * oos_to_in_stock_ratio
        )

    return (
        filter_rated_rows(fact)
        .groupBy("retailer_key", "item_key")
        .agg(
            F.count_if(is_in_stock).alias("in_stock_days"),
            F.count_if(~is_in_stock).alias("oos_days"),
            estimate_loss("item_quantity").alias("lost_units"),
            estimate_loss("item_net_amount").alias("lost_amount"),
        )
        .filter(F.col("oos_days") > 0)
    )


def worst_items(rates: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` items by out-of-stock store-days per retailer and cluster."""
    group_keys = ["retailer_key", "cluster_id"]
    totals = rates.groupBy(*group_keys, "item_key").agg(
        F.sum(F.col("observed_count") - F.col("in_stock_count")).alias("oos_count"),
        F.sum("observed_count").alias("observed_count"),
    )
    order_by = [F.desc("oos_count"), "item_key"]
    return top_n_per_group(
        totals.filter(F.col("oos_count") > 0), group_keys, order_by, count, "item_rank"
    ).select(
        *group_keys,
        "item_rank",
        "item_key",
        "oos_count",
        "observed_count",
        (F.col("oos_count") / F.col("observed_count")).alias("oos_rate"),
    )


def venue_scorecard(adjusted_fact: DataFrame, scratch: Scratch) -> DataFrame:
    """Rank stores by in-stock rate per retailer and week; ties share a rank."""
    group_keys = ["retailer_key", "week_end_day"]
    is_out_of_stock = F.col("status") == OUT_OF_STOCK
    observed_count = F.col("observed_count")
    venue_stats = (
        filter_rated_rows(adjusted_fact)
        .withColumn("week_end_day", week_end_key(F.col("day_key")))
        .groupBy(*group_keys, "venue_key")
        .agg(
            F.count("*").alias("observed_count"),
            F.count_if(is_out_of_stock).alias("oos_count"),
            F.count_distinct(F.when(is_out_of_stock, F.col("item_key"))).alias(
                "oos_items"
            ),
        )
        .withColumn(
            "in_stock_rate", (observed_count - F.col("oos_count")) / observed_count
        )
    )
    ranked = rank_by_fraction(
        scratch.keep(venue_stats), group_keys, "in_stock_rate", "venue_rank"
    )
    return ranked.withColumn("venue_rank", F.col("venue_rank").cast("int"))


def out_of_stock_reach(
    fact: DataFrame, days: list[int], window_days: int = 7
) -> DataFrame:
    """Estimate distinct out-of-stock stores per item over a trailing window for each of ``days``.

    Stores are aggregated into one HyperLogLog sketch per item and day, so only the sketches are
    replicated across overlapping windows.
    """
    daily_sketches = (
        fact.filter(F.col("status") == OUT_OF_STOCK)
        .groupBy("item_key", "day_key")
        .agg(F.count("*").alias("rows"), distinct_sketch("venue_key").alias("venues"))
    )
    window_ends = F.sequence("day_key", F.col("day_key") + (window_days - 1))
    return (
        daily_sketches.withColumn("day_key", F.explode(window_ends))
        .filter(F.col("day_key").isin(days))
        .groupBy("item_key", "day_key")
        .agg(
            F.sum("rows").alias("oos_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("venues")).alias("venue_estimate"),
        )
    )
