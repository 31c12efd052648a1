"""Relabel the most borderline out-of-stock rows as in stock.

Sales gaps overestimate stockouts, so each item's in-stock count gets a 10% uplift. The uplift sets
a budget per item, retailer and day, which is allocated to geographic clusters as quotas. Each
cluster fills its quota with the stores that came closest to being in stock.

Budgets and quotas use integers and decimals: in doubles, 1.1 * 55 would round to 61 instead of 60.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.availability.geography import Geography
from shelfwise.availability.parameters import (
    FACT_KEY,
    IN_STOCK,
    ITEM_DAY,
    OUT_OF_STOCK,
    TIE_BREAK_SEED,
)
from shelfwise.functions.numbers import ceil_div, seeded_hash, safe_ratio, int_div
from shelfwise.operators.combine import look_up, filter_known_keys
from shelfwise.operators.key_ranges import KeyRanges
from shelfwise.operators.ranking import fill_quotas
from shelfwise.sources.scratch import Scratch

UPLIFT = Decimal("1.1")
CLUSTER_DAY = (*ITEM_DAY, "cluster_id")

# Clusters with more candidates than this for one item and day are ranked across multiple tasks.
LARGE_CLUSTER_ROWS = 20_000

_UPLIFT_NUMERATOR, _UPLIFT_DENOMINATOR = UPLIFT.as_integer_ratio()


def filter_rated_rows(fact: DataFrame) -> DataFrame:
    """Return the rows labelled either in stock or out of stock."""
    return fact.filter(F.col("status").isin(IN_STOCK, OUT_OF_STOCK))


def cluster_stock_rates(
    fact: DataFrame,
    geography: Geography,
    *,
    items: DataFrame | None = None,
    ranges: KeyRanges | None = None,
) -> DataFrame:
    """Compute observed and uplifted in-stock rates per item, retailer, day and cluster.

    ``weight`` is the number of rows the uplift would add. It is 0 for a cluster that is entirely
    in stock or out of stock. ``items`` limits the output to those items. With ``ranges`` over a
    subset of the four grouping keys, one shuffle both aggregates and partitions rows for writing.
    """
    rated = (
        filter_rated_rows(fact)
        if items is None
        else filter_known_keys(filter_rated_rows(fact), items, "item_key")
    )
    rated = geography.in_clusters(rated).select(*CLUSTER_DAY, "status")
    rated = (
        ranges.deal_counted(rated) if ranges else rated.withColumn("count", F.lit(1))
    )
    in_stock = F.when(F.col("status") == IN_STOCK, F.col("count")).otherwise(0)
    counts = rated.groupBy(*CLUSTER_DAY).agg(
        F.sum(in_stock).alias("in_stock_count"), F.sum("count").alias("observed_count")
    )
    if ranges:
        counts = counts.sortWithinPartitions(*ranges.keys, "cluster_id")
    rate = safe_ratio(F.col("in_stock_count"), F.col("observed_count"))
    return counts.withColumns(
        {
            "in_stock_rate": rate,
            "adjusted_rate": F.least(rate * float(UPLIFT), F.lit(1.0)),
            "weight": _integer_weight() / _UPLIFT_DENOMINATOR,
        }
    )


def relabel_budget(in_stock: Column, observed: Column) -> Column:
    """Count the rows a 10% uplift adds, with the total rounded half-even and capped at ``observed``."""
    uplifted = F.bround(in_stock * F.lit(UPLIFT)).cast("bigint")
    return F.least(uplifted, observed) - in_stock


def adjustment_budgets(rates: DataFrame) -> DataFrame:
    """Compute how many out-of-stock rows may be relabelled per item, retailer and day."""
    totals = rates.groupBy(*ITEM_DAY).agg(
        F.sum("in_stock_count").alias("total_in_stock"),
        F.sum("observed_count").alias("total_observed"),
        (F.sum(_integer_weight()) / _UPLIFT_DENOMINATOR).alias("total_weight"),
    )
    budget = relabel_budget(F.col("total_in_stock"), F.col("total_observed"))
    return totals.withColumn("budget", budget)


def allocate_quotas(rates: DataFrame, budgets: DataFrame) -> DataFrame:
    """Allocate each positive budget proportionally across clusters with positive weight.

    A quota is the cluster's share rounded up, capped at ``room`` (its out-of-stock row count).
    Clusters are admitted by descending weight while budget remains, and an admitted cluster keeps
    its full quota, so the total may be over or under budget.
    """
    weighted_rates = rates.filter(_integer_weight() > 0)
    return _compute_cluster_quotas(weighted_rates, budgets).filter(F.col("quota") > 0)


def select_adjustments(
    fact: DataFrame,
    geography: Geography,
    quotas: DataFrame,
    large_cluster_rows: int = LARGE_CLUSTER_ROWS,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Select the out-of-stock rows to relabel in each admitted cluster, with their new ``status``.

    Candidates are ranked by gap minus threshold, then by gap, then by a seeded hash, all ascending.
    They are used twice; pass ``scratch`` to materialize them so ``fact`` is scanned only once.
    """
    admitted = quotas.filter("admitted").select(*CLUSTER_DAY, "quota", "room")
    out_of_stock = geography.in_clusters(fact.filter(F.col("status") == OUT_OF_STOCK))
    excess = (F.col("sales_gap") - F.col("threshold")).alias("excess")
    candidates = look_up(out_of_stock, admitted, CLUSTER_DAY, "inner").select(
        *CLUSTER_DAY, "venue_key", "sales_gap", excess, "quota", "room"
    )
    selected = fill_quotas(
        (scratch.keep(candidates) if scratch else candidates).withColumn(
            "ticket", store_sampling_hash()
        ),
        CLUSTER_DAY,
        ["excess", "sales_gap", "ticket", "venue_key"],
        "quota",
        is_large=F.col("room") > large_cluster_rows,
        band=F.struct("excess", "sales_gap", F.substring("ticket", 1, 2)),
    )
    return selected.select(*FACT_KEY, F.lit(IN_STOCK).alias("status"))


def apply_adjustments(fact: DataFrame, adjustments: DataFrame) -> DataFrame:
    """Update ``status`` from ``adjustments``, keeping the previous value as ``original_status``."""
    changes = adjustments.select(*FACT_KEY, F.col("status").alias("new_status"))
    return (
        fact.join(changes, list(FACT_KEY), "left")
        .withColumn("original_status", F.col("status"))
        .withColumn("status", F.coalesce("new_status", "status"))
        .drop("new_status")
    )


def redistribute_quotas(rates: DataFrame, budgets: DataFrame) -> DataFrame:
    """Rebalance quotas so they sum exactly to each budget.

    Any excess is deducted from the last admitted cluster. A shortfall is distributed round-robin
    to clusters with spare capacity, by descending ``room``. This is computed in closed form: every
    cluster gets the same number of rows, up to its capacity, and the first few get one extra.
    """
    budget = F.col("budget")
    capacity = F.col("room")
    quota = F.col("quota")
    capped_quota = F.col("kept")
    spare_capacity = F.col("spare")
    rounds = F.col("laps")
    item_day_window = Window.partitionBy(*ITEM_DAY)
    spare_window = item_day_window.orderBy("spare", "cluster_id")
    round_robin_window = item_day_window.orderBy(F.desc("room"), "cluster_id")

    remaining_budget = budget - (F.col("running_quota") - quota)
    # Rows per remaining cluster, assuming the clusters with less spare capacity are filled.
    even_share = int_div(
        F.col("shortfall")
        - (F.sum(spare_capacity).over(spare_window) - spare_capacity),
        F.count("*").over(item_day_window) - F.row_number().over(spare_window) + 1,
    )
    redistributed = F.least(spare_capacity, rounds)
    remainder = F.col("shortfall") - F.sum(redistributed).over(item_day_window)
    gets_extra_row = (spare_capacity > rounds) & (
        F.count_if(spare_capacity > rounds).over(round_robin_window) <= remainder
    )
    return (
        _compute_cluster_quotas(rates, budgets)
        .withColumn("first_quota", F.when(F.col("admitted"), quota).otherwise(0))
        .withColumn(
            "kept",
            F.when(F.col("admitted"), F.least(quota, remaining_budget)).otherwise(0),
        )
        .withColumns(
            {
                "spare": capacity - capped_quota,
                "shortfall": budget - F.sum(capped_quota).over(item_day_window),
            }
        )
        .withColumn("even_share", even_share)
        .withColumn("laps", F.max("even_share").over(item_day_window))
        .withColumn(
            "final_quota", capped_quota + redistributed + gets_extra_row.cast("bigint")
        )
        .filter(F.col("final_quota") > 0)
        .select(*CLUSTER_DAY, "budget", "room", "first_quota", "final_quota")
    )


def store_sampling_hash() -> Column:
    """Return a seeded hash of the fact key for deterministic store sampling and tie-breaking."""
    return seeded_hash(
        TIE_BREAK_SEED, "day_key", "retailer_key", "item_key", "venue_key"
    )


def _out_of_stock_count() -> Column:
    return F.col("observed_count") - F.col("in_stock_count")


def _integer_weight() -> Column:
    """Return the cluster weight scaled to an integer by the uplift's denominator."""
    scaled_uplift = F.col("in_stock_count") * (_UPLIFT_NUMERATOR - _UPLIFT_DENOMINATOR)
    return F.least(scaled_uplift, _out_of_stock_count() * _UPLIFT_DENOMINATOR)


def _compute_cluster_quotas(rates: DataFrame, budgets: DataFrame) -> DataFrame:
    """Compute quotas (0 for zero-weight clusters). Window partitions hold one row per cluster."""
    weight = F.col("whole_weight")
    budget = F.col("budget")
    quota = F.col("quota")
    item_day_window = Window.partitionBy(*ITEM_DAY)
    tie_breaker = seeded_hash(
        TIE_BREAK_SEED, "day_key", "retailer_key", "item_key", "cluster_id"
    )
    priority_window = item_day_window.orderBy(weight.desc(), tie_breaker, "cluster_id")
    share = F.when(
        weight > 0, ceil_div(weight * budget, F.sum(weight).over(item_day_window))
    ).otherwise(0)
    return (
        rates.select(
            *CLUSTER_DAY,
            _integer_weight().alias("whole_weight"),
            _out_of_stock_count().alias("room"),
        )
        .join(budgets.select(*ITEM_DAY, "budget").filter(budget > 0), list(ITEM_DAY))
        .withColumn("quota", F.least(share, F.col("room")))
        .withColumn("running_quota", F.sum(quota).over(priority_window))
        .withColumn("admitted", F.col("running_quota") - quota < budget)
        .select(*CLUSTER_DAY, "budget", "quota", "running_quota", "admitted", "room")
    )
