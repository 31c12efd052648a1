"""Detect demand spikes and resets, and build the daily snapshots used by out-of-stock detection.

Sales are normalized by the number of reporting stores, so neither a rollout to more stores nor a
late-arriving file looks like a change in demand. Snapshots are point-in-time correct: none depends
on sales after its snapshot day.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.inventory.dedup import daily_values

_SERIES_KEYS = ("level", "member")


@dataclass(frozen=True, kw_only=True)
class SpikeRule:
    """Thresholds for detecting spikes in daily unit sales against a trailing baseline.

    Attributes:
        baseline_days: lookback window used to compute the expected units per store.
        min_history_days: minimum number of days with reports in the baseline window.
        min_units: minimum units sold for a day to count as a spike.
        min_lift: minimum ratio of actual to expected units; normal weekend peaks stay below it.
        min_surprise: minimum excess over the expected units, in Poisson standard deviations.
        reset_lift: a spike resets once demand falls to this multiple of the pre-spike baseline.
        listed_days: days a spike stays in snapshots after its reset, unless a new one replaces it.
    """

    baseline_days: int = 28
    min_history_days: int = 7
    min_units: int = 5
    min_lift: float = 2.0
    min_surprise: float = 4.0
    reset_lift: float = 1.25
    listed_days: int = 28


def demand_signals(
    inventory: DataFrame,
    items: DataFrame,
    days: range,
    retailer_key: int,
    rule: SpikeRule = SpikeRule(),
) -> DataFrame:
    """Build a snapshot for each of ``days``, using the ``demand_signals`` table schema.

    Each snapshot contains the latest spike per item and subcategory, plus its reset if one has
    occurred. An open spike never expires. ``retailer_key`` identifies the inventory's retailer.
    """
    spike_day = F.col("spike_day")
    reset_day = F.col("reset_day")
    exec_day = F.col("exec_day")
    next_spike_day = F.lead(spike_day).over(
        Window.partitionBy(*_SERIES_KEYS).orderBy("spike_day")
    )
    spike_ranges = _spikes(_build_daily_series(inventory, items), rule).withColumns(
        {
            "first_day": F.greatest(spike_day, F.lit(days[0])),
            "last_day": F.least(
                next_spike_day - 1, reset_day + rule.listed_days, F.lit(days[-1])
            ),
        }
    )
    events = F.create_map(F.lit("spike"), spike_day, F.lit("reset"), reset_day)
    return (
        spike_ranges.filter(F.col("first_day") <= F.col("last_day"))
        .withColumn("exec_day", F.explode(F.sequence("first_day", "last_day")))
        .select(*_SERIES_KEYS, exec_day, F.explode(events).alias("event", "signal_day"))
        .filter(F.col("signal_day") <= exec_day)
        .select(
            F.concat_ws("_", "level", "event").alias("signal_kind"),
            F.when(F.col("level") == "item", F.col("member")).alias("item_key"),
            F.when(F.col("level") == "subcategory", F.col("member")).alias(
                "subcategory_key"
            ),
            F.lit(retailer_key).cast("bigint").alias("retailer_key"),
            exec_day,
            "signal_day",
        )
    )


def _build_daily_series(inventory: DataFrame, items: DataFrame) -> DataFrame:
    """Aggregate daily units sold and store report counts per item and per subcategory."""
    members_by_level = F.create_map(
        F.lit("item"), F.col("item_key"), F.lit("subcategory"), F.col("subcategory_key")
    )
    return (
        daily_values(inventory, "unit_qty", "item_dim_key")
        .dropna(subset=["unit_qty", "item_dim_key"])
        .groupBy(F.col("item_dim_key").alias("item_key"), "day_key")
        .agg(
            F.sum(F.greatest("unit_qty", F.lit(0))).alias("units"),
            F.count("*").alias("reports"),
        )
        .join(items.select("item_key", "subcategory_key"), "item_key", "left")
        .select(
            F.explode(members_by_level).alias(*_SERIES_KEYS),
            "day_key",
            "units",
            "reports",
        )
        .dropna(subset=["member"])
        .groupBy(*_SERIES_KEYS, "day_key")
        .agg(F.sum("units").alias("units"), F.sum("reports").alias("reports"))
    )


def _spikes(series: DataFrame, rule: SpikeRule) -> DataFrame:
    """Return one row per spike with its start day and its reset day, if any."""
    units = F.col("units")
    reports = F.col("reports")
    is_high = F.col("is_high")
    series_window = Window.partitionBy(*_SERIES_KEYS).orderBy("day_key")
    baseline_window = series_window.rangeBetween(-rule.baseline_days, -1)
    baseline_rate = F.when(
        F.count("*").over(baseline_window) >= rule.min_history_days,
        F.sum(units).over(baseline_window) / F.sum(reports).over(baseline_window),
    )
    expected_units = F.col("usual_rate") * reports
    meets_thresholds = (
        (units >= rule.min_units)
        & (units >= expected_units * rule.min_lift)
        & (units >= expected_units + F.sqrt(expected_units) * rule.min_surprise)
    )
    is_spike_start = is_high & ~F.lag(is_high, 1, False).over(series_window)
    spike = F.struct(
        F.col("day_key").alias("day"), F.col("usual_rate").alias("rate_before")
    )
    is_normal = ~is_high & (
        units <= F.col("spike.rate_before") * reports * rule.reset_lift
    )
    return (
        series.withColumn("usual_rate", baseline_rate)
        .withColumn("is_high", meets_thresholds.eqNullSafe(True))
        .withColumn("spike", F.when(is_spike_start, spike))
        .withColumn("spike", F.last("spike", ignorenulls=True).over(series_window))
        .filter(F.col("spike").isNotNull())
        .groupBy(*_SERIES_KEYS, F.col("spike.day").alias("spike_day"))
        .agg(F.min(F.when(is_normal, F.col("day_key"))).alias("reset_day"))
    )
