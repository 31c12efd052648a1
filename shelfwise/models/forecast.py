"""Forecast of next week's daily unit sales per SKU and store: the demand a stockout would lose."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfwise.inventory.dedup import daily_values
from shelfwise.models.linear import LinearScore, fit_ridge, smoothed_mean
from shelfwise.operators.combine import look_up, union_all
from shelfwise.sources.scratch import Scratch

_SKU_STORE_KEYS = ("retailer_sku", "store_num")
_RECENT_WEEKS = 2
_PRIOR_DAYS = 3

# Weeks are numbered so that week 0 ends on the last known day.
_FORECAST_WEEK = 1

# The prior predicts the store's historical mean.
_PRIOR = LinearScore(0.0, {"store_mean": 1.0, "recent_mean": 0.0, "sku_mean": 0.0})


def forecast_daily_units(
    inventory: DataFrame, last_known_day: int, scratch: Scratch
) -> DataFrame:
    """Forecast the week after ``last_known_day`` for each SKU and store with earlier sales data.

    ``forecast_daily`` is a linear combination of the store's historical mean, its recent mean and
    the SKU's mean across stores. Weights are fitted by predicting each known week from prior weeks.
    ``actual_daily`` is the observed daily mean for the forecast week, or null if it has no data.
    """
    examples = scratch.keep(
        _build_examples(scratch.keep(_aggregate_weekly(inventory, last_known_day)))
    )
    model = fit_ridge(examples.filter(F.col("week") < _FORECAST_WEEK), _PRIOR)
    return examples.filter(F.col("week") == _FORECAST_WEEK).select(
        *_SKU_STORE_KEYS,
        F.col("label").alias("actual_daily"),
        F.greatest(model.column(), F.lit(0.0)).alias("forecast_daily"),
    )


def _aggregate_weekly(inventory: DataFrame, last_known_day: int) -> DataFrame:
    return (
        daily_values(inventory, "unit_qty")
        .withColumn(
            "week", F.ceil((F.col("day_key").cast("long") - last_known_day) / 7)
        )
        .filter(F.isnotnull("unit_qty") & (F.col("week") <= _FORECAST_WEEK))
        .groupBy(*_SKU_STORE_KEYS, "week")
        .agg(F.count("*").alias("days"), F.sum("unit_qty").alias("units"))
    )


def _build_examples(weekly_sales: DataFrame) -> DataFrame:
    """Build one example per SKU, store and week, labelled with that week's mean daily units.

    Features come from running totals over prior weeks. Each window partition holds one row per
    week, so its size is bounded by the number of weeks.
    """

    def trailing_window(
        *keys: str, start: int = Window.unboundedPreceding
    ) -> WindowSpec:
        return Window.partitionBy(*keys).orderBy("week").rangeBetween(start, -1)

    def daily_mean(window: WindowSpec, prior: Column) -> Column:
        days = F.zeroifnull(F.sum("days").over(window))
        return smoothed_mean(F.sum("units").over(window), days, prior, _PRIOR_DAYS)

    def with_forecast_week(*keys: str) -> DataFrame:
        placeholders = weekly_sales.select(*keys, F.lit(_FORECAST_WEEK).alias("week"))
        totals = F.sum("days").alias("days"), F.sum("units").alias("units")
        return (
            union_all([weekly_sales, placeholders]).groupBy(*keys, "week").agg(*totals)
        )

    sku_totals = [
        F.sum(name).over(trailing_window("retailer_sku")) for name in ("units", "days")
    ]
    sku_means = with_forecast_week("retailer_sku").select(
        "retailer_sku", "week", F.try_divide(*sku_totals).alias("sku_mean")
    )
    store_mean = daily_mean(trailing_window(*_SKU_STORE_KEYS), F.col("sku_mean"))
    features = {
        "label": F.col("units") / F.col("days"),
        "known_days": F.sum("days").over(trailing_window(*_SKU_STORE_KEYS)),
        "store_mean": store_mean,
        "recent_mean": daily_mean(
            trailing_window(*_SKU_STORE_KEYS, start=-_RECENT_WEEKS), store_mean
        ),
    }
    examples = look_up(
        with_forecast_week(*_SKU_STORE_KEYS), sku_means, ["retailer_sku", "week"]
    )
    return examples.withColumns(features).filter(F.col("known_days") > 0)
