"""Queries that train the models on a directory of input tables and score held-out rows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfwise.availability.geography import Geography
from shelfwise.availability.parameters import STANDARD_RULES
from shelfwise.availability.queries import REPORTING_DAY, labelled_history
from shelfwise.functions.days import day_key
from shelfwise.models.counties import cluster_counties
from shelfwise.models.forecast import forecast_daily_units
from shelfwise.models.risk import predict_risk
from shelfwise.models.thresholds import impute_thresholds
from shelfwise.sources.scratch import Scratch
from shelfwise.sources.tables import Tables


def county_clustering(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group counties into eight clusters by in-stock rate and sales gap."""
    tables = Tables.in_folder(spark, sf_dir)
    return cluster_counties(
        labelled_history(tables), Geography.of(tables), 8, Scratch(spark)
    )


def oos_risk_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict next-day out-of-stock risk, training through 2024-03-07 and scoring later days."""
    labelled_df = labelled_history(Tables.in_folder(spark, sf_dir))
    return predict_risk(
        labelled_df, STANDARD_RULES, day_key(date(2024, 3, 7)), Scratch(spark)
    )


def threshold_imputation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the estimated and current known gap thresholds for each item and retailer."""
    tables = Tables.in_folder(spark, sf_dir)
    end_day = REPORTING_DAY.threshold_day
    return impute_thresholds(tables, end_day, Scratch(spark))


def unit_sales_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the forecast as of 2024-03-05 alongside the following week's actuals."""
    inventory = Tables.in_folder(spark, sf_dir)["inventory_facts"]
    forecast = forecast_daily_units(
        inventory, day_key(date(2024, 3, 5)), Scratch(spark)
    )
    return forecast.dropna(subset=["actual_daily"])
