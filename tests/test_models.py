"""Tests for model accuracy on held-out data, target leakage and sparse input."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.availability.geography import Geography
from shelfwise.availability.parameters import FACT_KEY, STANDARD_RULES
from shelfwise.availability.queries import labelled_history
from shelfwise.models import duckdb_sql as sql
from shelfwise.models import queries
from shelfwise.models.counties import cluster_counties
from shelfwise.models.forecast import forecast_daily_units
from shelfwise.models.linear import LinearScore, fit_ridge
from shelfwise.models.risk import predict_risk
from shelfwise.models.thresholds import impute_thresholds
from shelfwise.sources.tables import Tables
from tests.support import (
    assert_matches_sql,
    get_data_folder,
    rows_of,
    run_sql,
    table,
    create_tables,
)


def collect_as_arrays(df, *columns):
    return np.array(rows_of(df, *columns), dtype=float).T


@pytest.fixture
def tables(spark):
    return Tables.in_folder(spark, get_data_folder("sf0.001"))


def test_county_clusters_have_low_inertia(spark, sample):
    counties = queries.county_clustering(spark, sample)
    assert_matches_sql(counties.drop("learned_cluster"), sql.COUNTY_PROFILES, sample)
    *features, labels = collect_as_arrays(
        counties, "in_stock_rate", "mean_gap", "learned_cluster"
    )
    points = np.array(
        [(values - values.mean()) / values.std() for values in features]
    ).T
    cluster_ids, assignments = np.unique(labels, return_inverse=True)
    centroids = np.array(
        [points[labels == cluster_id].mean(axis=0) for cluster_id in cluster_ids]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert set(cluster_ids) <= set(range(8))
    assert distances[range(len(points)), assignments].sum() <= 0.35 * (points**2).sum()
    assert (distances.argmin(axis=1) == assignments).mean() >= 0.9


def test_risk_model_outperforms_base_rate(spark, sample):
    scored = queries.oos_risk_model(spark, sample)
    assert_matches_sql(scored.drop("risk"), sql.HELD_OUT_RISK_EXAMPLES, sample)
    went_out, risk = collect_as_arrays(scored, "went_out", "risk")
    [(base_rate,)] = run_sql(sql.TRAINING_RISK, sample)[1]
    assert ((risk >= 0) & (risk <= 1)).all()
    assert ((risk - went_out) ** 2).mean() <= 0.7 * ((base_rate - went_out) ** 2).mean()


def test_threshold_imputation_outperforms_median_baseline(spark, sample):
    imputed = queries.threshold_imputation(spark, sample)
    assert_matches_sql(imputed.drop("estimated_p95"), sql.KNOWN_THRESHOLDS, sample)
    known, estimated = collect_as_arrays(imputed, "known_p95", "estimated_p95")
    assert (np.isfinite(estimated) & (estimated > 0)).all()
    assert np.nanmean(abs(estimated - known)) <= 0.7 * np.nanmean(
        abs(np.nanmedian(known) - known)
    )


def test_forecast_outperforms_mean_baseline(spark, sample):
    predictions = queries.unit_sales_forecast(spark, sample)
    assert_matches_sql(
        predictions.drop("forecast_daily"), sql.HELD_OUT_DAILY_UNITS, sample
    )
    actual, forecast = collect_as_arrays(predictions, "actual_daily", "forecast_daily")
    [(mean,)] = run_sql(sql.TRAINING_DAILY_UNITS, sample)[1]
    assert (forecast >= 0).all()
    assert ((forecast - actual) ** 2).mean() <= 0.7 * ((mean - actual) ** 2).mean()


def test_risk_model_does_not_leak_future_data(tables, scratch):
    def get_risk_scores(last_sold):
        labelled = labelled_history(tables.replacing(last_sold=last_sold))
        scored = predict_risk(labelled, STANDARD_RULES, 45358, scratch).filter(
            "day_key = 45361"
        )
        return collect_as_arrays(scored, *FACT_KEY, "risk")

    altered = tables["last_sold"].withColumn(
        "days_not_sold",
        F.expr("if(day_key > 45361 AND days_not_sold < 50, 50, days_not_sold)"),
    )
    np.testing.assert_allclose(
        get_risk_scores(altered),
        get_risk_scores(tables["last_sold"]),
        rtol=0,
        atol=1e-6,
    )


def test_imputation_does_not_leak_target_threshold(tables, scratch):
    thresholds = tables["gap_thresholds"]
    before = impute_thresholds(tables, 45360, scratch).dropna().first()
    is_target = (F.col("item_key") == before.item_key) & (
        F.col("retailer_key") == before.retailer_key
    )
    altered = thresholds.withColumn(
        "gap_p95", F.when(is_target, 300.0).otherwise(F.col("gap_p95"))
    )
    imputed = impute_thresholds(
        tables.replacing(gap_thresholds=altered), 45360, scratch
    )
    assert imputed.filter(is_target).first()[2:] == (
        300.0,
        pytest.approx(before.estimated_p95),
    )


def test_forecast_does_not_leak_target_week(tables, scratch):
    inventory = tables["inventory_facts"]
    altered = inventory.withColumn(
        "unit_qty", F.expr("if(tm_dim_key > 45356, 500, unit_qty)")
    )
    before, after = (
        collect_as_arrays(forecast_daily_units(df, 45356, scratch), "forecast_daily")
        for df in (inventory, altered)
    )
    np.testing.assert_allclose(after, before)


def test_ridge_shrinks_less_towards_prior_as_training_set_grows(spark):
    prior = LinearScore(0.0, {"x": 1.0})
    datasets = [
        spark.range(n).selectExpr("id % 2 AS x", "3 * x AS label")
        for n in (0, 2, 20, 9999)
    ]
    slopes = [fit_ridge(df, prior).weights["x"] for df in datasets]
    assert slopes == sorted(set(slopes)) and slopes[::3] == pytest.approx(
        [1, 3], abs=1e-3
    )


def test_forecast_trains_on_history_long_before_cutoff(spark, scratch):
    def forecast(units_by_week):
        rows = (
            {
                "retailer_sku": "a",
                "store_num": store,
                "tm_dim_key": 7 * week,
                "unit_qty": units,
            }
            for store in range(3)
            for week, units in enumerate(units_by_week)
        )
        inventory = table(spark, "inventory_facts", rows).withColumn(
            "file_id", F.lit(1)
        )
        return forecast_daily_units(inventory, 700, scratch).first().forecast_daily

    assert forecast([2, 10]) > 6 > forecast([10, 2])


def test_imputed_threshold_can_exceed_one_year_for_slow_moving_items(spark, scratch):
    gaps = {item: 20 * item for item in range(1, 21)}
    tables = create_tables(
        spark,
        last_sold=[
            (v, i, 1, 70, gap, None, None)
            for i, gap in gaps.items()
            for v in range(1, 200)
        ],
        gap_thresholds=[
            (item, 1, 70, 3.0 * gap) for item, gap in gaps.items() if item != 15
        ],
    )
    estimate = (
        impute_thresholds(tables, 70, scratch)
        .filter("item_key = 15")
        .first()
        .estimated_p95
    )
    assert estimate == pytest.approx(900, rel=0.1)


def test_models_handle_sparse_training_data(spark, scratch):
    tables = create_tables(
        spark,
        last_sold=[
            (v, 1, 1, day, 0, None, None) for v in (1, 2) for day in (70, 71, 72)
        ]
        + [(1, 2, 1, 70, None, None, None), (1, None, 1, 70, 1, None, None)],
        gap_thresholds=[(1, 1, 70, 0.0)],
        item_dim=[(1, None, None, None)],
        venue_dim=[(1, 1, None), (2, 2, None)],
        counties=[(1, None, None), (2, None, None)],
    )
    labelled = labelled_history(tables)
    counties = cluster_counties(labelled, Geography.of(tables), 8, scratch)
    assert rows_of(counties, "learned_cluster") == [(0,), (0,)]
    for last_training_day in (0, 70):
        [risks] = collect_as_arrays(
            predict_risk(labelled, STANDARD_RULES, last_training_day, scratch), "risk"
        )
        assert ((risks >= 0) & (risks <= 0.5)).all()
    [estimates] = collect_as_arrays(
        impute_thresholds(tables, 70, scratch), "estimated_p95"
    )
    assert len(estimates) == 2 and (estimates > 0).all()
    sales_return = {
        "retailer_sku": "a",
        "store_num": 1,
        "tm_dim_key": 1,
        "file_id": 1,
        "unit_qty": -2,
    }
    forecast = forecast_daily_units(
        table(spark, "inventory_facts", [sales_return]), 5, scratch
    )
    assert rows_of(forecast) == [("a", 1, None, 0.0)]
