"""Tests comparing the out-of-stock queries with reference SQL on the sample tables."""

import pytest

from shelfwise.availability import duckdb_sql as sql
from shelfwise.availability import queries
from tests.support import (
    assert_estimate,
    assert_matches_sql,
    sort_rows,
    rows_of,
    run_sql,
)

EXPECTED_SQL = {
    queries.oos_fact_load: sql.DAILY_FACT,
    queries.oos_history_load: sql.HISTORY_FACT,
    queries.oos_retailer_restatement: sql.RESTATED_FACT,
    queries.cluster_stock_rates_load: sql.CLUSTER_RATES,
    queries.adjustment_budget_load: sql.BUDGETS,
    queries.oos_adjustment_load: sql.ADJUSTMENTS,
    queries.adjusted_fact_load: sql.ADJUSTED_HISTORY,
    queries.oos_daily_run: sql.ADJUSTED_DAY,
    queries.item_thresholds: sql.ITEM_THRESHOLDS,
    queries.cluster_quotas: sql.CLUSTER_QUOTAS,
    queries.quota_redistribution: sql.REDISTRIBUTED_QUOTAS,
    queries.worst_items_per_cluster: sql.WORST_ITEMS,
    queries.adjustment_audit: sql.BUDGET_AUDIT,
    queries.availability_rollup: sql.AVAILABILITY_ROLLUP,
    queries.venue_weekly_scorecard: sql.VENUE_SCORECARD,
    queries.oos_rule_breakdown: sql.RULE_BREAKDOWN,
    queries.oos_parameter_sweep: sql.PARAMETER_SWEEP,
    queries.oos_episodes: sql.EPISODES,
    queries.oos_daily_changes: sql.DAILY_CHANGES,
    queries.oos_lost_sales: sql.LOST_SALES,
    queries.hierarchy_status_diff: sql.HIERARCHY_DIFFERENCES,
    queries.snapshot_funnel: sql.SNAPSHOT_FUNNEL,
    queries.oos_audit_sample: sql.AUDIT_SAMPLE,
}


@pytest.mark.parametrize("query", EXPECTED_SQL)
def test_query_matches_sql(spark, sample, query):
    assert_matches_sql(query(spark, sample), EXPECTED_SQL[query], sample)


def test_approx_reach_is_within_tolerance_of_exact_store_count(spark, sample):
    exact_rows = sort_rows(run_sql(sql.EXACT_REACH, sample)[1])
    for actual, expected in zip(
        rows_of(queries.approx_oos_reach(spark, sample)), exact_rows, strict=True
    ):
        assert actual[:3] == expected[:3]
        assert_estimate(actual[3], expected[3], relative=0.05, absolute=1)
