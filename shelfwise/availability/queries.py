"""End-to-end out-of-stock jobs and reports over a directory of input tables.

Each function uses the standard rules, writes any job output to its own scratch directory, and
returns the result. Single-day queries report on 2024-03-12.
"""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfwise.availability import adjustment, audits, jobs, reports
from shelfwise.availability.classify import (
    label_snapshot,
    snapshot_days,
    weekly_schedule,
)
from shelfwise.availability.geography import Geography
from shelfwise.availability.parameters import (
    FACT_KEY,
    STANDARD_RULES,
    Hierarchy,
    LookupDays,
    day_range,
)
from shelfwise.availability.thresholds import Thresholds
from shelfwise.functions.days import day_key
from shelfwise.sources.scratch import Scratch
from shelfwise.sources.tables import Tables

REPORTING_DAY = LookupDays.weekly(day_key(date(2024, 3, 12)))
RESTATED_DAYS = day_range(day_key(date(2024, 3, 6)), day_key(date(2024, 3, 9)))
RESTATED_RULES = replace(STANDARD_RULES, threshold_factor=1.0, history_limit=30)


def labelled_history(tables: Tables) -> DataFrame:
    """Label every snapshot day as a backfill would, without writing any output."""
    schedule = weekly_schedule(tables["last_sold"])
    return label_snapshot(tables, schedule, STANDARD_RULES, Hierarchy.HISTORY)


def oos_fact_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label every store and item for the reporting day and write the fact table."""
    output = Scratch(spark).path("fact")
    jobs.load_fact(
        Tables.in_folder(spark, sf_dir), REPORTING_DAY, STANDARD_RULES, None, output
    )
    return jobs.FACT.read(spark, output)


def oos_history_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill the fact table for every snapshot day."""
    _, _, folders = _write_history(spark, sf_dir)
    return jobs.FACT.read(spark, folders.fact)


def oos_retailer_restatement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill, then restate four days for the first two retailers with corrected rules."""
    tables, _, folders = _write_history(spark, sf_dir)
    retailer_rows = (
        tables["last_sold"]
        .select("retailer_key")
        .distinct()
        .orderBy("retailer_key")
        .take(2)
    )
    retailers = [row.retailer_key for row in retailer_rows]
    jobs.load_history(tables, RESTATED_DAYS, RESTATED_RULES, retailers, folders.fact)
    return jobs.FACT.read(spark, folders.fact)


def cluster_stock_rates_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill the fact table, then write in-stock rates per item and cluster."""
    tables, days, folders = _write_history(spark, sf_dir)
    jobs.load_rates(tables, days, None, folders)
    return jobs.RATES.read(spark, folders.rates)


def adjustment_budget_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill the fact and rates tables, then write the adjustment budgets."""
    _, _, folders = _write_budgets(spark, sf_dir)
    return jobs.BUDGETS.read(spark, folders.budgets)


def oos_adjustment_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill the fact, rates and budgets tables, then write the rows to relabel."""
    tables, days, folders = _write_budgets(spark, sf_dir)
    jobs.load_adjustments(tables, days, None, folders)
    return jobs.ADJUSTMENTS.read(spark, folders.adjustments)


def adjusted_fact_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill all five tables and return the adjusted fact table with its published schema."""
    tables, days, folders = _write_budgets(spark, sf_dir)
    jobs.load_adjustments(tables, days, None, folders)
    jobs.load_adjusted_fact(spark, days, folders)
    return jobs.ADJUSTED_FACT.read(spark, folders.adjusted_fact).drop("original_status")


def oos_daily_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the reporting day's pipeline through the budgets step, then resume it to completion."""
    tables = Tables.in_folder(spark, sf_dir)
    output = Scratch(spark).root
    run_args = (tables, REPORTING_DAY, STANDARD_RULES, None, output)
    jobs.run_day(*run_args, run_id="nightly", stop_after="budgets")
    jobs.run_day(*run_args, run_id="nightly")
    return jobs.ADJUSTED_FACT.read(spark, jobs.OutputPaths.under(output).adjusted_fact)


def item_thresholds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the gap threshold and spike limits per item and retailer for the reporting day."""
    thresholds = Thresholds(
        Tables.in_folder(spark, sf_dir), [REPORTING_DAY], Hierarchy.CURRENT
    )
    return thresholds.in_force(STANDARD_RULES).drop("day_key")


def cluster_quotas(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each cluster's share of every adjustment budget, and whether it is admitted."""
    rates = _history_rates(Tables.in_folder(spark, sf_dir))
    return adjustment.allocate_quotas(rates, adjustment.adjustment_budgets(rates)).drop(
        "room"
    )


def quota_redistribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Redistribute cluster quotas so that they sum exactly to each budget."""
    rates = _history_rates(Tables.in_folder(spark, sf_dir))
    return adjustment.redistribute_quotas(rates, adjustment.adjustment_budgets(rates))


def worst_items_per_cluster(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten items by out-of-stock store-days per retailer and cluster."""
    return reports.worst_items(
        _history_rates(Tables.in_folder(spark, sf_dir)), count=10
    )


def adjustment_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each adjustment budget with the number of rows actually relabelled."""
    history = _AdjustedHistory(Tables.in_folder(spark, sf_dir))
    return audits.budget_audit(history.budgets, history.quotas, history.adjustments)


def availability_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll up daily raw and adjusted in-stock rates by retailer, cluster and subcategory."""
    tables = Tables.in_folder(spark, sf_dir)
    history = _AdjustedHistory(tables)
    return reports.availability_rollup(
        history.adjusted, history.geography, tables["item_dim"]
    )


def venue_weekly_scorecard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank stores by adjusted in-stock rate per retailer and week."""
    history = _AdjustedHistory(Tables.in_folder(spark, sf_dir))
    return reports.venue_scorecard(history.adjusted, history.scratch)


def oos_rule_breakdown(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the labels assigned by each rule, per day and retailer."""
    return audits.rule_breakdown(
        labelled_history(Tables.in_folder(spark, sf_dir)), STANDARD_RULES
    )


def oos_parameter_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute out-of-stock rates per retailer for four threshold factors and three minimum gaps."""
    labelled = labelled_history(Tables.in_folder(spark, sf_dir))
    return audits.parameter_sweep(
        labelled, STANDARD_RULES, (50, 75, 100, 125), (2, 3, 5)
    )


def oos_episodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return runs of consecutive out-of-stock days with their start, end and outcome."""
    return reports.out_of_stock_episodes(
        labelled_history(Tables.in_folder(spark, sf_dir))
    )


def oos_daily_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count day-over-day status transitions, including entering and leaving the fact table."""
    fact = labelled_history(Tables.in_folder(spark, sf_dir))
    return reports.daily_status_changes(fact, Scratch(spark))


def oos_lost_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the units and revenue lost to stockouts per retailer and item."""
    return reports.lost_sales(labelled_history(Tables.in_folder(spark, sf_dir)))


def approx_oos_reach(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct out-of-stock stores per item and snapshot day over the trailing week."""
    tables = Tables.in_folder(spark, sf_dir)
    schedule = weekly_schedule(tables["last_sold"])
    fact = label_snapshot(tables, schedule, STANDARD_RULES, Hierarchy.HISTORY)
    return reports.out_of_stock_reach(fact, [days.day for days in schedule])


def hierarchy_status_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the labels that would change if history were reloaded with the current hierarchy."""
    tables = Tables.in_folder(spark, sf_dir)
    schedule = weekly_schedule(tables["last_sold"])
    return audits.hierarchy_differences(tables, schedule, STANDARD_RULES)


def snapshot_funnel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how snapshot rows are dropped or retained up to the cluster rates stage."""
    return audits.snapshot_funnel(
        Tables.in_folder(spark, sf_dir), STANDARD_RULES.history_limit
    )


def oos_audit_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample 20 reporting-day labels per retailer, cluster and status for shelf audits."""
    tables = Tables.in_folder(spark, sf_dir)
    fact = label_snapshot(tables, [REPORTING_DAY], STANDARD_RULES, Hierarchy.CURRENT)
    return audits.audit_sample(fact, Geography.of(tables), 20, Scratch(spark))


def _write_history(
    spark: SparkSession, sf_dir: str
) -> tuple[Tables, list[int], jobs.OutputPaths]:
    tables = Tables.in_folder(spark, sf_dir)
    folders = jobs.OutputPaths.under(Scratch(spark).root)
    days = snapshot_days(tables["last_sold"])
    jobs.load_history(tables, days, STANDARD_RULES, None, folders.fact)
    return tables, days, folders


def _write_budgets(
    spark: SparkSession, sf_dir: str
) -> tuple[Tables, list[int], jobs.OutputPaths]:
    tables, days, folders = _write_history(spark, sf_dir)
    jobs.load_rates(tables, days, None, folders)
    jobs.load_budgets(spark, days, None, folders)
    return tables, days, folders


def _history_rates(tables: Tables) -> DataFrame:
    rates = adjustment.cluster_stock_rates(
        labelled_history(tables), Geography.of(tables)
    )
    return Scratch(tables.spark).keep(rates)


class _AdjustedHistory:
    """Adjusted report inputs for all snapshot days, with reused DataFrames materialized once."""

    def __init__(self, tables: Tables):
        self.scratch = Scratch(tables.spark)
        self.geography = Geography.of(tables)
        self.fact = self.scratch.keep(
            labelled_history(tables).select(
                *FACT_KEY, "sales_gap", "threshold", "status"
            )
        )
        rates = self.scratch.keep(
            adjustment.cluster_stock_rates(self.fact, self.geography)
        )
        self.budgets = adjustment.adjustment_budgets(rates)
        self.quotas = self.scratch.keep(adjustment.allocate_quotas(rates, self.budgets))
        self.adjustments = adjustment.select_adjustments(
            self.fact, self.geography, self.quotas
        )
        self.adjusted = adjustment.apply_adjustments(self.fact, self.adjustments)
