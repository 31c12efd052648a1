"""Audit reports for tuning and validating out-of-stock detection."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.availability.adjustment import filter_rated_rows, store_sampling_hash
from shelfwise.availability.classify import (
    classify_stock,
    matched_rule_name,
    sales_gaps,
    stock_status,
)
from shelfwise.availability.geography import Geography
from shelfwise.availability.parameters import (
    FACT_KEY,
    IN_STOCK,
    ITEM_DAY,
    OUT_OF_STOCK,
    UNRATED,
    Hierarchy,
    LookupDays,
    Rules,
)
from shelfwise.availability.thresholds import Thresholds
from shelfwise.functions.days import last_saturday_key
from shelfwise.functions.numbers import safe_ratio
from shelfwise.operators.combine import null_safe_join, look_up, union_all
from shelfwise.operators.ranking import top_n_per_group
from shelfwise.sources.scratch import Scratch
from shelfwise.sources.tables import Tables


def rule_breakdown(labelled: DataFrame, rules: Rules) -> DataFrame:
    """Count ``label_snapshot`` rows by matched rule, per day and retailer."""
    counts = labelled.groupBy(
        "day_key", "retailer_key", matched_rule_name(rules).alias("rule_name"), "status"
    ).agg(F.count("*").alias("row_count"))
    total_rows = F.sum("row_count").over(Window.partitionBy("day_key", "retailer_key"))
    return counts.withColumn("row_frac", F.col("row_count") / total_rows)


def parameter_sweep(
    labelled: DataFrame,
    rules: Rules,
    factor_percents: Sequence[int],
    min_gaps: Sequence[int],
) -> DataFrame:
    """Count statuses per retailer for every combination of threshold factor and minimum gap.

    ``label_snapshot`` rows are pre-aggregated by their rule inputs, so only the aggregates are
    exploded across the parameter grid and the snapshot is scanned once.
    """
    input_counts = labelled.groupBy(
        "retailer_key",
        "sales_gap",
        "threshold",
        "item_spike_age",
        "subcategory_spike_age",
    ).count()
    # Rule parameters are only used in column expressions, so they can be columns that vary by row.
    sweep_rules = replace(
        rules, min_gap=F.col("min_gap"), threshold_factor=F.col("factor_percent") / 100
    )
    status_by_column = {
        "in_stock_count": IN_STOCK,
        "oos_count": OUT_OF_STOCK,
        "unrated_count": UNRATED,
    }
    oos_count = F.col("oos_count")
    return (
        input_counts.withColumn(
            "factor_percent", F.explode(F.lit(list(factor_percents)))
        )
        .withColumn("min_gap", F.explode(F.lit(list(min_gaps))))
        .withColumn("status", stock_status(sweep_rules))
        .groupBy("factor_percent", "min_gap", "retailer_key")
        .agg(
            *(
                F.sum(
                    F.when(F.col("status") == status, F.col("count")).otherwise(0)
                ).alias(name)
                for name, status in status_by_column.items()
            )
        )
        .withColumn(
            "oos_rate", safe_ratio(oos_count, F.col("in_stock_count") + oos_count)
        )
    )


def hierarchy_differences(
    tables: Tables, schedule: Sequence[LookupDays], rules: Rules
) -> DataFrame:
    """Return rows whose status differs between the historical and current item hierarchies.

    Only items whose subcategory has changed are classified.
    """
    current_key = Hierarchy.CURRENT.value
    history_key = Hierarchy.HISTORY.value
    moved_items = tables["item_dim"].filter(
        ~F.col(current_key).eqNullSafe(F.col(history_key))
    )
    history_thresholds, current_thresholds = (
        Thresholds(tables.replacing(item_dim=moved_items), schedule, hierarchy)
        for hierarchy in (Hierarchy.HISTORY, Hierarchy.CURRENT)
    )
    gaps = sales_gaps(tables["last_sold"], rules.history_limit).join(
        moved_items, "item_key", "semi"
    )
    history_labels = classify_stock(gaps, history_thresholds, rules).selectExpr(
        *FACT_KEY,
        "sales_gap",
        f"subcategory_key AS {history_key}",
        "status AS history_status",
    )
    return (
        classify_stock(history_labels, current_thresholds, rules)
        .withColumnRenamed("status", "current_status")
        .filter(F.col("history_status") != F.col("current_status"))
        .select(
            *FACT_KEY,
            "sales_gap",
            history_key,
            current_key,
            "history_status",
            "current_status",
        )
    )


def snapshot_funnel(tables: Tables, history_limit: int) -> DataFrame:
    """Count snapshot rows by the first reason, if any, they are excluded from the cluster rates."""
    match_flag = F.lit(True)
    items = tables["item_dim"].select("item_key", match_flag.alias("has_item"))
    thresholds = (
        tables["gap_thresholds"]
        .filter(F.col("gap_p95").isNotNull())
        .select(
            "item_key", "retailer_key", "end_day", match_flag.alias("has_threshold")
        )
        .distinct()
    )
    counties = tables["counties"].select(
        "county_key", "cluster_id", match_flag.alias("has_county")
    )
    venues = (
        tables["venue_dim"]
        .join(counties, "county_key", "left")
        .select("venue_key", "has_county", "cluster_id", match_flag.alias("has_venue"))
    )
    snapshot = (
        tables["last_sold"]
        .groupBy(*FACT_KEY)
        .agg(F.count("*").alias("copies"), F.max("days_not_sold").alias("sales_gap"))
        .withColumn("end_day", last_saturday_key(F.col("day_key")))
        .join(items, "item_key", "left")
        .join(venues, "venue_key", "left")
    )
    has_valid_keys = (F.col("venue_key") > 0) & (F.col("item_key") > 0)
    outcome = (
        F.when(~has_valid_keys.eqNullSafe(True), "bad_key")
        .when(F.isnull("sales_gap"), "no_gap")
        .when(F.col("sales_gap") > history_limit, "too_old")
        .when(F.isnull("has_item"), "unknown_item")
        .when(F.isnull("has_threshold"), "no_threshold")
        .when(F.isnull("has_venue"), "unknown_venue")
        .when(F.isnull("has_county"), "no_county")
        .when(F.isnull("cluster_id"), "no_cluster")
        .otherwise("rated")
    )
    outcome_counts = F.create_map(
        outcome, F.lit(1), F.lit("repeat"), F.col("copies") - 1
    )
    return (
        look_up(snapshot, thresholds, ["item_key", "retailer_key", "end_day"])
        .select(
            "day_key",
            "retailer_key",
            F.explode(outcome_counts).alias("outcome", "rows"),
        )
        .filter(F.col("rows") > 0)
        .groupBy("day_key", "retailer_key", "outcome")
        .agg(F.sum("rows").alias("row_count"))
    )


def budget_audit(
    budgets: DataFrame, quotas: DataFrame, adjustments: DataFrame
) -> DataFrame:
    """Compare each positive budget with the rows relabelled: ``over``, ``met`` or ``short``."""
    budget = F.col("budget")
    relabelled = F.col("relabelled_count")
    audit_inputs = [
        budgets.select(*ITEM_DAY, "budget").filter(budget > 0),
        quotas.select(*ITEM_DAY, "admitted"),
        adjustments.select(*ITEM_DAY, "venue_key"),
    ]
    budget_status = (
        F.when(relabelled > budget, "over")
        .when(relabelled < budget, "short")
        .otherwise("met")
    )
    return (
        union_all(audit_inputs)
        .groupBy(*ITEM_DAY)
        .agg(
            F.max(budget).alias("budget"),
            F.count("venue_key").alias("relabelled_count"),
            F.count_if("admitted").alias("admitted_clusters"),
            F.count_if(~F.col("admitted")).alias("cut_clusters"),
        )
        .filter(budget.isNotNull())
        .withColumn("verdict", budget_status)
    )


def audit_sample(
    fact: DataFrame, geography: Geography, rows_per_stratum: int, scratch: Scratch
) -> DataFrame:
    """Return a deterministic sample for shelf audits, stratified by retailer, cluster and status.

    ``sample_weight`` is the number of rows each sampled row represents.
    """
    stratum_keys = ["retailer_key", "cluster_id", "status"]
    columns = [*FACT_KEY, "cluster_id", "status"]
    population = scratch.keep(
        geography.locate(filter_rated_rows(fact)).select(*columns)
    )
    stratum_sizes = population.groupBy(*stratum_keys).agg(
        F.count("*").alias("stratum_size")
    )
    sampled = top_n_per_group(
        population,
        stratum_keys,
        [store_sampling_hash(), "item_key", "venue_key"],
        rows_per_stratum,
        "draw",
    )
    size = F.col("stratum_size")
    weight = size / F.least(size, F.lit(rows_per_stratum))
    return null_safe_join(sampled, stratum_sizes, stratum_keys).select(
        *columns, size, weight.alias("sample_weight")
    )
