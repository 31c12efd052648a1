"""Classify stock status from store sales gaps."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.availability.parameters import (
    FACT_KEY,
    IN_STOCK,
    OUT_OF_STOCK,
    UNRATED,
    Hierarchy,
    LookupDays,
    Retailers,
    Rules,
)
from shelfwise.availability.thresholds import Thresholds, spike_limit
from shelfwise.sources.partitioned import select_rows
from shelfwise.sources.tables import Tables


class _Rule(NamedTuple):
    name: str
    status: int
    holds: Column


def _first_match(rules: Rules, get_value: Callable[[_Rule], object]) -> Column:
    gap = F.col("sales_gap")
    threshold = F.col("threshold")
    item_limit, subcategory_limit = (
        spike_limit(F.col(age_col), rules.spike_duration, rules.min_gap)
        for age_col in ("item_spike_age", "subcategory_spike_age")
    )
    first_rule, *remaining_rules = (
        _Rule("no_threshold", UNRATED, threshold.isNull()),
        _Rule("short_gap", IN_STOCK, gap < rules.min_gap),
        _Rule(
            "over_threshold", OUT_OF_STOCK, gap >= threshold * rules.threshold_factor
        ),
        _Rule("item_spike", OUT_OF_STOCK, gap >= item_limit),
        _Rule("subcategory_spike", OUT_OF_STOCK, gap >= subcategory_limit),
        _Rule("within_threshold", IN_STOCK, F.lit(True)),
    )
    case_expr = F.when(first_rule.holds, get_value(first_rule))
    for rule in remaining_rules:
        case_expr = case_expr.when(rule.holds, get_value(rule))
    return case_expr


def stock_status(rules: Rules) -> Column:
    """Derive a row's status from ``sales_gap``, ``threshold`` and the two spike age columns."""
    return _first_match(rules, lambda rule: rule.status)


def matched_rule_name(rules: Rules) -> Column:
    """Return the name of the first matching rule, which determines ``stock_status``."""
    return _first_match(rules, lambda rule: rule.name)


def snapshot_days(last_sold: DataFrame) -> list[int]:
    """Return the distinct snapshot days in ascending order."""
    return sorted(day for (day,) in last_sold.select("day_key").distinct().collect())


def weekly_schedule(last_sold: DataFrame) -> list[LookupDays]:
    """Return the default weekly lookup versions for each snapshot day."""
    return [LookupDays.weekly(day) for day in snapshot_days(last_sold)]


def sales_gaps(
    last_sold: DataFrame, history_limit: int, *, keep_copies: bool = False
) -> DataFrame:
    """Return the snapshot rows eligible for labelling, with their gap as ``sales_gap``.

    Rows are deduplicated by key. Callers that group by key can set ``keep_copies`` to skip a shuffle.
    """
    gaps = (
        last_sold.withColumnRenamed("days_not_sold", "sales_gap")
        .filter((F.col("venue_key") > 0) & (F.col("item_key") > 0))
        .filter(F.col("sales_gap") <= history_limit)
    )
    return gaps if keep_copies else gaps.dropDuplicates(list(FACT_KEY))


def classify_stock(
    gaps: DataFrame,
    thresholds: Thresholds,
    rules: Rules,
    rows_per_task: int | None = None,
) -> DataFrame:
    """Join thresholds to the output of ``sales_gaps`` and add a ``status`` column."""
    return thresholds.attach_to(gaps, rows_per_task).withColumn(
        "status", stock_status(rules)
    )


def label_snapshot(
    tables: Tables,
    schedule: Sequence[LookupDays],
    rules: Rules,
    hierarchy: Hierarchy,
    retailers: Retailers = None,
    *,
    keep_copies: bool = False,
    rows_per_task: int | None = None,
) -> DataFrame:
    """Label all scheduled days of ``last_sold`` in a single pass.

    With ``rows_per_task``, rows are deduplicated and partitioned for writing; see ``attach_to``.
    """
    filters = {"day_key": [days.day for days in schedule], "retailer_key": retailers}
    snapshot = select_rows(tables["last_sold"], filters)
    keep_copies = keep_copies or rows_per_task is not None
    gaps = sales_gaps(snapshot, rules.history_limit, keep_copies=keep_copies)
    thresholds = Thresholds(tables, schedule, hierarchy, retailers)
    return classify_stock(gaps, thresholds, rules, rows_per_task)
