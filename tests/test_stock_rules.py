"""Tests for stock status labelling and adjustment budget allocation."""

import random
from dataclasses import replace

import pytest

from shelfwise.availability import adjustment
from shelfwise.availability.classify import matched_rule_name, label_snapshot
from shelfwise.availability.geography import Geography
from shelfwise.availability.parameters import Hierarchy, LookupDays, Rules
from shelfwise.sources.literals import literal_table
from tests.support import rows_of, create_tables

RULES = Rules(min_gap=3, history_limit=60, spike_duration=5, threshold_factor=1.0)
LOOKUP_DAYS = LookupDays(
    day=100,
    threshold_day=91,
    velocity_base_day=60,
    velocity_current_day=92,
    spike_day=99,
    reset_day=98,
)

# (sales gap, p95 gap, velocity ratio, signals, expected status, expected matched rule)
LABEL_CASES = [
    (10, None, None, {"item_spike": 80}, 3, "no_threshold"),
    (2, 1.0, None, {}, 1, "short_gap"),
    (-4, 1.0, None, {"item_spike": 80}, 1, "short_gap"),
    (8, 8.0, None, {}, 2, "over_threshold"),
    (8, 8.0, 0.5, {}, 2, "over_threshold"),
    (7, 8.0, 0.0, {}, 1, "within_threshold"),
    (4, 8.0, 2.0, {}, 2, "over_threshold"),
    (60, 8.0, None, {}, 2, "over_threshold"),
    (3, 20.0, None, {"item_spike": 80}, 2, "item_spike"),
    (3, 20.0, None, {"item_spike": None, "item_reset": None}, 2, "item_spike"),
    (7, 20.0, None, {"item_spike": 80, "item_reset": 90}, 1, "within_threshold"),
    (8, 20.0, None, {"item_spike": 80, "item_reset": 90}, 2, "item_spike"),
    (
        3,
        20.0,
        None,
        {"subcategory_spike": 80, "subcategory_reset": 97},
        2,
        "subcategory_spike",
    ),
    (9, 20.0, None, {"item_reset": 90}, 1, "within_threshold"),
]


def generate_signal_rows(key, signals):
    for kind, day in signals.items():
        keys = (key, None) if kind.startswith("item") else (None, key)
        yield kind, *keys, 1, (
            LOOKUP_DAYS.spike_day if kind.endswith("spike") else LOOKUP_DAYS.reset_day
        ), day


def test_label_rules_and_boundaries_with_duplicate_input_rows(spark):
    cases = list(enumerate(LABEL_CASES, 1))
    tables = create_tables(
        spark,
        last_sold=[(1, key, 1, 100, case[0], None, None) for key, case in cases] * 2,
        gap_thresholds=[(key, 1, 91, case[1]) for key, case in cases] * 2,
        velocity_ratios=[(key, 1, 60, 92, case[2]) for key, case in cases] * 2,
        demand_signals=[
            row for key, case in cases for row in generate_signal_rows(key, case[3])
        ]
        * 2,
        item_dim=[(key, key, None, None) for key, _ in cases],
    )
    labelled_df = label_snapshot(tables, [LOOKUP_DAYS], RULES, Hierarchy.CURRENT)
    actual = rows_of(
        labelled_df.select(
            "item_key", "status", matched_rule_name(RULES), "item_reset_day"
        )
    )
    assert [row[:3] for row in actual] == [(key, *case[4:]) for key, case in cases]
    assert actual[-1][3] is None


def test_label_snapshot_excludes_invalid_and_out_of_scope_rows(spark):
    rows = [
        (1, 1, 1, 100, 5),
        (0, 1, 1, 100, 5),
        (None, 1, 1, 100, 5),
        (2, -1, 1, 100, 5),
    ]
    rows += [
        (3, 1, 1, 100, 61),
        (4, 1, 1, 100, None),
        (5, 1, 1, 99, 5),
        (6, 1, 2, 100, 5),
    ]
    tables = create_tables(spark, last_sold=[(*row, None, None) for row in rows])
    labelled_df = label_snapshot(
        tables, [LOOKUP_DAYS], RULES, Hierarchy.CURRENT, retailers=[1]
    )
    assert rows_of(labelled_df, "venue_key", "status") == [(1, 3)]


def test_lookups_require_known_item_and_matching_retailer_and_version(spark):
    tables = create_tables(
        spark,
        last_sold=[(1, item, 1, 100, 9, None, None) for item in (1, 2, 3, 4)],
        gap_thresholds=[
            (1, 1, 91, 20.0),
            (2, 1, 84, 20.0),
            (3, 2, 91, 20.0),
            (4, 1, 91, 20.0),
        ],
        velocity_ratios=[(1, 1, 60, 92, 9.0), (2, 1, 60, 92, 9.0), (4, 1, 64, 92, 9.0)],
        demand_signals=[
            ("item_spike", 4, None, 1, 100, 80),
            ("subcategory_spike", None, None, 1, 99, 80),
        ],
        item_dim=[(item, None, None, None) for item in (2, 3, 4)],
    )
    labelled_df = label_snapshot(tables, [LOOKUP_DAYS], RULES, Hierarchy.CURRENT)
    actual = rows_of(labelled_df, "item_key", "status", "velocity_ratio")
    assert actual == [(1, 3, None), (2, 3, None), (3, 3, None), (4, 1, None)]


def test_rejects_missing_or_conflicting_parameters(spark):
    with pytest.raises(TypeError, match="threshold_factor"):
        Rules(min_gap=3, history_limit=60, spike_duration=5)
    with pytest.raises(ValueError, match="reset_day"):
        replace(LOOKUP_DAYS, reset_day=None)
    with pytest.raises(ValueError, match="two different"):
        label_snapshot(
            create_tables(spark),
            [LOOKUP_DAYS, replace(LOOKUP_DAYS, spike_day=1)],
            RULES,
            Hierarchy.CURRENT,
        )


def compute_cluster_rates(spark, clusters_by_item):
    """Build a cluster rates DataFrame from each item's (in-stock, observed) count pairs."""
    rows = (
        (item, 1, 100, cluster_id, *counts)
        for item, clusters in enumerate(clusters_by_item)
        for cluster_id, counts in enumerate(clusters)
    )
    key_schema = "item_key long, retailer_key long, day_key int, cluster_id long"
    return literal_table(
        spark, rows, f"{key_schema}, in_stock_count long, observed_count long"
    )


# (cluster counts, expected budget, expected (quota, admitted) per cluster)
QUOTA_CASES = [
    (
        [(16, 20), (11, 20), (3, 10), (0, 5), (2, 2)],
        3,
        [(2, True), (2, True), (1, False)],
    ),
    ([(99, 100), (100, 100), (0, 50)], 20, [(1, True)]),
    ([(10, 20), (10, 30)], 2, [(1, True), (1, True)]),
    ([(55, 100)], 5, [(5, True)]),
    ([(5, 10)], 1, [(1, True)]),
    ([(4, 10)], 0, []),
    ([(30, 30), (0, 9)], 3, []),
]


def test_budgets_and_quotas_are_exact(spark):
    rates_df = compute_cluster_rates(spark, [case[0] for case in QUOTA_CASES])
    budgets_df = adjustment.adjustment_budgets(rates_df)
    assert rows_of(budgets_df, "item_key", "budget") == list(
        enumerate(c[1] for c in QUOTA_CASES)
    )
    quotas_df = adjustment.allocate_quotas(rates_df, budgets_df)
    assert rows_of(quotas_df, "item_key", "cluster_id", "quota", "admitted") == [
        (item, cluster_id, *quota)
        for item, case in enumerate(QUOTA_CASES)
        for cluster_id, quota in enumerate(case[2])
    ]


def test_redistribution_matches_round_robin_allocation(spark):
    rng = random.Random(3)

    def generate_cluster_counts():
        in_stock = rng.choice([0, rng.randrange(300)])
        return in_stock, in_stock + rng.choice([0, 1, 2, rng.randrange(40)])

    items = [
        [generate_cluster_counts() for _ in range(rng.randrange(1, 8))]
        for _ in range(400)
    ]
    rates_df = compute_cluster_rates(spark, items)
    budgets_df = adjustment.adjustment_budgets(rates_df)
    admitted_rows = (
        adjustment.allocate_quotas(rates_df, budgets_df).filter("admitted").collect()
    )

    expected = []
    for item, budget in rows_of(budgets_df, "item_key", "budget"):
        capacities = [observed - in_stock for in_stock, observed in items[item]]
        quotas = [0] * len(capacities)
        for row in sorted(
            (r for r in admitted_rows if r.item_key == item),
            key=lambda r: r.running_quota,
        ):
            quotas[row.cluster_id] = min(row.quota, budget - sum(quotas))
        while sum(quotas) < budget:
            for i in sorted(range(len(capacities)), key=lambda i: -capacities[i]):
                quotas[i] += quotas[i] < capacities[i] and sum(quotas) < budget
        expected += [(item, i, quota) for i, quota in enumerate(quotas) if quota]

    redistributed_df = adjustment.redistribute_quotas(rates_df, budgets_df)
    assert (
        rows_of(redistributed_df, "item_key", "cluster_id", "final_quota") == expected
    )


def pick_venue_keys(spark, gaps_by_venue, quota, **options):
    fact_df = literal_table(
        spark,
        (
            (venue, 1, 1, 100, gap, threshold, 2)
            for venue, (gap, threshold) in gaps_by_venue.items()
        ),
        "venue_key long, item_key long, retailer_key long, day_key int, sales_gap int, "
        "threshold double, status int",
    )
    quotas_df = literal_table(
        spark,
        [(1, 1, 100, 7, quota, True, len(gaps_by_venue))],
        "item_key long, retailer_key long, day_key int, cluster_id long, quota long, "
        "admitted boolean, room long",
    )
    venues = [(venue, 1 if venue > 0 else 2, None) for venue in gaps_by_venue]
    tables = create_tables(
        spark, venue_dim=venues, counties=[(1, None, 7), (2, None, None)]
    )
    selected_df = adjustment.select_adjustments(
        fact_df, Geography.of(tables), quotas_df, **options
    )
    return [venue for (venue,) in rows_of(selected_df, "venue_key")]


def test_selects_most_borderline_stores_in_cluster(spark):
    gaps = {1: (9, 8.0), 2: (5, 4.0), 3: (4, 20.0), 4: (30, 8.0), -1: (3, 50.0)}
    assert pick_venue_keys(spark, gaps, quota=2) == [2, 3]


def test_large_cluster_selection_matches_default_selection(spark):
    gaps = {venue: (5 + venue % 3, 4.5) for venue in range(1, 3000)}
    bucketed_selection = pick_venue_keys(spark, gaps, quota=1500, large_cluster_rows=10)
    assert bucketed_selection == pick_venue_keys(spark, gaps, quota=1500)
    assert len(bucketed_selection) == 1500
