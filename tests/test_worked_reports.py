"""Tests for reports on small inputs with hand-calculated expected results."""

from datetime import date
from decimal import Decimal

from shelfwise.availability import audits, reports
from shelfwise.availability.parameters import STANDARD_RULES
from shelfwise.dimensions.order_lines import attribute_changes
from shelfwise.dimensions.vendors import delivery_scorecard
from shelfwise.ingest.shortfalls import shortfall_causes
from shelfwise.inventory.reports import compute_label_accuracy, compute_weekly_position
from shelfwise.inventory.sales import Sales
from shelfwise.sources.literals import literal_table
from tests.support import rows_of, table, create_tables


def create_table(spark, name, columns, *rows):
    return table(
        spark, name, (dict(zip(columns.split(), row, strict=True)) for row in rows)
    )


def create_fact_from_statuses(spark, statuses):
    """Build one store item's fact rows from daily statuses, starting at day 1; "-" skips a day."""
    rows = [
        (1, 1, 1, day, int(s), day) for day, s in enumerate(statuses, 1) if s != "-"
    ]
    key_schema = "venue_key long, item_key long, retailer_key long"
    return literal_table(
        spark, rows, f"{key_schema}, day_key int, status int, sales_gap int"
    )


def test_episode_ends_on_sale_missing_threshold_or_missing_day(spark):
    episodes_df = reports.out_of_stock_episodes(
        create_fact_from_statuses(spark, "221232-2")
    )
    assert rows_of(
        episodes_df, "start_day", "end_day", "day_count", "max_gap", "ending"
    ) == [
        (1, 2, 2, 2, "recovered"),
        (4, 4, 1, 4, "unrated"),
        (6, 6, 1, 6, "unknown"),
        (8, 8, 1, 8, "unknown"),
    ]


def test_daily_status_changes_include_disappearing_and_reappearing_items(
    spark, scratch
):
    changes_df = reports.daily_status_changes(
        create_fact_from_statuses(spark, "12-3"), scratch
    )
    assert rows_of(changes_df) == [(2, 1, 1, 2, 1), (3, 1, 2, 0, 1), (4, 1, 0, 3, 1)]


def test_parameter_sweep_counts_labels_per_combination(spark):
    rows = [
        (1, gap, threshold, None, None)
        for gap, threshold in [(2, 4.0), (4, 4.0), (9, None)]
    ]
    spike_age_schema = "item_spike_age int, subcategory_spike_age int"
    labelled_df = literal_table(
        spark,
        rows,
        f"retailer_key long, sales_gap int, threshold double, {spike_age_schema}",
    )
    assert rows_of(
        audits.parameter_sweep(labelled_df, STANDARD_RULES, [50, 125], [2, 3])
    ) == [
        (50, 2, 1, 0, 2, 1, 1.0),
        (50, 3, 1, 1, 1, 1, 0.5),
        (125, 2, 1, 2, 0, 1, 0.0),
        (125, 3, 1, 2, 0, 1, 0.0),
    ]


def test_snapshot_funnel_assigns_first_matching_outcome(spark):
    outcomes = {
        "bad_key": (0, 1, None),
        "no_gap": (1, 8, None),
        "too_old": (2, 8, 61),
        "unknown_item": (9, 8, 60),
        "no_threshold": (9, 2, 1),
        "unknown_venue": (9, 1, 1),
        "no_county": (3, 1, 1),
        "no_cluster": (2, 1, 1),
        "rated": (1, 1, 1),
        "repeat": (1, 1, 1),
    }
    tables = create_tables(
        spark,
        last_sold=[
            (venue, item, 1, 71, gap, None, None)
            for venue, item, gap in outcomes.values()
        ],
        gap_thresholds=[(1, 1, 70, 8.0), (2, 1, 63, 8.0)],
        item_dim=[(item, None, None, None) for item in (1, 2)],
        venue_dim=[(venue, venue, None) for venue in (1, 2, 3)],
        counties=[(1, None, 1), (2, None, None)],
    )
    funnel = rows_of(audits.snapshot_funnel(tables, history_limit=60))
    assert funnel == [(71, 1, outcome, 1) for outcome in sorted(outcomes)]


def test_lost_revenue_is_null_only_when_all_sale_amounts_are_null(spark):
    # Two sales total 6 units over four in-stock days, so two out-of-stock days lose 3 units.
    amounts = {1: (Decimal(10), Decimal(20)), 2: (Decimal(10), None), 3: (None, None)}
    rows = [
        (1, item, *daily_values)
        for item, (first_amount, second_amount) in amounts.items()
        for daily_values in [(1, 0, 2.0, first_amount), (1, 0, 4.0, second_amount)]
        + [(1, 1, 4.0, second_amount), (1, 0, -1.0, None)]
        + [(2, 9, 4.0, second_amount)] * 2
    ]
    value_schema = (
        "status int, sales_gap int, item_quantity double, item_net_amount decimal(18,2)"
    )
    fact_df = literal_table(
        spark, rows, f"retailer_key long, item_key long, {value_schema}"
    )
    actual = rows_of(
        reports.lost_sales(fact_df), "item_key", "lost_units", "lost_amount"
    )
    assert actual == [(1, 3, 15), (2, 3, 10), (3, 3, None)]


def test_derived_sale_amount_sums_quantity_times_unit_price(spark):
    columns = "retailer_sku tm_dim_key unit_qty unit_sell"
    columns += " store_num item_dim_key venue_dim_key file_id"
    sales = [("a", 1, 2, Decimal("1.25")), ("b", 1, 1, Decimal(4)), ("a", 2, 3, None)]
    inventory_df = create_table(
        spark, "inventory_facts", columns, *(row + (1,) * 4 for row in sales)
    )
    snapshot_df = Sales.by_dimension_key(inventory_df).last_sold(range(1, 3))
    assert rows_of(snapshot_df, "day_key", "item_net_amount") == [
        (1, Decimal("6.50")),
        (2, None),
    ]


def test_label_accuracy_excludes_rows_without_reported_stock(spark):
    cases = [(2, 0), (2, -1), (2, 5), (1, 0), (1, 0), (1, 8), (2, None), (3, 0)]
    labels = [("a", store, 1, status) for store, (status, _) in enumerate(cases)]
    stock = [("a", store, 1, 1, quantity) for store, (_, quantity) in enumerate(cases)]
    columns = "retailer_sku store_num tm_dim_key file_id onsite_onhand_qty"
    accuracy_df = compute_label_accuracy(
        literal_table(
            spark,
            labels,
            "retailer_sku string, store_num long, day_key int, status int",
        ),
        create_table(spark, "inventory_facts", columns, *stock),
    )
    assert rows_of(accuracy_df) == [(1, 6, 3, 4, 2, 2 / 3, 1 / 2)]


def test_weekly_position_uses_last_reported_day_per_sku(spark):
    columns = "retailer_sku tm_dim_key file_id unit_qty onsite_onhand_qty store_num"
    rows = [
        ("a", 6, 1, 2, 9),
        ("a", 7, 1, 3, 6),
        ("a", 7, 2, 50, 50),
        ("b", 2, 1, None, 4),
    ]
    rows += [("a", 8, 1, 1, None)]
    inventory_df = create_table(
        spark, "inventory_facts", columns, *(row + (1,) for row in rows)
    )
    assert rows_of(compute_weekly_position(inventory_df)) == [
        (1, 7, 2, 5, 10, 0),
        (1, 14, 1, 1, 0, 0),
    ]


def test_attribute_changes_include_old_and_new_batches_and_values(spark):
    batches = [
        (1, 1, "OPEN", "x"),
        (1, 3, "OPEN", None),
        (1, 4, "SENT", None),
        (2, 4, "OPEN", "y"),
    ]
    changes_df = attribute_changes(
        create_table(spark, "po_lines", "po_dim_key file_id po_status cat", *batches)
    )
    assert rows_of(changes_df) == [
        (1, 3, "cat", 1, "x", None),
        (1, 4, "po_status", 3, "OPEN", "SENT"),
    ]


def test_vendor_scorecard_uses_latest_order_line_state(spark):
    columns = "po_dim_key file_id po_status po_order_date po_must_arrive_date po_received_date"
    lines = [
        (1, 1, "CANCELLED", None, None, None),
        (1, 2, "RECEIVED", "2024-01-01", "20240105", "2024-01-05"),
        (2, 1, "RECEIVED", "2024-01-01", "2024-01-05", "2024-01-11"),
        (3, 1, "RECEIVED", "2024-01-01", "soon", "2024-01-02"),
        (4, 1, "CANCELLED", "2024-01-01", "2024-01-05", "2024-01-02"),
    ]
    scorecard_df = delivery_scorecard(
        create_table(spark, "po_lines", columns, *lines, *lines)
    )
    assert rows_of(scorecard_df) == [(None, 4, 1, 3, 2, 0.5, 7.0, 10)]


def test_shortfall_causes_use_seven_day_order_lookback(spark):
    def create_postings(*rows):
        columns = "store_nbr item_nbr calendar_dt wanted_qty available_qty"
        dated_rows = (
            (1, 1, date(2024, 1, day), *quantities) for day, *quantities in rows
        )
        return create_table(spark, "dated_feed", columns, *dated_rows)

    shelf_df = create_postings(
        (1, 5, 4), (8, 5, 3), (9, 5, 2), (15, 5, 5), (21, 5, 1), (21, 5, None)
    )
    causes_df = shortfall_causes(
        shelf_df, create_postings((1, 6, 4), (2, 0, 0), (20, 3, 3))
    )
    assert rows_of(causes_df, "missing_qty", "cause") == [
        (1, "unknown"),
        (2, "short_shipped"),
        (3, "not_ordered"),
        (4, "in_store"),
    ]
