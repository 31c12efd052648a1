"""Tests for inventory jobs: SQL and brute-force parity on sample tables, plus worked examples."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.availability.classify import label_snapshot
from shelfwise.availability.parameters import STANDARD_RULES, Hierarchy
from shelfwise.inventory import dedup, detection, lineage, queries, spikes
from shelfwise.inventory import duckdb_sql as sql
from shelfwise.inventory.sales import Sales
from shelfwise.sources.tables import Tables
from shelfwise.sources.versioned import VersionedTable
from tests.brute_force import component_roots, walk_links
from tests.support import (
    assert_matches_sql,
    assert_one_candidate_per_key,
    rows_of,
    run_sql,
    table,
    create_tables,
)

EXPECTED_SQL = {
    queries.templated_store_extract: sql.STORE_UNITS,
    queries.inventory_column_profile: sql.COLUMN_PROFILE,
    queries.inventory_restatement_report: sql.RESTATEMENTS,
    queries.weekly_inventory_position: sql.WEEKLY_POSITION,
    queries.phantom_stock_report: sql.PHANTOM_STOCK,
    queries.last_sold_build: sql.LAST_SOLD,
    queries.gap_threshold_build: sql.GAP_THRESHOLDS,
    queries.velocity_ratio_build: sql.VELOCITY_RATIOS,
    queries.inventory_oos_detection: sql.STOCK_LABELS,
    queries.inventory_label_accuracy: sql.LABEL_ACCURACY,
    queries.demand_spike_detection: sql.DEMAND_SIGNALS,
    queries.inventory_availability_run: sql.DERIVED_ADJUSTED_DAY,
}


def create_inventory_facts(spark, columns, rows):
    return table(
        spark, "inventory_facts", (dict(zip(columns.split(), row)) for row in rows)
    )


@pytest.mark.parametrize("query", EXPECTED_SQL)
def test_query_matches_sql(spark, sample, query):
    assert_matches_sql(query(spark, sample), EXPECTED_SQL[query], sample)


def test_deduplication_keeps_one_row_per_key_from_earliest_batch(spark, sample):
    deduped_df = queries.inventory_dedup_load(spark, sample)
    assert_one_candidate_per_key(
        deduped_df, dedup.INVENTORY_KEY, sql.EARLIEST_BATCH_ROWS, sample
    )
    assert dedup.deduplicate(deduped_df).exceptAll(deduped_df).isEmpty()


def test_incremental_merge_matches_full_deduplication(spark, sample):
    merged_df = queries.inventory_incremental_merge(spark, sample)
    assert_one_candidate_per_key(
        merged_df, dedup.INVENTORY_KEY, sql.MERGE_CANDIDATES, sample
    )


def test_merge_updates_row_only_for_strictly_earlier_batch(spark, tmp_path):
    target_table = VersionedTable(spark, str(tmp_path))
    columns = "store_num file_id unit_qty"
    stores = range(20)
    dedup.merge_delivery(
        target_table,
        create_inventory_facts(spark, columns, [(s, 5, 1) for s in stores]),
        1,
    )
    incoming_rows = [(s, 4 + s % 3, 2) for s in stores]
    dedup.merge_delivery(
        target_table, create_inventory_facts(spark, columns, incoming_rows), 2
    )
    assert len(target_table.read().columns) == 46 + 2
    assert rows_of(
        target_table.read(), "store_num", "unit_qty", "inserted_by", "written_by"
    ) == [(s, 1, 1, 1) if s % 3 else (s, 2, 1, 2) for s in stores]


def test_snapshots_count_days_since_last_valid_sale(spark):
    # (day, batch, units): a sale, a return, a zero whose later correction is ignored, and a sale.
    daily_sales = [
        (1, 1, 4),
        (11, 1, -1),
        (12, 1, 0),
        (12, 2, 9),
        (13, 1, None),
        (13, 1, 2),
        (20, 1, 1),
    ]
    columns = "retailer_sku store_num tm_dim_key file_id unit_qty"
    inventory_df = create_inventory_facts(
        spark, columns, [("a", 1, *row) for row in daily_sales] + [(None, 1, 1, 1, 1)]
    )
    snapshots_df = Sales.by_sku(inventory_df).last_sold(range(11, 15))
    actual = rows_of(snapshots_df, "day_key", "days_not_sold", "item_quantity")
    assert actual == [(11, 10, 4), (12, 11, 4), (13, 0, 2), (14, 1, 2)]


def test_approx_percentiles_are_within_rank_error_bound(spark, sample):
    gaps_by_sku = defaultdict(list)
    for sku, _, gap in run_sql(sql.SALES_GAPS, sample)[1]:
        gaps_by_sku[sku].append(gap)
    actual = rows_of(queries.approx_gap_percentiles(spark, sample))
    assert [row[:2] for row in actual] == sorted(
        (sku, len(gaps)) for sku, gaps in gaps_by_sku.items()
    )
    for sku, count, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            ranks = [
                rank
                for rank, gap in enumerate(sorted(gaps_by_sku[sku]), 1)
                if gap == estimate
            ]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.01 * count + 1
            )


def test_approx_dominant_values_finds_heavy_hitters(spark, sample):
    exact_counts = {
        (name, value): n for name, value, n in run_sql(sql.TEXT_VALUE_COUNTS, sample)[1]
    }
    [(total,)] = run_sql("SELECT count(*) FROM inventory_facts", sample)[1]
    estimates = {
        row[:2]: row[2:]
        for row in rows_of(queries.approx_dominant_values(spark, sample))
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.02 * total
    } <= estimates.keys()
    for key, (estimate, row_count) in estimates.items():
        assert row_count == total
        assert exact_counts[key] >= 0.01 * total
        assert abs(estimate - exact_counts[key]) <= 0.005 * total


def test_replacement_chains_match_brute_force_traversal(spark, sample):
    _, rows = run_sql(
        "SELECT retailer_sku, phase_in_out_type, phase_in_out_retailer_sku FROM inventory_facts "
        "WHERE retailer_sku IS NOT NULL ORDER BY file_id, phase_in_out_retailer_sku DESC",
        sample,
    )
    successors = {
        sku: target
        for sku, kind, target in rows
        if kind == "OUT" and target is not None
    }
    chain_ends = {sku: walk_links(successors, sku) for sku, _, _ in rows}
    assert rows_of(queries.sku_replacement_chains(spark, sample)) == [
        (sku, *(end or (None, None)), end is None)
        for sku, end in sorted(chain_ends.items())
    ]


def test_product_families_match_brute_force_connected_components(spark, sample):
    skus_by_code = defaultdict(set)
    codes_sql = "SELECT retailer_sku, upc, mds_fam_id FROM inventory_facts WHERE retailer_sku NOTNULL"
    for sku, barcode, family in run_sql(codes_sql, sample)[1]:
        for code in {(sku,), barcode, family} - {None, ""}:
            skus_by_code[code].add(sku)
    roots = component_roots(skus_by_code.values())
    sizes = Counter(roots.values())
    expected = [(sku, root, sizes[root]) for sku, root in sorted(roots.items())]
    assert rows_of(queries.product_families(spark, sample)) == expected


def test_products_link_only_on_identical_non_empty_codes(spark, scratch):
    rows = [
        ("a", "7", None),
        ("b", None, 7),
        ("c", "07", None),
        ("d", "", None),
        ("e", "", None),
    ]
    rows += [(None, "7", 7), ("f", "9", 7), ("g", "9", None)]
    families_df = lineage.product_families(
        create_inventory_facts(spark, "retailer_sku upc mds_fam_id", rows), scratch
    )
    assert "".join(root for _, root, _ in rows_of(families_df)) == "abcdebb"


class TestDemandSpikes:
    """Item 1 has 5x sales on days 30 to 32; item 2 expands to 5x as many stores."""

    @pytest.fixture
    def inventory(self, spark):
        rows = [
            ("a", 1, s, d, 10 if 30 <= d <= 32 else 2)
            for s in range(9)
            for d in range(70)
        ]
        rows += [
            ("b", 2, s, d, 2) for s in range(20) for d in range(70) if s < 4 or d >= 30
        ]
        rows += [("c", None, 1, 30, 99), ("a", 1, None, 10, 99), ("b", 2, 77, 20, None)]
        columns = "retailer_sku item_dim_key store_num tm_dim_key unit_qty"
        return create_inventory_facts(spark, columns, rows * 2).withColumn(
            "file_id", F.lit(1)
        )

    @pytest.fixture
    def tables(self, spark):
        return create_tables(spark, item_dim=[(1, 5, 5, None), (2, None, None, None)])

    def test_spike_and_reset_signals_are_emitted_from_event_day(
        self, inventory, tables
    ):
        signals_df = spikes.demand_signals(
            inventory, tables["item_dim"], range(70), retailer_key=8
        )
        assert rows_of(signals_df) == [
            (f"{level}_{event}", *keys, 8, exec_day, day)
            for level, keys in (("item", (1, None)), ("subcategory", (None, 5)))
            for event, day in (("reset", 33), ("spike", 30))
            for exec_day in range(day, 33 + 28 + 1)
        ]

    def test_spike_without_reset_stays_active(self, inventory, tables):
        truncated_df = inventory.filter("tm_dim_key <= 32")
        signals_df = spikes.demand_signals(
            truncated_df, tables["item_dim"], range(70, 71), 8
        )
        assert rows_of(signals_df, "signal_kind", "signal_day") == [
            ("item_spike", 30),
            ("subcategory_spike", 30),
        ]

    def test_detects_spikes_in_noisy_sales_with_few_false_positives(
        self, spark, tables
    ):
        """Sales are random and higher at weekends; every other item quadruples for three days."""
        rng, rows = np.random.default_rng(1), []
        injected_spikes = {
            (item, int(rng.integers(20, 50))) for item in range(10, 90, 2)
        }
        for item in range(10, 90):
            rates = rng.uniform(1, 5) * np.where(np.arange(60) % 7 < 2, 1.4, 1)
            rates[dict(injected_spikes).get(item, 60) :][:3] *= 4
            for (store, day), units in np.ndenumerate(rng.poisson(rates, (6, 60))):
                rows.append((str(item), item, store, day, int(units), 1))
        columns = "retailer_sku item_dim_key store_num tm_dim_key unit_qty file_id"
        inventory_df = create_inventory_facts(spark, columns, rows)
        signals_df = spikes.demand_signals(
            inventory_df, tables["item_dim"], range(60), 8
        )
        detected = set(
            rows_of(
                signals_df.filter("signal_kind = 'item_spike'"),
                "item_key",
                "signal_day",
            )
        )
        spike_days = {
            (item, day + offset) for item, day in injected_spikes for offset in range(3)
        }
        assert len({item for item, _ in detected & spike_days}) >= 0.95 * len(
            injected_spikes
        )
        assert len(detected - spike_days) <= 0.003 * 80 * 60

    def test_derived_inputs_flag_store_that_stops_selling_during_spike(
        self, inventory, tables, tmp_path
    ):
        stockout_df = inventory.filter("NOT (store_num = 1 AND tm_dim_key > 28)")
        tables = tables.replacing(
            inventory_facts=stockout_df.withColumn("venue_dim_key", F.col("store_num"))
        )
        for days in (range(30, 32), range(31, 33)):
            derived_tables = detection.store_detection_inputs(
                tables, days, 8, str(tmp_path)
            )
        assert derived_tables["last_sold"].filter("venue_key = 1").count() == 6

        schedule = [detection.SCHEDULE.on(31)]
        labelled_df = label_snapshot(
            derived_tables, schedule, STANDARD_RULES, Hierarchy.CURRENT
        )
        flagged_df = labelled_df.filter("status = 2 AND venue_key = 1")
        assert rows_of(
            flagged_df, "item_key", "sales_gap", "base_threshold", "item_spike_day"
        ) == [
            (1, 3, 1.0, 30),
            (2, 3, 1.0, None),
        ]

    def test_signals_are_point_in_time_correct(self, spark, sample):
        tables = Tables.in_folder(spark, sample)
        day = queries.SNAPSHOT_DAYS[6]
        signals_df = queries.demand_spike_detection(spark, sample)
        as_of_facts_df = tables["inventory_facts"].filter(F.col("tm_dim_key") <= day)
        as_of_signals_df = spikes.demand_signals(
            as_of_facts_df, tables["item_dim"], range(day, day + 1), 1
        )
        assert signals_df.dtypes == tables["demand_signals"].dtypes
        assert rows_of(signals_df.filter(F.col("exec_day") == day)) == rows_of(
            as_of_signals_df
        )
