"""Tests for how many times the batch and streaming jobs shuffle their largest table."""

import re

import pytest
from pyspark.sql import functions as F

from shelfwise.availability import jobs, queries
from shelfwise.availability.parameters import STANDARD_RULES
from shelfwise.inventory import dedup
from shelfwise.operators.combine import filter_known_keys
from shelfwise.operators.key_ranges import KeyRanges
from shelfwise.sources.tables import SCHEMAS, Tables
from shelfwise.sources.versioned import VersionedTable
from shelfwise.streaming import stock, upkeep
from shelfwise.streaming.batches import read_file_stream, run_available_now
from tests.support import list_data_files, get_final_plan, rows_of, table, create_tables

DAY = queries.RESTATED_DAYS[-1]


def count_max_shuffles(plans, column):
    """Return the maximum number of shuffles downstream of any scan that reads ``column``."""
    counts = []
    for plan in plans:
        ancestors = []
        for line in plan.splitlines():
            node = line.lstrip(" :+-")
            depth = len(line) - len(node)
            ancestors = [(level, name) for level, name in ancestors if level < depth]
            if re.search(rf"Scan .*\b{column}#", node):
                counts.append(sum(name.startswith("Exchange") for _, name in ancestors))
            ancestors.append((depth, node))
    return max(counts)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write ten in-stock stores, two out-of-stock stores and one inventory row, each duplicated."""
    data_dir = tmp_path_factory.mktemp("tables")
    rows_by_table = {
        "last_sold": [
            (v, 1, 1, DAY, 1 if v <= 10 else 19 + v, None, None) for v in range(1, 13)
        ],
        "gap_thresholds": [(1, 1, DAY, 8.0)],
        "velocity_ratios": [],
        "demand_signals": [],
        "item_dim": [(1, 1, 1, None)],
        "venue_dim": [(venue, 1, None) for venue in range(1, 13)],
        "counties": [(1, None, 1)],
    }
    tables = create_tables(
        spark, **rows_by_table | {"last_sold": rows_by_table["last_sold"] * 2}
    )
    for name in rows_by_table:
        tables[name].coalesce(1).write.parquet(f"{data_dir}/{name}.parquet")
    inventory = table(spark, "inventory_facts", [{"file_id": 2}, {"file_id": 1}])
    inventory.write.parquet(f"{data_dir}/inventory_facts.parquet")
    return str(data_dir)


@pytest.fixture
def result(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "result"))


@pytest.fixture
def run_stream(spark, folder, tmp_path):
    def run(build_stream, target, input_path=f"{folder}/last_sold.parquet"):
        stream_df = read_file_stream(spark, input_path, SCHEMAS["last_sold"])
        tables = Tables.in_folder(spark, folder)
        run_available_now(
            build_stream(
                stream_df, tables, STANDARD_RULES, target, str(tmp_path / "checkpoint")
            )
        )

    return run


def test_adjusted_fact_load_shuffles_only_out_of_stock_rows(
    spark, folder, as_if_large, written_plans
):
    adjusted = queries.adjusted_fact_load(spark, folder)
    assert rows_of(adjusted, "venue_key", "status") == [
        (v, 1 + v // 12) for v in range(1, 13)
    ]
    unshuffled, _, shuffled = written_plans[-1].partition("Exchange")
    assert "FileScan" in unshuffled
    assert re.search(r"Filter .*status#\d+ <=> 2", shuffled)


@pytest.mark.parametrize("copies", [1, 5_000])
def test_fact_write_parallelism_scales_with_row_count(
    spark, scratch, tmp_path, monkeypatch, copies
):
    monkeypatch.setattr(jobs, "FACT_ROWS_PER_TASK", 100)
    last_sold = spark.range(1, 2_000 + copies).selectExpr(
        "least(id, 2000) AS venue_key",
        *(
            "1L AS item_key",
            "1L AS retailer_key",
            "70 AS day_key",
            "9 AS days_not_sold",
        ),
        *("1D AS item_quantity", "cast(1 AS decimal(18,2)) AS item_net_amount"),
    )
    assert jobs.fact_ranges(last_sold).crowded == (copies > 1)
    tables = create_tables(spark).replacing(last_sold=scratch.keep(last_sold))
    jobs.load_history(tables, [70], STANDARD_RULES, None, str(tmp_path))
    assert len(list_data_files(tmp_path)) >= 20
    stored = rows_of(jobs.FACT.read(spark, str(tmp_path)), "venue_key")
    assert stored == [(venue,) for venue in range(1, 2_001)]


def test_inventory_stream_is_shuffled_once(
    spark, folder, result, tmp_path, written_plans
):
    stream_df = read_file_stream(
        spark, f"{folder}/inventory_facts.parquet", SCHEMAS["inventory_facts"]
    )
    run_available_now(
        upkeep.deduplicate_inventory_stream(
            stream_df, result, str(tmp_path / "checkpoint")
        )
    )
    assert rows_of(result.read(), "file_id", "row_count") == [(1, 2)]
    assert count_max_shuffles(written_plans, "retailer_sku") == 1


def test_labelling_stream_uses_two_shuffles(
    spark, run_stream, tmp_path, as_if_large, written_plans
):
    run_stream(stock.label_arrivals, str(tmp_path / "fact"))
    assert jobs.FACT.read(spark, str(tmp_path / "fact")).count() == 12
    assert count_max_shuffles(written_plans, "days_not_sold") == 2


def test_stock_state_file_count_is_bounded_with_many_stores(
    spark, run_stream, result, tmp_path
):
    rows = [(venue * 1_000, 1, 1, DAY, 1, None, None) for venue in range(1, 201)]
    create_tables(spark, last_sold=rows * 2)["last_sold"].write.parquet(
        str(tmp_path / "inbox")
    )
    run_stream(stock.keep_stock_state_current, result, str(tmp_path / "inbox"))
    state = result.read()
    assert state.count() == 200
    assert len(state.inputFiles()) <= 128


def test_merge_keeps_keys_unique_when_partitioning_changes(spark, result):
    for num_slices, df in ((4, spark.range(4)), (2, spark.range(3, 5))):
        result.merge(
            df,
            lambda combined: combined.select("id").distinct(),
            F.col("id") % num_slices,
        )
    assert rows_of(result.read()) == [(key,) for key in range(5)]


def test_budget_stream_deduplicates_without_extra_shuffles(
    run_stream, result, as_if_large, written_plans
):
    run_stream(stock.keep_budgets_current, result)
    assert rows_of(result.read()) == [(1, 1, DAY, 10, 12, 1)]
    # One shuffle each for the threshold, venue and county joins, plus one to track counted rows.
    assert count_max_shuffles(written_plans, "days_not_sold") == 4


def test_adjustment_load_limits_snapshot_shuffles(
    spark, folder, as_if_large, written_plans
):
    assert rows_of(queries.oos_adjustment_load(spark, folder)) == [(11, 1, 1, DAY, 1)]
    assert count_max_shuffles(written_plans, "days_not_sold") == 1


def test_merge_delivery_shuffles_new_and_existing_rows_once(
    spark, folder, result, written_plans
):
    inventory = Tables.in_folder(spark, folder)["inventory_facts"]
    for delivery_number, file_id in ((1, 2), (2, 1)):
        dedup.merge_delivery(
            result, inventory.filter(F.col("file_id") == file_id), delivery_number
        )
    assert rows_of(result.read(), "file_id", "inserted_by", "written_by") == [(1, 1, 2)]
    assert count_max_shuffles(written_plans, "retailer_sku") == 1


def test_restatement_limits_snapshot_shuffles(
    spark, folder, as_if_large, written_plans
):
    restated = queries.oos_retailer_restatement(spark, folder)
    assert rows_of(restated, "venue_key") == [(venue,) for venue in range(1, 12)]
    assert count_max_shuffles(written_plans, "days_not_sold") == 1


def test_budget_load_limits_snapshot_shuffles(
    spark, folder, as_if_large, written_plans
):
    budgets = queries.adjustment_budget_load(spark, folder)
    assert rows_of(budgets, "total_in_stock", "total_observed", "budget") == [
        (10, 12, 1)
    ]
    assert count_max_shuffles(written_plans, "days_not_sold") == 1


def test_rates_load_limits_snapshot_shuffles(spark, folder, as_if_large, written_plans):
    rates = queries.cluster_stock_rates_load(spark, folder)
    assert rows_of(rates, "in_stock_count", "observed_count") == [(10, 12)]
    assert count_max_shuffles(written_plans, "days_not_sold") == 1


def test_backfill_limits_snapshot_shuffles(spark, folder, as_if_large, written_plans):
    fact = queries.oos_history_load(spark, folder)
    assert rows_of(fact, "venue_key", "status") == [
        (v, 1 + v // 11) for v in range(1, 13)
    ]
    assert count_max_shuffles(written_plans, "days_not_sold") == 1


def test_inventory_deduplication_sorts_only_bounded_partitions(
    spark, scratch, monkeypatch
):
    monkeypatch.setattr(dedup, "ROWS_PER_TASK", 100)
    columns = "'a' AS retailer_sku", "70 AS tm_dim_key", "id AS file_id"
    df = scratch.keep(
        spark.range(3_000, numPartitions=1).selectExpr(*columns, "id AS store_num")
    )
    deduped_df = dedup.deduplicate(df)
    assert "Sort" not in get_final_plan(deduped_df).partition("Exchange")[2]
    sizes = [
        size for _, size in rows_of(deduped_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(sizes) == 3_000 and max(sizes) <= 200

    hot_key_df = dedup.deduplicate(
        df.withColumn("store_num", F.least("store_num", F.lit(1)))
    )
    assert re.search(r"Exchange.*partial_min_by", get_final_plan(hot_key_df), re.S)
    assert rows_of(hot_key_df, "store_num", "file_id") == [(0, 0), (1, 1)]


def test_zero_weight_clusters_are_filtered_before_quota_shuffle(
    spark, folder, as_if_large, written_plans
):
    queries.oos_adjustment_load(spark, folder)
    [plan] = [plan for plan in written_plans if "whole_weight" in plan]
    assert re.search(r"Filter [^\n]*least\([^\n]* > 0\)[^\n]*\n.*FileScan", plan)


def test_restatement_does_not_sort_or_shuffle_labelled_rows(
    spark, folder, as_if_large, written_plans
):
    queries.oos_retailer_restatement(spark, folder)
    _, restatement_plan = [plan for plan in written_plans if "days_not_sold" in plan]
    after_labelling, join, _ = restatement_plan.partition("SortMergeJoin")
    assert join and not re.search("Sort|Exchange", after_labelling)


def test_budget_load_shuffles_rates_once(spark, folder, as_if_large, written_plans):
    assert rows_of(queries.adjustment_budget_load(spark, folder)) == [
        (1, 1, DAY, 10, 12, 1, 1.0)
    ]
    assert count_max_shuffles(written_plans, "in_stock_count") == 1


def test_rates_are_computed_after_final_shuffle(
    spark, folder, as_if_large, written_plans
):
    rates = queries.cluster_stock_rates_load(spark, folder)
    [row] = rows_of(rates, "in_stock_rate", "adjusted_rate", "weight")
    assert row == pytest.approx((10 / 12, 11 / 12, 1.0))
    unshuffled, _, shuffled = written_plans[-1].partition("Exchange")
    assert "in_stock_rate#" in unshuffled and "in_stock_rate#" not in shuffled


def test_backfill_reads_measures_once_per_row(spark, scratch, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "FACT_ROWS_PER_TASK", 400)
    read_count = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def track_read(venue):
        read_count.add(1)
        return float(venue)

    last_sold = spark.range(1, 601).selectExpr(
        *(
            "id AS venue_key",
            "1L AS item_key",
            "1L AS retailer_key",
            "int(69 + id % 2) AS day_key",
        ),
        *("9 AS days_not_sold", "cast(1 AS decimal(18,2)) AS item_net_amount"),
    )
    tables = create_tables(
        spark,
        gap_thresholds=[(1, 1, 63, 20.0), (1, 1, 70, 8.0)],
        item_dim=[(1, 1, 1, None)],
    ).replacing(
        last_sold=scratch.keep(last_sold).withColumn(
            "item_quantity", track_read("venue_key")
        )
    )
    jobs.load_history(tables, [69, 70], STANDARD_RULES, None, str(tmp_path))
    stored = rows_of(jobs.FACT.read(spark, str(tmp_path)), "venue_key", "status")
    assert stored == [(venue, 1 + venue % 2) for venue in range(1, 601)]
    assert read_count.value == 600


def test_restatement_shuffles_velocities_once(
    spark, folder, as_if_large, written_plans
):
    restated = queries.oos_retailer_restatement(spark, folder)
    assert rows_of(restated, "venue_key", "threshold") == [
        (venue, 8.0) for venue in range(1, 12)
    ]
    labelling_plans = [plan for plan in written_plans if "days_not_sold" in plan]
    assert count_max_shuffles(labelling_plans, "curr_day") == 1
    # One shuffle each for items and subcategories, plus one for the snapshot join.
    assert count_max_shuffles(labelling_plans, "gap_p95") == 3


def test_budget_load_aggregates_and_partitions_rates_in_one_shuffle(
    spark, folder, written_plans
):
    assert rows_of(queries.adjustment_budget_load(spark, folder)) == [
        (1, 1, DAY, 10, 12, 1, 1.0)
    ]
    assert count_max_shuffles(written_plans, "status") == 1


def test_only_hot_keys_are_preaggregated_before_repartitioning(spark):
    df = spark.range(3_000).selectExpr(
        "if(id < 600, id div 4, null) AS item", "id % 2 AS status"
    )
    repartitioned = KeyRanges.fitting(["item"], 200, df).deal_counted(df)
    unskewed_rows = [(n // 4, n % 2, 1) for n in range(600)]
    assert rows_of(repartitioned) == [
        (None, 0, 1_200),
        (None, 1, 1_200),
        *sorted(unskewed_rows),
    ]


def test_rates_exclude_delisted_items_without_shuffling_by_item(
    spark, folder, tmp_path, as_if_large, written_plans
):
    tables = Tables.in_folder(spark, folder)
    paths = jobs.OutputPaths.under(str(tmp_path))
    jobs.load_history(tables, [DAY], STANDARD_RULES, None, paths.fact)
    jobs.load_rates(tables, [DAY], None, paths)
    assert rows_of(jobs.RATES.read(spark, paths.rates), "observed_count") == [(12,)]
    # One shuffle each for the venue and county joins, plus one for the count aggregation.
    assert count_max_shuffles(written_plans, "status") == 3

    delisted = tables.replacing(item_dim=table(spark, "item_dim", [{"item_key": 2}]))
    jobs.load_rates(delisted, [DAY], None, paths)
    assert rows_of(jobs.RATES.read(spark, paths.rates)) == []


@pytest.mark.parametrize("few_keys", [1, 3, 100])
def test_filter_known_keys_keeps_matches_regardless_of_missing_key_limit(
    spark, few_keys
):
    df = spark.range(12).selectExpr("nullif(id % 6, 0) AS item")
    known_keys = spark.range(6).selectExpr("nullif(id % 3, 0) AS item")
    assert rows_of(filter_known_keys(df, known_keys, "item", few_keys)) == [
        (1,),
        (1,),
        (2,),
        (2,),
    ]


def test_backfill_stores_high_cardinality_venue_keys_compactly(
    spark, scratch, tmp_path
):
    last_sold = spark.range(50_000).selectExpr(
        *(
            "1 + id * 7 AS venue_key",
            "1L AS item_key",
            "1L AS retailer_key",
            "70 AS day_key",
        ),
        *("9 AS days_not_sold", "1D AS item_quantity"),
        "cast(1 AS decimal(18,2)) AS item_net_amount",
    )
    tables = create_tables(spark).replacing(last_sold=scratch.keep(last_sold))
    jobs.load_history(tables, [70], STANDARD_RULES, None, str(tmp_path))
    stored = jobs.FACT.read(spark, str(tmp_path))
    assert rows_of(stored, "venue_key") == rows_of(last_sold, "venue_key")
    assert sum(path.stat().st_size for path in list_data_files(tmp_path)) < 2.5 * 50_000
