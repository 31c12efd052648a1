"""Scalability and data skew tests based on query plans and partition sizes."""

import re

import pytest
from pyspark.sql import functions as F

from shelfwise.availability import queries as availability
from shelfwise.availability.classify import label_snapshot
from shelfwise.availability.parameters import STANDARD_RULES, Hierarchy, LookupDays
from shelfwise.dimensions import queries as dimensions
from shelfwise.dimensions.facts import with_surrogate_keys
from shelfwise.feeds import queries as feeds
from shelfwise.ingest import queries as ingest
from shelfwise.inventory import queries as inventory
from shelfwise.operators.dedup import deduplicate_by_key
from shelfwise.operators.ranking import fill_quotas, rank_by_fraction, top_n_per_group
from shelfwise.sources.partitioned import rebalance_for_write, overwrite_partitions
from shelfwise.sources.tables import Tables
from tests.support import (
    list_data_files,
    get_data_folder,
    get_final_plan,
    create_tables,
)

ROW_COUNT = 60_000


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which half of the rows have key 1."""
    key = F.when(F.col("id") % 2 == 0, 1).otherwise(F.col("id") % 500 + 2)
    return spark.range(1, ROW_COUNT + 1, numPartitions=12).withColumn("key", key)


def get_largest_task_share(df):
    partition_ids = df.select(F.spark_partition_id().alias("task"), "*").toArrow()[
        "task"
    ]
    return max(
        entry["counts"] for entry in partition_ids.value_counts().to_pylist()
    ) / len(partition_ids)


def test_label_snapshot_distributes_hot_item_across_tasks(spark, skewed, as_if_large):
    last_sold = skewed.selectExpr(
        "id AS venue_key",
        "key AS item_key",
        "1L AS retailer_key",
        "70 AS day_key",
        "9 AS days_not_sold",
    )
    items = range(1, 502)
    tables = create_tables(
        spark,
        gap_thresholds=[(item, 1, 70, 8.0) for item in items],
        item_dim=[(item, 1, 1, None) for item in items],
    )
    tables = tables.replacing(last_sold=last_sold)
    labelled = label_snapshot(
        tables, [LookupDays.weekly(70)], STANDARD_RULES, Hierarchy.CURRENT
    )
    assert get_largest_task_share(labelled) < 0.2


@pytest.mark.parametrize("hot_value", ["'1'", "NULL"])
def test_surrogate_key_lookup_distributes_hot_key_across_tasks(
    spark, skewed, as_if_large, hot_value
):
    df = skewed.selectExpr("id", f"if(key = 1, {hot_value}, string(key)) AS code")
    members = spark.range(502).selectExpr(
        "string(id) AS member_value", "id AS member_key"
    )
    assert (
        get_largest_task_share(with_surrogate_keys(df, {"code": ("code_key", members)}))
        < 0.2
    )


def test_fill_quotas_distributes_skewed_group_across_tasks(skewed, as_if_large):
    df = skewed.withColumn("quota", F.lit(ROW_COUNT // 3))
    selected = fill_quotas(
        df,
        ["key"],
        ["id"],
        "quota",
        is_large=F.col("key") == 1,
        band=F.expr("id div 200"),
    )
    assert get_largest_task_share(selected) < 0.2


def test_rank_by_fraction_distributes_group_with_many_ties_across_tasks(
    skewed, as_if_large
):
    df = skewed.selectExpr("id", "int(id > 0) AS everyone", "1 / key AS rate")
    assert (
        get_largest_task_share(rank_by_fraction(df, ["everyone"], "rate", "rank")) < 0.2
    )


def test_skewed_partition_is_written_by_multiple_tasks(skewed, as_if_large, tmp_path):
    overwrite_partitions(
        rebalance_for_write(skewed.filter("key < 4"), "key"), str(tmp_path), ["key"]
    )
    assert len(list_data_files(tmp_path / "key=1")) > 4
    assert len(list_data_files(tmp_path / "key=3")) == 1


def test_deduplication_and_top_n_drop_rows_before_shuffle(skewed):
    assert re.search(
        r"Exchange.*partial_min_by",
        get_final_plan(deduplicate_by_key(skewed, ["key"], ["id"])),
        re.S,
    )
    plan = get_final_plan(top_n_per_group(skewed, ["key"], ["id"], 3, "rank"))
    assert re.search(r"Exchange.*WindowGroupLimit [^\n]*Partial", plan, re.S)


def test_filters_are_pushed_down_and_snapshot_is_scanned_once(spark):
    tables = Tables.in_folder(spark, get_data_folder("sf0.001"))
    labelled = label_snapshot(
        tables, [LookupDays.weekly(45363)], STANDARD_RULES, Hierarchy.CURRENT, [2]
    )
    plan = spark._jvm.PythonSQLUtils.explainString(
        labelled._jdf.queryExecution(), "formatted"
    )
    scans = re.findall(r"(\w+)\.parquet\]\nPushedFilters: (.*)\nReadSchema: (.*)", plan)
    pushed_filters = {name: filters for name, filters, _ in scans}
    assert [name for name, _, _ in scans].count("last_sold") == 1
    assert "EqualTo(day_key,45363)" in pushed_filters["last_sold"]
    assert "EqualTo(end_day,45360)" in pushed_filters["gap_thresholds"]
    assert "EqualTo(base_day,44996)" in pushed_filters["velocity_ratios"]
    assert all(
        "EqualTo(retailer_key,2)" in pushed_filters[name]
        for name in pushed_filters.keys() - {"item_dim"}
    )
    assert "item_desc" not in plan


@pytest.mark.parametrize(
    "query",
    [
        availability.oos_parameter_sweep,
        availability.oos_episodes,
        availability.snapshot_funnel,
        availability.availability_rollup,
        inventory.inventory_oos_detection,
        inventory.demand_spike_detection,
        dimensions.po_attribute_changes,
        feeds.orphan_key_listing,
        feeds.feed_profile_drift,
        ingest.load_window_plan,
    ],
)
def test_plans_avoid_python_udfs_cross_joins_and_single_partition_shuffles(
    spark, query
):
    plan = get_final_plan(query(spark, get_data_folder("sf0.001")))
    assert not re.search("Python|CartesianProduct|NestedLoopJoin|SinglePartition", plan)
