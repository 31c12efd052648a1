"""Tests for deduplicating rows and joining a lookup table in a single shuffle."""

import pytest
from pyspark.sql import functions as F

from shelfwise.operators.combine import union_all
from shelfwise.operators.lanes import look_up_distinct
from tests.support import get_final_plan, rows_of


def run_distinct_lookup(df, lookup_df, lookup_keys_df, rows_per_task, **kwargs):
    key_args = {"group": ["chain"], "key": ["item", "chain"], "within_key": ["shop"]}
    return look_up_distinct(
        df, lookup_df, lookup_keys_df, **key_args, rows_per_task=rows_per_task, **kwargs
    )


@pytest.fixture
def rows(spark):
    """Skewed input: a hot item, one large and many small chains, nulls in each key, duplicates."""
    ids_df = spark.range(6_000).union(spark.range(500))
    return ids_df.selectExpr(
        "nullif(if(id % 3 = 0, 0, id % 200), 7) AS item",
        "nullif(if(id < 4000, id div 3000, id div 50), 1) AS chain",
        "nullif(id, 9) AS shop",
        "id * 2 AS sold",
    )


@pytest.fixture
def table(spark):
    return spark.range(600).selectExpr(
        "id % 150 AS item", "id div 150 * 40 AS chain", "id AS gap"
    )


@pytest.mark.parametrize("rows_per_task", [500, 1_000_000])
def test_matches_distinct_left_join_regardless_of_sampling(rows, table, rows_per_task):
    expected_df = rows.distinct().join(table, ["item", "chain"], "left")
    assert rows_of(
        run_distinct_lookup(rows, table, table.limit(0), rows_per_task)
    ) == rows_of(expected_df)


def test_hot_keys_and_large_groups_are_split_into_small_partitions(
    rows, table, as_if_large
):
    result_df = run_distinct_lookup(rows, table, table, 500).withColumn(
        "task", F.spark_partition_id()
    )
    partition_sizes = [size for _, size in rows_of(result_df.groupBy("task").count())]
    assert sum(partition_sizes) == 6_000 and max(partition_sizes) <= 500


def test_heavy_duplication_triggers_partial_aggregation(spark, rows, table):
    assert "partial_first" not in get_final_plan(
        run_distinct_lookup(rows, table, table, 500)
    )
    duplicates_df = spark.range(3_000).selectExpr("0L", "0L", "0L", "0L")
    result_df = run_distinct_lookup(rows.union(duplicates_df), table, table, 500)
    assert "partial_first" in get_final_plan(result_df)
    assert result_df.count() == 6_000


@pytest.mark.parametrize("copies", [0, 3_000])
def test_lookup_parts_are_combined_in_every_partition_for_their_key(
    spark, rows, table, copies
):
    def combine(parts_df, keys):
        agg_exprs = F.max("gap").alias("gap"), F.max("ratio").alias("ratio")
        return parts_df.groupBy(*keys).agg(*agg_exprs, F.count("*").alias("parts_met"))

    ratios_df = table.withColumnRenamed("gap", "ratio")
    duplicates_df = spark.range(copies).selectExpr(
        "0L AS item", "0L AS chain", "0L AS gap"
    )
    parts_df = union_all([table, ratios_df, duplicates_df])
    combined_df = table.withColumns({"ratio": F.col("gap"), "parts_met": F.lit(2)})
    expected_df = rows.distinct().join(combined_df, ["item", "chain"], "left")
    assert rows_of(
        run_distinct_lookup(rows, parts_df, parts_df, 500, combine=combine)
    ) == rows_of(expected_df)
