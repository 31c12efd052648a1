"""Tests for the generic DataFrame operators against pure Python reference results."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import dedup, graph, ranking
from shelfwise.operators.combine import null_safe_join
from shelfwise.operators.numbering import add_row_numbers
from shelfwise.operators.profile import find_frequent_values, profile_columns
from shelfwise.sources.literals import literal_table
from tests.brute_force import component_roots, walk_links
from tests.support import sort_rows, rows_of


def test_deduplicate_by_key_keeps_same_whole_row_regardless_of_partitioning(spark):
    rows = [
        ("a", 7, 1, 1),
        ("a", 5, 2, None),
        ("a", 5, None, 3),
        (None, 9, 4, 4),
        (None, 8, 5, 5),
    ]
    df = literal_table(spark, rows * 3, "key string, batch int, `x.y` int, z int")
    results = [
        rows_of(dedup.deduplicate_by_key(df.repartition(n), ["key"], ["batch"]))
        for n in (1, 7)
    ]
    assert results[0] == results[1]
    assert results[0] in ([rows[4], rows[1]], [rows[4], rows[2]])


def test_deduplicate_by_key_aggregates_over_all_duplicates(spark):
    df = literal_table(
        spark, [(1, -(2**63), 2), (1, 6, 3)], "key int, batch long, n long"
    )
    latest = dedup.deduplicate_by_key(
        df, ["key"], [dedup.descending_key("batch")], n=F.sum("n")
    )
    assert rows_of(latest) == [(1, 6, 5)]


def test_earliest_batch_values_ignore_later_batches_even_for_nulls(spark):
    rows = [
        (1, 5, None, -2),
        (1, 5, -3, None),
        (1, 6, 9, 9),
        (2, 5, None, None),
        (2, 6, 1, 1),
    ]
    df = literal_table(spark, rows, "key int, batch long, x int, y int")
    earliest = dedup.get_earliest_batch_values(df, ["key"], "batch", ["x", "y"])
    assert rows_of(earliest) == [(1, 5, -3, -2), (2, 5, None, None)]


def test_null_safe_join_matches_null_keys(spark):
    left = literal_table(spark, [(None, 1), (2, 2)], "key int, x int")
    right = literal_table(spark, [(None, 3)], "key int, y int")
    assert rows_of(null_safe_join(left, right, ["key"], "left")) == [
        (None, 1, 3),
        (2, 2, None),
    ]


def test_row_numbers_follow_code_point_order_across_range_partitions(
    spark, scratch, as_if_large
):
    values = {
        "big": [f"{n:x}" for n in range(20_000)],
        "odd": ["", " ", "B", "a", "ｘ", "📦"],
    }
    rows = [(group, value) for group, members in values.items() for value in members]
    df = literal_table(spark, rows, "name string, value string")
    numbered, row_count = add_row_numbers(df, "name", ["value"], "position", scratch)
    assert row_count == len(rows)
    assert len(numbered.inputFiles()) > 4
    assert rows_of(numbered) == sort_rows(
        (group, value, position)
        for group, members in values.items()
        for position, value in enumerate(sorted(members), 1)
    )


@pytest.mark.parametrize("large_above", [0, 50, 1000])
def test_fill_quotas_selects_same_rows_with_and_without_banding(spark, large_above):
    groups = {1: (300, 123), 2: (10, 3), 3: (60, 0), 4: (70, 99)}
    rows = [
        (g, size, quota, 3 * n)
        for g, (size, quota) in groups.items()
        for n in range(size)
    ]
    selected = ranking.fill_quotas(
        literal_table(spark, rows, "g int, size int, quota int, x int").repartition(5),
        ["g"],
        ["x"],
        "quota",
        is_large=F.col("size") > large_above,
        band=F.floor(F.col("x") / 20),
    )
    assert rows_of(selected) == [row for row in rows if row[3] < 3 * row[2]]


def test_rank_by_fraction_ranks_ties_equally_and_leaves_gaps(spark):
    rng = random.Random(1)
    rows = [
        (n % 2, n, rng.choice([0.0, 1.0, 0.5, rng.random() / 500])) for n in range(300)
    ]
    df = literal_table(spark, rows, "g int, n int, rate double")
    assert rows_of(ranking.rank_by_fraction(df, ["g"], "rate", "rank")) == sort_rows(
        (
            g,
            n,
            rate,
            1
            + sum(
                other_g == g and other_rate > rate for other_g, _, other_rate in rows
            ),
        )
        for g, n, rate in rows
    )


def test_follow_links_handles_chains_cycles_and_high_fan_in(spark, scratch):
    links = {n: n + 1 for n in range(70)}
    links |= {100: 101, 101: 102, 102: 100, 99: 100, 110: 110, 120: 121, 121: 120}
    links |= {n: 35 for n in range(200, 400)}
    paths = graph.follow_links(
        literal_table(spark, links.items(), "node int, target int"), scratch
    )
    actual = {
        node: (end, hops) if terminates else None
        for node, end, hops, terminates in paths.collect()
    }
    assert actual == {node: walk_links(links, node) for node in links}


@pytest.mark.parametrize("seed", [1, 2])
def test_connected_components_of_shuffled_paths_and_random_edges(spark, scratch, seed):
    rng = random.Random(seed)
    path = rng.sample(range(100), 100)
    edges = list(zip(path, path[1:])) + [(7, 7), (999, 999), (None, 3)]
    edges += [(rng.randrange(100, 400), rng.randrange(100, 400)) for _ in range(200)]
    edges_df = literal_table(spark, edges * 2, "node int, other int")
    roots = component_roots(edge for edge in edges if None not in edge)
    expected = [(node, root) for node, root in sorted(roots.items()) if node != root]
    assert rows_of(graph.connected_components(edges_df, scratch)) == expected


def test_graph_operators_handle_empty_input(spark, scratch):
    assert graph.follow_links(
        literal_table(spark, [], "node int, target int"), scratch
    ).isEmpty()
    empty_edges = literal_table(spark, [], "node int, other int")
    assert graph.connected_components(empty_edges, scratch).isEmpty()


def test_profile_columns_handles_numeric_string_and_boolean_types(spark):
    rows = [(-1, "0", False), (0, "x", True), (2, None, False), (None, None, None)]
    df = literal_table(spark, rows, "`a.b` int, s string, f boolean")
    assert rows_of(profile_columns(df)) == [
        ("a.b", "int", 0.75, 0.25, 0.25, 0.25),
        ("f", "boolean", 0.75, None, None, 0.5),
        ("s", "string", 0.5, None, None, 0.0),
    ]
    assert rows_of(profile_columns(df.limit(0)), "non_null_frac") == [(None,)] * 3


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    values = [f"rare {n}" for n in range(60_000)]
    values += [""] * 2000 + ["hot"] * 30_000 + ["nearly"] * 950 + [None] * 7050
    random.Random(1).shuffle(values)
    df = literal_table(spark, zip(values), "code string").repartition(4)
    estimates = {
        row.column_value: row.row_estimate for row in find_frequent_values(df).collect()
    }
    assert estimates.keys() == {"", "hot"}
    assert all(
        abs(estimates[value] - Counter(values)[value]) <= 75 for value in estimates
    )
