"""Tests for the nearest-neighbour graph and beam search against brute-force dot products."""

import math
from collections import defaultdict

import numpy as np
import pytest

from shelfwise.llm import queries
from shelfwise.llm.neighbours import NeighbourIndex, BeamSearchConfig
from shelfwise.llm.nn_descent import NNDescentConfig, top_k_per_row
from shelfwise.sources.literals import literal_table
from tests.llm.support import read_sample_rows, with_clashing_columns
from tests.support import rows_of

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def recall(result_df, vectors, query_ids, k):
    """Validate ranks and scores, and return recall@k against an exact search."""
    ids = np.array(sorted(vectors))
    matrix = np.array([vectors[vec_id] for vec_id in ids], np.float32).astype(float)
    by_query, hits = defaultdict(list), 0
    for query_id, *neighbour in rows_of(result_df):
        by_query[query_id].append(neighbour)
    assert sorted(by_query) == sorted(query_ids)
    for query_id, neighbours in by_query.items():
        exact_scores = dict(
            zip(ids.tolist(), (matrix * matrix[ids == query_id]).sum(axis=1))
        )
        del exact_scores[query_id]
        ranks, neighbour_ids, scores = zip(*neighbours)
        assert ranks == tuple(range(1, k + 1))
        assert scores == pytest.approx(
            [exact_scores[vec_id] for vec_id in neighbour_ids], rel=1e-12, abs=1e-12
        )
        assert neighbours == sorted(neighbours, key=lambda row: (-row[2], row[1]))
        hits += len(
            set(neighbour_ids)
            & set(sorted(exact_scores, key=lambda vec_id: -exact_scores[vec_id])[:k])
        )
    return hits / (k * len(by_query))


def test_recall_on_sample_embeddings(spark, sample):
    rows = read_sample_rows(sample, "embeddings")
    vectors = {row["vec_id"]: row["embedding"] for row in rows if row["embedding"]}
    result_df = queries.nearest_neighbours(spark, sample)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert (
        recall(
            result_df, vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
        )
        >= 0.95
    )


def test_narrow_beam_recall_with_varying_norms_and_many_duplicates(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(6_000, 12)) * rng.uniform(0.5, 2, size=(6_000, 1))
    points[::3] = points[0]
    points[1:900:3] = points[1] + rng.normal(size=(300, 12)) / 100
    vectors = dict(enumerate(points.tolist()))
    vectors_df = literal_table(spark, vectors.items(), VECTORS_SCHEMA)

    index = NeighbourIndex.build(vectors_df, NNDescentConfig(degree=12))
    assert index.shape.nodes == 4_001
    result_df = index.search(
        vectors_df.filter("vec_id % 20 = 0"),
        10,
        BeamSearchConfig(beam=40, lane_visits=400),
    )
    measured_recall = recall(result_df, vectors, range(0, 6_000, 20), 10)
    assert measured_recall >= 0.9
    assert index.recall(result_df, 10, sample=300) == pytest.approx(measured_recall)


def test_beam_is_widened_when_recall_is_below_target(spark):
    vectors = dict(
        enumerate(np.random.default_rng(2).normal(size=(2_000, 48)).tolist())
    )
    vectors_df = literal_table(spark, vectors.items(), VECTORS_SCHEMA)
    index = NeighbourIndex.build(vectors_df, NNDescentConfig(degree=8))
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    narrow_config = BeamSearchConfig(beam=32, visits=32)
    assert index.recall(index.search(queries_df, 10, narrow_config), 10) < 0.9

    result_df, measured_recall = index.search_to_recall(
        queries_df, 10, 0.9, narrow_config
    )
    assert measured_recall >= 0.9
    assert recall(result_df, vectors, range(0, 2_000, 20), 10) == pytest.approx(
        measured_recall
    )


def test_ignores_invalid_rows_and_breaks_ties_by_smaller_id(spark):
    rows = [
        (5, [1.0, 0.0]),
        (5, [1.0, 0.0]),
        (3, [1.0, -0.0]),
        (4, [1.0, 7.0]),
        (9, [-2.0]),
    ]
    rows += [(None, [1.0, 1.0]), (1, None), (2, [0.0, 0.0]), (6, [1.0, None]), (10, [])]
    rows += [(7, [math.nan, 1.0]), (8, [math.inf, 1.0])]
    vectors_df = with_clashing_columns(
        literal_table(spark, rows, VECTORS_SCHEMA), "score", "rank"
    )
    result_df = NeighbourIndex.build(vectors_df).search(
        vectors_df.filter("vec_id <> 3 AND vec_id <> 4"), k=20
    )
    assert rows_of(result_df) == [
        (5, 1, 3, 1.0),
        (5, 2, 4, 1.0),
        (5, 3, 9, -2.0),
        (9, 1, 3, -2.0),
        (9, 2, 4, -2.0),
        (9, 3, 5, -2.0),
    ]


def test_empty_index_returns_no_neighbours(spark):
    index = NeighbourIndex.build(literal_table(spark, [], VECTORS_SCHEMA))
    result_df, measured_recall = index.search_to_recall(
        literal_table(spark, [(1, [1.0])], VECTORS_SCHEMA), k=3
    )
    assert result_df.isEmpty() and measured_recall is None


def test_top_k_per_row_keeps_highest_scoring_distinct_nodes():
    rows = np.array([1, 0, 1, 1, 1, 1, 0])
    nodes = np.array([9, 4, 7, 9, 8, 3, 5])
    scores = np.array([-math.inf, -2, 0.5, 0.5, -1, -3, -1], np.float32)
    top_k = [values.tolist() for values in top_k_per_row(rows, nodes, scores, 3)]
    assert top_k == [[0, 0, 1, 1, 1], [5, 4, 7, 9, 8], [-1, -2, 0.5, 0.5, -1]]
