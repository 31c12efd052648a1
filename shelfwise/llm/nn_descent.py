"""Building a nearest-neighbour graph by NN-descent (Dong, Charikar and Li, 2011).

A neighbour of a neighbour is likely to be a neighbour. Each round therefore uses a join to collect
every node's *neighbourhood*: the node itself (the ``hub``), its neighbours, and some of its reverse
neighbours. The members of a neighbourhood are compared pairwise, and every node keeps the best
candidates found so far.

Nodes are numbered from 0 and partitioned into blocks. A vector is shuffled once per block that
needs it, not once per neighbourhood, and no task holds more than one block's neighbourhoods.
"""

import math
import random
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.arrays import (
    flatten_bytes,
    flatten_lists,
    build_list_array,
    offsets_to_parent_indices,
    find_run_offsets,
)
from shelfwise.operators.ranking import top_n_per_group
from shelfwise.sources.scratch import Scratch

# Each ``owner``, a node or a query, has its best ``nodes`` so far and their ``scores``, best first.
# ``fresh`` lists the nodes to expand next, and ``seen`` flags those that have ever been fresh.
NEIGHBOUR_LISTS_SCHEMA = (
    "owner long, vector binary, nodes array<long>, scores array<float>, seen array<boolean>, "
    "fresh array<long>"
)
CANDIDATES_SCHEMA = "owner long, nodes array<long>, scores array<float>"

_NEIGHBOURHOODS_PER_BATCH = 128


@dataclass(frozen=True)
class NNDescentConfig:
    """NN-descent settings.

    Each node keeps ``degree`` neighbours, and gets up to ``proposals`` candidates per neighbourhood.

    Building stops once a round replaces at most a ``min_change`` fraction of all neighbours. The
    vectors of a block's neighbourhoods take at most ``block_bytes``.
    """

    degree: int = 32
    proposals: int = 6
    min_change: float = 0.15
    max_rounds: int = 12
    block_bytes: int = 80 << 20
    seed: int = 1


@dataclass(frozen=True)
class IndexShape:
    """The number of nodes, vector dimensions and blocks in an index."""

    nodes: int
    dimensions: int
    blocks: int

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        num_nodes: int,
        dimensions: int,
        config: NNDescentConfig,
    ) -> Self:
        """Create a shape with enough blocks to respect ``block_bytes``, and at least two per core."""
        neighbourhood_bytes = (2 * config.degree + 2) * 4 * max(dimensions, 64)
        min_blocks = math.ceil(num_nodes * neighbourhood_bytes / config.block_bytes)
        return cls(
            num_nodes,
            dimensions,
            max(min_blocks, 2 * spark.sparkContext.defaultParallelism),
        )

    def matrix(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        return flatten_bytes(vectors)[1].view(np.float32).reshape(-1, self.dimensions)


class NeighbourhoodBlock:
    """One block of ``build_neighbourhoods`` output, as NumPy arrays.

    Row ``hub // blocks`` of ``seats`` lists a hub's members. Each entry is the member's index into
    ``nodes`` and ``vectors``, or -1 for padding.
    """

    def __init__(self, members: pa.Table, shape: IndexShape):
        self.nodes = members["member"].to_numpy()
        self.vectors = shape.matrix(members["vector"])
        offsets, hubs = flatten_lists(members["hubs"])
        member_idx = offsets_to_parent_indices(offsets)
        hub_idx = hubs // shape.blocks
        order = np.argsort(hub_idx * shape.nodes + self.nodes[member_idx])
        positions = _positions_within_runs(hub_idx[order])
        self.seats = np.full((hub_idx.max() + 1, positions.max() + 1), -1)
        self.seats[hub_idx[order], positions] = member_idx[order]


def build_graph(
    nodes: DataFrame, shape: IndexShape, config: NNDescentConfig, scratch: Scratch
) -> DataFrame:
    """Build the neighbour lists of ``nodes``, in ``NEIGHBOUR_LISTS_SCHEMA``.

    Each input row has a ``node`` id and a packed ``vector``.
    """
    degree = max(min(config.degree, shape.nodes - 1), 0)
    # Node ids are unrelated to similarity, so fixed strides give a random graph of uniform in-degree.
    strides = random.Random(config.seed).sample(range(1, shape.nodes), degree)
    initial_neighbours = F.transform(
        F.lit(strides).cast("array<long>"),
        lambda stride: (F.col("node") + stride) % shape.nodes,
    )
    graph = nodes.select(
        F.col("node").alias("owner"),
        "vector",
        initial_neighbours.alias("nodes"),
        F.array_repeat(F.lit(-math.inf).cast("float"), degree).alias("scores"),
        F.array_repeat(F.lit(False), degree).alias("seen"),
    )

    def generate_candidates(members: pa.Table) -> pa.Table:
        return _local_join(members, shape, config)

    for iteration in range(config.max_rounds):
        random_order = F.xxhash64("hub", "member", F.lit(config.seed + iteration))
        neighbourhoods = build_neighbourhoods(graph, shape, config.degree, random_order)
        candidates = neighbourhoods.groupBy("block").applyInArrow(
            generate_candidates, CANDIDATES_SCHEMA
        )
        graph = merge_neighbour_lists(
            graph, candidates, shape, shape.blocks, degree, degree
        )
        graph, num_changed = materialize_and_count_fresh(graph, scratch)
        if num_changed <= config.min_change * degree * shape.nodes:
            break
    return graph


def build_neighbourhoods(
    graph: DataFrame, shape: IndexShape, max_reverse_edges: int, order_by: Column
) -> DataFrame:
    """Return one row per ``block`` and neighbourhood ``member``, with its ``vector`` and ``hubs``.

    Each hub keeps only its first ``max_reverse_edges`` reverse neighbours by ``order_by``, which
    bounds the neighbourhood size of nodes with a high in-degree. The next node by id is included
    too, which makes the graph strongly connected. ``floor`` is the member's lowest neighbour score.
    """
    owner = F.col("owner")
    edges = graph.select("owner", F.inline(F.arrays_zip("nodes", "scores")))
    reverse_edges = edges.toDF("member", "hub", "score")
    reverse_edges = top_n_per_group(
        reverse_edges, ["hub"], [order_by, "member"], max_reverse_edges, "rank"
    )
    forward_members = F.concat(
        "nodes", F.array(owner, (owner + 1) % max(shape.nodes, 1))
    )
    forward_edges = graph.select(
        owner.alias("hub"), F.explode(forward_members).alias("member")
    )
    members = graph.select(
        owner.alias("member"), "vector", F.array_min("scores").alias("floor")
    )
    return (
        forward_edges.union(reverse_edges.select("hub", "member"))
        .groupBy((F.col("hub") % shape.blocks).alias("block"), "member")
        .agg(F.array_distinct(F.collect_list("hub")).alias("hubs"))
        .join(members, "member")
    )


def merge_neighbour_lists(
    neighbour_lists: DataFrame,
    candidates: DataFrame,
    shape: IndexShape,
    num_groups: int,
    k: int,
    max_fresh: int,
) -> DataFrame:
    """Keep each owner's top ``k`` nodes, and mark the best ``max_fresh`` unseen ones as fresh."""

    def merge_group(current: pa.Table, incoming: pa.Table) -> pa.Table:
        current = current.sort_by("owner")
        owners = current["owner"].to_numpy()
        existing = current.select(incoming.column_names).cast(incoming.schema)
        combined = pa.concat_tables([existing, incoming])
        offsets, nodes = flatten_lists(combined["nodes"])
        rows = np.searchsorted(owners, combined["owner"].to_numpy())[
            offsets_to_parent_indices(offsets)
        ]
        seen_idx = np.flatnonzero(flatten_lists(current["seen"])[1])
        seen_keys = rows[seen_idx] * shape.nodes + nodes[seen_idx]

        rows, nodes, scores = top_k_per_row(
            rows, nodes, flatten_lists(combined["scores"])[1], k
        )
        seen = np.isin(rows * shape.nodes + nodes, seen_keys, assume_unique=True)
        fresh_idx = np.flatnonzero(~seen)
        fresh_idx = fresh_idx[_positions_within_runs(rows[fresh_idx]) < max_fresh]
        seen[fresh_idx] = True
        offsets = np.searchsorted(rows, np.arange(len(owners) + 1))
        return pa.table(
            {
                "owner": owners,
                "vector": current["vector"],
                "nodes": build_list_array(offsets, nodes),
                "scores": build_list_array(offsets, scores),
                "seen": build_list_array(offsets, seen),
                "fresh": build_list_array(
                    np.searchsorted(fresh_idx, offsets), nodes[fresh_idx]
                ),
            }
        )

    def bucket_by_owner(df: DataFrame, *cols: str) -> GroupedData:
        return df.select(*cols, (F.col("owner") % num_groups).alias("group")).groupBy(
            "group"
        )

    common_cols = "owner", "nodes", "scores"
    cogrouped = bucket_by_owner(
        neighbour_lists, *common_cols, "vector", "seen"
    ).cogroup(bucket_by_owner(candidates, *common_cols))
    return cogrouped.applyInArrow(merge_group, NEIGHBOUR_LISTS_SCHEMA)


def materialize_and_count_fresh(
    neighbour_lists: DataFrame, scratch: Scratch
) -> tuple[DataFrame, int]:
    """Materialize the neighbour lists, and count their fresh nodes."""
    materialized, [num_fresh] = scratch.keep_measuring(
        neighbour_lists, F.sum(F.size("fresh"))
    )
    return materialized, num_fresh or 0


def top_k_per_row(
    rows: np.ndarray, nodes: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's top ``k`` distinct nodes, sorted by row, descending score and node."""
    if not len(rows):
        return rows, nodes, scores
    pair_keys = rows * (nodes.max() + 1) + nodes
    order = np.argsort(pair_keys)
    run_starts = find_run_offsets(pair_keys[order])[:-1]
    scores = np.maximum.reduceat(scores[order], run_starts)
    rows = rows[order[run_starts]]
    nodes = nodes[order[run_starts]]

    # Reinterpreted as integers, positive floats keep their order and negative ones reverse it.
    bits = scores.view(np.int32).astype(np.int64)
    order = np.argsort(
        (rows << 32) - np.where(bits < 0, bits ^ 0x7FFFFFFF, bits), kind="stable"
    )
    order = order[_positions_within_runs(rows) < k]
    return rows[order], nodes[order], scores[order]


def build_candidate_table(
    owners: np.ndarray, candidates: list[tuple], k: int
) -> pa.Table:
    """Build a ``CANDIDATES_SCHEMA`` table with each owner's top ``k`` candidates.

    ``candidates`` holds batches of ``(rows, nodes, scores)``, where a row is an index into ``owners``.
    """
    rows, nodes, scores = top_k_per_row(*map(np.concatenate, zip(*candidates)), k)
    offsets = find_run_offsets(rows)
    list_columns = {
        "nodes": build_list_array(offsets, nodes),
        "scores": build_list_array(offsets, scores),
    }
    return pa.table({"owner": owners[rows[offsets[:-1]]], **list_columns})


def _local_join(
    members: pa.Table, shape: IndexShape, config: NNDescentConfig
) -> pa.Table:
    """Return each member's nearest candidates per neighbourhood that outscore its worst neighbour."""
    block = NeighbourhoodBlock(members, shape)
    min_scores = members["floor"].fill_null(-math.inf).to_numpy()
    width, candidates = block.seats.shape[1], []
    for start in range(0, len(block.seats), _NEIGHBOURHOODS_PER_BATCH):
        member_idx = block.seats[start : start + _NEIGHBOURHOODS_PER_BATCH]
        vectors = block.vectors[member_idx]
        scores = vectors @ vectors.transpose(0, 2, 1).copy()
        scores += np.where(member_idx < 0, -np.inf, 0).astype(np.float32)[:, None, :]
        scores[:, np.arange(width), np.arange(width)] = -np.inf

        thresholds = np.sort(scores)[:, :, max(width - 1 - config.proposals, 0)]
        thresholds = np.where(
            member_idx < 0, np.inf, np.maximum(thresholds, min_scores[member_idx])
        )
        selected = np.flatnonzero(scores > thresholds[:, :, None])
        neighbour_idx = member_idx[selected // width**2, selected % width]
        candidates.append(
            (
                member_idx.flat[selected // width],
                block.nodes[neighbour_idx],
                scores.flat[selected],
            )
        )
    return build_candidate_table(block.nodes, candidates, config.degree)


def _positions_within_runs(keys: np.ndarray) -> np.ndarray:
    """Return each item's position within its run of equal keys."""
    offsets = find_run_offsets(keys)
    return np.arange(len(keys)) - np.repeat(offsets[:-1], np.diff(offsets))
