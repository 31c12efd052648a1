"""Approximate maximum inner product search, by beam search on a nearest-neighbour graph.

Each query keeps a *beam* of the best nodes found so far. In every hop it visits the best unvisited
nodes and scores their neighbourhoods, until none remain. All queries advance together: visits are
shuffled to the blocks that hold those neighbourhoods and the scores are shuffled back, while the
cached index stays in place. A query scores only a small fraction of a large index.

The search uses single precision. The top candidates are then rescored on the original vectors.
"""

import itertools
import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F

from shelfwise.llm.arrays import (
    build_binary_array,
    flatten_lists,
    offsets_to_parent_indices,
)
from shelfwise.llm.columns import column, array_sum
from shelfwise.llm.nn_descent import (
    CANDIDATES_SCHEMA,
    NeighbourhoodBlock,
    NNDescentConfig,
    IndexShape,
    build_graph,
    build_neighbourhoods,
    materialize_and_count_fresh,
    merge_neighbour_lists,
    build_candidate_table,
)
from shelfwise.operators.combine import union_all
from shelfwise.operators.numbering import add_row_numbers
from shelfwise.operators.ranking import top_n_per_group
from shelfwise.sources.scratch import Scratch

_VISITS_PER_BATCH = 64

# A hop with at most this many visits prunes the unvisited neighbourhoods with an IN filter.
_SMALL_VISIT_COUNT = 5_000


@dataclass(frozen=True)
class BeamSearchConfig:
    """Beam search settings.

    A wider ``beam`` raises recall. More ``visits`` per hop mean fewer hops but more work.

    A search starts at ``entries`` random nodes. A hot block, with more than ``lane_visits`` visits
    in one hop, is salted and replicated across as many tasks as needed.
    """

    beam: int = 256
    visits: int = 96
    entries: int = 4
    lane_visits: int = 50_000


@dataclass(frozen=True)
class NeighbourIndex:
    """Vectors and their nearest-neighbour graph, materialized in shared scratch storage.

    A row is excluded if its id is null, or its vector is null, zero or has a null or non-finite
    component. Duplicate ids keep their minimum vector. Shorter vectors are treated as zero-padded.
    Identical vectors share one node, so duplicates do not grow the graph.
    """

    rows: DataFrame
    nodes: DataFrame
    circles: DataFrame
    shape: IndexShape

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        config: NNDescentConfig = NNDescentConfig(),
        vector_col: str = "embedding",
        id_col: str = "vec_id",
    ) -> Self:
        spark = vectors.sparkSession
        scratch = Scratch(vectors.sparkSession)
        rows = scratch.keep(_filter_valid_vectors(vectors, vector_col, id_col))
        nodes, num_nodes = _number_distinct_vectors(rows, "node", scratch)
        dimensions, max_abs = nodes.agg(
            F.max(F.size("exact")), F.max(_max_abs_component())
        ).first()
        shape = IndexShape.of(spark, num_nodes, dimensions or 1, config)
        nodes = scratch.keep(
            nodes.withColumn("vector", _pack_vector(F.lit(max_abs or 1.0), shape))
        )

        with Scratch(spark) as graph_scratch:
            graph = build_graph(nodes, shape, config, graph_scratch)
            neighbourhoods = build_neighbourhoods(
                graph, shape, config.degree, F.desc("score")
            ).drop("floor")
            return cls(rows, nodes, scratch.keep(neighbourhoods), shape)

    def search(
        self,
        queries: DataFrame,
        k: int,
        config: BeamSearchConfig = BeamSearchConfig(),
        vector_col: str = "embedding",
        id_col: str = "vec_id",
        skip_own_id: bool = True,
    ) -> DataFrame:
        """Return each query's ``k`` approximate nearest neighbours, or all rows if there are fewer.

        The result has ``query_id``, a 1-based ``rank``, ``vec_id``, and the double-precision inner
        product as ``score``. Ties go to the smaller id. Queries are filtered and deduplicated by
        the same rules as indexed rows.
        """
        scratch = Scratch(queries.sparkSession)
        valid_queries = scratch.keep(_filter_valid_vectors(queries, vector_col, id_col))
        distinct_queries, _ = _number_distinct_vectors(valid_queries, "owner", scratch)
        # Over-fetch by a factor of two so that single-precision rounding does not decide near ties.
        num_candidates = 2 * (k + 1)
        beams = self._walk(
            distinct_queries, max(config.beam, num_candidates), config, scratch
        )

        products = F.zip_with(
            "asked", "exact", lambda x, y: F.coalesce(x * y, F.lit(0.0))
        )
        smallest_ids = top_n_per_group(
            self.rows, ["exact"], ["id"], k + 1, "copy"
        ).groupBy("exact")
        nodes_with_ids = self.nodes.join(
            smallest_ids.agg(F.collect_list("id").alias("ids")), "exact"
        )
        candidates = (
            beams.join(distinct_queries, "owner")
            .join(valid_queries, "exact")
            .select(
                F.col("id").alias("query_id"),
                F.col("exact").alias("asked"),
                F.explode(F.slice("nodes", 1, num_candidates)).alias("node"),
            )
            .join(nodes_with_ids, "node")
            .select("query_id", "ids", array_sum(products, "double").alias("score"))
            .withColumn("vec_id", F.explode("ids"))
        )
        if skip_own_id:
            candidates = candidates.where(F.col("vec_id") != F.col("query_id"))
        nearest = top_n_per_group(
            candidates, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
        )
        return nearest.select("query_id", "rank", "vec_id", "score")

    def search_to_recall(
        self,
        queries: DataFrame,
        k: int,
        target_recall: float = 0.92,
        config: BeamSearchConfig = BeamSearchConfig(),
        vector_col: str = "embedding",
        id_col: str = "vec_id",
    ) -> tuple[DataFrame, float | None]:
        """Run ``search`` for indexed rows, doubling the beam until recall reaches ``target_recall``.

        The required beam width grows with the index, and depends on how its vectors cluster. A beam
        as wide as the index reaches every node, so doubling stops there. Returns the results and
        the last measured recall.
        """
        scratch = Scratch(queries.sparkSession)
        while True:
            results = scratch.keep(self.search(queries, k, config, vector_col, id_col))
            measured_recall = self.recall(results, k)
            if (
                measured_recall is None
                or measured_recall >= target_recall
                or config.beam >= self.shape.nodes
            ):
                return results, measured_recall
            scratch.discard(results)
            config = replace(config, beam=2 * config.beam, visits=2 * config.visits)

    def recall(self, results: DataFrame, k: int, sample: int = 200) -> float | None:
        """Estimate recall@k of ``search`` results for indexed rows, excluding self-matches.

        At most ``sample`` queries, selected by hash, are scored against every row by brute force.
        Returns None if there are no queries.
        """
        sampled_queries = self.rows.join(
            results.select(F.col("query_id").alias("id")), "id", "semi"
        )
        sampled_queries = (
            sampled_queries.orderBy(F.xxhash64("id")).limit(sample).toArrow()
        )
        if not len(sampled_queries):
            return None
        dimensions = self.shape.dimensions
        query_ids = sampled_queries["id"].combine_chunks()
        query_vectors = _pad_vectors(sampled_queries["exact"], dimensions)

        def top_k_per_batch(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                batch = batch.sort_by("id")
                scores = np.einsum(
                    "qd,rd->qr", query_vectors, _pad_vectors(batch["exact"], dimensions)
                )
                top_idx = np.argsort(-scores, kind="stable")[:, : k + 1]
                query_idx = np.indices(top_idx.shape)[0].ravel()
                row_idx = top_idx.ravel()
                columns = [
                    query_ids.take(query_idx),
                    batch["id"].take(row_idx),
                    scores[query_idx, row_idx],
                ]
                yield pa.record_batch(columns, ["query_id", "vec_id", "score"])

        exact_scores = self.rows.mapInArrow(
            top_k_per_batch, results.drop("rank").schema
        )
        non_self_scores = exact_scores.where(F.col("vec_id") != F.col("query_id"))
        ground_truth = top_n_per_group(
            non_self_scores, ["query_id"], [F.desc("score"), "vec_id"], k, "true_rank"
        )
        joined = ground_truth.join(results, ["query_id", "vec_id"], "left")
        return joined.agg(F.try_divide(F.count("rank"), F.count("*"))).first()[0]

    def _walk(
        self,
        queries: DataFrame,
        beam_width: int,
        config: BeamSearchConfig,
        scratch: Scratch,
    ) -> DataFrame:
        """Run beam search and return the final beams. An indexed query also starts at its own node."""
        shape, has_fresh = self.shape, F.size("fresh") > 0
        seeds = range(config.entries if shape.nodes else 0)
        entry_nodes = [
            F.pmod(F.xxhash64("owner", F.lit(seed)), F.lit(shape.nodes))
            for seed in seeds
        ]
        beams, num_pending = materialize_and_count_fresh(
            queries.join(self.nodes.select("exact", "node"), "exact", "left").select(
                "owner",
                _pack_vector(_max_abs_component(), shape).alias("vector"),
                F.array().cast("array<long>").alias("nodes"),
                F.array().cast("array<float>").alias("scores"),
                F.array().cast("array<boolean>").alias("seen"),
                F.array_distinct(F.array_compact(F.array("node", *entry_nodes))).alias(
                    "fresh"
                ),
            ),
            scratch,
        )
        parallelism = queries.sparkSession.sparkContext.defaultParallelism
        min_score = F.coalesce(
            F.get("scores", beam_width - 1), F.lit(-math.inf).cast("float")
        )

        def score_block(members: pa.Table, visits: pa.Table) -> pa.Table:
            return _score_neighbourhoods(members, visits, shape, beam_width)

        beams_by_hop = [beams]
        with _cache_by_block(self.circles) as neighbourhoods:
            while num_pending:
                active_beams = beams.where(has_fresh)
                visits = active_beams.select(
                    "owner",
                    "vector",
                    min_score.alias("floor"),
                    F.explode("fresh").alias("hub"),
                ).withColumn("block", F.col("hub") % shape.blocks)
                candidates = _cogroup_visits(
                    neighbourhoods, visits, num_pending, config
                ).applyInArrow(score_block, CANDIDATES_SCHEMA)
                num_groups = max(
                    math.ceil(num_pending / config.lane_visits), parallelism
                )
                merged = merge_neighbour_lists(
                    active_beams,
                    candidates,
                    shape,
                    num_groups,
                    beam_width,
                    config.visits,
                )
                beams, num_pending = materialize_and_count_fresh(merged, scratch)
                beams_by_hop.append(beams)
        return union_all(beams_by_hop).where(~has_fresh)


@contextmanager
def _cache_by_block(circles: DataFrame) -> Iterator[DataFrame]:
    """Cache the neighbourhoods partitioned by block, so the index is shuffled once for all hops.

    Partitions lost with an executor are recomputed from the stored table.
    """
    cached = circles.repartition("block").sortWithinPartitions("block").persist()
    try:
        cached.count()
        yield cached
    finally:
        cached.unpersist()


def _cogroup_visits(
    circles: DataFrame, visits: DataFrame, num_visits: int, config: BeamSearchConfig
) -> PandasCogroupedOps:
    """Cogroup neighbourhoods and visits by block, salting hot blocks with a ``lane`` column."""
    hot_blocks = []
    if num_visits > config.lane_visits:
        salt_counts = visits.groupBy("block").agg(
            F.ceil(F.count("*") / config.lane_visits).alias("lanes")
        )
        hot_blocks = salt_counts.where(F.col("lanes") > 1).collect()
    elif num_visits <= _SMALL_VISIT_COUNT:
        hub_literals = ", ".join(
            {f"{row.hub}L" for row in visits.select("hub").collect()}
        )
        visited_hubs = F.expr(f"filter(hubs, hub -> hub IN ({hub_literals}))")
        circles = circles.withColumn("hubs", visited_hubs).where(F.size("hubs") > 0)
    if not hot_blocks:
        return circles.groupBy("block").cogroup(visits.groupBy("block"))

    salts_by_block = F.create_map(
        *map(F.lit, itertools.chain.from_iterable(hot_blocks))
    )
    num_salts = F.coalesce(
        F.try_element_at(salts_by_block, F.col("block")), F.lit(1)
    ).cast("long")
    circles = circles.withColumn("lane", F.explode(F.sequence(F.lit(0), num_salts - 1)))
    visits = visits.withColumn("lane", F.pmod(F.xxhash64("owner"), num_salts))
    return circles.groupBy("block", "lane").cogroup(visits.groupBy("block", "lane"))


def _filter_valid_vectors(
    vectors: DataFrame, vector_col: str, id_col: str
) -> DataFrame:
    """Return the ``id`` and ``exact`` vector of the valid rows, deduplicated by id."""
    # Adding zero normalizes -0.0 to 0.0.
    exact = F.transform(column(vector_col), lambda x: x.cast("double") + 0.0)
    rows = vectors.select(column(id_col).alias("id"), exact.alias("exact"))
    is_finite = F.forall("exact", lambda x: F.abs(x) < math.inf)
    rows = rows.where(
        F.col("id").isNotNull() & is_finite & F.exists("exact", lambda x: x != 0)
    )
    return rows.groupBy("id").agg(F.min("exact").alias("exact"))


def _number_distinct_vectors(
    rows: DataFrame, output_col: str, scratch: Scratch
) -> tuple[DataFrame, int]:
    """Return the distinct vectors, numbered from 0 in hash order, and their count."""
    hashed = rows.select(
        "exact", F.lit(0).alias("all"), F.xxhash64("exact").alias("hash")
    )
    numbered, count = add_row_numbers(
        hashed.distinct(), "all", ["hash"], output_col, scratch
    )
    return numbered.select("exact", (F.col(output_col) - 1).alias(output_col)), count


def _max_abs_component() -> Column:
    return F.greatest(F.array_max("exact"), -F.array_min("exact"))


def _pack_vector(scale: Column, shape: IndexShape) -> Column:
    """Encode ``exact`` as float32 bytes, divided by ``scale`` so that no product overflows."""

    @F.arrow_udf("binary")
    def pack(vectors: pa.Array, scales: pa.Array) -> pa.Array:
        scaled = _pad_vectors(vectors, shape.dimensions) / scales.to_numpy()[:, None]
        matrix = scaled.astype(np.float32)
        return build_binary_array(
            np.arange(len(vectors) + 1) * 4 * shape.dimensions, matrix
        )

    return pack("exact", scale)


def _pad_vectors(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Zero-pad or truncate vectors into a matrix with ``dimensions`` columns.

    Truncation is safe because extra components would only be multiplied by zeros in the index.
    """
    offsets, values = flatten_lists(vectors)
    row_idx = offsets_to_parent_indices(offsets)
    col_idx = np.arange(len(values)) - offsets[row_idx]
    matrix = np.zeros((len(vectors), dimensions))
    in_bounds = col_idx < dimensions
    matrix[row_idx[in_bounds], col_idx[in_bounds]] = values[in_bounds]
    return matrix


def _score_neighbourhoods(
    members: pa.Table, visits: pa.Table, shape: IndexShape, beam_width: int
) -> pa.Table:
    owners, owner_idx = np.unique(visits["owner"].to_numpy(), return_inverse=True)
    candidates = [(owner_idx[:0], owners[:0], np.zeros(0, np.float32))]
    if len(visits):
        block = NeighbourhoodBlock(members, shape)
        query_vectors = shape.matrix(visits["vector"])
        hub_idx = visits["hub"].to_numpy() // shape.blocks
        min_scores = visits["floor"].to_numpy()
    for start in range(0, len(visits), _VISITS_PER_BATCH):
        batch = slice(start, start + _VISITS_PER_BATCH)
        member_idx = block.seats[hub_idx[batch]]
        scores = (
            block.vectors.take(member_idx, axis=0) @ query_vectors[batch, :, None]
        )[:, :, 0]
        selected = np.nonzero((scores > min_scores[batch, None]) & (member_idx >= 0))
        candidates.append(
            (
                owner_idx[batch][selected[0]],
                block.nodes[member_idx[selected]],
                scores[selected],
            )
        )
    return build_candidate_table(owners, candidates, beam_width)
