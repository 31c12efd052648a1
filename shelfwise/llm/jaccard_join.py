"""Near-duplicate detection using a Jaccard similarity self-join on word shingles.

Candidate pairs are never materialised as rows. Texts with identical shingle sets collapse into one
*node*. Nodes that share an LSH band with another node are grouped into small *blocks* of likely
matches, and each pair of blocks with a band in common forms a *tile*. Every candidate pair belongs
to exactly one tile, where it is pruned and verified (see ``minhash``). A tile emits only each
node's link count and local connected component.

Any number of exact duplicates therefore costs one node, and a large cluster of near duplicates is
spread over many bounded tiles. Counting the links in such a cluster still takes time proportional
to its number of pairs. Every table here grows with the corpus, so none is broadcast.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.text import with_pushdown_barrier
from shelfwise.llm.arrays import limit_batch_sizes, build_list_array, find_run_offsets
from shelfwise.llm.bloom import might_contain
from shelfwise.llm.columns import (
    column,
    restore_input_columns,
    nest_input_columns,
    text_or_empty,
)
from shelfwise.llm.minhash import SimilarityConfig, Sketches
from shelfwise.operators.combine import force_shuffle_join, look_up
from shelfwise.operators.graph import connected_components
from shelfwise.sources.scratch import Scratch

# Target nodes and shingles per block. A block gets fewer nodes if needed to meet the shingle limit.
BLOCK_NODES, BLOCK_SHINGLES = 128, 1_000_000


def cluster_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``n_links`` and ``class_size`` for each input row.

    Two rows are linked if their similarity meets the threshold. ``n_links`` counts a row's links,
    including exact duplicates. Each cluster is a connected component, and its ``class_id`` is its
    minimum document id.

    Words are compared without normalisation. Null texts and texts without words are exact
    duplicates of each other, as are repeated rows. ``class_id`` is null only if every id in the
    cluster is null. Other columns are not read, and empty input gives empty output.
    """
    sketches, nodes = _build_clusters(docs, config, text, doc_id)
    return look_up(
        force_shuffle_join(sketches.select("id", "digest")), nodes, ["digest"], "inner"
    ).select(
        F.col("id").alias("doc_id"),
        F.col("leader.id").alias("class_id"),
        "n_links",
        "class_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Keep exactly one row with the minimum id per cluster, leaving its columns unchanged.

    Most rows are in singleton clusters and pass through without a shuffle.
    """
    sketches, nodes = _build_clusters(docs, config, text, doc_id)
    duplicate_nodes = nodes.filter(F.col("class_size") > 1).select("digest", "leader")
    keep_flags, count = Scratch(docs.sparkSession).keep_counting(
        look_up(
            force_shuffle_join(sketches.select("key", "digest")),
            duplicate_nodes,
            ["digest"],
            "inner",
        )
        .select("key", (F.col("key") == F.col("leader.key")).alias("stays"))
        .distinct()
    )
    rows = nest_input_columns(docs, key=_row_key(doc_id, text))
    is_candidate = might_contain(keep_flags.select("key"), count, F.col("key"))
    flagged = (
        rows.filter(is_candidate)
        .dropDuplicates(["key"])
        .join(force_shuffle_join(keep_flags), "key", "left")
    )
    retained = flagged.filter("stays IS NOT FALSE").select(*rows.columns)
    return restore_input_columns(rows.filter(~is_candidate).union(retained))


def _row_key(doc_id: str, text: str) -> Column:
    """Hash the id and text into a key that distinguishes rows with null or duplicate ids."""
    encoded_id = F.coalesce(F.hex(column(doc_id).cast("string")), F.lit("null"))
    return with_pushdown_barrier(
        F.unhex(F.md5(F.concat(encoded_id, F.lit(" "), text_or_empty(text))))
    )


def _build_clusters(
    docs: DataFrame, config: SimilarityConfig, text: str, doc_id: str
) -> tuple[DataFrame, DataFrame]:
    """Return per-row sketches, and each digest's ``first`` row, cluster ``leader`` and counts."""
    limit_batch_sizes(docs.sparkSession)
    scratch = Scratch(docs.sparkSession)
    texts = docs.select(
        column(doc_id).alias("id"),
        _row_key(doc_id, text).alias("key"),
        text_or_empty(text).alias("text"),
    )
    sketches = scratch.keep(_compute_sketches(texts, config))

    sort_key = F.struct(F.col("id").isNull().alias("unnamed"), "id", "key").alias(
        "first"
    )
    nodes = scratch.keep(
        sketches.groupBy("digest")
        .agg(
            F.min(F.struct(sort_key, "size", "bands")).alias("any"),
            F.count("*").alias("copies"),
        )
        .select(
            F.monotonically_increasing_id().alias("node"), "digest", "copies", "any.*"
        )
    )
    with Scratch(docs.sparkSession) as temp_scratch:
        linked = scratch.keep(_find_linked_nodes(texts, nodes, config, temp_scratch))
    clusters = linked.groupBy("root").agg(
        F.min("first").alias("leader"), F.sum("copies").alias("class_size")
    )
    linked = look_up(
        force_shuffle_join(linked.select("digest", "links", "root")),
        clusters,
        ["root"],
        "inner",
    )
    return sketches, nodes.join(force_shuffle_join(linked), "digest", "left").select(
        "digest",
        "first",
        F.coalesce("leader", "first").alias("leader"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("class_size", "copies").alias("class_size"),
    )


def _find_linked_nodes(
    texts: DataFrame, nodes: DataFrame, config: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Return the nodes with near duplicates, with their ``links`` count and cluster ``root``."""
    assignments, count = scratch.keep_counting(_assign_tiles(nodes, scratch))
    candidates = texts.filter(
        might_contain(assignments.select("key"), count, F.col("key"))
    )
    tile_results = scratch.keep(_compare_tiles(candidates, assignments, config))
    edges = tile_results.filter(F.col("node") != F.col("other")).select("node", "other")
    return (
        tile_results.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(force_shuffle_join(connected_components(edges, scratch)), "node", "left")
        .join(force_shuffle_join(nodes), "node")
        .select(
            "digest",
            "first",
            "copies",
            "links",
            F.coalesce("root", "node").alias("root"),
        )
    )


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    @F.arrow_udf("digest binary, size long, bands array<long>")
    def sketch(batch: pa.Array) -> pa.Array:
        sketches = Sketches(batch, config)
        bands = build_list_array(
            np.arange(len(batch) + 1) * config.bands, sketches.band_keys.ravel()
        )
        columns = (
            pa.array(sketches.digests(), pa.binary()),
            pa.array(sketches.sizes),
            bands,
        )
        return pa.StructArray.from_arrays(columns, ["digest", "size", "bands"])

    return texts.select("id", "key", sketch("text").alias("sketch")).select(
        "id", "key", "sketch.*"
    )


def _assign_tiles(nodes: DataFrame, scratch: Scratch) -> DataFrame:
    """For each node that shares a band, return its ``block`` and the ``homes`` in its LSH buckets.

    ``home`` is a blocking key found by following the minimum neighbour for two hops, so near
    duplicates usually share it. Each such group is split into as many blocks as its size requires.
    Blocking quality affects performance but not the result.
    """
    node_bands = nodes.select("node", F.explode("bands").alias("band"))
    shared_bands = (
        node_bands.groupBy("band")
        .agg(F.min("node").alias("least"), F.count("*").alias("members"))
        .filter(F.col("members") > 1)
    )
    node_bands = scratch.keep(
        look_up(
            force_shuffle_join(node_bands),
            shared_bands.drop("members"),
            ["band"],
            "inner",
        )
    )

    first_hop = node_bands.groupBy("node").agg(F.min("least").alias("least"))
    second_hop = first_hop.select(
        F.col("node").alias("least"), F.col("least").alias("home")
    )
    grouped_nodes = scratch.keep(
        look_up(force_shuffle_join(first_hop), second_hop, ["least"], "inner")
        .join(force_shuffle_join(nodes), "node")
        .select("node", "home", "size", "copies", "first.key")
    )
    blocks_needed = F.greatest(
        F.count("*") / BLOCK_NODES, F.sum("size") / BLOCK_SHINGLES
    )
    block_counts = grouped_nodes.groupBy("home").agg(
        F.least(F.ceil(blocks_needed), F.count("*")).alias("parts")
    )
    grouped_nodes = look_up(
        force_shuffle_join(grouped_nodes), block_counts, ["home"], "inner"
    )

    band_groups = (
        node_bands.join(force_shuffle_join(grouped_nodes), "node")
        .select("band", "home", "parts")
        .distinct()
    )
    candidate_groups = (
        look_up(force_shuffle_join(node_bands), band_groups, ["band"], "inner")
        .groupBy("node")
        .agg(F.collect_set(F.struct("home", "parts")).alias("homes"))
    )
    block = F.xxhash64("home", F.pmod(F.xxhash64("node"), F.col("parts")))
    return grouped_nodes.join(force_shuffle_join(candidate_groups), "node").select(
        "node", "key", "copies", block.alias("block"), "homes"
    )


def _compare_tiles(
    texts: DataFrame, assignments: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compare the candidate pairs and return one row per tile and linked ``node``.

    ``links`` counts the input rows it matches, and ``other`` is the minimum node in its connected
    component within the tile.
    """
    pruning_thresholds = config.hurdles()

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches):
            pairs = _find_similar_pairs(batch, config, pruning_thresholds)
            nodes = batch["node"].to_numpy()
            copies = batch["copies"].to_numpy()
            link_counts = np.zeros(len(batch), np.int64)
            np.add.at(link_counts, pairs.ravel(), copies[pairs[::-1].ravel()])
            columns = {
                "node": nodes,
                "links": link_counts,
                "other": nodes[_find_component_roots(len(batch), pairs)],
            }
            yield pa.record_batch(columns).filter(link_counts > 0)

    block = F.col("block")
    other_block = F.xxhash64("home", "part")
    return (
        texts.join(force_shuffle_join(assignments), "key")
        .dropDuplicates(["key"])
        .select("node", "copies", "text", "block", F.inline("homes"))
        .withColumn(
            "part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
        )
        .select(
            F.xxhash64(
                F.least(block, other_block), F.greatest(block, other_block)
            ).alias("tile"),
            (block <= other_block).alias("is_left"),
            (block >= other_block).alias("is_right"),
            *("node", "copies", "text"),
        )
        .repartition("tile")
        .sortWithinPartitions("tile", "node")
        .mapInArrow(compare_partition, "node long, links long, other long")
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by tile so that no tile spans multiple batches."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        last_tile_start = int(find_run_offsets(batch["tile"].to_numpy())[-2])
        pending = [batch.slice(last_tile_start)]
        if last_tile_start:
            yield batch.slice(0, last_tile_start)
    yield from pending


def _find_similar_pairs(
    batch: pa.RecordBatch,
    config: SimilarityConfig,
    pruning_thresholds: list[tuple[int, int]],
) -> np.ndarray:
    """Return the row indices of the distinct pairs in each tile that meet the Jaccard threshold."""
    sketches = Sketches(batch["text"], config)
    is_left, is_right = (np.asarray(batch[side]) for side in ("is_left", "is_right"))
    similar_pairs = [np.zeros((2, 0), np.int64)]
    for start, end in itertools.pairwise(
        find_run_offsets(batch["tile"].to_numpy()).tolist()
    ):
        rows = np.arange(start, end)
        pairs = sketches.colliding(rows[is_left[rows]], rows[is_right[rows]])
        if is_left[start] and is_right[start]:
            pairs = pairs[:, pairs[0] < pairs[1]]
        if pairs.size and (pairs := sketches.plausible(pairs, pruning_thresholds)).size:
            similar_pairs.append(pairs[:, sketches.jaccard(pairs) >= config.threshold])
    return np.concatenate(similar_pairs, axis=1)


def _find_component_roots(count: int, pairs: np.ndarray) -> np.ndarray:
    """For each of ``count`` rows, return the minimum row index in its connected component."""
    roots = np.arange(count)
    while (edge_roots := roots[pairs]).size and (edge_roots[0] != edge_roots[1]).any():
        np.minimum.at(roots, edge_roots.max(axis=0), edge_roots.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
