"""Link resolution and connected components, with iteration counts logarithmic in path length.

Each iteration is checkpointed to shared storage to truncate lineage, so losing an executor only
recomputes the current one. Neighbours are never collected into a list, so node degree is unlimited.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.combine import force_shuffle_join, look_up
from shelfwise.sources.scratch import Scratch


def follow_links(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Resolve ``node`` to ``target`` links, at most one per node, to their terminal nodes.

    Returns each ``node`` with its final ``target`` and the number of ``hops`` to it. If the path
    enters a cycle, ``ends`` is false and ``target`` and ``hops`` are undefined.

    Pointer jumping doubles the distance covered in each iteration. A path contains subpaths of
    every shorter length, so once an iteration resolves no new paths, the rest never terminate.
    """
    is_unresolved = ~F.col("ends")
    paths, unresolved_count = scratch.keep_counting(
        links.selectExpr("node", "target", "1L AS hops", "false AS ends"), is_unresolved
    )
    prev_unresolved_count = None
    while unresolved_count not in (0, prev_unresolved_count):
        next_hops = paths.selectExpr(
            "node AS target",
            "target AS beyond",
            "hops AS more_hops",
            "ends AS ends_beyond",
        )
        extended = (
            paths.filter(is_unresolved)
            .join(next_hops, "target", "left")
            .selectExpr(
                "node",
                "coalesce(beyond, target) AS target",
                "hops + coalesce(more_hops, 0) AS hops",
                "coalesce(ends_beyond, true) AS ends",
            )
        )
        prev_paths = paths
        prev_unresolved_count = unresolved_count
        paths, unresolved_count = scratch.keep_counting(
            paths.filter("ends").union(extended), is_unresolved
        )
        scratch.discard(prev_paths)
    return paths


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Find the connected components of ``edges`` between ``node`` and ``other``.

    Maps each ``node`` to its ``root``, the smallest node in its component; roots get no row of
    their own. Alternates the large-star and small-star steps of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014) until convergence. Neither increases the edge count.
    """
    edges, change_count = scratch.keep_counting(
        edges.selectExpr("greatest(node, other) AS high", "least(node, other) AS low")
        .filter("high > low")
        .distinct()
    )
    while change_count:
        star_edges, large_star_changes = scratch.keep_counting(
            _large_star(edges), F.col("moved")
        )
        scratch.discard(edges)
        edges, small_star_changes = scratch.keep_counting(
            _small_star(star_edges), F.col("moved")
        )
        scratch.discard(star_edges)
        change_count = large_star_changes + small_star_changes
    return edges.selectExpr("high AS node", "low AS root")


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    return look_up(force_shuffle_join(edges), min_neighbours, ["low"]).selectExpr(
        "high", "coalesce(least, low) AS low", "least IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's smaller neighbours to its minimum neighbour and deduplicate edges."""
    return (
        look_up(
            force_shuffle_join(edges), _find_min_neighbours(edges), ["high"], "inner"
        )
        .selectExpr(
            "if(low = least, high, low) AS high", "least AS low", "low > least AS moved"
        )
        .groupBy("high", "low")
        .agg(F.max("moved").alias("moved"))
    )
