"""Connected components by randomized contraction.

In each iteration, every node merges into the lowest-ranked node among itself and its neighbours.
A random ordering removes a constant fraction of the nodes in expectation, so even a long chain
takes a logarithmic number of iterations on a shrinking graph (Bögeholz, Brand and Todor,
"In-database connected component analysis", 2020).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from grantloom.operators.joins import broadcast_if_small, skew_join
from grantloom.sources.scratch import Scratch, materialize, materialize_counted


def star_edges(df: DataFrame, group_col: str, node_col: str) -> DataFrame:
    """Link each node to its group's minimum node, connecting the group with one edge per node."""
    min_nodes = df.groupBy(group_col).agg(F.min(node_col).alias("other"))
    return skew_join(df, min_nodes, group_col).select(node_col, "other")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for a two-column edge list of numeric node IDs.

    Self-loops are ignored, and each component is labelled with one of its nodes. The graph is
    contracted until no edges remain. An ordering is reused as long as it halves the edge count,
    because large merged nodes rank early in it and absorb all their neighbours at once. The
    initial ordering is by node ID.
    """
    with Scratch(edges.sparkSession) as scratch:
        remaining, num_edges = materialize_counted(
            _normalize_edges(edges.toDF("a", "b"))
        )
        merge_maps, seed = [], 0
        while prev_num_edges := num_edges:
            merge_maps.append(
                (materialize(_select_merge_targets(remaining, seed)), 2 * num_edges)
            )
            contracted = _contract_edges(remaining, broadcast_if_small(*merge_maps[-1]))
            remaining, num_edges = materialize_counted(contracted)
            seed += 2 * num_edges > prev_num_edges
        labels, max_label_rows = merge_maps.pop() if merge_maps else (remaining, 0)
        for merge_map, max_map_rows in reversed(merge_maps):
            final_labels = broadcast_if_small(
                labels.toDF("target", "final"), max_label_rows
            )
            joined = skew_join(merge_map, final_labels, "target", "left")
            labels, max_label_rows = (
                joined.select("node", coalesce("final", "target")),
                max_map_rows,
            )
        return scratch.keep(labels.toDF("node", "component"))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loops = edges.filter(col("a") != col("b"))
    return non_loops.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _select_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to its merge ``target`` under the ordering defined by ``seed``."""

    def sort_key(node_col: str) -> Column:
        return xxhash64(lit(seed), node_col) if seed else col(node_col)

    min_endpoint = when(sort_key("a") < sort_key("b"), col("a")).otherwise(col("b"))
    return (
        edges.select(
            explode(array("a", "b")).alias("node"), min_endpoint.alias("target")
        )
        .groupBy("node")
        .agg(min_by("target", sort_key("target")).alias("target"))
    )


def _contract_edges(edges: DataFrame, merge_map: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = skew_join(edges, merge_map.toDF(endpoint, "target"), endpoint)
        edges = edges.withColumn(endpoint, col("target")).drop("target")
    return _normalize_edges(edges)
