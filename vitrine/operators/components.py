"""Connected components using alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows with the logarithm of a component's size rather than its diameter, and the edge count
never increases. Between iterations, each task also runs union-find on the edges in its partition.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, count, greatest, least

from vitrine.operators.joins import broadcast_or_skew_join
from vitrine.operators.rows import union_by_name
from vitrine.sources.scratch import Workspace

_BATCHES_PER_CHUNK = 50


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (`node`, `component`) for a two-column edge list, labeling each component by its minimum node.

    The minimum node of each component and isolated nodes are omitted from the result.
    """
    src_col, dst_col = edges.columns
    graph = edges.select(
        greatest(src_col, dst_col).alias("node"),
        least(src_col, dst_col).alias("component"),
    )
    workspace = Workspace(edges.sparkSession)
    while True:
        graph = workspace.table(
            _resolve_locally(graph.filter("node != component").distinct())
        )
        workspace.keep_only(graph)
        if _has_converged(graph):
            return graph
        graph = _small_star(workspace.table(_large_star(graph)))


def _min_neighbors(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("component").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its target's minimum neighbor, if the target has outgoing edges."""
    min_neighbors = _min_neighbors(edges).withColumnRenamed("node", "component")
    joined = broadcast_or_skew_join(
        edges, min_neighbors, ["component"], "left", spread_by=["node"]
    )
    return joined.select("node", coalesce("lowest", "component").alias("component"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum target, and connect its other targets to that minimum."""
    joined = broadcast_or_skew_join(
        edges, _min_neighbors(edges), ["node"], "inner", spread_by=["component"]
    )
    return joined.selectExpr(
        "IF(component = lowest, node, component) AS node", "lowest AS component"
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every source node has exactly one target and no target has an outgoing edge."""
    endpoints = union_by_name(
        [
            edges.selectExpr("node", "true AS has_target"),
            edges.selectExpr("component AS node"),
        ]
    )
    is_unresolved = bool_or("has_target") & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_unresolved.alias("is_open"))
        .filter("is_open")
        .isEmpty()
    )


def _resolve_locally(edges: DataFrame) -> DataFrame:
    """Replace each bounded chunk of edges with star graphs that preserve its connectivity."""

    def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
            sources, targets = pa.Table.from_batches(chunk).columns
            nodes = pc.unique(pa.chunked_array(sources.chunks + targets.chunks)).sort()
            endpoints = np.stack(
                [pc.index_in(column, nodes).to_numpy() for column in (sources, targets)]
            )
            parent = np.arange(len(nodes))
            while (endpoints[0] != endpoints[1]).any():
                np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
                while (parent[parent] != parent).any():
                    parent = parent[parent]
                endpoints = parent[endpoints]
            non_roots = np.flatnonzero(parent != np.arange(len(nodes)))
            yield pa.record_batch(
                {
                    "node": nodes.take(non_roots),
                    "component": nodes.take(parent[non_roots]),
                }
            )

    return edges.mapInArrow(union_find, edges.schema)


def label_components(
    df: DataFrame, node_col: str, edges: DataFrame, output_col: str
) -> DataFrame:
    """Add `output_col` with the minimum node in each row's component, which may be the row's own node."""
    labels = connected_components(edges).toDF(node_col, output_col)
    return df.join(labels, node_col, "left").withColumn(
        output_col, coalesce(output_col, node_col)
    )
