"""Distributed connected components for graphs that are too large for one machine."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from chicane.operators.skew import lookup_join
from chicane.sources.files import MeasuredRows, materialize_with_metric

_EDGE_SCHEMA = "node long, root long"


def _to_star_edges(edges: pa.Table) -> pa.Table:
    """Contract edges into stars that link each node to the smallest node in its local component."""
    endpoints = np.concatenate([edges["node"].to_numpy(), edges["root"].to_numpy()])
    nodes, endpoints = np.unique(endpoints, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(0), endpoints.min(0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = nodes[parent] != nodes
    return pa.table({"node": nodes[is_non_root], "root": nodes[parent[is_non_root]]})


def _batches_to_star_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _to_star_edges(pa.table(batch)).to_batches()


def connected_components(
    edges: DataFrame, edges_per_task: int = 500_000
) -> MeasuredRows:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest node in its component.

    Root nodes are omitted from the result. Each iteration hash-partitions the edges by their larger
    endpoint into tasks of bounded size, contracts each partition into stars, and applies pointer
    jumping to redirect every edge to its root's root. Edges are also contracted before the shuffle
    and are never grouped by root, so even a very large component stays distributed.
    """
    edges, n_edges = materialize_with_metric(edges.toDF("node", "root"))
    while True:
        n_tasks = max(1, math.ceil(n_edges / edges_per_task))
        stars = materialize_with_metric(
            edges.mapInArrow(_batches_to_star_edges, _EDGE_SCHEMA)
            .groupBy(pmod(xxhash64("node"), lit(n_tasks)))
            .applyInArrow(_to_star_edges, _EDGE_SCHEMA)
        )
        if n_tasks == 1:
            return stars
        # The tasks have converged once no node has two roots or is both a root and a member.
        endpoints_sql = "inline(array(struct(node, root), struct(root AS node, root)))"
        nodes = stars.rows.selectExpr(endpoints_sql).groupBy("node")
        nodes = nodes.agg(F.min("root").alias("root"), F.max("root").alias("rival"))
        members = materialize_with_metric(nodes.filter("root < node"))
        if members.rows.filter("root < rival").isEmpty():
            return members.select("node", "root")
        root_parents = members.select("node AS root", "root AS above")
        joined = lookup_join(stars.rows, root_parents, ["root"], ["node"], "left")
        edges, n_edges = materialize_with_metric(
            joined.selectExpr("node", "coalesce(above, root) AS root")
        )
