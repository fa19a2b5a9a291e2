"""Distributed connected components for graphs of any size."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from skytally.sources.scratch import ScratchFolder, broadcast_if_small

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` to the smallest id in its component (``root``), given integer (``node``, ``root``) edges.

    The smallest node of each component is omitted. In every iteration, each task contracts its edges into
    stars, and pointer jumping then redirects each edge to its root's root, until only stars remain. Edges are
    partitioned by their larger endpoint, so the centre of a large star does not become a hot key. Every
    iteration is materialized to scratch storage.
    """
    scratch = ScratchFolder(edges.sparkSession, "components")
    edges = edges.filter("node != root").selectExpr(
        "greatest(node, root) AS node", "least(node, root) AS root"
    )
    n_tasks = max(math.ceil(edges.count() / edges_per_task), 1)
    for step in itertools.count():
        contracted = edges.repartition(n_tasks, "node").mapInArrow(
            _contract_to_stars, "node BIGINT, root BIGINT"
        )
        stars = scratch.store(f"stars-{step}", contracted)
        for name in ("stars", "jumps"):
            scratch.remove(f"{name}-{step - 1}")
        # A node is unresolved if it has multiple roots, or has a root while being the root of other nodes.
        unresolved = (
            stars.selectExpr("stack(2, node, root, root, NULL) AS (via, root)")
            .groupBy("via")
            .agg(
                F.min("root").alias("next"),
                F.max(coalesce("root", "via")).alias("farthest"),
            )
            .filter("next < farthest")
        )
        jumps = scratch.store(
            f"jumps-{step}", unresolved.selectExpr("via AS root", "next")
        )
        if jumps.isEmpty():
            return stars.distinct()
        edges = stars.join(broadcast_if_small(jumps), "root", "left").selectExpr(
            "node", "coalesce(next, root) AS root"
        )


def _contract_to_stars(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [np.array([batch["node"], batch["root"]]) for batch in batches]
    if not endpoints:
        return
    nodes, node_indices = np.unique(np.hstack(endpoints), return_inverse=True)
    src, dst = node_indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    leaves = np.flatnonzero(root != np.arange(len(nodes)))
    yield pa.record_batch({"node": nodes[leaves], "root": nodes[root[leaves]]})
