"""Partition vectors into small, overlapping cells with hierarchical k-means.

A *clique* (the ``crowd`` column) is a dense set of vectors within half the linking angle of one centroid. By the
triangle inequality every pair of them is linked, so they are never compared and do not count towards cell size.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from skytally.llm.arrays import mix64
from skytally.llm.links import range_array
from skytally.session import get_shuffle_partitions
from skytally.sources.scratch import ScratchFolder, broadcast_if_small

# Approximate number of vectors per cell, sampled by hash, used to fit k-means.
SAMPLE_ROWS = 4096
MAX_CENTROIDS = 64

_ROWS_PER_ASSIGNMENT = 8192
_LLOYD_STEPS = 6
_TARGET_FILL = 0.6
_MIN_CLIQUE_IN_SAMPLE = 8
_EPSILON = 1e-9
_CENTROIDS_SCHEMA = (
    "group BIGINT, n_rows BIGINT, cell BIGINT, centroid ARRAY<DOUBLE>, crowded BOOLEAN"
)


def to_unit_vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length lists to a float64 matrix with L2-normalised rows."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    vectors = lists.flatten().to_numpy().astype(np.float64).reshape(len(lists), -1)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def assign_overlapping_cells(
    nodes: DataFrame,
    min_cosine: float,
    cell_size: int,
    overlap: int,
    scratch: ScratchFolder,
) -> DataFrame:
    """Assign each row of ``nodes`` (``node``, ``vector``, ``group``, ...) to up to ``overlap`` cells within its group.

    In the result, ``group`` is the cell id and ``crowd`` is the node's clique id, if any. Cells are split until
    they hold at most ``cell_size`` vectors; those that k-means fails to split stay larger.
    """
    assignments = nodes.withColumns(
        {"crowd": lit(None).cast("long"), "closeness": lit(1.0)}
    )
    max_centroids = max(MAX_CENTROIDS, 8 * overlap)
    max_group_size = nodes.groupBy("group").count().agg(F.max("count")).first()[0] or 1
    reduction_factor = _TARGET_FILL * max_centroids / overlap

    def fit(sample: pa.Table) -> pa.Table:
        return _fit_centroids(min_cosine, cell_size, overlap, max_centroids, sample)

    for depth in range(
        math.ceil(math.log(max(max_group_size / cell_size, 1), reduction_factor))
    ):
        sizes = assignments.groupBy("group").agg(
            count("*").alias("n_rows"), expr("count_if(crowd IS NULL) AS n_free")
        )
        oversized = scratch.store(
            f"large-{depth}", sizes.filter(col("n_free") > cell_size)
        )
        to_split, unchanged = (
            assignments.join(broadcast_if_small(oversized), "group", how)
            for how in ("inner", "left_anti")
        )

        is_sampled = col("crowd").isNull() & (
            pmod(xxhash64("node", "group"), "n_free") < SAMPLE_ROWS
        )
        centroids = (
            to_split.filter(is_sampled)
            .groupBy("group")
            .applyInArrow(fit, _CENTROIDS_SCHEMA)
        )
        reassigned = _assign_to_nearest_centroids(
            to_split,
            scratch.store(f"centroids-{depth}", centroids),
            min_cosine,
            overlap,
        )

        node_window = Window.partitionBy("node")
        assignments = scratch.store(
            f"placed-{depth}",
            reassigned.unionByName(unchanged)
            .withColumn("crowd", F.min("crowd").over(node_window))
            .withColumn(
                "choice",
                row_number().over(node_window.orderBy(desc("closeness"), "group")),
            )
            .filter(col("choice") <= overlap)
            .drop("choice"),
        )
        scratch.remove(f"placed-{depth - 1}")
    return assignments.drop("closeness")


def _clique_cosine_threshold(min_cosine: float) -> float:
    return math.sqrt((1 + min_cosine) / 2) + _EPSILON


def _fit_centroids(
    min_cosine: float,
    cell_size: int,
    overlap: int,
    max_centroids: int,
    sample: pa.Table,
) -> pa.Table:
    """Fit spherical k-means. Seeds have pairwise similarity below ``min_cosine`` to keep near-duplicates together."""
    sample = sample.sort_by("node")
    vectors = to_unit_vectors(sample["vector"])
    n_free = sample["n_free"][0].as_py()
    seeds = []
    is_candidate = np.ones(len(vectors), bool)
    while is_candidate.any() and len(seeds) < min(
        n_free * overlap / (_TARGET_FILL * cell_size), max_centroids
    ):
        seeds.append(is_candidate.argmax())
        is_candidate &= vectors @ vectors[seeds[-1]] < min_cosine - _EPSILON
    centroids = vectors[seeds]
    for _ in range(_LLOYD_STEPS):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        centroids = (
            nearest == np.arange(len(seeds))[:, None]
        ) @ vectors + _EPSILON * centroids
        centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)

    clique_sizes = (vectors @ centroids.T >= _clique_cosine_threshold(min_cosine)).sum(
        axis=0
    )
    parent = sample.select(["group", "n_rows"]).take([0] * len(seeds))
    cell_ids = mix64(
        mix64(parent["group"].to_numpy().view(np.uint64))
        + np.arange(len(seeds), dtype=np.uint64)
    )
    has_clique = (clique_sizes >= _MIN_CLIQUE_IN_SAMPLE) & (
        clique_sizes / len(vectors) * n_free >= cell_size / 4
    )
    return (
        parent.append_column("cell", pa.array(cell_ids.view(np.int64)))
        .append_column("centroid", pa.array(list(centroids)))
        .append_column("crowded", pa.array(has_clique))
    )


def _assign_to_nearest_centroids(
    nodes: DataFrame, centroids: DataFrame, min_cosine: float, overlap: int
) -> DataFrame:
    """Copy each row to the cells of its nearest centroids. Rows are salted and centroids are replicated per salt."""
    schema = nodes.drop("n_rows", "n_free").schema
    passthrough_columns = [
        name for name in schema.names if name not in ("group", "crowd", "closeness")
    ]

    def assign_batch(batch: pa.Table, candidates: pa.Table) -> pa.Table:
        if not len(batch):
            return batch.select(schema.names)
        candidates = candidates.sort_by("cell")
        cosines = (
            to_unit_vectors(batch["vector"]) @ to_unit_vectors(candidates["centroid"]).T
        )
        cell_ids = candidates["cell"].to_numpy()
        nearest = np.argsort(-cosines, axis=1)[:, :overlap]
        top_cosines = np.take_along_axis(cosines, nearest, axis=1)
        in_clique = candidates["crowded"].to_numpy()[nearest[:, 0]] & (
            top_cosines[:, 0] >= _clique_cosine_threshold(min_cosine)
        )
        clique_ids = pc.coalesce(
            batch["crowd"], pa.array(cell_ids[nearest[:, 0]], mask=~in_clique)
        )
        row_indices = np.arange(len(batch)).repeat(nearest.shape[1])
        copies = (
            batch.select(passthrough_columns)
            .append_column("crowd", clique_ids)
            .take(row_indices)
        )
        copies = copies.append_column("group", pa.array(cell_ids[nearest].ravel()))
        return copies.append_column("closeness", pa.array(top_cosines.ravel()))

    n_salts = ceil(col("n_rows") / _ROWS_PER_ASSIGNMENT)
    n_partitions = get_shuffle_partitions(nodes.sparkSession)
    salted = nodes.withColumn("salt", pmod("node", n_salts))
    replicated = centroids.withColumn("salt", explode(range_array(lit(0), n_salts)))
    left, right = (
        df.repartition(n_partitions, "group", "salt").groupBy("group", "salt")
        for df in (salted, replicated)
    )
    return left.cogroup(right).applyInArrow(assign_batch, schema)
