"""Count links within overlapping candidate groups without materializing a row per pair.

A *member* is a ``node`` in a ``group``. It carries its ``weight`` (the number of duplicate rows it represents)
and all the ``groups`` it belongs to. Large groups are split into blocks, and each block pair is compared in a
separate task. A task emits only the link count of each node and a star graph for each connected component.
A pair that shares several groups is counted in the one with the lowest id.

A node may also belong to a clique (the ``crowd`` column), a set of nodes known to be pairwise linked. Blocks of
the same clique are never compared, so its cost is linear in its size, even if it contains a third of all rows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from skytally.llm.arrays import lengths_to_offsets, ranges
from skytally.llm.components import connected_components
from skytally.session import get_shuffle_partitions
from skytally.sources.scratch import ScratchFolder, broadcast_if_small


def range_array(start: Column, end: Column) -> Column:
    """Return the array ``start, ..., end - 1``, which may be empty."""
    return when(start < end, sequence(start, end - 1)).otherwise(array())


class BlockPair:
    """Two blocks of a group, or one paired with itself. Query rows (``seekers``) are matched against ``targets``."""

    def __init__(self, members: pa.Table):
        self.members = members = members.sort_by("node")
        block_ids = members["block"].to_numpy()
        self.is_within_block = members["low"][0] == members["high"][0]
        self._is_target = block_ids == members["low"][0].as_py()
        self.targets = np.flatnonzero(self._is_target)
        self.seekers = np.flatnonzero(block_ids == members["high"][0].as_py())

        groups = members["groups"].combine_chunks()
        group_ids = groups.flatten().to_numpy()
        member_indices = pc.list_parent_indices(groups).to_numpy()
        is_earlier_group = group_ids < members["group"][0].as_py()
        group_ids = group_ids[is_earlier_group]
        member_indices = member_indices[is_earlier_group]
        order = np.argsort(group_ids)
        self._fellows = member_indices[order]
        self._first_fellow = np.searchsorted(group_ids[order], group_ids)
        self._n_fellows = (
            np.searchsorted(group_ids[order], group_ids, side="right")
            - self._first_fellow
        )
        self._memberships = lengths_to_offsets(
            np.bincount(member_indices, minlength=len(members))
        )

        self._weights = members["weight"].to_numpy()
        self._n_links = np.zeros(len(members), np.int64)
        self._root = np.arange(len(members))

    def open_to(self, query: int) -> np.ndarray:
        """Return a mask of the candidate matches for ``query``, excluding pairs that are counted elsewhere."""
        mask = self._is_target.copy()
        if self.is_within_block:
            mask[query:] = False
        query_groups = slice(*self._memberships[query : query + 2])
        mask[
            self._fellows[
                ranges(self._first_fellow[query_groups], self._n_fellows[query_groups])
            ]
        ] = False
        return mask

    def record(self, query: int, matches: np.ndarray) -> None:
        """Count the links between ``query`` and its eligible ``matches``, and merge their components."""
        matches = matches[self.open_to(query)[matches]]
        self._n_links[query] += self._weights[matches].sum()
        self._n_links[matches] += self._weights[query]
        merge_mask = np.zeros(len(self._root), bool)
        merge_mask[self._root[matches]] = merge_mask[self._root[query]] = True
        self._root[merge_mask[self._root]] = merge_mask.argmax()

    def report(self) -> pa.Table:
        linked = np.flatnonzero(self._n_links)
        nodes = self.members["node"].to_numpy()
        return pa.table(
            {
                "node": nodes[linked],
                "root": nodes[self._root[linked]],
                "n_links": self._n_links[linked],
            }
        )


def assign_blocks(
    members: DataFrame, block_count_expr: Column, scratch: ScratchFolder
) -> DataFrame:
    """Assign each member a ``block``. Blocks of non-clique members are numbered first, then those of each clique.

    ``block_count_expr`` is an aggregate expression giving the number of blocks for each such subgroup.
    """
    subgroup_key = struct("group", "crowd").alias("part")
    group_window = Window.partitionBy("part.group")
    subgroups = scratch.store(
        "parts",
        members.groupBy(subgroup_key)
        .agg(ceil(block_count_expr).alias("n_own"))
        .withColumn(
            "first_own",
            F.sum("n_own").over(group_window.orderBy("part.crowd")) - col("n_own"),
        )
        .withColumn("n_blocks", F.sum("n_own").over(group_window)),
    )
    with_block_ranges = (
        members.select("*", subgroup_key)
        .join(broadcast_if_small(subgroups), "part")
        .drop("part")
    )
    return with_block_ranges.withColumn(
        "block", col("first_own") + pmod("node", "n_own")
    )


def compare_block_pairs(
    blocked_members: DataFrame, find_links: Callable[[BlockPair], None]
) -> DataFrame:
    """Run ``find_links`` on each group's block pairs, returning ``node``, ``root`` and ``n_links`` for each."""

    def compare_blocks(table: pa.Table) -> pa.Table:
        block_pair = BlockPair(table)
        if len(block_pair.seekers) and len(block_pair.targets):
            find_links(block_pair)
        return block_pair.report()

    resume_at = col("first_own") + when(col("crowd").isNull(), 0).otherwise(
        col("n_own")
    )
    paired_blocks = concat(
        range_array(lit(0), col("first_own")), range_array(resume_at, col("n_blocks"))
    )
    partition_keys = ["group", "low", "high"]
    # This stage is compute-heavy for its data size, so set the partition count to stop Spark from coalescing it.
    return (
        blocked_members.withColumn("other", explode(paired_blocks))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .repartition(
            get_shuffle_partitions(blocked_members.sparkSession), *partition_keys
        )
        .groupBy(*partition_keys)
        .applyInArrow(compare_blocks, "node BIGINT, root BIGINT, n_links BIGINT")
    )


def links_within_cliques(members: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Link each clique member with all other rows of its clique, in the schema of :func:`compare_block_pairs`."""
    clique_members = (
        members.filter("crowd IS NOT NULL").select("node", "weight", "crowd").distinct()
    )
    cliques = clique_members.groupBy("crowd").agg(
        F.min("node").alias("root"), F.sum("weight").alias("n_rows")
    )
    linked = clique_members.join(
        broadcast_if_small(scratch.store("crowds", cliques)), "crowd"
    )
    return linked.selectExpr("node", "root", "n_rows - weight AS n_links")


def classes(nodes: DataFrame, link_summaries: DataFrame) -> DataFrame:
    """Combine ``nodes`` (``node``, ``weight``, ``first``) and ``link_summaries`` into one row per node.

    Both inputs should be materialized. ``n_links`` counts the rows linked with any one row of the node, including
    its exact duplicates, and ``first`` is the minimum over the node's connected component.
    """
    scratch = ScratchFolder(nodes.sparkSession, "classes")
    node_records = nodes.selectExpr("node", "first", "weight - 1 AS n_links")
    for df in (
        link_summaries.select("node", "n_links"),
        connected_components(link_summaries),
    ):
        node_records = node_records.unionByName(df, allowMissingColumns=True)
    node_components = scratch.store(
        "rooted",
        node_records.groupBy("node").agg(
            F.sum("n_links").alias("n_links"),
            F.min("first").alias("own"),
            coalesce(F.min("root"), "node").alias("root"),
        ),
    )
    first_per_component = scratch.store(
        "firsts",
        node_components.filter("n_links > 0")
        .groupBy("root")
        .agg(F.min("own").alias("first")),
    )
    joined = node_components.join(
        broadcast_if_small(first_per_component), "root", "left"
    )
    return joined.select("node", "n_links", coalesce("first", "own").alias("first"))
