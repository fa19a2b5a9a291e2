"""Near-duplicate detection on embeddings with a robust-pruned flat graph.

Vectors are clustered into overlapping shards (:mod:`skytally.llm.vector_cells`). A graph is built per shard
(:mod:`skytally.llm.flat_graph`), and each vector's adjacency lists are merged. Range-expanding greedy searches
from the shards' medoids then generate candidate links, which are verified in double precision. Finally, recall is
estimated by comparing a sample of vectors with all rows, and a wider search is run if it is too low.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    exists,
    expr,
    flatten,
    forall,
    size,
    when,
    xxhash64,
)

from skytally.llm.arrays import to_list_array
from skytally.llm.flat_graph import build_graph, greedy_search
from skytally.llm.links import (
    BlockPair,
    classes,
    assign_blocks,
    links_within_cliques,
    compare_block_pairs,
)
from skytally.llm.storage import release_shuffles
from skytally.llm.vector_cells import assign_overlapping_cells, to_unit_vectors
from skytally.session import get_shuffle_partitions
from skytally.sources.scratch import ScratchFolder

log = logging.getLogger(__name__)

_MAX_ATTEMPTS = 3
# Graph searches run in single precision, so their similarity threshold is lowered by this margin.
_SEARCH_MARGIN = 1e-4


@dataclass(frozen=True)
class GraphSearchConfig:
    """Search settings: vectors per shard, shards per vector, edges per vector in each shard, and beam width.

    The recall audit samples ``audit_queries`` vectors by hash and requires a mean recall of at least ``min_recall``.
    """

    shard_size: int = 512
    overlap: int = 3
    degree: int = 12
    beam: int = 12
    audit_queries: int = 1000
    min_recall: float = 0.9

    def widened(self) -> GraphSearchConfig:
        return replace(
            self,
            shard_size=2 * self.shard_size,
            overlap=2 * self.overlap,
            beam=2 * self.beam,
        )


@dataclass(frozen=True)
class NearDuplicateResult:
    """Result of near-duplicate detection.

    ``rows`` has the columns ``vec_id``, ``n_links``, ``component_id`` and ``kept``. ``recall`` is the audit's
    estimate, or 1 if the sample has no links to find.
    """

    rows: DataFrame
    recall: float


def find_near_duplicates(
    embeddings: DataFrame,
    min_cosine: float = 0.93,
    search: GraphSearchConfig = GraphSearchConfig(),
) -> NearDuplicateResult:
    """Link rows that share a label and have a cosine similarity of at least ``min_cosine``.

    ``embeddings`` has the columns ``vec_id``, ``embedding`` and ``label``. Each row gets the number of other rows
    directly linked to it and the smallest id in its connected component; it is ``kept`` if that id is its own.
    Pairs below the threshold are never linked. Raises ``RuntimeError`` if the recall audit still fails with a
    search four times as wide.

    Rows with a null label, or with a vector that is null, empty, zero or has a null or non-finite element, are
    never linked; nor are vectors of different dimensions. Duplicate rows are linked to each other and get the
    same result. A row with a null id is kept only if all ids in its component are null.
    """
    scratch = ScratchFolder(embeddings.sparkSession, "embeddings")
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        col("label").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    rows = embeddings.select(
        "vec_id",
        when(is_valid, xxhash64("label", "embedding")).alias("node"),
        xxhash64("label", size("embedding")).alias("group"),
        col("embedding").alias("vector"),
    )
    nodes = scratch.store(
        "nodes",
        rows.filter("node IS NOT NULL")
        .groupBy("node", "group", "vector")
        .agg(count("*").alias("weight"), F.min("vec_id").alias("first")),
    )
    for attempt in range(_MAX_ATTEMPTS):
        with ScratchFolder(embeddings.sparkSession, "graph") as tmp:
            cells = assign_overlapping_cells(
                nodes.drop("first"), min_cosine, search.shard_size, search.overlap, tmp
            )
            shards = assign_blocks(cells, count("*") / search.shard_size, tmp)
            shard_links = _search_shards(shards, min_cosine, search)
            link_reports = tmp.store(
                "reports", shard_links.unionByName(links_within_cliques(cells, tmp))
            )
            components = scratch.store(
                f"classes-{attempt}", classes(nodes, link_reports)
            )
        release_shuffles(embeddings.sparkSession)
        recall = _estimate_recall(nodes, components, min_cosine, search.audit_queries)
        log.info("audited recall %.4f with %s", recall, search)
        if recall >= search.min_recall:
            result = rows.join(components, "node", "left").selectExpr(
                "vec_id",
                "coalesce(n_links, 0) AS n_links",
                "coalesce(first, vec_id) AS component_id",
            )
            return NearDuplicateResult(
                result.withColumn("kept", expr("vec_id <=> component_id")), recall
            )
        search = search.widened()
    raise RuntimeError(
        f"the audited recall is {recall:.3f}; use larger shards, more overlap or a wider beam"
    )


def _search_shards(
    shards: DataFrame, min_cosine: float, search: GraphSearchConfig
) -> DataFrame:
    def add_neighbours(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("node")
        edges = build_graph(
            to_unit_vectors(shard["vector"]).astype(np.float32),
            search.degree,
            search.beam,
        )
        nodes = shard["node"].to_numpy()
        return shard.append_column(
            "neighbours",
            to_list_array([nodes[neighbour_mask] for neighbour_mask in edges]),
        )

    shard_graphs = (
        shards.repartition(
            get_shuffle_partitions(shards.sparkSession), "group", "block"
        )
        .groupBy("group", "block")
        .applyInArrow(
            add_neighbours,
            f"{shards.schema.toNullable().toDDL()}, neighbours ARRAY<BIGINT>",
        )
    )
    node_window = Window.partitionBy("node")
    merged_graph = shard_graphs.withColumns(
        {
            "neighbours": array_distinct(
                flatten(collect_list("neighbours").over(node_window))
            ),
            "groups": collect_list("group").over(node_window),
        }
    )
    return compare_block_pairs(
        merged_graph, partial(_search_and_verify, min_cosine, search.beam)
    )


def _search_and_verify(min_cosine: float, beam: int, meeting: BlockPair) -> None:
    queries = meeting.seekers
    targets = meeting.targets
    vectors = to_unit_vectors(meeting.members["vector"])
    neighbours = meeting.members["neighbours"].combine_chunks()
    target_indices = pc.index_in(
        neighbours.flatten(), meeting.members["node"].take(targets).combine_chunks()
    )
    edges = np.zeros((len(vectors), len(targets)), bool)
    edges[
        pc.list_parent_indices(neighbours).filter(target_indices.is_valid()),
        target_indices.drop_null(),
    ] = True

    fp32 = vectors.astype(np.float32)
    threshold = min_cosine - _SEARCH_MARGIN
    is_candidate = (
        greedy_search(
            fp32[targets],
            edges[targets],
            fp32[queries],
            beam,
            edges[queries],
            threshold,
        )
        >= threshold
    )
    if meeting.is_within_block:
        is_candidate = np.tril(is_candidate | is_candidate.T, -1)
    for row in np.flatnonzero(is_candidate.any(axis=1)):
        candidates = targets[is_candidate[row]]
        meeting.record(
            queries[row],
            candidates[vectors[candidates] @ vectors[queries[row]] >= min_cosine],
        )


def _estimate_recall(
    nodes: DataFrame, components: DataFrame, min_cosine: float, n_queries: int
) -> float:
    """Return the mean recall of sampled vectors' links to other vectors, using a brute-force scan as ground truth."""
    queries = nodes.orderBy("node").limit(n_queries).toArrow()
    if not len(queries):
        return 1.0
    broadcast_queries = nodes.sparkSession.sparkContext.broadcast(queries)

    def count_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sample = broadcast_queries.value
        counts = np.zeros(len(sample), np.int64)
        groups = sample["group"].to_numpy()
        for block in (
            batch.slice(start, 2048)
            for batch in batches
            for start in range(0, len(batch), 2048)
        ):
            for group in np.intersect1d(groups, block["group"]):
                in_group = groups == group
                rows = block.filter(pc.equal(block["group"], group))
                similarity = (
                    to_unit_vectors(sample["vector"].filter(in_group))
                    @ to_unit_vectors(rows["vector"]).T
                )
                counts[in_group] += (similarity >= min_cosine) @ rows[
                    "weight"
                ].to_numpy()
        yield pa.record_batch(
            {"node": sample["node"].combine_chunks(), "n_close": counts}
        )

    ground_truth = (
        nodes.mapInArrow(count_links, "node BIGINT, n_close BIGINT")
        .groupBy("node")
        .sum("n_close")
    )
    n_close = dict(ground_truth.collect())
    n_links = dict(
        components.filter(col("node") <= max(n_close))
        .select("node", "n_links")
        .collect()
    )
    recalls = [
        (n_links[node] + 1 - weight) / (n_close[node] - weight)
        for node, weight in zip(
            queries["node"].to_pylist(), queries["weight"].to_pylist()
        )
        if n_close[node] > weight
    ]
    return float(np.mean(recalls or [1.0]))
