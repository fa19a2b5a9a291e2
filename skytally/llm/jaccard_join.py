"""Exact Jaccard similarity self-join of documents on their word shingles.

1. Deduplication: documents with identical shingle sets collapse into one node, so duplicates add no further cost.
2. Pruning: a set with too many globally unique shingles cannot match any other. Counting a hash-based sample
   of a third of all shingles is enough to rule out most sets.
3. Prefix filtering: the remaining sets are sorted by shingle frequency. Two similar sets must share a shingle
   in their short prefixes, which exclude common phrases.
4. Verification: each set is assigned to one group per prefix shingle, keyed by the smallest node containing it.
   Within a group, an index that applies positional filtering and reuses results from similar sets
   (:mod:`skytally.llm.set_index`) finds all links.
5. Skew handling: a large cluster of near duplicates is first compared with its most representative set. Sets
   close enough to it to guarantee pairwise links form a clique (``crowd``), whose members are not compared.

Shingles and sets are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_size,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from skytally.llm.arrays import distinct, ngram_hashes, to_list_array, iter_text_slices
from skytally.llm.documents import (
    document_key,
    pack_rows,
    seniority,
    unpack_rows,
    utf8_bytes,
)
from skytally.llm.links import (
    BlockPair,
    classes,
    assign_blocks,
    links_within_cliques,
    compare_block_pairs,
)
from skytally.llm.set_index import SetIndex
from skytally.llm.storage import release_shuffles
from skytally.llm.words import WHITESPACE_TRANSLATION, TokenizedTexts
from skytally.sources.scratch import ScratchFolder, broadcast_if_small, materialize

# Approximate size limits per block. Each task loads two blocks.
SETS_PER_BLOCK = 1024
SHINGLES_PER_BLOCK = 500_000

# Oversample so that a set without links shows enough unique shingles to be pruned, despite variance and boilerplate.
_COUNTED_SHARE_MARGIN = 4 / 3


def jaccard_join(
    docs: DataFrame,
    shingle_size: int = 5,
    min_percent: int = 75,
    count_links: bool = True,
    sets_per_block: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Assign each row of ``docs`` to a cluster of near duplicates.

    Text is split on ASCII whitespace, and A to Z are lowercased. A text of fewer than ``shingle_size`` words
    is one shingle. Two rows are linked if ``100 * intersection >= min_percent * union``.

    Returns ``doc``, ``doc_id``, ``n_shingles``, ``n_links`` (the number of other rows linked directly), ``first``
    (the key of the row with the smallest id in the connected component) and its id as ``component_id``. Null texts
    and texts without words have no shingles and no links, even with each other. Duplicate rows are linked like any
    other identical texts. Null ids sort last, and ties on id are broken by a hash of the text.

    If ``count_links`` is false, the clusters are the same and ``n_links`` is omitted. All sets linked with a large
    cluster's representative are then treated as a clique, so even a loosely connected cluster has linear cost.
    """
    if shingle_size < 1 or not 1 <= min_percent <= 100:
        raise ValueError(
            "need at least one word per shingle and a min_percent from 1 to 100"
        )
    scratch = ScratchFolder(docs.sparkSession, "jaccard")
    documents, nodes = _deduplicate_sets(docs, shingle_size, min_percent, scratch)
    candidates = nodes.filter(
        100 * (col("n_shingles") - col("n_unique")) >= min_percent * col("n_shingles")
    )
    sorted_sets = _sort_shingles_by_frequency(
        docs, candidates, shingle_size, min_percent, scratch
    )
    sets = _with_cliques(sorted_sets, min_percent, count_links, sets_per_block, scratch)
    links = _find_similar_pairs(sets, min_percent, sets_per_block, scratch).unionByName(
        links_within_cliques(sets, scratch)
    )
    link_summaries = scratch.store("reports", links)
    scratch.remove("ordered")
    scratch.remove("crowded")
    release_shuffles(docs.sparkSession)

    first_doc = coalesce("first.doc", "doc")
    clusters = documents.join(
        scratch.store("classes", classes(nodes, link_summaries)), "node", "left"
    ).select(
        "doc",
        "doc.doc_id",
        "n_shingles",
        coalesce("n_links", lit(0)).alias("n_links"),
        first_doc.alias("first"),
        first_doc.doc_id.alias("component_id"),
    )
    return clusters if count_links else clusters.drop("n_links")


def keep_first_per_cluster(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Keep one row of ``docs`` per :func:`jaccard_join` cluster, even if the first row has exact duplicates."""
    key_counts = (
        clusters.filter("n_shingles > 0")
        .groupBy("doc", (col("doc") == col("first")).alias("is_first"))
        .count()
    )
    duplicate_keys = materialize(
        key_counts.filter("NOT is_first OR count > 1"), "surplus"
    )
    deduplicated = pack_rows(docs).join(
        broadcast_if_small(duplicate_keys), "doc", "left_anti"
    )
    duplicate_first_keys = duplicate_keys.filter("is_first")
    if not duplicate_first_keys.isEmpty():
        deduplicated = deduplicated.union(
            pack_rows(docs)
            .join(broadcast_if_small(duplicate_first_keys), "doc", "left_semi")
            .dropDuplicates(["doc"])
        )
    return unpack_rows(deduplicated)


def shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield the distinct shingle hashes of each text in ascending order."""
    for _, batch in iter_text_slices(texts):
        words = TokenizedTexts(batch, WHITESPACE_TRANSLATION)
        shingles = ngram_hashes(words.hashes, shingle_size)
        bounds = words.bounds.tolist()
        for start, end in zip(bounds, bounds[1:]):
            if end - start >= shingle_size:
                yield distinct(shingles[start : end - shingle_size + 1])
            else:
                yield ngram_hashes(words.hashes[start:end], max(end - start, 1))


def _deduplicate_sets(
    docs: DataFrame, shingle_size: int, min_percent: int, scratch: ScratchFolder
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``node``, and each node with ``n_unique``, a lower bound on its shingles found in no other."""
    sample_threshold = min(
        int(2**64 * (1 - min_percent / 100) * _COUNTED_SHARE_MARGIN), 2**64 - 1
    )

    @arrow_udf("node BIGINT, n_shingles BIGINT, counted ARRAY<BIGINT>")
    def summarise_sets(texts: pa.Array) -> pa.Array:
        digests, sizes, samples = [], [], []
        for shingles in shingle_sets(texts, shingle_size):
            digests.append(xxhash.xxh3_64_intdigest(shingles) - 2**63)
            sizes.append(len(shingles))
            samples.append(shingles[shingles < sample_threshold])
        columns = [
            pa.array(digests, pa.int64()),
            pa.array(sizes, pa.int64()),
            to_list_array(samples),
        ]
        return pa.StructArray.from_arrays(columns, ["node", "n_shingles", "counted"])

    summaries = docs.select(
        document_key(), summarise_sets(utf8_bytes()).alias("set")
    ).select("doc", "set.*")
    summaries = scratch.store("summaries", summaries)
    documents = scratch.store("documents", summaries.drop("counted"))
    unique_counts = (
        summaries.select("node", explode("counted").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), F.max("node").alias("last_node"))
        .filter("node = last_node")
        .groupBy("node")
        .agg(count("*").alias("n_unique"))
    )
    nodes = scratch.store(
        "nodes",
        documents.filter("n_shingles > 0")
        .groupBy("node")
        .agg(
            F.max("n_shingles").alias("n_shingles"),
            count("*").alias("weight"),
            F.min(struct(seniority().alias("seniority"), "doc")).alias("first"),
        )
        .join(unique_counts, "node", "left")
        .fillna({"n_unique": 0}),
    )
    scratch.remove("summaries")
    release_shuffles(docs.sparkSession)
    return documents, nodes


def _sort_shingles_by_frequency(
    docs: DataFrame,
    candidates: DataFrame,
    shingle_size: int,
    min_percent: int,
    scratch: ScratchFolder,
) -> DataFrame:
    """Return each set's shared ``shingles``, rarest first, and the smallest node per prefix shingle as ``groups``."""
    texts = (
        docs.select(document_key(), "text")
        .join(broadcast_if_small(candidates.select("first.doc", "node")), "doc")
        .dropDuplicates(["node"])
    )
    sets = scratch.store(
        "sets", texts.select("node", _shingles(shingle_size).alias("shingles"))
    )
    postings = sets.select("node", explode("shingles").alias("shingle"))
    frequencies = postings.groupBy("shingle").agg(
        count("*").alias("frequency"), F.min("node").alias("holder")
    )
    shared_shingles = scratch.store("shared", frequencies.filter("frequency > 1"))
    release_shuffles(docs.sparkSession)

    prefix_length = (
        size("held") - expr(f"int((n_shingles * {min_percent} + 99) DIV 100)") + 1
    )
    sorted_sets = scratch.store(
        "ordered",
        postings.join(shared_shingles, "shingle")
        .groupBy("node")
        .agg(
            sort_array(collect_list(struct("frequency", "shingle", "holder"))).alias(
                "held"
            )
        )
        .join(candidates, "node")
        .filter(prefix_length > 0)
        .select(
            "node",
            "weight",
            "n_shingles",
            col("held.shingle").alias("shingles"),
            array_distinct(F.slice("held.holder", 1, prefix_length)).alias("groups"),
            expr("array_min(groups) AS smallest"),
            expr("size(held) AS length"),
            expr(
                "aggregate(held.frequency, 0D, (total, own) -> total + own) / n_shingles AS mean_frequency"
            ),
        ),
    )
    scratch.remove("sets")
    scratch.remove("shared")
    release_shuffles(docs.sparkSession)
    return sorted_sets


def _shingles(shingle_size: int) -> Column:
    @arrow_udf("ARRAY<BIGINT>")
    def hash_shingles(texts: pa.Array) -> pa.Array:
        return to_list_array(list(shingle_sets(texts, shingle_size)))

    return hash_shingles(utf8_bytes())


def _with_cliques(
    sorted_sets: DataFrame,
    min_percent: int,
    count_links: bool,
    sets_per_block: int,
    scratch: ScratchFolder,
) -> DataFrame:
    """Where the sets sharing a ``smallest`` group exceed one block, mark those near its representative as a clique."""
    representative = F.max(struct("mean_frequency", "node")).node.alias("node")
    skewed_groups = sorted_sets.groupBy("smallest").agg(
        representative, count("*").alias("n_sets")
    )
    skewed_groups = scratch.store(
        "masses", skewed_groups.filter(col("n_sets") > sets_per_block)
    )
    if skewed_groups.isEmpty():
        return sorted_sets.withColumn("crowd", lit(None).cast("long"))
    centres = sorted_sets.join(
        broadcast_if_small(skewed_groups), "node", "left_semi"
    ).select("smallest", struct("node", "n_shingles", "shingles").alias("centre"))
    n_missing = size("centre.shingles") - col("overlap")
    n_extra = col("n_shingles") - col("overlap")
    if count_links:
        # In the worst case, two sets lack different shingles of the centre and add different ones.
        in_clique = 2 * (100 * n_missing + min_percent * n_extra) <= (
            100 - min_percent
        ) * size("centre.shingles")
    else:
        is_linked = 100 * col("overlap") >= min_percent * (
            col("centre.n_shingles") + n_extra
        )
        in_clique = is_linked | (col("node") == col("centre.node"))
    return scratch.store(
        "crowded",
        sorted_sets.join(scratch.store("centres", centres), "smallest", "left")
        .withColumn(
            "overlap",
            array_size(array_intersect("shingles", "centre.shingles")).cast("long"),
        )
        .select(*sorted_sets.columns, when(in_clique, col("smallest")).alias("crowd")),
    )


def _find_similar_pairs(
    sets: DataFrame, min_percent: int, sets_per_block: int, scratch: ScratchFolder
) -> DataFrame:
    members = sets.withColumn("group", explode("groups"))
    # Near duplicates share many groups. Skip a group if all its members share a lower group id or a single clique.
    covered_by_earlier_group = "min(smallest) = max(smallest) AND max(smallest) < group"
    is_single_clique = "count(crowd) = count(*) AND min(crowd) = max(crowd)"
    groups = members.groupBy("group").agg(
        expr(
            f"count(*) = 1 OR ({covered_by_earlier_group}) OR ({is_single_clique}) AS idle"
        )
    )
    active_groups = scratch.store("groups", groups.filter("NOT idle").select("group"))
    n_blocks = greatest(
        count("*") / sets_per_block, F.sum("length") / SHINGLES_PER_BLOCK
    )
    blocked_members = assign_blocks(
        members.join(broadcast_if_small(active_groups), "group"), n_blocks, scratch
    )
    return compare_block_pairs(blocked_members, partial(_join_sets, min_percent))


def _join_sets(min_percent: int, meeting: BlockPair) -> None:
    queries = [query for query in meeting.seekers if meeting.open_to(query).any()]
    if not queries:
        return
    shingles = meeting.members["shingles"].combine_chunks()
    lengths = pc.list_value_length(shingles).to_numpy()
    index = SetIndex(
        meeting.members["n_shingles"].to_numpy(), lengths, shingles.flatten().to_numpy()
    )
    for query, matches in index.answers(queries, min_percent):
        meeting.record(query, matches)
