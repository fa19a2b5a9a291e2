"""Resample a corpus to target weights over a hierarchy such as domain, language and source.

A token budget is allocated top-down by weight. A node can supply its tokens at most ``max_epochs``
times. Any shortfall is redistributed to its siblings, and only their combined shortfall passes to
the siblings of their parent. Each leaf then fills its budget with whole epochs and a prefix of one more.

Only built-in Spark functions are used. Budgets and sampling cutoffs are computed from token counts,
then joined to the documents as one row per leaf.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    ceil,
    coalesce,
    col,
    count,
    create_map,
    desc,
    explode,
    expr,
    floor,
    greatest,
    lag,
    least,
    lit,
    regexp_count,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from skytally.llm.documents import document_key, unpack_rows
from skytally.sources.scratch import ScratchFolder, broadcast_if_small


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the hierarchy: the column that selects a document's branch, and the relative branch weights.

    A null branch is treated as the empty string. Branches missing from ``weights`` use ``default_weight``.
    """

    branch: Column
    weights: Mapping[str, float] = field(default_factory=dict)
    default_weight: float = 1.0

    def __post_init__(self):
        if not all(
            0 <= weight < math.inf
            for weight in (*self.weights.values(), self.default_weight)
        ):
            raise ValueError("weights must be finite and not negative")

    def weight_of(self, branch_name: Column) -> Column:
        entries = [
            lit(value)
            for key, weight in self.weights.items()
            for value in (key, float(weight))
        ]
        configured_weight = try_element_at(
            create_map(*entries).cast("map<string, double>"), branch_name
        )
        return coalesce(configured_weight, lit(float(self.default_weight)))


@dataclass(frozen=True)
class Mixture:
    """The sampled documents and the sampling plan for each leaf.

    ``documents``: the input rows, repeated once per epoch that samples them, with ``leaf`` (the path in the
    hierarchy), ``epoch`` (zero-based) and ``draw`` (the sort key within that epoch, from 0 to 1).

    ``leaves``: ``leaf``, ``n_documents``, ``n_tokens``, ``budget``, ``whole_epochs`` and ``last_draw``, the
    inclusive cutoff for the final partial epoch (null if that epoch is empty).
    """

    documents: DataFrame
    leaves: DataFrame


def word_count() -> Column:
    """Count the whitespace-separated words in ``text`` as an approximation of its token count."""
    return coalesce(regexp_count("text", lit(r"\S+")), lit(0)).cast("long")


def mix_sources(
    docs: DataFrame,
    levels: Sequence[MixtureLevel],
    token_count: Column,
    budget: int | None = None,
    max_epochs: int = 4,
    seed: int = 0,
) -> Mixture:
    """Sample ``budget`` tokens (by default, the total in ``docs``) in the proportions given by ``levels``.

    Leaf budgets sum to exactly ``budget``, or to the total capacity if that is lower. Documents are never
    truncated: each leaf takes the prefix whose token count is closest to its budget. The result depends on
    ``seed`` and the rows, not on their order or partitioning.

    Documents without tokens (a null or negative count is 0) use no budget and are sampled like any others,
    but a leaf with no tokens, or with a weight of 0 on its path, is excluded. Rows with the same id and text each
    count, and are included or excluded together. Existing ``leaf``, ``epoch`` and ``draw`` columns are overwritten.
    """
    if not levels or max_epochs < 1 or (budget or 0) < 0:
        raise ValueError(
            "a mixture needs a level, at least one epoch and a budget that is not negative"
        )
    scratch = ScratchFolder(docs.sparkSession, "mixture")
    leaf = array(
        *(coalesce(level.branch.cast("string"), lit("")) for level in levels)
    ).alias("leaf")
    doc_token_counts = scratch.store(
        "counted",
        docs.select(
            document_key(),
            leaf,
            greatest(token_count.cast("long"), lit(0)).alias("tokens"),
        ),
    )
    leaf_totals = scratch.store(
        "supply",
        doc_token_counts.groupBy("leaf").agg(
            count("*").alias("n_documents"), F.sum("tokens").alias("n_tokens")
        ),
    )
    if budget is None:
        budget = leaf_totals.agg(F.sum("n_tokens")).first()[0] or 0
    budgets = scratch.store(
        "budgets", _allocate_leaf_budgets(leaf_totals, levels, budget, max_epochs)
    )
    cutoffs = _find_draw_cutoffs(doc_token_counts, budgets, seed)
    leaves = scratch.store("leaves", budgets.join(cutoffs, "leaf", "left"))
    scratch.remove("counted")

    in_partial_epoch = coalesce(
        _uniform_draw(seed, "whole_epochs") <= col("last_draw"), lit(False)
    )
    n_epochs = col("whole_epochs") + in_partial_epoch.cast("int")
    draws = transform(
        when(n_epochs > 0, sequence(lit(0), n_epochs - 1)),
        lambda epoch: struct(
            epoch.alias("number"), _uniform_draw(seed, epoch).alias("draw")
        ),
    )
    docs_with_plan = docs.select(document_key(), leaf, struct("*").alias("row")).join(
        broadcast_if_small(leaves), "leaf"
    )
    sampled = unpack_rows(docs_with_plan, leaf=col("leaf"), epoch=draws).withColumn(
        "epoch", explode("epoch")
    )
    return Mixture(
        sampled.withColumns({"epoch": col("epoch.number"), "draw": col("epoch.draw")}),
        leaves,
    )


def _uniform_draw(seed: int, epoch: Column | str) -> Column:
    return shiftrightunsigned(xxhash64(lit(seed), epoch, "doc"), 11) / float(2**53)


def _allocate_leaf_budgets(
    leaf_totals: DataFrame, levels: Sequence[MixtureLevel], budget: int, max_epochs: int
) -> DataFrame:
    weights = array(
        *(level.weight_of(col("leaf")[depth]) for depth, level in enumerate(levels))
    )
    eligible_leaves = leaf_totals.withColumn("weights", weights).filter(
        (array_min("weights") > 0) & (col("n_tokens") > 0)
    )
    allocations = None
    for depth in range(len(levels)):
        nodes = (
            eligible_leaves.groupBy(
                F.slice("leaf", 1, depth + 1).alias("node"),
                col("weights")[depth].alias("weight"),
            )
            .agg((F.sum("n_tokens") * max_epochs).alias("capacity"))
            .withColumn("parent", F.slice("node", 1, depth))
        )
        if allocations is None:
            allocations = _allocate_sibling_budgets(
                nodes.withColumn("available", lit(budget))
            )
        else:
            allocations = _allocate_sibling_budgets(
                nodes.join(allocations.toDF("parent", "available"), "parent")
            )
    whole_epochs = expr("int(budget DIV n_tokens)")
    return leaf_totals.join(allocations.toDF("leaf", "budget"), "leaf").withColumn(
        "whole_epochs", whole_epochs
    )


def _allocate_sibling_budgets(nodes: DataFrame) -> DataFrame:
    """Allocate ``min(capacity, rate * weight)`` to each ``node``, at the rate that exhausts ``available``.

    This is weighted water-filling: siblings saturate in order of capacity per weight. Assuming that exactly the
    siblings before a node are saturated gives a lower bound on the rate. The bound is tight for one node, so the
    true rate is the maximum.
    """
    sibling_window = Window.partitionBy("parent")
    saturation_window = sibling_window.orderBy(col("capacity") / col("weight"), "node")
    cumulative_window = saturation_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    reverse_window = sibling_window.orderBy(
        desc(col("capacity") / col("weight")), desc("node")
    )
    remaining_budget = (
        col("available") - F.sum("capacity").over(cumulative_window) + col("capacity")
    )
    share = least(col("capacity"), F.max("rate").over(sibling_window) * col("weight"))
    # Round the running total rather than each share to keep the sum exact.
    budget = col("reached") - lag("reached", 1, 0).over(saturation_window)
    return (
        nodes.withColumn(
            "rate", remaining_budget / F.sum("weight").over(reverse_window)
        )
        .withColumn("share", share)
        .withColumn(
            "reached", F.round(F.sum("share").over(cumulative_window)).cast("long")
        )
        .select("node", budget.alias("budget"))
    )


def _find_draw_cutoffs(
    doc_token_counts: DataFrame, budgets: DataFrame, seed: int
) -> DataFrame:
    """Find each leaf's ``last_draw`` by bucketing the draws and sorting only the bucket that contains the cutoff.

    With sqrt(n) buckets for n documents, a leaf of ten billion documents sends 100,000 rows to a single task.
    """
    n_buckets = ceil(sqrt("n_documents"))
    bucketed = (
        doc_token_counts.join(broadcast_if_small(budgets), "leaf")
        .withColumns(
            {
                "draw": _uniform_draw(seed, "whole_epochs"),
                "wanted": col("budget") % col("n_tokens"),
            }
        )
        .withColumn("stretch", floor(col("draw") * n_buckets))
    )
    bucket_window = Window.partitionBy("leaf").orderBy("stretch")
    cutoff_buckets = (
        bucketed.groupBy("leaf", "wanted", "stretch")
        .agg(F.sum("tokens").alias("held"), F.max("draw").alias("highest"))
        .withColumn(
            "missing", col("wanted") - F.sum("held").over(bucket_window) + col("held")
        )
        .withColumn("draw_before", lag("highest").over(bucket_window))
        .filter((col("missing") > 0) & (col("missing") <= col("held")))
        .select("leaf", "stretch", "missing", "draw_before")
    )
    cumulative_tokens = F.sum("tokens").over(Window.partitionBy("leaf").orderBy("draw"))
    return (
        bucketed.join(cutoff_buckets, ["leaf", "stretch"])
        .groupBy("leaf", "missing", "draw_before", "draw")
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn(
            "mostly_fits", 2 * cumulative_tokens - col("tokens") <= 2 * col("missing")
        )
        .groupBy("leaf")
        .agg(
            F.max(
                when(col("mostly_fits"), col("draw")).otherwise(col("draw_before"))
            ).alias("last_draw")
        )
    )
