from __future__ import annotations

from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, lit, substring

from skytally.llm.mixing import MixtureLevel, mix_sources, word_count
from tests.llm.corpora import to_multiset, documents, edge_case_documents


def make_hierarchical_corpus(spark, tokens_per_leaf: dict[str, int]):
    """Build documents that count as ten tokens each. Their text is a three-letter leaf: domain, language, source."""
    leaves = [
        leaf
        for leaf, n_tokens in tokens_per_leaf.items()
        for _ in range(n_tokens // 10)
    ]
    return documents(spark, list(enumerate(leaves)))


def levels(**weights: float) -> list[MixtureLevel]:
    return [MixtureLevel(substring("text", depth, 1), weights) for depth in (1, 2, 3)]


@pytest.mark.parametrize(
    "supply, expected",
    [
        (
            {"Aex": 900, "Aey": 900, "Afx": 900, "Bex": 900},
            {"Aex": 150, "Aey": 150, "Afx": 300, "Bex": 200},
        ),
        (
            {"Aex": 20, "Aey": 900, "Afx": 900, "Bex": 900},
            {"Aex": 40, "Aey": 260, "Afx": 300, "Bex": 200},
        ),
        (
            {"Aex": 20, "Aey": 100, "Afx": 900, "Bex": 900},
            {"Aex": 40, "Aey": 200, "Afx": 360, "Bex": 200},
        ),
        (
            {"Aex": 20, "Aey": 100, "Afx": 160, "Bex": 900},
            {"Aex": 40, "Aey": 200, "Afx": 320, "Bex": 240},
        ),
        ({"Aex": 20, "Aez": 900, "Bex": 30}, {"Aex": 40, "Bex": 60}),
    ],
    ids=[
        "no shortage",
        "short source",
        "short language",
        "short domain",
        "short corpus",
    ],
)
def test_shortfall_is_reallocated_to_nearest_leaves_with_capacity(
    spark, supply, expected
):
    mixture = mix_sources(
        make_hierarchical_corpus(spark, supply),
        levels(A=3, z=0),
        lit(10),
        budget=800,
        max_epochs=2,
    )
    assert {
        "".join(row.leaf): row.budget for row in mixture.leaves.collect()
    } == expected
    sampled = to_multiset(mixture.documents, "text", "doc_id", "epoch")
    assert set(sampled.values()) == {1} and {epoch for _, _, epoch in sampled} <= {0, 1}
    assert {
        leaf: 10 * n for leaf, n in Counter(leaf for leaf, _, _ in sampled).items()
    } == expected


def test_last_epoch_is_seeded_prefix_closest_to_budget_regardless_of_partitioning(
    spark,
):
    docs = make_hierarchical_corpus(spark, {"Aex": 3000})
    n_tokens = col("doc_id") % 50
    single_level = [MixtureLevel(lit("all"))]
    full_mixture = mix_sources(
        docs, single_level, n_tokens, budget=10**9, max_epochs=2
    ).documents
    orders = [
        [
            row.doc_id
            for row in full_mixture.orderBy("draw").collect()
            if row.epoch == epoch
        ]
        for epoch in (0, 1)
    ]
    assert orders[0] != orders[1] and sorted(orders[0]) == sorted(orders[1]) == list(
        range(300)
    )
    cumulative_tokens = [0, *accumulate(doc_id % 50 for doc_id in orders[1])]
    prefix = orders[1][
        : min(
            range(301),
            key=lambda length: (abs(cumulative_tokens[length] - 3000), -length),
        )
    ]

    def get_last_epoch_ids(df, **kwargs) -> set[int]:
        mixed = mix_sources(
            df, single_level, n_tokens, budget=cumulative_tokens[-1] + 3000, **kwargs
        ).documents
        return {row.doc_id for row in mixed.filter("epoch = 1").collect()}

    assert (
        get_last_epoch_ids(docs)
        == get_last_epoch_ids(docs.repartition(5))
        == set(prefix)
    )
    assert get_last_epoch_ids(docs, seed=1) != set(prefix)


def test_edge_case_rows_are_kept_when_within_budget(spark):
    docs = documents(spark, edge_case_documents()).withColumn("epoch", lit("replaced"))
    mixed = mix_sources(docs, [MixtureLevel(lit(None))], word_count()).documents
    assert mixed.columns == [*docs.columns, "leaf", "draw"]
    assert to_multiset(mixed, "doc_id", "text", "epoch", "tokens") == Counter(
        (*row, 0, "theirs") for row in edge_case_documents()
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        mix_sources(documents(spark, []), levels(), word_count()).documents.collect()
        == []
    )


def test_rejects_negative_weight(spark):
    with pytest.raises(ValueError, match="negative"):
        levels(A=-1)
