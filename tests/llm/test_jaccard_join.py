from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skytally.llm.components import connected_components
from skytally.llm.jaccard_join import jaccard_join, keep_first_per_cluster
from skytally.llm.set_index import SetIndex
from tests.llm import brute_force
from tests.llm.corpora import (
    to_multiset,
    documents,
    edge_case_documents,
    make_text,
    words,
)


def build_set_index(sets: list[frozenset]) -> SetIndex:
    sizes = np.array([len(token_set) for token_set in sets])
    return SetIndex(
        sizes,
        sizes,
        np.array([token for token_set in sets for token in sorted(token_set)]),
    )


@settings(max_examples=150, deadline=None, database=None)
@given(
    edits=st.lists(
        st.frozensets(st.integers(1, 40), max_size=14), min_size=1, max_size=25
    ),
    percent=st.sampled_from([1, 30, 75, 90, 100]),
)
def test_set_index_matches_brute_force(edits, percent):
    sets = [frozenset(range(25)) ^ edit for edit in edits]
    actual = {
        query: list(matches)
        for query, matches in build_set_index(sets).answers(
            list(range(len(sets))), percent
        )
    }
    assert actual == {
        i: [
            j
            for j, candidate in enumerate(sets)
            if j != i and brute_force.is_similar(query_set, candidate, percent)
        ]
        for i, query_set in enumerate(sets)
    }


def test_highly_similar_sets_share_one_probe(monkeypatch):
    index = build_set_index(
        [frozenset(range(100)) - {omitted} for omitted in range(50)]
    )
    probe_calls = []
    monkeypatch.setattr(
        index,
        "probe",
        lambda *args: probe_calls.append(args) or SetIndex.probe(index, *args),
    )
    assert [len(matches) for _, matches in index.answers(list(range(50)), 75)] == [
        49
    ] * 50
    assert len(probe_calls) == 1


def test_probe_applies_positional_filter():
    index = build_set_index(
        [frozenset(range(10, 20)), frozenset(range(1, 11)), frozenset(range(9, 19))]
    )
    assert index.probe(0, 75).tolist() == [0, 2]


def make_corpus() -> list[tuple]:
    rng, texts = random.Random(7), []
    for group in range(6):
        text = words(40 + 30 * group, group)
        for variant in range(14):
            edited = list(text)
            for _ in range(rng.randrange(4)):
                edited[rng.randrange(len(text))] = f"edit{rng.randrange(2)}"
            texts.append(" ".join(edited))
            text = edited if variant % 4 == 0 else text
    boilerplate = make_text(30, "boilerplate")
    boundary_words = words(12, "edge")
    texts += [
        f"{boilerplate} {make_text(count, f'tail{count}')}" for count in range(1, 16)
    ]
    texts += [" ".join(boundary_words[:count]) for count in (7, 8, 10, 12)]
    texts += [
        "Two WORDS",
        "two\twords",
        "words two",
        "two words É",
        "two words é",
        *[make_text(20, "copied")] * 30,
    ]
    return [*enumerate(texts), *edge_case_documents(), (None, texts[0])]


@pytest.mark.parametrize("percent, sets_per_block", [(75, 1024), (75, 4), (50, 1024)])
def test_links_and_components_match_brute_force(spark, percent, sets_per_block):
    ids, texts = zip(*make_corpus())
    sets = [brute_force.shingles(text) for text in texts]
    expected = brute_force.classes(
        ids, lambda i, j: brute_force.is_similar(sets[i], sets[j], percent)
    )
    joined = jaccard_join(
        documents(spark, make_corpus()),
        min_percent=percent,
        sets_per_block=sets_per_block,
    )
    assert to_multiset(
        joined, "doc_id", "n_shingles", "n_links", "component_id"
    ) == Counter(
        (doc_id, len(shingles), *result)
        for doc_id, shingles, result in zip(ids, sets, expected)
    )


def test_components_match_brute_force_without_link_counts(spark):
    ids, texts = zip(*make_corpus())
    sets = [brute_force.shingles(text) for text in texts]
    expected = brute_force.classes(
        ids, lambda i, j: brute_force.is_similar(sets[i], sets[j], 75)
    )
    joined = jaccard_join(
        documents(spark, make_corpus()), count_links=False, sets_per_block=4
    )
    assert "n_links" not in joined.columns
    assert to_multiset(joined, "doc_id", "component_id") == Counter(
        (doc_id, result[1]) for doc_id, result in zip(ids, expected)
    )


def test_large_near_duplicate_cluster_skips_pairwise_comparison(spark, monkeypatch):
    def fail_if_called(*args):
        raise AssertionError("sets were compared")

    monkeypatch.setattr("skytally.llm.jaccard_join._join_sets", fail_if_called)
    text = words(300, "mass")
    rows = [
        (i, " ".join([*text[: i % 300], f"edit{i}", *text[i % 300 + 1 :]]))
        for i in range(1500)
    ]
    assert to_multiset(
        jaccard_join(documents(spark, rows)), "n_links", "component_id"
    ) == {(1499, 0): 1500}


def test_keeps_one_row_per_cluster_with_all_columns(spark):
    text = make_text(50, 1)
    docs = documents(
        spark,
        [
            (2, text),
            (2, text),
            (3, text + " more"),
            (None, text),
            (4, None),
            (4, None),
            (5, "own"),
        ],
    )
    deduplicated = keep_first_per_cluster(docs, jaccard_join(docs))
    assert deduplicated.columns == docs.columns
    assert to_multiset(deduplicated, "doc_id", "doc") == {
        (2, "theirs"): 1,
        (4, "theirs"): 2,
        (5, "theirs"): 1,
    }


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(documents(spark, [])).collect() == []


def test_connected_components_are_merged_across_tasks(spark):
    nodes = random.Random(1).sample(range(-500, 500), 300)
    chain, star = nodes[:100], nodes[100:]
    edges = [*zip(chain, chain[1:]), *((star[0], leaf) for leaf in star), (1000, 1000)]
    components = connected_components(
        spark.createDataFrame(edges, "node BIGINT, root BIGINT"), edges_per_task=80
    )
    assert to_multiset(components, "node", "root") == {
        (node, min(group)): 1
        for group in (chain, star)
        for node in group
        if node != min(group)
    }
