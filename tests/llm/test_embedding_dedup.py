from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from skytally.llm.embedding_dedup import GraphSearchConfig, find_near_duplicates
from skytally.llm.flat_graph import UNSEEN, build_graph, greedy_search
from tests.llm import brute_force
from tests.llm.corpora import to_multiset, with_conflicting_columns


def embeddings(spark, rows):
    schema = "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT"
    return with_conflicting_columns(spark.createDataFrame(rows, schema).coalesce(3))


def make_clustered_vectors(
    sizes_and_spreads: list[tuple[int, float]], dimensions: int = 48
) -> np.ndarray:
    rng = np.random.default_rng(3)
    vectors = np.vstack(
        [
            rng.normal(size=dimensions) + spread * rng.normal(size=(size, dimensions))
            for size, spread in sizes_and_spreads
        ]
    )
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def build_adjacency_matrix(vectors: np.ndarray) -> np.ndarray:
    normalized = vectors.astype(float)
    normalized /= np.linalg.norm(normalized, axis=1, keepdims=True)
    return (normalized @ normalized.T >= 0.93) & ~np.eye(len(vectors), dtype=bool)


def test_greedy_search_finds_neighbors_without_visiting_most_nodes():
    vectors = make_clustered_vectors([(60, 0.1), *[(2, 0.2)] * 500])
    edges = build_graph(vectors, degree=8, beam=12)
    similarities = greedy_search(
        vectors, edges, vectors, beam=12, known=edges, in_range=0.93
    )
    matches = (similarities >= 0.93) | (similarities.T >= 0.93)
    assert edges.sum(axis=1).max() <= 8
    assert matches[:60, :60].mean() > 0.99
    assert matches[60:, 60:][build_adjacency_matrix(vectors)[60:, 60:]].mean() > 0.9
    assert (similarities > UNSEEN).mean() < 0.3


def test_sharded_search_meets_recall_target_without_false_positives(spark):
    # A dense cluster with a third of the rows, a loose cluster larger than a shard, and pairs near the threshold.
    vectors = make_clustered_vectors(
        [(700, 0.08), (200, 0.26), *[(2, 0.25)] * 300, *[(1, 0)] * 600]
    )
    rows = [(i, vector.tolist(), 1) for i, vector in enumerate(vectors)]
    result = find_near_duplicates(
        embeddings(spark, rows), search=GraphSearchConfig(shard_size=128)
    )
    _, n_links, component, _ = np.array(sorted(result.rows.collect())).T
    true_links = build_adjacency_matrix(vectors).sum(axis=1)
    assert (n_links <= true_links).all()
    assert (n_links[:700] == 699).all() and (component[:700] == 0).all()
    for subset in (slice(700, 900), slice(900, 1500)):
        assert n_links[subset].sum() >= 0.95 * true_links[subset].sum()
    assert (component[1500:] == np.arange(1500, 2100)).all()
    assert result.recall == pytest.approx(
        (n_links[true_links > 0] / true_links[true_links > 0]).mean(), abs=0.02
    )


def test_search_widens_when_audited_recall_is_too_low(spark, caplog):
    vectors = make_clustered_vectors([(2, 0.25)] * 300)
    rows = [(i, vector.tolist(), 1) for i, vector in enumerate(vectors)]
    narrow_config = GraphSearchConfig(
        shard_size=64, overlap=1, degree=6, beam=1, min_recall=0.99
    )
    with caplog.at_level("INFO", "skytally.llm.embedding_dedup"):
        result = find_near_duplicates(embeddings(spark, rows), search=narrow_config)
    assert caplog.text.count("audited recall") > 1
    assert (
        sum(row.n_links for row in result.rows.collect())
        >= 0.99 * build_adjacency_matrix(vectors).sum()
    )


def test_edge_cases_match_brute_force(spark):
    def unit_vector(degrees: float) -> list[float]:
        return [float(np.cos(np.radians(degrees))), float(np.sin(np.radians(degrees)))]

    valid_rows = [
        (5, unit_vector(0), 1),
        (5, unit_vector(0), 1),
        (3, unit_vector(21), 1),
        (4, unit_vector(42), 1),
        (6, unit_vector(64), 1),
    ]
    valid_rows += [
        (None, [3e38, 0.0], 1),
        (7, unit_vector(0), 2),
        (8, [1.0, 0.0, 0.0], 1),
        (None, unit_vector(180), 1),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 0.0],
    ]
    invalid_rows = [(20 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    invalid_rows += [(1, unit_vector(0), None), (2, unit_vector(0), None)]

    def is_linked(i: int, j: int) -> bool:
        (_, left, left_label), (_, right, right_label) = valid_rows[i], valid_rows[j]
        return (
            left_label == right_label
            and len(left) == len(right)
            and build_adjacency_matrix(np.array([left, right]))[0, 1]
        )

    ids = [row[0] for row in valid_rows]
    expected = [
        (vec_id, *result, vec_id == result[1])
        for vec_id, result in zip(ids, brute_force.classes(ids, is_linked))
    ]
    expected += [(row[0], 0, row[0], True) for row in invalid_rows]
    assert to_multiset(
        find_near_duplicates(embeddings(spark, valid_rows + invalid_rows)).rows, "*"
    ) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    result = find_near_duplicates(embeddings(spark, []))
    assert (result.rows.collect(), result.recall) == ([], 1.0)
