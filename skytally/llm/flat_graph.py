"""A robust-pruned proximity graph over one shard's unit vectors (Subramanya et al., 2019).

The graph is a boolean adjacency matrix. All queries traverse it in lockstep, so each step takes only a few
vectorized operations.
"""

from __future__ import annotations

import numpy as np

UNSEEN = np.float32(-np.inf)

# The first pass keeps only short edges; the second also keeps longer ones, which shortens search paths.
_ALPHAS = 1.0, 1.2
_CANDIDATES_PER_EDGE = 3
_BUILD_BEAM_FACTOR = 2


def build_graph(vectors: np.ndarray, degree: int, beam: int) -> np.ndarray:
    """Build a graph from random edges in two passes, each searching for every vector and pruning its visited set."""
    n = len(vectors)
    edges = np.zeros((n, n), bool)
    edges[
        np.arange(n)[:, None],
        np.random.default_rng(0).integers(n, size=(n, degree // 2 + 1)),
    ] = True
    for alpha in _ALPHAS:
        similarity = greedy_search(
            vectors, edges, vectors, _BUILD_BEAM_FACTOR * beam, known=edges
        )
        edges = robust_prune(
            vectors, np.maximum(similarity, similarity.T), degree, alpha
        )
    return edges


def robust_prune(
    vectors: np.ndarray, similarity: np.ndarray, degree: int, alpha: float
) -> np.ndarray:
    """Select up to ``degree`` neighbours per vector, nearest first.

    A candidate is pruned if it is at least ``alpha`` times closer to a selected neighbour than to the vector itself.
    """
    similarity = np.where(np.eye(len(vectors), dtype=bool), UNSEEN, similarity)
    candidates = np.argsort(-similarity, axis=1)[:, : _CANDIDATES_PER_EDGE * degree]
    source_similarity = np.take_along_axis(similarity, candidates, axis=1)
    candidate_vectors = vectors[candidates]
    pairwise_similarity = candidate_vectors @ candidate_vectors.transpose(0, 2, 1)
    occludes = alpha**2 * (1 - pairwise_similarity) <= 1 - source_similarity[:, None, :]

    edges = np.zeros(similarity.shape, bool)
    available = source_similarity > UNSEEN
    for _ in range(degree):
        sources = np.flatnonzero(available.any(axis=1))
        selected = available[sources].argmax(axis=1)
        edges[sources, candidates[sources, selected]] = True
        available[sources] &= ~occludes[sources, selected]
        available[sources, selected] = False
    return edges


def greedy_search(
    vectors: np.ndarray,
    edges: np.ndarray,
    queries: np.ndarray,
    beam: int,
    known: np.ndarray,
    in_range: float = np.inf,
) -> np.ndarray:
    """Run a beam search per query and return its similarity to each visited vector, or ``UNSEEN`` if unvisited.

    Each search starts at the medoid and the query's ``known`` neighbours. It repeatedly expands the nearest
    unexpanded vector, and stops once ``beam`` expanded vectors are nearer than that one. Vectors with a similarity
    of at least ``in_range`` do not count towards this limit, so every match widens the beam. Edges are treated as
    undirected, and a ring through all vectors lets the search escape clusters that have no outgoing edges.
    """
    edges = edges | np.roll(np.eye(len(vectors), dtype=bool), 1, axis=1)
    edges = edges | edges.T
    medoid = (vectors @ vectors.sum(axis=0)).argmax()
    similarity, frontier = np.full((2, *known.shape), UNSEEN)
    unvisited = np.ones(known.shape, bool)
    beams = np.full((len(queries), beam), UNSEEN)

    active = np.arange(len(queries))
    candidate_mask = known | (np.arange(len(vectors)) == medoid)
    while len(active):
        active_idx, node = np.divmod(
            np.flatnonzero(candidate_mask & unvisited[active]), len(vectors)
        )
        query = active[active_idx]
        unvisited[query, node] = False
        similarity[query, node] = frontier[query, node] = np.einsum(
            "ij,ij->i", queries[query], vectors[node]
        )

        nearest = frontier[active].argmax(axis=1)
        worst_slot = beams[active].argmin(axis=1)
        improves_beam = frontier[active, nearest] > beams[active, worst_slot]
        active = active[improves_beam]
        nearest = nearest[improves_beam]
        worst_slot = worst_slot[improves_beam]
        best_similarity = frontier[active, nearest]
        beams[active, worst_slot] = np.where(
            best_similarity < in_range, best_similarity, beams[active, worst_slot]
        )
        frontier[active, nearest] = UNSEEN
        candidate_mask = edges[nearest]
    return similarity
