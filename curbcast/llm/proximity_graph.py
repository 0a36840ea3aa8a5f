"""Construction and range search of a flat, robust-pruned graph over one shard's unit vectors.

Based on Subramanya et al., "DiskANN". Operations are vectorized across all nodes or queries in a
shard. A graph is stored as a matrix of neighbour indices, padded with -1.
"""

import numpy as np

_NUM_ENTRY_POINTS = 8


def fit_centroids(
    vectors: np.ndarray, num_clusters: int, num_iterations: int = 4
) -> np.ndarray:
    """Run spherical k-means. Farthest-first seeding gives a near-duplicate cluster only one seed."""
    seeds, max_similarity = [0], vectors @ vectors[0]
    for _ in range(1, min(num_clusters, len(vectors))):
        seeds.append(max_similarity.argmin())
        max_similarity = np.maximum(max_similarity, vectors @ vectors[seeds[-1]])
    centroids = vectors[seeds]
    for _ in range(num_iterations):
        sums = 1e-3 * centroids
        np.add.at(sums, (vectors @ centroids.T).argmax(axis=1), vectors)
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return centroids


def find_medoids(vectors: np.ndarray) -> np.ndarray:
    """Return the search entry points: the nodes nearest to a few cluster centroids."""
    return np.unique(
        (fit_centroids(vectors, _NUM_ENTRY_POINTS) @ vectors.T).argmax(axis=1)
    )


def build_graph(
    vectors: np.ndarray, max_degree: int, beam: int, alpha: float
) -> np.ndarray:
    """Build the graph: search a random graph for each node, prune, and add reverse edges."""
    num_nodes = len(vectors)
    random_graph = np.random.default_rng(num_nodes).integers(
        num_nodes, size=(num_nodes, max_degree)
    )
    random_graph[:, 0] = np.roll(np.arange(num_nodes), 1)
    candidates, _ = greedy_search(
        vectors, _to_adjacency_lists(_to_adjacency_matrix(random_graph)), vectors, beam
    )
    forward_edges = _to_adjacency_matrix(
        robust_prune(vectors, np.hstack([candidates, random_graph]), max_degree, alpha)
    )
    return robust_prune(
        vectors, _to_adjacency_lists(forward_edges | forward_edges.T), max_degree, alpha
    )


def robust_prune(
    vectors: np.ndarray, candidates: np.ndarray, max_degree: int, alpha: float
) -> np.ndarray:
    """Select up to ``max_degree`` neighbours per node by repeatedly taking the nearest candidate
    and pruning those that are ``alpha`` times closer to that candidate than to the node.
    """
    rows = np.arange(len(vectors))
    candidates = np.where(candidates == rows[:, None], -1, candidates)
    similarity = _similarities(vectors, vectors, candidates)
    top_indices = np.argsort(-similarity, axis=1)[:, : 3 * max_degree]
    candidates = candidates[rows[:, None], top_indices]
    similarity = similarity[rows[:, None], top_indices]
    is_eligible = candidates >= 0
    graph = np.full((len(vectors), max_degree), -1)
    for slot in range(max_degree):
        nearest = is_eligible.argmax(axis=1)
        graph[:, slot] = np.where(
            is_eligible.any(axis=1), candidates[rows, nearest], -1
        )
        is_eligible &= candidates != graph[:, slot, None]
        neighbour_similarity = _similarities(
            vectors[graph[:, slot]], vectors, np.where(is_eligible, candidates, -1)
        )
        is_eligible &= alpha**2 * (1 - neighbour_similarity) > 1 - similarity
    return graph


def greedy_search(
    vectors: np.ndarray, graph: np.ndarray, queries: np.ndarray, beam: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``beam`` nodes and their similarities for each query, using best-first search
    from the medoids."""
    rows = np.arange(len(queries))[:, None]
    nodes = np.full((len(queries), beam), -1)
    scores = np.full((len(queries), beam), -np.inf)
    # The extra last column is a sentinel for the -1 padding, so it is never visited or expanded.
    visited = np.zeros((len(queries), len(vectors) + 1), bool)
    visited[:, -1] = True
    expanded = visited.copy()
    frontier = np.tile(find_medoids(vectors), (len(queries), 1))
    while len(rows):
        active = rows[:, 0]
        frontier = np.where(visited[rows, frontier], -1, frontier)
        visited[rows, frontier] = True
        candidates = np.hstack([nodes[active], frontier])
        candidate_scores = np.hstack(
            [scores[active], _similarities(queries[active], vectors, frontier)]
        )
        top_indices = np.argsort(-candidate_scores, axis=1)[:, :beam]
        nodes[active], scores[active] = (
            np.take_along_axis(x, top_indices, 1)
            for x in (candidates, candidate_scores)
        )
        is_unexpanded = ~expanded[rows, nodes[active]]
        rows = rows[is_unexpanded.any(axis=1)]
        is_unexpanded = is_unexpanded[is_unexpanded.any(axis=1)]
        next_nodes = nodes[rows[:, 0], is_unexpanded.argmax(axis=1)]
        expanded[rows[:, 0], next_nodes] = True
        frontier = graph[next_nodes]
    return nodes, scores


def range_search(
    vectors: np.ndarray,
    adjacency: np.ndarray,
    queries: np.ndarray | None,
    min_similarity: float,
    beam: int,
) -> np.ndarray:
    """Return a boolean query-by-node matrix of the matches found at or above ``min_similarity``.

    ``adjacency`` is the graph as a boolean matrix. After the greedy search, every node found in
    range is expanded in turn, so the result may be far larger than the beam. If ``queries`` is
    None, the nodes are used as the queries, and each search also starts from its own node.
    """
    is_self_join = queries is None
    queries = vectors if is_self_join else queries
    nodes, scores = greedy_search(
        vectors, _to_adjacency_lists(adjacency), queries, beam
    )
    matches = (
        np.eye(len(vectors), dtype=bool)
        if is_self_join
        else np.zeros((len(queries), len(adjacency)), bool)
    )
    matches[
        np.nonzero(scores >= min_similarity)[0], nodes[scores >= min_similarity]
    ] = True
    undirected = (adjacency | adjacency.T).astype(np.float32)
    active = np.arange(len(queries))
    frontier = matches
    while (has_frontier := frontier.any(axis=1)).any():
        active = active[has_frontier]
        candidates = (
            frontier[has_frontier].astype(np.float32) @ undirected > 0
        ) & ~matches[active]
        frontier = np.zeros_like(candidates)
        node_mask = candidates.any(axis=0)
        frontier[:, node_mask] = (
            queries[active] @ vectors[node_mask].T >= min_similarity
        )
        frontier &= candidates
        matches[active] |= frontier
    return matches


def _similarities(
    queries: np.ndarray, vectors: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    """Return each query's cosine similarity to its row of nodes, with ``-inf`` for padding."""
    similarity = np.full(nodes.shape, -np.inf, vectors.dtype)
    for column, node_indices in enumerate(nodes.T):
        rows = np.flatnonzero(node_indices >= 0)
        similarity[rows, column] = np.einsum(
            "ij,ij->i", queries[rows], vectors[node_indices[rows]]
        )
    return similarity


def _to_adjacency_matrix(graph: np.ndarray) -> np.ndarray:
    adjacency = np.zeros((len(graph), len(graph) + 1), bool)
    adjacency[np.arange(len(graph))[:, None], graph] = True
    return adjacency[:, :-1]


def _to_adjacency_lists(adjacency: np.ndarray) -> np.ndarray:
    degrees = adjacency.sum(axis=1)
    graph = np.full((len(adjacency), max(degrees.max(), 1)), -1)
    graph[np.arange(graph.shape[1]) < degrees[:, None]] = np.nonzero(adjacency)[1]
    return graph
