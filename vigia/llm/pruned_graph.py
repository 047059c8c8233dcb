"""Build and search the Vamana graph for one shard of vectors (Subramanya et al., 2019).

A point is inserted by searching for it in the current graph and pruning the visited nodes to select its neighbours.
Points are inserted in batches that at most double the graph size, and searches are vectorized across each batch.

``edges`` holds one adjacency list per node, padded with -1. Distances are squared Euclidean.
"""

import numpy as np

# Use the first nodes as entry points, so a search cannot get stuck in a tight cluster around a single entry point.
_NUM_ENTRY_POINTS = 16
_BATCH_SIZE = 256
_NEAR_DUPLICATE_RATIO = 1.001


def _compute_distances(
    vectors: np.ndarray, nodes: np.ndarray, targets: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Return squared distances from each target to its row of ``nodes``, or infinity where ``mask`` is false."""
    diffs = vectors[nodes[mask]]
    diffs -= np.repeat(targets, mask.sum(axis=1), axis=0)
    distances = np.full(nodes.shape, np.inf, vectors.dtype)
    distances[mask] = np.einsum("ij,ij->i", diffs, diffs)
    return distances


def _beam_search(
    vectors: np.ndarray, edges: np.ndarray, targets: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Return the ``width`` nearest nodes found for each target and all nodes expanded during its search."""
    rows = np.arange(len(targets))[:, None]
    num_entry_points = min(_NUM_ENTRY_POINTS, len(edges))
    # The last column of both masks is a sentinel for the -1 padding.
    seen, expanded = np.zeros((2, len(targets), len(edges) + 1), bool)
    seen[:, -1] = expanded[:, -1] = True
    beam = np.empty((len(targets), 0), np.int32)
    distances = np.empty((len(targets), 0), vectors.dtype)
    candidates = np.tile(np.arange(num_entry_points, dtype=np.int32), (len(targets), 1))
    visited = []
    while True:
        unseen = ~seen[rows, candidates]
        seen[rows, candidates] = True
        beam = np.hstack([beam, np.where(unseen, candidates, -1)])
        distances = np.hstack(
            [distances, _compute_distances(vectors, candidates, targets, unseen)]
        )
        nearest = np.argsort(distances, axis=1, kind="stable")[:, :width]
        beam = beam[rows, nearest]
        distances = distances[rows, nearest]
        # Limit near duplicates of a vector to half the beam, or the search would terminate early in their cluster.
        excess_duplicates = (
            distances[:, width // 2 :]
            <= _NEAR_DUPLICATE_RATIO * distances[:, : -(width // 2)]
        )
        distances[:, width // 2 :][excess_duplicates] = np.inf
        frontier = ~expanded[rows, beam]
        if not frontier.any():
            return beam, np.hstack(visited)
        current = np.where(
            frontier.any(axis=1, keepdims=True),
            beam[rows, frontier.argmax(axis=1, keepdims=True)],
            -1,
        )
        expanded[rows, current] = True
        visited.append(current)
        candidates = np.where(current >= 0, edges[current[:, 0]], -1)


def robust_prune(
    vectors: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select up to ``degree`` directionally diverse neighbours per node from ``candidates``, nearest first.

    A candidate is pruned if a selected neighbour is ``alpha`` times closer to it than the node is. A strict pass
    runs before the relaxed one, so that nearby candidates cannot displace long-range edges.
    """
    rows = np.arange(len(nodes))
    distances = _compute_distances(vectors, candidates, vectors[nodes], candidates >= 0)
    order = np.argsort(distances, axis=1, kind="stable")
    candidates = candidates[rows[:, None], order]
    distances = distances[rows[:, None], order]
    offsets = vectors[candidates] - vectors[nodes, None]
    available = candidates >= 0
    dist_to_selected = np.full(candidates.shape, np.inf, vectors.dtype)
    selected = np.full((len(nodes), degree), -1, np.int32)
    count = np.zeros(len(nodes), int)
    for slack in (1.0, alpha**2):
        while (
            eligible := available
            & (slack * dist_to_selected > distances)
            & (count < degree)[:, None]
        ).any():
            best = eligible.argmax(axis=1)
            active = eligible.any(axis=1)
            dot_products = (offsets @ offsets[rows, best][:, :, None])[:, :, 0]
            dist_to_best = distances + distances[rows, best][:, None] - 2 * dot_products
            dist_to_selected = np.where(
                active[:, None],
                np.minimum(dist_to_selected, dist_to_best),
                dist_to_selected,
            )
            selected[active, count[active]] = candidates[active, best[active]]
            available[active, best[active]] = False
            count += active
    return selected


def _add_reverse_edges(
    vectors: np.ndarray,
    edges: np.ndarray,
    new_nodes: np.ndarray,
    degree: int,
    alpha: float,
) -> None:
    """Add the reverse of each new edge and prune any adjacency lists that overflow."""
    sources, slots = np.nonzero(edges[new_nodes] >= 0)
    order = np.argsort(edges[new_nodes[sources], slots], kind="stable")
    sources, targets = (
        new_nodes[sources[order]],
        edges[new_nodes[sources], slots][order],
    )
    nodes, starts, row, num_added = np.unique(
        targets, return_index=True, return_inverse=True, return_counts=True
    )
    num_existing = (edges[nodes] >= 0).sum(axis=1)
    capacity = edges.shape[1]
    candidates = np.pad(
        edges[nodes], [(0, 0), (0, num_added.max())], constant_values=-1
    )
    candidates[row, num_existing[row] + np.arange(len(targets)) - starts[row]] = sources
    edges[nodes] = candidates[:, :capacity]
    overflow_rows = np.flatnonzero(num_existing + num_added > capacity)
    for start in range(0, len(overflow_rows), _BATCH_SIZE):
        batch = overflow_rows[start : start + _BATCH_SIZE]
        edges[nodes[batch], degree:] = -1
        edges[nodes[batch], :degree] = robust_prune(
            vectors, nodes[batch], candidates[batch], degree, alpha
        )


def _center_and_downcast(
    vectors: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Center both arrays on the median vector and downcast to float32, unless squaring could overflow or underflow."""
    center = np.median(vectors, axis=0)
    vectors = vectors - center
    targets = targets - center
    dtype = (
        np.float32
        if 1e-9 < max(np.abs(vectors).max(), np.abs(targets).max()) < 1e15
        else np.float64
    )
    return vectors.astype(dtype), targets.astype(dtype)


def build_graph(
    vectors: np.ndarray, degree: int, width: int, alpha: float
) -> np.ndarray:
    """Build adjacency lists for ``vectors``, which must be distinct and in random order.

    A list is pruned once it exceeds 1.5 times ``degree``.
    """
    vectors, _ = _center_and_downcast(vectors, vectors[:1])
    edges = np.full((len(vectors), degree + degree // 2), -1, np.int32)
    size = 1
    while size < len(vectors):
        new_nodes = np.arange(size, min(len(vectors), size + min(size, _BATCH_SIZE)))
        _, visited = _beam_search(vectors, edges[:size], vectors[new_nodes], width)
        edges[new_nodes, :degree] = robust_prune(
            vectors, new_nodes, visited, degree, alpha
        )
        _add_reverse_edges(vectors, edges, new_nodes, degree, alpha)
        size += len(new_nodes)
    return edges


def search_graph(
    vectors: np.ndarray, edges: np.ndarray, targets: np.ndarray, width: int
) -> list[np.ndarray]:
    """Return up to ``width`` approximate nearest nodes for each target using beam search."""
    vectors, targets = _center_and_downcast(vectors, targets)
    batches = (
        targets[start : start + _BATCH_SIZE]
        for start in range(0, len(targets), _BATCH_SIZE)
    )
    return [
        beam[beam >= 0]
        for batch in batches
        for beam in _beam_search(vectors, edges, batch, width)[0]
    ]
