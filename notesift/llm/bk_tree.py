"""BK-trees of 64-bit fingerprints (Burkhard and Keller, 1973), stored as two flat arrays.

`nodes` holds the fingerprints in level order. `edges[i]` is `65 * parent + distance` for node
`i + 1`, so it is sorted, and a parent's children within a distance range are contiguous.
"""

import numpy as np

from notesift.llm.words import concat_ranges

_NUM_DISTANCES = 65


def build_tree(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build a BK-tree from one or more distinct fingerprints and return its nodes and edges."""
    nodes = fingerprints[:1]
    edges = np.empty(0, np.int64)
    pending = fingerprints[1:]
    parents = np.zeros(len(fingerprints) - 1, np.int64)
    while pending.size:
        edge_keys = parents * _NUM_DISTANCES + _hamming_distance(
            pending, nodes[parents]
        )
        new_edges, inserted_idx, edge_idx = np.unique(
            edge_keys, return_index=True, return_inverse=True
        )
        parents = np.delete(len(nodes) + edge_idx, inserted_idx)
        nodes = np.concatenate([nodes, pending[inserted_idx]])
        edges = np.concatenate([edges, new_edges])
        pending = np.delete(pending, inserted_idx)
    return nodes, edges


def search_tree(
    nodes: np.ndarray, edges: np.ndarray, probes: np.ndarray, radius: int
) -> np.ndarray:
    """Return a (2, n) array of all (probe, node) pairs within Hamming distance `radius`.

    By the triangle inequality, only edges within `radius` of a probe's distance to the parent can
    lead to a match. The traversal is vectorized over all probes, one level per iteration.
    """
    matches = [np.empty((2, 0), np.int64)]
    node_idx = np.zeros(len(probes), np.int64)
    while probes.size:
        distance = _hamming_distance(probes, nodes[node_idx])
        is_match = distance <= radius
        matches.append(np.stack([probes[is_match], nodes[node_idx[is_match]]]))
        distance_bounds = np.clip(
            [distance - radius, distance + radius + 1], 0, _NUM_DISTANCES
        )
        low, high = np.searchsorted(edges, node_idx * _NUM_DISTANCES + distance_bounds)
        probes = np.repeat(probes, high - low)
        node_idx = concat_ranges(low + 1, high - low)
    return np.hstack(matches)


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)
