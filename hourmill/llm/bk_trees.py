"""Burkhard-Keller trees over 64-bit fingerprints, vectorised across many trees.

A forest is a flat array of fingerprints grouped by tree, plus each node's parent index within its tree.
A child is keyed by its Hamming distance to the parent, and each tree's first node is its root.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from hourmill.llm.chunks import lengths_to_offsets, concat_ranges

NO_PARENT = -1
_NUM_DISTANCES = 65
_VISITS_AT_ONCE = 100_000


def _edge_keys(
    fingerprints: np.ndarray, parents: np.ndarray, children: np.ndarray
) -> np.ndarray:
    return parents * _NUM_DISTANCES + np.bitwise_count(
        fingerprints[parents] ^ fingerprints[children]
    )


def build_forest(fingerprints: np.ndarray, tree_sizes: np.ndarray) -> np.ndarray:
    """Build trees of the given sizes from unsigned ``fingerprints``, level by level, and return the parent indices."""
    roots = np.repeat(lengths_to_offsets(tree_sizes)[:-1], tree_sizes)
    parents = np.full(len(fingerprints), NO_PARENT)
    pending = np.flatnonzero(np.arange(len(fingerprints)) != roots)
    ancestors = roots[pending]
    while len(pending):
        _, first_indices, edges = np.unique(
            _edge_keys(fingerprints, ancestors, pending),
            return_index=True,
            return_inverse=True,
        )
        inserted = pending[first_indices]
        parents[inserted] = ancestors[first_indices] - roots[inserted]
        is_pending = inserted[edges] != pending
        pending = pending[is_pending]
        ancestors = inserted[edges][is_pending]
    return parents


def search_forest(
    fingerprints: np.ndarray,
    parents: np.ndarray,
    tree_sizes: np.ndarray,
    probes: np.ndarray,
    tree_ids: np.ndarray,
    radius: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(probe, node)`` indices for all nodes of a probe's tree within ``radius`` bits, in bounded batches.

    At distance d from a node, the triangle inequality limits the search to edges d - radius to d + radius.
    """
    roots = lengths_to_offsets(tree_sizes)[:-1]
    children = np.flatnonzero(parents != NO_PARENT)
    keys = _edge_keys(
        fingerprints, (parents + np.repeat(roots, tree_sizes))[children], children
    )
    order = np.argsort(keys)
    keys, children = keys[order], children[order]
    has_children = np.bincount(keys // _NUM_DISTANCES, minlength=len(fingerprints)) > 0
    pending = [(np.arange(len(probes)), roots[tree_ids])]
    while pending:
        probe, node = pending.pop()
        if len(probe) > _VISITS_AT_ONCE:
            pending.append((probe[_VISITS_AT_ONCE:], node[_VISITS_AT_ONCE:]))
            probe = probe[:_VISITS_AT_ONCE]
            node = node[:_VISITS_AT_ONCE]
        distance = np.bitwise_count(probes[probe] ^ fingerprints[node]).astype(np.int64)
        yield probe[distance <= radius], node[distance <= radius]
        to_expand = np.flatnonzero(has_children[node])
        probe = probe[to_expand]
        node = node[to_expand]
        distance = distance[to_expand]
        start = keys.searchsorted(
            node * _NUM_DISTANCES + np.maximum(distance - radius, 0)
        )
        count = (
            keys.searchsorted(
                node * _NUM_DISTANCES
                + np.minimum(distance + radius, _NUM_DISTANCES - 1),
                "right",
            )
            - start
        )
        if count.any():
            pending.append(
                (np.repeat(probe, count), children[concat_ranges(start, count)])
            )
