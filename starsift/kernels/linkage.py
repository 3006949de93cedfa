"""Complete-linkage merges that are safe within one group. See `starsift.operators.linkage`."""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# After the round, the merged cluster belongs to `into`, which combines `n_parts` input clusters.
MERGES_SCHEMA = pa.schema(
    {
        "cluster_a": pa.int64(),
        "cluster_b": pa.int64(),
        "height": pa.float64(),
        "size": pa.int64(),
        "into": pa.int64(),
        "n_parts": pa.int64(),
    }
)

_NO_NEIGHBOUR = (np.inf, -np.inf)


class _ClusterLinks(NamedTuple):
    """The `members` adjacent to all parts of a cluster, and the `rows` of their longest edges."""

    members: np.ndarray
    rows: np.ndarray


def merge_group(level_scale: float, members: pa.Table, edges: pa.Table) -> pa.Table:
    """Merge mutual nearest neighbours using the nearest-neighbour chain algorithm.

    Each member's `outside` column has the `level` (quantized distance) and id of its nearest
    neighbour outside the group. Merging never reduces distances, so this stays a lower bound
    regardless of any group's merges. Chains that might leave the group are deferred to the next
    round.
    """
    members = members.sort_by("cluster")
    cluster_ids = members["cluster"].to_pylist()
    sizes = members["size"].to_pylist()
    bounds = (bound.as_py() for bound in members["outside"])
    nearest_outside = [
        (bound["level"], bound["other"]) if bound else _NO_NEIGHBOUR for bound in bounds
    ]
    links = _links_by_member(cluster_ids, edges)
    edge_lengths = edges["distance"].to_numpy()
    labels = np.arange(len(cluster_ids))
    n_parts = np.ones(len(cluster_ids), int)

    is_active = np.ones(len(cluster_ids), bool)
    merges = []
    for start in range(len(cluster_ids)):
        chain = []
        while is_active[start]:
            chain = chain or [start]
            distances = _cluster_distances(
                links[chain[-1]], edge_lengths, labels, n_parts
            )
            levels = np.rint(distances * level_scale)
            nearest = int(levels.argmin())
            if (
                not is_active[nearest]
                or (levels[nearest], cluster_ids[nearest]) >= nearest_outside[chain[-1]]
            ):
                is_active[chain] = False
            elif chain[-2:-1] != [nearest]:
                chain.append(nearest)
            else:
                a, b = sorted((chain.pop(), chain.pop()))
                sizes[a], nearest_outside[a] = sizes[a] + sizes[b], max(
                    nearest_outside[a], nearest_outside[b]
                )
                merges.append(
                    (cluster_ids[a], cluster_ids[b], distances[nearest], sizes[a])
                )
                links[a] = _intersect_links(links[a], links.pop(b), edge_lengths)
                n_parts[a] += n_parts[b]
                labels[labels == b], is_active[b] = a, False
    return _build_merges_table(merges)


def _links_by_member(
    cluster_ids: list[int], edges: pa.Table
) -> dict[int, _ClusterLinks]:
    """Build sparse adjacency lists, keyed by each member's index in `cluster_ids`."""
    index_dtype = np.min_scalar_type(len(cluster_ids))
    a, b = (
        np.searchsorted(cluster_ids, edges[col].to_numpy()).astype(index_dtype)
        for col in "ab"
    )
    rows_a, rows_b = (
        _rows_by_member(endpoints, len(cluster_ids)) for endpoints in (a, b)
    )
    links = {}
    for member, (out_edges, in_edges) in enumerate(zip(rows_a, rows_b, strict=True)):
        neighbours, first_idx = np.unique(
            np.append(b[out_edges], a[in_edges]), return_index=True
        )
        links[member] = _ClusterLinks(
            neighbours, np.append(out_edges, in_edges)[first_idx]
        )
    return links


def _rows_by_member(endpoints: np.ndarray, n_members: int) -> list[np.ndarray]:
    splits = np.cumsum(np.bincount(endpoints, minlength=n_members))[:-1]
    return np.split(
        np.argsort(endpoints, kind="stable").astype(np.min_scalar_type(len(endpoints))),
        splits,
    )


def _intersect_links(
    a: _ClusterLinks, b: _ClusterLinks, edge_lengths: np.ndarray
) -> _ClusterLinks:
    common, idx_a, idx_b = np.intersect1d(
        a.members, b.members, assume_unique=True, return_indices=True
    )
    rows_a, rows_b = a.rows[idx_a], b.rows[idx_b]
    return _ClusterLinks(
        common, np.where(edge_lengths[rows_a] > edge_lengths[rows_b], rows_a, rows_b)
    )


def _cluster_distances(
    links: _ClusterLinks,
    edge_lengths: np.ndarray,
    labels: np.ndarray,
    n_parts: np.ndarray,
) -> np.ndarray:
    """Return the complete-linkage distance to each cluster, or infinity if any edge is missing."""
    clusters = labels[links.members]
    max_distances = np.full(len(labels), -np.inf)
    np.maximum.at(max_distances, clusters, edge_lengths[links.rows])
    return np.where(
        np.bincount(clusters, minlength=len(labels)) == n_parts, max_distances, np.inf
    )


def _build_merges_table(merges: list[tuple]) -> pa.Table:
    roots = {}
    for a, b, *_ in reversed(merges):
        roots[b] = roots.get(a, a)
    merge_counts = Counter(roots.values())
    rows = [
        (*merge, roots[merge[1]], 1 + merge_counts[roots[merge[1]]]) for merge in merges
    ]
    return pa.Table.from_pylist(
        [dict(zip(MERGES_SCHEMA.names, row)) for row in rows], MERGES_SCHEMA
    )
