"""Ward's minimum-variance linkage of one bounded cluster, by nearest-neighbour chains."""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from starsift.kernels.arrays import to_matrix

# Per-member cost used only as a tie-breaker. It keeps the tree balanced for identical points.
_SIZE_PENALTY = 1e-18

_BRANCHES_TYPE = pa.list_(
    pa.struct(
        {"forks": pa.string(), "mean": pa.list_(pa.float64()), "founder": pa.int64()}
    )
)


class ClusterNode(NamedTuple):
    """A dendrogram node: centroid `mean`, one `member` row, child `parts` and merge `cost`."""

    mean: np.ndarray
    member: int
    parts: tuple = ()
    cost: float = -1.0


def build_ward_tree(points: np.ndarray) -> ClusterNode:
    """Build the greedy Ward tree by merging mutual nearest neighbours (Murtagh, 1983)."""
    nodes = {row: ClusterNode(point, row) for row, point in enumerate(points)}
    means = points.copy()
    sizes = np.ones(len(points))
    inactive_penalty = np.zeros(len(points))
    chain = []
    while len(nodes) > 1:
        chain = chain or [next(iter(nodes))]
        current = chain[-1]
        deltas = means - means[current]
        merged_sizes = sizes + sizes[current]
        costs = np.einsum("ij,ij->i", deltas, deltas) * (
            sizes * sizes[current] / merged_sizes
        )
        costs += _SIZE_PENALTY * merged_sizes + inactive_penalty
        costs[[*chain[:-2], current]] = np.inf
        nearest = int(costs.argmin())
        if len(chain) == 1 or costs[nearest] < costs[chain[-2]]:
            chain.append(nearest)
            continue
        a, b = sorted((chain.pop(), chain.pop()))
        means[a] += (means[b] - means[a]) * sizes[b] / (sizes[a] + sizes[b])
        sizes[a] += sizes[b]
        inactive_penalty[b] = np.inf
        nodes[a] = ClusterNode(
            means[a].copy(), a, (nodes[a], nodes.pop(b)), costs[nearest]
        )
    return nodes[0]


def cut_tree(root: ClusterNode, n_branches: int) -> dict[str, ClusterNode]:
    """Undo the costliest merges to get up to `n_branches` clusters, keyed by binary path."""
    frontier = [(-root.cost, "", root)]
    while len(frontier) < n_branches and frontier[0][2].parts:
        _, path, node = heapq.heappop(frontier)
        for bit, child in zip("01", node.parts):
            heapq.heappush(frontier, (-child.cost, path + bit, child))
    return {path: node for _, path, node in frontier}


def plan_split(n_branches: int, sample: pa.Table) -> pa.Table:
    """Split a sample of a cluster into branches.

    Each branch has a relative path (`forks`), a centroid (`mean`) and one member's id (`founder`).
    """
    sample = sample.sort_by("user_id")
    branches = [
        {
            "forks": path,
            "mean": node.mean,
            "founder": sample["user_id"][node.member].as_py(),
        }
        for path, node in cut_tree(
            build_ward_tree(to_matrix(sample["vector"])), n_branches
        ).items()
    ]
    return pa.table(
        {"path": sample["path"][:1], "branches": pa.array([branches], _BRANCHES_TYPE)}
    )


def finish_paths(cluster: pa.Table) -> pa.Table:
    """Extend the cluster's shared `path` prefix to the full leaf path of each member."""
    cluster = cluster.sort_by("user_id")
    leaves = cut_tree(build_ward_tree(to_matrix(cluster["vector"])), len(cluster))
    prefix = cluster["path"][0].as_py()
    paths = [
        prefix + suffix
        for suffix in sorted(leaves, key=lambda suffix: leaves[suffix].member)
    ]
    return cluster.set_column(
        cluster.column_names.index("path"), "path", pa.array(paths)
    )
