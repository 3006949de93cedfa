"""Tests for exact top-k inner product search with candidate pruning."""

import numpy as np
import pyarrow as pa
import pytest

from starsift.kernels import nearest


def collect_top_products(k, queries, items, exclusions):
    tile = {
        "id": [*range(len(queries)), *range(len(items))],
        "is_item": [False] * len(queries) + [True] * len(items),
        "factors": np.vstack([queries, items]).tolist(),
        "skip": pa.array([*exclusions, *[None] * len(items)], pa.list_(pa.int64())),
    }
    batches = nearest.top_products(k, False, iter([pa.record_batch(tile)]))
    return sorted(tuple(row.values()) for batch in batches for row in batch.to_pylist())


def top_products_brute_force(k, queries, items, exclusions):
    rows = []
    for query_id, (vector, excluded_ids) in enumerate(
        zip(queries, exclusions, strict=True)
    ):
        scores = (vector * items).sum(axis=1)
        ranked_ids = np.argsort(-scores, kind="stable")
        top_ids = ranked_ids[~np.isin(ranked_ids, excluded_ids)][:k]
        rows += [
            (query_id, rank, item_id, scores[item_id])
            for rank, item_id in enumerate(top_ids, 1)
        ]
    return rows


def test_low_norm_items_are_pruned(monkeypatch):
    original_contenders = nearest._contenders
    score_counts = []

    def contenders_spy(scores, *args):
        score_counts.append(scores.size)
        return original_contenders(scores, *args)

    monkeypatch.setattr(nearest, "_contenders", contenders_spy)
    rng = np.random.default_rng(0)
    queries, items = (rng.normal([1.9, 0, 0, 0], 0.3, (n, 4)) for n in (200, 6_000))
    exclusions = rng.integers(0, 7_000, (200, 300)).tolist()
    assert collect_top_products(
        10, queries, items, exclusions
    ) == top_products_brute_force(10, queries, items, exclusions)
    assert sum(score_counts) < len(queries) * len(items) / 4


@pytest.mark.parametrize("k", [1, 10, 600])
@pytest.mark.parametrize("n_items", [3, 1_500])
def test_top_k_is_exact_with_ties_zeros_low_scores_and_many_exclusions(k, n_items):
    rng = np.random.default_rng(1)
    queries = rng.integers(-2, 3, (60, 2)) / 1
    items = rng.integers(0, 9, (n_items, 2)) / 1
    ids_by_norm_desc = np.argsort(-np.linalg.norm(items, axis=1)).tolist()
    exclusions = [
        ids_by_norm_desc[: rng.choice([0, 505, 512, n_items - 2, n_items])]
        for _ in queries
    ]
    assert collect_top_products(
        k, queries, items, exclusions
    ) == top_products_brute_force(k, queries, items, exclusions)
