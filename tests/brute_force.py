"""Brute-force NumPy and pandas reference implementations of the library's Spark algorithms."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd


def predict_with_biases(
    train: pd.DataFrame, df: pd.DataFrame, penalty: float
) -> pd.Series:
    def compute_regularized_effects(residuals, key):
        grouped = residuals.groupby(train[key])
        return grouped.sum() / (grouped.size() + penalty)

    global_mean = train.rating.mean()
    movie_effects = compute_regularized_effects(train.rating - global_mean, "movie_id")
    user_effects = compute_regularized_effects(
        train.rating - global_mean - train.movie_id.map(movie_effects), "user_id"
    )
    return global_mean + df.movie_id.map(movie_effects) + df.user_id.map(user_effects)


def assign_strata(ratings: pd.Series) -> np.ndarray:
    edges = np.unique(np.quantile(ratings, [0, 0.25, 0.5, 0.75, 1]))
    return np.searchsorted(edges[1:-1], ratings, side="left")


def is_warm(df: pd.DataFrame, train: pd.DataFrame) -> pd.Series:
    return df.user_id.isin(train.user_id) & df.movie_id.isin(train.movie_id)


def get_top_ids(ratings: pd.DataFrame, key: str, k: int = 20) -> list[int]:
    counts = ratings[key].value_counts().to_dict()
    return sorted(counts, key=lambda entity_id: (-counts[entity_id], entity_id))[:k]


def build_rating_matrix(ratings: pd.DataFrame) -> pd.DataFrame:
    return ratings.pivot_table("rating", "user_id", "movie_id")


def compute_row_distances(matrix: np.ndarray) -> np.ndarray:
    """Return pairwise Euclidean distances scaled for missing values; NaN if rows don't overlap."""
    distances = np.zeros((len(matrix), len(matrix)))
    for a, b in combinations(range(len(matrix)), 2):
        diffs = (matrix[a] - matrix[b])[~np.isnan(matrix[a] - matrix[b])]
        distance = (
            np.sqrt(np.mean(diffs**2) * matrix.shape[1]) if len(diffs) else np.nan
        )
        distances[a, b] = distances[b, a] = distance
    return distances


def compute_complete_linkage(
    distances: np.ndarray,
) -> list[tuple[list[int], list[int], float]]:
    """Run naive complete linkage, returning both clusters' row indices and the height per merge."""
    filled = np.where(np.isnan(distances), np.inf, distances)
    clusters, merges = [[row] for row in range(len(filled))], []
    while len(clusters) > 1:
        candidates = [
            (a, b, filled[np.ix_(a, b)].max())
            for a, b in combinations(sorted(clusters), 2)
        ]
        a, b, height = min(
            candidates, key=lambda candidate: (round(candidate[2], 9), *candidate[:2])
        )
        clusters = [cluster for cluster in clusters if cluster not in (a, b)] + [
            sorted(a + b)
        ]
        merges.append((a, b, height))
    return merges


def compute_smoother_weights(x: np.ndarray, x0: float) -> tuple[float, np.ndarray]:
    """Return the radius and observation weights of the local quadratic (LOESS) fit at `x0`."""
    distances = np.abs(x - x0)
    radius = np.sort(distances)[max(1, int(0.75 * len(x))) - 1]
    in_radius = distances < radius
    if len(np.unique(x[in_radius])) < 3:
        return radius, np.full(len(x), np.nan)
    sqrt_tricube = np.sqrt((1 - (distances[in_radius] / radius) ** 3) ** 3)
    centre = x[in_radius].mean()
    scale = x[in_radius].std()
    design = np.vander((x[in_radius] - centre) / scale, 3)
    weights = np.zeros(len(x))
    x0_design = np.vander([(x0 - centre) / scale], 3)
    weights[in_radius] = (x0_design @ np.linalg.pinv(design * sqrt_tricube[:, None]))[
        0
    ] * sqrt_tricube
    return radius, weights


def build_taste_matrix(ratings: pd.DataFrame) -> pd.DataFrame:
    top_movies_df = ratings[ratings.movie_id.isin(get_top_ids(ratings, "movie_id"))]
    return (
        build_rating_matrix(top_movies_df)
        - top_movies_df.groupby("movie_id").rating.mean()
    ).fillna(0)


def compute_k_means_cost(points: np.ndarray, k: int, seed: int) -> float:
    """Return the converged cost of Lloyd's algorithm with k-means++ initialization."""
    rng = np.random.default_rng(seed)
    centroids = points[[rng.integers(len(points))]]

    def compute_squared_distances():
        return np.square(points[:, None] - centroids).sum(axis=2)

    while len(centroids) < k:
        min_sq_distances = compute_squared_distances().min(axis=1)
        centroids = np.vstack(
            [centroids, rng.choice(points, p=min_sq_distances / min_sq_distances.sum())]
        )
    labels = None
    while not np.array_equal(
        labels, labels := compute_squared_distances().argmin(axis=1)
    ):
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    return compute_squared_distances().min(axis=1).sum()


def ridge(vectors: np.ndarray, ratings: np.ndarray, l2_penalty: float) -> np.ndarray:
    gram = vectors.T @ vectors + l2_penalty * len(vectors) * np.eye(vectors.shape[1])
    return np.linalg.solve(gram, vectors.T @ ratings)


def fit_als(ratings: pd.DataFrame, iterations: int) -> list[pd.DataFrame]:
    """Fit rank-10 user and movie factors with an L2 penalty of 0.1, one ridge regression at a time."""
    movie_ids = np.unique(ratings.movie_id)
    factors = {
        "movie_id": pd.DataFrame(
            np.random.default_rng(1).random((len(movie_ids), 10)), movie_ids
        )
    }
    for key, fixed_key in [
        ("user_id", "movie_id"),
        ("movie_id", "user_id"),
    ] * iterations:
        fixed_factors, targets = (
            factors[fixed_key].loc[ratings[fixed_key]].to_numpy(),
            ratings.rating.to_numpy(),
        )
        groups = ratings.groupby(key).indices
        solutions = [
            ridge(fixed_factors[indices], targets[indices], 0.1)
            for indices in groups.values()
        ]
        factors[key] = pd.DataFrame(np.array(solutions), list(groups))
    return [factors["user_id"], factors["movie_id"]]


def compute_ward_heights(points: np.ndarray) -> dict[frozenset, float]:
    """Run greedy Ward linkage and map each cluster (a set of row indices) to its merge height."""

    def compute_ward_distance(a: frozenset, b: frozenset) -> float:
        centroid_diff = points[list(a)].mean(axis=0) - points[list(b)].mean(axis=0)
        return np.sqrt(2 * len(a) * len(b) / len(a | b)) * np.linalg.norm(centroid_diff)

    clusters = {frozenset([row]) for row in range(len(points))}
    heights = {}
    while len(clusters) > 1:
        a, b = min(
            combinations(clusters, 2), key=lambda pair: compute_ward_distance(*pair)
        )
        clusters = clusters - {a, b} | {a | b}
        heights[a | b] = compute_ward_distance(a, b)
    return heights
