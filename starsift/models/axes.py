"""Principal axes of a rating matrix via block Lanczos iteration (Golub and Underwood, 1977).

The matrix has one row per user, one column per movie, and zeros for missing ratings. Its cells are
partitioned into user blocks once. Each pass sends every block the latest basis vectors for its
movies and sums the blocks' partial products. User-side vectors are therefore never materialized,
and the basis is a DataFrame with one row per movie. Only inner products of basis vectors are
collected to the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr
from pyspark.sql.pandas.types import from_arrow_schema

from starsift.functions.hashing import hash_bucket_sql
from starsift.functions.literals import double
from starsift.kernels import products as kernel
from starsift.models.bias import PENALTY, fit_from_cells, movie_totals
from starsift.operators.entities import aggregate_rating_cells
from starsift.plans.joins import lookup_join
from starsift.plans.scratch import cached_by_block, materialize, release, supersede
from starsift.plans.sizing import core_count, choose_task_count
from starsift.sources.output import OutputFolder
from starsift.sources.tables import create_small_dataframe

# The (min, max) number of cells per block.
CELLS_PER_BLOCK = (10_000, 2_000_000)
MAX_PASSES = 60

_OVERSAMPLING_VECTORS = 14
# Sums of squares below this, in absolute terms or relative to the largest, are rounding noise.
_EPSILON = 1e-12
_BASIS_SCHEMA = "movie_id bigint, vectors array<double>"


@dataclass(frozen=True)
class PrincipalAxes:
    """The `spectrum`, one row per axis, and each movie's `loadings` on the non-zero axes."""

    spectrum: DataFrame
    loadings: DataFrame

    def save(self, path: str) -> None:
        folder = OutputFolder(self.spectrum.sparkSession, path)
        folder.tables(spectrum=self.spectrum, loadings=self.loadings)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PrincipalAxes:
        folder = OutputFolder(spark, path)
        return cls(folder.read("spectrum"), folder.read("loadings"))


def fit_residual_axes(
    ratings: DataFrame, n_axes: int = 10, penalty: float = PENALTY
) -> PrincipalAxes:
    """Compute the `principal_axes` of the regularized bias model's residuals on mean ratings."""
    cells = materialize(aggregate_rating_cells(ratings))
    model = fit_from_cells(cells, movie_totals(cells), penalty)
    axes = principal_axes(model.residuals(cells), n_axes)
    release(cells, model.users)
    return axes


def principal_axes(
    cells: DataFrame, n_axes: int = 10, tolerance: float = 1e-3
) -> PrincipalAxes:
    """Compute the top singular values and movie vectors of a matrix with one `rating` per cell.

    Iteration stops when the residuals bound each value's error by `tolerance` times the largest
    value. The actual error is then about the square of that. Values beyond the matrix rank are 0.
    """
    if n_axes < 1 or not 0 < tolerance < 1:
        raise ValueError("n_axes must be positive, and the tolerance between 0 and 1")
    spark = cells.sparkSession
    n_cells, total_squares = cells.agg(
        count("*"), expr("ifnull(sum(rating * rating), 0)")
    ).first()
    if total_squares < _EPSILON:
        singular_values, loadings = [], create_small_dataframe(spark, [], _BASIS_SCHEMA)
    else:
        n_blocks = choose_task_count(n_cells, core_count(spark), *CELLS_PER_BLOCK)
        singular_values, loadings = _run_subspace_iteration(
            cells, n_blocks, n_axes, tolerance
        )
    singular_values = [*singular_values, *[0.0] * (n_axes - len(singular_values))]
    shares = (
        [value**2 / total_squares for value in singular_values]
        if total_squares >= _EPSILON
        else None
    )
    share_columns = (
        (shares, list(accumulate(shares))) if shares else ([None] * n_axes,) * 2
    )
    spectrum = create_small_dataframe(
        spark,
        zip(
            range(1, n_axes + 1),
            singular_values,
            [total_squares] * n_axes,
            *share_columns,
            strict=True,
        ),
        "axis_no int, singular_value double, total_squares double, share double,"
        " cumulative_share double",
    )
    exploded = loadings.selectExpr(
        "movie_id", "posexplode(vectors) AS (place, loading)"
    )
    return PrincipalAxes(
        spectrum, exploded.selectExpr("movie_id", "place + 1 AS axis_no", "loading")
    )


class _Subspace:
    """Driver-side Rayleigh-Ritz state of the Krylov subspace, built from inner products."""

    def __init__(self) -> None:
        self._gram = self._projected = np.zeros((0, 0))

    def extend(self, products: np.ndarray) -> None:
        """Update the Ritz values and vectors with one pass's inner products.

        The rows of `products` are the basis vectors, followed by the latest vectors' images under
        `A.T @ A`. Its columns are the latest vectors, followed by their images.
        """
        width = products.shape[1] // 2
        latest_products, image_products = np.hsplit(products[:-width], 2)
        self._gram = _extend_symmetric_matrix(self._gram, latest_products)
        self._projected = _extend_symmetric_matrix(self._projected, image_products)
        whitening = _whitening_matrix(self._gram, 1e-10)
        eigenvalues, eigenvectors = np.linalg.eigh(
            whitening.T @ self._projected @ whitening
        )
        self.squares, self.axes = (
            eigenvalues[::-1].clip(0),
            whitening @ eigenvectors[:, ::-1],
        )
        self._inside = whitening @ whitening.T @ image_products
        self._outside = products[-width:, width:] - image_products.T @ self._inside

    def is_settled(self, n_axes: int, tolerance: float) -> bool:
        latest_weights = self.axes[-len(self._outside) :, :n_axes]
        residuals = np.sqrt(
            np.einsum(
                "ia,ij,ja->a", latest_weights, self._outside, latest_weights
            ).clip(0)
        )
        max_error = tolerance * math.sqrt(self.squares[0])
        return bool(
            (
                residuals <= max_error * (np.sqrt(self.squares[:n_axes]) + max_error)
            ).all()
        )

    def growth(self) -> np.ndarray:
        """Return weights that orthonormalize the images against the current basis."""
        whitening = _whitening_matrix(
            self._outside, _EPSILON / 10 * self.squares[0] ** 2
        )
        return np.vstack([-self._inside @ whitening, whitening])


def _run_subspace_iteration(
    cells: DataFrame, n_blocks: int, n_axes: int, tolerance: float
) -> tuple[list[float], DataFrame]:
    blocks = materialize(
        cells.selectExpr(
            f"{hash_bucket_sql('user_id', n_blocks)} AS block",
            "user_id",
            "movie_id",
            "rating",
        )
        .repartitionById(n_blocks, "block")
        .groupBy("block")
        .applyInArrow(kernel.lay_out, from_arrow_schema(kernel.BLOCKS_SCHEMA))
    )
    width = n_axes + _OVERSAMPLING_VECTORS
    subspace = _Subspace()
    basis = materialize(_random_basis(blocks, width))
    with cached_by_block(blocks, "block", n_blocks) as cached_blocks:
        for _ in range(MAX_PASSES):
            basis = supersede(
                basis, _extend_basis(basis, width, cached_blocks, n_blocks)
            )
            subspace.extend(_inner_products(basis, 2 * width))
            new_weights = subspace.growth()
            if subspace.is_settled(n_axes, tolerance) or not new_weights.size:
                break
            weights = np.hstack(
                [np.eye(len(new_weights), len(new_weights) - width), new_weights]
            )
            basis, width = (
                supersede(basis, _transform_basis(basis, weights)),
                new_weights.shape[1],
            )
        else:
            raise ArithmeticError(
                f"the axes did not settle to {tolerance} in {MAX_PASSES} passes"
            )
    release(blocks)
    n_nonzero = np.count_nonzero(
        subspace.squares[:n_axes] > _EPSILON * subspace.squares[0]
    )
    loadings = supersede(basis, _transform_basis(basis, subspace.axes[:, :n_nonzero]))
    return np.sqrt(subspace.squares[:n_nonzero]).tolist(), loadings


def _random_basis(blocks: DataFrame, width: int) -> DataFrame:
    movies = blocks.selectExpr("explode(movie_ids) AS movie_id").distinct()
    scale = double(math.sqrt(3 / movies.count()) / 2**63)
    noise = ", ".join(f"xxhash64(movie_id, {i}) * {scale}" for i in range(width))
    return movies.selectExpr("movie_id", f"array({noise}) AS vectors")


def _extend_basis(
    basis: DataFrame, width: int, blocks: DataFrame, n_blocks: int
) -> DataFrame:
    """Multiply the materialized basis's last `width` vectors by `A.T @ A` and append the results."""
    block_movies = blocks.selectExpr(
        "block AS needed_by", "explode(movie_ids) AS movie_id"
    )
    latest_vectors = basis.selectExpr(
        "movie_id", f"slice(vectors, -{width}, {width}) AS newest"
    )
    routed_vectors = lookup_join(
        block_movies, latest_vectors, "movie_id"
    ).repartitionById(n_blocks, "needed_by")
    image_cols = [f"image{i}" for i in range(width)]
    images = (
        blocks.groupBy("block")
        .cogroup(routed_vectors.groupBy("needed_by"))
        .applyInArrow(
            kernel.there_and_back,
            f"movie_id bigint, {' double, '.join(image_cols)} double",
        )
        .groupBy("movie_id")
        .agg(
            expr(f"array({', '.join(f'sum({name})' for name in image_cols)}) AS images")
        )
    )
    return basis.join(images, "movie_id").selectExpr(
        "movie_id", "vectors || images AS vectors"
    )


def _inner_products(basis: DataFrame, n_last: int) -> np.ndarray:
    partial_sums = basis.mapInArrow(
        partial(kernel.inner_products, n_last), kernel.PRODUCTS_SCHEMA
    )
    totals = partial_sums.groupBy("place").sum("product").toArrow().sort_by("place")
    return totals[1].to_numpy().reshape(-1, n_last)


def _transform_basis(basis: DataFrame, weights: np.ndarray) -> DataFrame:
    return basis.mapInArrow(partial(kernel.combine, weights), _BASIS_SCHEMA)


def _extend_symmetric_matrix(matrix: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Append `columns` to a symmetric matrix and mirror them as its last rows."""
    return np.hstack([np.vstack([matrix, columns[: len(matrix)].T]), columns])


def _whitening_matrix(gram: np.ndarray, min_eigenvalue: float) -> np.ndarray:
    """Return weights that orthonormalize vectors with this Gram matrix, dropping dependent ones."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    return eigenvectors[:, eigenvalues > min_eigenvalue] / np.sqrt(
        eigenvalues[eigenvalues > min_eigenvalue]
    )
