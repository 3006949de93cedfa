"""Regularized regression solvers for alternating least squares.

Each row of `sums` holds one id's normal equations: the upper triangle of the weighted Gram matrix
of its cells' vectors, each augmented with the rating, followed by its rating count. Rows from
different tasks can be merged by addition.
"""

from __future__ import annotations

import numpy as np

from starsift.kernels.arrays import Batches, to_list_array, to_matrix

MAX_SWEEPS = 10_000

_IDS_PER_CHUNK = 4000
_SWEEPS_PER_ITERATION = 5
_CONVERGENCE_TOLERANCE = 1e-9


def row_width(rank: int) -> int:
    return (rank + 1) * (rank + 2) // 2 + 1


def _packed_matrix_indices(rank: int) -> np.ndarray:
    """Map each entry of the symmetric Gram matrix to its index in a row of sums."""
    rows, columns = np.triu_indices(rank + 1)
    indices = np.empty((rank + 1, rank + 1), np.intp)
    indices[rows, columns] = indices[columns, rows] = np.arange(len(rows))
    return indices


def solve(
    sums: np.ndarray, rank: int, l1_penalty: float, l2_penalty: float
) -> np.ndarray:
    """Solve each row's normal equations, scaling both penalties by its rating count.

    Rows with no ratings get zero factors. Ids are processed in chunks and moved to the last axis,
    so that each step is vectorized across the chunk.
    """
    solution = np.empty((len(sums), rank), np.float32)
    packed_idx = _packed_matrix_indices(rank)[:rank]
    for start in range(0, len(sums), _IDS_PER_CHUNK):
        chunk = np.ascontiguousarray(sums[start : start + _IDS_PER_CHUNK].T)
        system = chunk[packed_idx]
        n_ratings = chunk[-1].clip(min=1)
        for i, row in enumerate(system):
            row[i] += l2_penalty * n_ratings
        factors = _gaussian_eliminate(system, np.ones((rank, 1), bool))
        if l1_penalty:
            factors = _solve_elastic_net(system, factors, l1_penalty * n_ratings / 2)
        solution[start : start + _IDS_PER_CHUNK] = factors.T
    return solution


def _gaussian_eliminate(system: np.ndarray, is_active: np.ndarray) -> np.ndarray:
    """Solve for the active factors, fixing the rest at zero.

    The last column of `system` is the right-hand side. The L2 penalty makes the system positive
    definite, so no pivoting is needed.
    """
    scaled, (pivots, factors) = np.empty(system.shape), np.empty(
        (2, *system[:, 0].shape)
    )
    for i, row in enumerate(system):
        prev_rows = scaled[:i, i:]
        reduced_row = row[i:] - np.einsum(
            "kn,kjn->jn", prev_rows[:, 0] * pivots[:i], prev_rows
        )
        pivots[i] = np.where(is_active[i], reduced_row[0], 1)
        np.multiply(reduced_row, is_active[i] / pivots[i], out=scaled[i, i:])
    for i in reversed(range(len(system))):
        solved_terms = np.einsum("jn,jn->n", scaled[i, i + 1 : -1], factors[i + 1 :])
        factors[i] = scaled[i, -1] - solved_terms
    # Adding zero normalizes -0.0 to 0.0.
    return factors + 0.0


def _solve_elastic_net(
    system: np.ndarray, factors: np.ndarray, threshold: np.ndarray
) -> np.ndarray:
    """Solve with the L1 penalty, iterating on each id until it satisfies the KKT conditions.

    Coordinate descent finds the signs long before the values converge, and given the signs, the
    values solve a linear system. That candidate is optimal if no sign flips and no zero factor has
    a residual correlation above `threshold` in magnitude.
    """
    solution, ids = np.empty_like(factors), np.arange(len(threshold))
    rhs = system[:, -1].copy()
    for _ in range(0, MAX_SWEEPS, _SWEEPS_PER_ITERATION):
        factors = _coordinate_descent(system[:, :-1], rhs, factors, threshold)
        signs, is_active = np.sign(factors), factors != 0
        system[:, -1] = rhs - threshold * signs
        candidate = _gaussian_eliminate(system, is_active)
        residual, sign_flips = (
            rhs - np.einsum("jkn,kn->jn", system[:, :-1], candidate),
            candidate * signs < 0,
        )
        unconverged = (
            sign_flips
            | ~is_active & (abs(residual) > threshold * (1 + _CONVERGENCE_TOLERANCE))
        ).any(axis=0)
        solution[:, ids] = candidate
        if not unconverged.any():
            return solution
        ids, system, rhs, factors, candidate, sign_flips, threshold = (
            array.compress(unconverged, axis=-1)
            for array in (ids, system, rhs, factors, candidate, sign_flips, threshold)
        )
        # Moving toward the candidate decreases the objective up to the first sign change.
        step_sizes = np.divide(
            factors, factors - candidate, out=np.ones_like(candidate), where=sign_flips
        )
        factors += step_sizes.min(axis=0) * (candidate - factors)
    raise ArithmeticError(f"{len(ids)} vectors did not settle in {MAX_SWEEPS} sweeps")


def _coordinate_descent(
    gram: np.ndarray, rhs: np.ndarray, factors: np.ndarray, threshold: np.ndarray
) -> np.ndarray:
    """Run soft-thresholded coordinate descent (Friedman et al., 2010). Ids are the last axis."""
    for _ in range(_SWEEPS_PER_ITERATION):
        for i, row in enumerate(gram):
            factors[i] = 0
            residual = rhs[i] - np.einsum("ij,ij->j", row, factors)
            factors[i] = (
                np.copysign(np.maximum(abs(residual) - threshold, 0), residual) / row[i]
            )
    return factors


def squared_errors(sums: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Compute each id's sum of squared errors from its normal equations, without the ratings."""
    augmented = np.column_stack([factors, np.full(len(factors), -1.0)])
    gram = sums.take(_packed_matrix_indices(factors.shape[1]), axis=1)
    return np.einsum("ij,ijk,ik->i", augmented, gram, augmented).clip(0)


def solve_rows(
    rank: int, l1_penalty: float, l2_penalty: float, batches: Batches
) -> Batches:
    """Replace the list column `sums` with its solution, `factors`."""
    for batch in batches:
        factors = solve(to_matrix(batch["sums"]), rank, l1_penalty, l2_penalty)
        yield batch.drop_columns("sums").append_column(
            "factors", to_list_array(factors)
        )
