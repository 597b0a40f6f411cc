"""Solve a batch of small least-squares problems from their normal equations."""

import numpy as np

# After this many steps, fall back to pivoting one variable per step, which guarantees termination.
_BLOCK_STEPS = 8


def solve_packed(
    sums: np.ndarray, ridge: np.ndarray, rank: int, nonnegative: bool
) -> np.ndarray:
    """Minimise ``x'(G + ridge I)x / 2 - b'x`` for each row of ``sums``.

    Each row holds the upper triangle of ``G`` in row-major order, followed by ``b``.
    """
    upper = np.triu_indices(rank)
    grams = np.empty((len(sums), rank, rank))
    grams[:, upper[0], upper[1]] = grams[:, upper[1], upper[0]] = sums[:, :-rank]
    grams += ridge[:, None, None] * np.eye(rank)
    rhs = sums[:, -rank:]
    if nonnegative:
        return _solve_nonnegative(grams, rhs)
    return np.linalg.solve(grams, rhs[..., None])[..., 0]


def _solve_nonnegative(grams: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve batched non-negative least squares by block principal pivoting (Judice and Pires, 1994).

    Partition the variables into free and fixed at zero, solve for the free ones, then pivot any
    free variable with a negative value and any fixed variable with a negative gradient.
    """
    solutions = np.zeros_like(rhs)
    rank = rhs.shape[1]
    pending_rows = np.arange(len(rhs))
    is_free = np.ones(rhs.shape, dtype=bool)
    for step in range(_BLOCK_STEPS + 2 ** min(rank, 16)):
        pending_grams = grams[pending_rows]
        pending_rhs = rhs[pending_rows]
        reduced_grams = np.where(
            is_free[:, :, None] & is_free[:, None, :], pending_grams, np.eye(rank)
        )
        values = np.linalg.solve(reduced_grams, (pending_rhs * is_free)[..., None])[
            ..., 0
        ]
        solutions[pending_rows] = np.where(values > 0, values, 0)
        gradients = np.einsum("nij,nj->ni", pending_grams, values) - pending_rhs
        tolerance = 1e-12 * np.abs(pending_rhs).max(axis=1, keepdims=True)
        violations = np.where(is_free, values < 0, gradients < -tolerance)
        if step >= _BLOCK_STEPS:
            violations &= violations.cumsum(axis=1) == 1
        unconverged = violations.any(axis=1)
        if not unconverged.any():
            return solutions
        pending_rows = pending_rows[unconverged]
        is_free = (is_free ^ violations)[unconverged]
    raise ArithmeticError("A least-squares problem is too ill-conditioned to solve.")
