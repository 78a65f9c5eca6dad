"""Batched elastic net solver that computes weights from second moments.

Spark reduces the training rows to a covariance matrix with one row per numeric feature, so the
problems solved here stay small regardless of data volume.
"""

from __future__ import annotations

import numpy as np

_MAX_SWEEPS = 500
_RELATIVE_TOLERANCE = 1e-11


def solve_elastic_net(
    gram: np.ndarray, cross_cov: np.ndarray, l1: float, l2: float
) -> np.ndarray:
    """Minimise ``w'Gw / 2 - c'w + l1 * |w|_1 + l2 / 2 * |w|^2`` for a batch of problems.

    Coordinate descent (Friedman, Hastie and Tibshirani, 2010) identifies the non-zero weights, but
    converges slowly on highly collinear features such as lags of the same price. Each sweep is
    therefore followed by an exact active-set solve for the current signs.

    Args:
        gram: The feature covariances ``G``, of shape (problems, features, features).
        cross_cov: The feature-label covariances ``c``, of shape (problems, features).
        l1: The penalty on absolute weights.
        l2: The penalty on squared weights, which must be positive.
    """
    hessian = gram + l2 * np.eye(gram.shape[-1])
    weights = np.zeros_like(cross_cov, dtype=float)
    tolerance = _RELATIVE_TOLERANCE * (1 + np.abs(cross_cov).sum(axis=1, keepdims=True))
    for _ in range(_MAX_SWEEPS):
        neg_grad = cross_cov - np.einsum("pij,pj->pi", hessian, weights)
        kkt_violation = np.where(
            weights == 0,
            np.abs(neg_grad) - l1,
            np.abs(neg_grad - l1 * np.sign(weights)),
        )
        unconverged = (kkt_violation > tolerance).any(axis=1)
        if not unconverged.any():
            return weights
        problem = (hessian[unconverged], cross_cov[unconverged], l1)
        weights[unconverged] = _solve_active_set(
            _coordinate_descent_sweep(weights[unconverged], *problem), *problem
        )
    raise ArithmeticError(f"The elastic net did not converge in {_MAX_SWEEPS} sweeps.")


def _coordinate_descent_sweep(
    weights: np.ndarray, hessian: np.ndarray, cross_cov: np.ndarray, l1: float
) -> np.ndarray:
    """Optimise each weight in turn while holding the others fixed."""
    for feature in range(weights.shape[1]):
        weights[:, feature] = 0
        neg_grad = cross_cov[:, feature] - (hessian[:, feature] * weights).sum(axis=1)
        weights[:, feature] = (neg_grad - np.clip(neg_grad, -l1, l1)) / hessian[
            :, feature, feature
        ]
    return weights


def _solve_active_set(
    weights: np.ndarray, hessian: np.ndarray, cross_cov: np.ndarray, l1: float
) -> np.ndarray:
    """Solve for the current signs, repeatedly dropping the first weight that would cross zero."""
    identity = np.eye(weights.shape[1])
    while True:
        signs = np.sign(weights)
        is_active = signs != 0
        active_hessian = np.where(
            is_active[:, :, None] & is_active[:, None, :], hessian, identity
        )
        solution = np.linalg.solve(
            active_hessian, (is_active * (cross_cov - l1 * signs))[..., None]
        )[..., 0]
        sign_flips = solution * signs < 0
        if not sign_flips.any():
            return solution
        zero_crossings = np.divide(
            weights, weights - solution, out=np.ones_like(solution), where=sign_flips
        )
        step_size = zero_crossings.min(axis=1, keepdims=True)
        weights = np.where(
            sign_flips & (zero_crossings == step_size),
            0,
            weights + step_size * (solution - weights),
        )
