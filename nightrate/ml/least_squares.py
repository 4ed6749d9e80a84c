"""Fit and evaluate linear models from ``Moments`` without rescanning the data.

Features are numeric or categorical columns of the moments. The Gram matrix of the category indicators is never
materialized: the solvers only multiply by it, so their cost scales with the observed values and value pairs.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from nightrate.operators.moments import Moments

# A feature is collinear when the preceding features leave less than this fraction of its variance unexplained.
_COLLINEARITY_TOLERANCE = 1e-9
# A squared error below this fraction of the label's sum of squares is treated as rounding error.
_NOISE_TOLERANCE = 1e-12
# Stopping tolerance for the iterative solvers, relative to the spread of the target.
_CONVERGENCE_TOLERANCE = 1e-13
_MAX_ITERATIONS = 1_000_000


@dataclass(frozen=True)
class LinearFit:
    """A fitted linear model: an intercept, a weight per numeric feature and an effect per category value."""

    label: str
    intercept: float
    weights: Mapping[str, float]
    effects: np.ndarray

    def squared_error(self, moments: Moments) -> float:
        """Return the sum of squared errors on the rows summarized by ``moments``, which may be held-out data."""
        indices = moments.positions([*self.weights, self.label])
        contrast = np.array([*self.weights.values(), -1.0])
        mean_effect = self.effects @ moments.value_counts / (moments.count or 1)
        bias = self.intercept + mean_effect + contrast @ moments.mean[indices]
        category_terms = (
            moments.indicator_scatter(self.effects[:, None])[:, 0]
            + 2 * moments.value_sums[:, indices] @ contrast
        )
        numeric_terms = moments.scatter[np.ix_(indices, indices)] @ contrast
        sse = float(
            contrast @ numeric_terms
            + self.effects @ category_terms
            + moments.count * bias**2
        )
        return sse if sse > _NOISE_TOLERANCE * moments.squares_of(self.label) else 0.0

    def rmse(self, moments: Moments) -> float | None:
        return (
            math.sqrt(self.squared_error(moments) / moments.count)
            if moments.count
            else None
        )


def fit_least_squares(
    moments: Moments, features: Sequence[str], label: str
) -> LinearFit:
    """Fit ordinary least squares with an intercept. Constant features and collinear numeric features get no weight."""
    return fit_ridge(moments, features, label, 0.0)


def fit_ridge(
    moments: Moments, features: Sequence[str], label: str, penalty: float
) -> LinearFit:
    """Minimize the mean squared error plus ``penalty`` times the squared weights of standardized features.

    The numeric features and the label are first regressed on the indicators. Their residuals form a small dense
    system with the same numeric weights as the full problem (Frisch and Waugh, 1933).
    """
    numeric_cols, indicator_squares = _find_nonconstant_features(moments, features)
    indices = moments.positions([*numeric_cols, label])
    scatter = moments.scatter[np.ix_(indices, indices)]
    sums = _recenter_category_sums(moments)[:, indices]
    effects = _regress_on_indicators(
        moments, indicator_squares, penalty, sums, scatter.diagonal()
    )
    residual_scatter = scatter - sums.T @ effects

    norms = np.sqrt(scatter.diagonal()[:-1])
    system = residual_scatter[:-1, :-1] / np.outer(norms, norms) + penalty * np.eye(
        len(numeric_cols)
    )
    pivots = _find_independent_columns(system)
    weights = np.zeros(len(numeric_cols))
    weights[pivots] = (
        np.linalg.solve(
            system[np.ix_(pivots, pivots)], residual_scatter[pivots, -1] / norms[pivots]
        )
        / norms[pivots]
    )
    return _with_intercept(
        moments,
        label,
        numeric_cols,
        weights,
        effects[:, -1] - effects[:, :-1] @ weights,
    )


def fit_elastic_net(
    moments: Moments, features: Sequence[str], label: str, l1: float, l2: float
) -> LinearFit:
    """Minimize ``MSE / 2 + l1 * sum(|w|) + l2 / 2 * sum(w^2)`` over the weights of standardized features.

    Uses accelerated proximal gradient descent with adaptive restart, which resets the momentum whenever it points in
    an ascent direction (O'Donoghue and Candes, 2015).
    """
    numeric_cols, indicator_squares = _find_nonconstant_features(moments, features)
    indices = moments.positions([*numeric_cols, label])
    count = moments.count or 1
    scatter = moments.scatter[np.ix_(indices, indices)]
    sums = moments.value_sums[:, indices]
    scale = _safe_reciprocal(
        np.sqrt(np.append(indicator_squares, scatter.diagonal()[:-1]) / count)
    )
    # The correlation matrix's eigenvalues are bounded by 2 per categorical feature plus 1 per numeric feature.
    step_size = 1 / (2 * len(moments.blocks) + len(numeric_cols) + l2 + 1)

    def take_proximal_step(point: np.ndarray) -> np.ndarray:
        effects, contrast = np.split(np.append(point * scale, -1.0), [len(sums)])
        category_terms = (
            moments.indicator_scatter(effects[:, None])[:, 0] + sums @ contrast
        )
        gradient = (
            np.append(category_terms, (effects @ sums + scatter @ contrast)[:-1])
            * scale
            / count
            + l2 * point
        )
        unthresholded = point - step_size * gradient
        return unthresholded - unthresholded.clip(-step_size * l1, step_size * l1)

    current = lookahead = np.zeros(len(scale))
    momentum_steps = 0
    for _ in range(_MAX_ITERATIONS):
        updated = take_proximal_step(lookahead)
        if np.abs(updated - lookahead).max(
            initial=0
        ) <= _CONVERGENCE_TOLERANCE * math.sqrt(scatter[-1, -1] / count):
            effects, weights = np.split(updated * scale, [len(sums)])
            return _with_intercept(moments, label, numeric_cols, weights, effects)
        momentum_steps = (
            0 if (lookahead - updated) @ (updated - current) > 0 else momentum_steps + 1
        )
        current, lookahead = updated, updated + momentum_steps / (
            momentum_steps + 3
        ) * (updated - current)
    raise ArithmeticError("The elastic net did not converge.")


def _find_nonconstant_features(
    moments: Moments, features: Sequence[str]
) -> tuple[list[str], np.ndarray]:
    """Return the non-constant numeric features and each indicator's sum of squares (0 if unused or constant)."""
    indicator_squares = np.zeros(len(moments.value_counts))
    for name, block in moments.blocks.items():
        counts = moments.value_counts[block]
        if name in features and np.count_nonzero(counts) > 1:
            indicator_squares[block] = counts * (1 - counts / counts.sum())
    return [
        name for name in features if name not in moments.blocks and moments.varies(name)
    ], indicator_squares


def _recenter_category_sums(moments: Moments) -> np.ndarray:
    """Correct the per-value sums for rounding error in the means, so they total zero for each categorical feature."""
    sums = moments.value_sums.copy()
    for block in moments.blocks.values():
        sums[block] -= np.outer(
            moments.value_counts[block], sums[block].sum(axis=0)
        ) / (moments.count or 1)
    return sums


def _regress_on_indicators(
    moments: Moments,
    indicator_squares: np.ndarray,
    penalty: float,
    sums: np.ndarray,
    column_squares: np.ndarray,
) -> np.ndarray:
    """Regress each column on the indicators using conjugate gradients. Collinear indicators share their effect."""
    preconditioner = _safe_reciprocal(indicator_squares)[:, None]
    ridge = penalty * indicator_squares[:, None]
    solution = np.zeros_like(sums)
    residual = sums.copy()
    direction = sums * preconditioner
    sq_norm = (residual * direction).sum(axis=0)
    for _ in range(_MAX_ITERATIONS):
        unconverged = sq_norm > _CONVERGENCE_TOLERANCE**2 * column_squares
        if not unconverged.any():
            return solution
        matvec = moments.indicator_scatter(direction) + ridge * direction
        step_size = (
            unconverged * sq_norm * _safe_reciprocal((direction * matvec).sum(axis=0))
        )
        solution += step_size * direction
        residual -= step_size * matvec
        prev_sq_norm = sq_norm
        sq_norm = (residual**2 * preconditioner).sum(axis=0)
        direction = (
            residual * preconditioner
            + unconverged * sq_norm * _safe_reciprocal(prev_sq_norm) * direction
        )
    raise ArithmeticError("The effects of the categories did not converge.")


def _find_independent_columns(correlations: np.ndarray) -> np.ndarray:
    """Return the sorted indices of the columns that are linearly independent of the preceding columns."""
    residual, pivots = correlations.copy(), []
    for i in range(len(residual)):
        if residual[i, i] > _COLLINEARITY_TOLERANCE:
            pivots.append(i)
            pivot_row = residual[i, i:]
            residual[i:, i:] -= np.outer(pivot_row, pivot_row / pivot_row[0])
    return np.array(pivots, int)


def _with_intercept(
    moments: Moments,
    label: str,
    numeric_cols: Sequence[str],
    weights: np.ndarray,
    effects: np.ndarray,
) -> LinearFit:
    fitted_mean = weights @ moments.mean[
        moments.positions(numeric_cols)
    ] + effects @ moments.value_counts / (moments.count or 1)
    return LinearFit(
        label,
        moments.mean_of(label) - float(fitted_mean),
        dict(zip(numeric_cols, weights.tolist())),
        effects,
    )


def _safe_reciprocal(values: np.ndarray) -> np.ndarray:
    return np.divide(1, values, out=np.zeros_like(values), where=values > 0)
