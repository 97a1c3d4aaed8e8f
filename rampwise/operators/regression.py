"""Linear models. Spark aggregates the rows into moments, and only those are passed to NumPy."""

import itertools
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count_if,
    expr,
    lit,
    pandas_udf,
    try_divide,
    when,
)

from rampwise.functions.columns import quoted

# Correlation matrix eigenvalues below this fraction of the largest are treated as zero.
RANK_TOLERANCE = 1e-10


def is_complete(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when all `columns` are non-null."""
    return expr(_complete_sql(columns))


def covariances(columns: Sequence[str]) -> Column:
    """Return an aggregate for the flattened population covariance matrix of the complete rows."""
    index_pairs = itertools.product(range(len(columns)), repeat=2)
    return expr(
        f"array({', '.join(_covariance_sql(columns, *pair) for pair in index_pairs)})"
    )


def _covariance_sql(columns: Sequence[str], i: int, j: int) -> str:
    """Build the SQL for entry (i, j) of the covariance matrix.

    The variance of a constant column is exactly 0, with no floating-point error.
    """
    x, y = (
        f"IF({_complete_sql(columns)}, double({quoted(columns[index])}), NULL)"
        for index in sorted([i, j])
    )
    if i == j:
        return f"IF(min({x}) < max({x}), var_pop({x}), 0.0D)"
    return f"coalesce(covar_pop({x}, {y}), 0.0D)"


def least_squares(
    features: Sequence[str], target: str, standardized: bool = False
) -> Column:
    """Return an aggregate that fits ordinary least squares with an intercept on the complete rows.

    The result is a struct of `coefs`, in the order of `features`, and `r_squared` (null for a
    constant target). With `standardized`, the coefficients are those of the z-scored features.
    Rank-deficient fits use the minimum-norm solution: a constant feature gets 0, and identical
    features split their effect. MLlib fits one model per job and guarantees neither.
    """
    n_features = len(features)
    tolerance = RANK_TOLERANCE

    @pandas_udf("coefs array<double>, r_squared double")
    def solve(flat_cov: pd.Series) -> pd.DataFrame:
        cov = np.stack(flat_cov.to_numpy()).reshape(-1, n_features + 1, n_features + 1)
        cov = np.nan_to_num(cov, posinf=0.0, neginf=0.0)
        stddev = np.sqrt(np.diagonal(cov, axis1=1, axis2=2))
        scale = np.divide(1, stddev, out=np.zeros_like(stddev), where=stddev > 0)
        corr = cov * scale[:, :, None] * scale[:, None, :]
        corr_xx = corr[:, :n_features, :n_features]
        corr_xy = corr[:, :n_features, n_features:]

        eigvals, eigvecs = np.linalg.eigh(corr_xx)
        is_nonzero = eigvals > tolerance * eigvals[:, -1:]
        inv_eigvals = np.divide(
            1, eigvals, out=np.zeros_like(eigvals), where=is_nonzero
        )
        coefs = eigvecs @ (inv_eigvals[:, :, None] * (eigvecs.mT @ corr_xy))
        r_squared = np.where(
            stddev[:, n_features] > 0, (coefs * corr_xy).sum((1, 2)), np.nan
        )

        coefs *= stddev[:, n_features, None, None]
        has_variance = stddev[:, :n_features, None] > 0
        if not standardized:
            # The norm is now measured in the original feature units, so project out the
            # null-space component again to get the minimum-norm solution.
            feature_scale = np.where(has_variance, scale[:, :n_features, None], 1.0)
            null_space = feature_scale * eigvecs * ~is_nonzero[:, None, :]
            coefs *= feature_scale
            coefs -= null_space @ np.linalg.pinv(null_space) @ coefs
        coefs = np.where(has_variance, coefs, 0.0)[:, :, 0]
        return pd.DataFrame({"coefs": list(coefs), "r_squared": r_squared})

    return solve(covariances([*features, target]))


def simple_regression_slope(feature: str, target: str) -> Column:
    """Return an aggregate for the `least_squares` slope of one feature, without a Python UDF."""
    xx, xy = (_finite_covariance([feature, target], 0, j) for j in (0, 1))
    return coalesce(try_divide(xy, xx), lit(0.0))


def two_feature_slopes(
    feature_x: str, feature_z: str, target: str
) -> tuple[Column, Column]:
    """Return aggregates for the `least_squares` slopes of two features, without a Python UDF.

    If the features are collinear or one is constant, their covariance matrix has rank at most one,
    and the minimum-norm solution is their covariance with the target divided by the matrix's trace.
    """
    index_pairs = ((0, 0), (0, 1), (0, 2), (1, 1), (1, 2))
    xx, xz, xy, zz, zy = (
        _finite_covariance([feature_x, feature_z, target], *pair)
        for pair in index_pairs
    )
    corr_det = 1 - try_divide(xz, xx) * try_divide(xz, zz)

    def compute_slope(
        var: Column, other_var: Column, target_cov: Column, other_target_cov: Column
    ) -> Column:
        full_rank_slope = (
            (target_cov - xz / other_var * other_target_cov) / var / corr_det
        )
        min_norm_slope = when(var > 0, target_cov / (var + other_var)).otherwise(0.0)
        return when(corr_det > 4 * RANK_TOLERANCE, full_rank_slope).otherwise(
            min_norm_slope
        )

    return compute_slope(xx, zz, xy, zy), compute_slope(zz, xx, zy, xy)


def _finite_covariance(columns: Sequence[str], i: int, j: int) -> Column:
    """Return entry (i, j) of the covariance matrix, or 0 if it overflows."""
    cov_sql = _covariance_sql(columns, i, j)
    return expr(f"IF(abs({cov_sql}) < double('inf'), {cov_sql}, 0.0D)")


def non_negative_least_squares(
    df: DataFrame, features: Sequence[str], target: str
) -> tuple[list[float], int]:
    """Fit non-negative least squares and return the coefficients and the number of complete rows.

    The intercept is unconstrained. The optimum is the ordinary least squares fit on some subset of
    the features, so this tries every subset. It is only suitable for a small number of features.
    """
    columns = [*features, target]
    flat_cov, row_count = df.agg(
        covariances(columns), count_if(is_complete(columns))
    ).first()
    cov = np.reshape(flat_cov, (len(columns), len(columns)))
    non_constant_indices = [i for i in range(len(features)) if cov[i, i] > 0]

    best_coefs = np.zeros(len(features))
    best_gain = 0.0
    for size in range(1, len(non_constant_indices) + 1):
        for subset in map(list, itertools.combinations(non_constant_indices, size)):
            cov_xy = cov[subset, -1]
            coefs = np.linalg.pinv(cov[np.ix_(subset, subset)], RANK_TOLERANCE) @ cov_xy
            gain = coefs @ cov_xy
            if (coefs >= 0).all() and gain > best_gain + RANK_TOLERANCE * cov[-1, -1]:
                best_coefs = np.zeros(len(features))
                best_gain = gain
                best_coefs[subset] = coefs
    return best_coefs.tolist(), row_count


def huber_regression(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    threshold: float,
    max_iter: int = 500,
) -> list[float]:
    """Return the intercept and coefficients that minimise the Huber loss.

    Each iteration scans `df` once to sum the loss, gradient and Hessian. Residuals beyond the
    threshold add nothing to the Hessian, so a Newton step can overshoot. Iteratively reweighted
    least squares (IRLS), which weights them by ``threshold / |residual|``, always descends but is
    slow. A damping factor shifts towards IRLS when a step fails and towards Newton when it succeeds.
    MLlib's Huber loss also fits a scale, so its threshold cannot be fixed in the target's units.
    """
    terms = ["1.0D", *map(quoted, features)]
    n_terms = len(terms)
    hessian_sql = ", ".join(f"sum(_weight * {a} * {b})" for a in terms for b in terms)
    agg_exprs = [
        expr(
            f"sum(IF(_far, {threshold} * (abs(_miss) - {threshold} / 2), _miss * _miss / 2))"
        ),
        expr(f"array({', '.join(f'sum(_weight * _miss * {term})' for term in terms)})"),
        expr(f"array({hessian_sql})"),
    ]
    prediction_sql = " + ".join(f"_coefs[{i}] * {term}" for i, term in enumerate(terms))

    def evaluate(coefs: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        weighted_df = (
            df.withColumn("_coefs", lit(coefs))
            .withColumn("_miss", expr(f"{quoted(target)} - ({prediction_sql})"))
            .withColumn("_far", F.abs("_miss") > threshold)
            .withColumn("_weight", expr(f"IF(_far, {threshold} / abs(_miss), 1.0D)"))
        )
        loss = 0.0
        neg_gradient = np.zeros(n_terms)
        hessians = np.zeros((2, n_terms, n_terms))
        for is_outlier, *sums in weighted_df.groupBy("_far").agg(*agg_exprs).collect():
            loss = loss + sums[0]
            neg_gradient = neg_gradient + sums[1]
            hessians[int(is_outlier)] = np.reshape(sums[2], (n_terms, n_terms))
        return loss, neg_gradient, hessians

    def compute_step(damping: float) -> np.ndarray:
        return (
            np.linalg.pinv(hessians[0] + damping * hessians[1], hermitian=True)
            @ neg_gradient
        )

    coefs, damping = np.zeros(n_terms), 0.1
    loss, neg_gradient, hessians = evaluate(coefs)
    for _ in range(max_iter):
        step = compute_step(damping)
        if (
            np.abs(step).max() < 1e-6 * threshold
            and np.abs(compute_step(1e-3)).max() < 1e-4 * threshold
        ):
            return (coefs + step).tolist()
        trial = evaluate(coefs + step)
        if trial[0] < loss:
            coefs, (loss, neg_gradient, hessians) = coefs + step, trial
            damping = max(damping / 10, 1e-9)
        elif damping < 1:
            damping = min(damping * 30, 1.0)
        else:
            return coefs.tolist()
    raise ArithmeticError(f"the Huber fit did not settle in {max_iter} passes")


def _complete_sql(columns: Sequence[str]) -> str:
    return " AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns)
