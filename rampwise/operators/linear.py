"""Distributed solver for sparse linear systems stored as DataFrames."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, sqrt

from rampwise.operators.joins import Lookup, union
from rampwise.sources.scratch import keeps_only_its_result, materialize

# Maximum number of Krylov basis vectors (one column each) before GMRES restarts.
MAX_SEARCH_DIRECTIONS = 40
MAX_RESTARTS = 50


@keeps_only_its_result
def solve_sparse(
    equations: DataFrame, max_residual: float = 0.0, relative_residual: float = 0.0
) -> DataFrame:
    """Solve ``sum(entry * value of other) = sum(goal)`` for the `value` of each `unknown`.

    `equations` has the columns `unknown`, `other`, `entry` and `goal`, and a non-zero diagonal. The
    solver stops once the residual norm is at most `max_residual`, or `relative_residual` times the
    norm of the right-hand side. Raises `ArithmeticError` if it does not converge.

    Uses restarted GMRES (Saad and Schultz, 1986) with a Jacobi preconditioner. Each iteration joins
    the matrix entries to the latest basis vector and computes a few dot products in one
    aggregation. Only those dot products are collected to the driver.
    """
    matrix_df = materialize(equations)
    unknowns = Lookup.of(
        matrix_df.selectExpr(
            """stack(2, unknown, IF(unknown = other, entry, 0D), coalesce(goal, 0D), 0,
                        other, 0D, 0D, 1) AS (unknown, diagonal, goal, uses)"""
        )
        .groupBy("unknown")
        .agg(*(F.sum(name).alias(name) for name in ("diagonal", "goal", "uses"))),
        ["unknown"],
        demand="uses",
    )

    def apply_matrix(state_df: DataFrame, vector: Column) -> DataFrame:
        """Add the matrix-vector product to `state_df` as `image` and materialize the result."""
        vector_df = state_df.select("unknown", vector.alias("value"))
        vector_lookup = Lookup(vector_df, unknowns.keys, unknowns.small, unknowns.hot)
        terms_df = vector_lookup.attach(matrix_df, "factor", "other")
        combined_df = union(
            state_df, terms_df.selectExpr("unknown", "entry * factor.value AS image")
        )
        totals = (F.sum(name).alias(name) for name in combined_df.columns[1:])
        return materialize(combined_df.groupBy("unknown").agg(*totals))

    static_cols = ["unknown", "diagonal", "goal"]
    state_df = unknowns.rows.selectExpr(*static_cols, "0D AS value", "0D AS image")
    for restart in range(MAX_RESTARTS):
        residual = col("goal") - col("image")
        residual_norm = state_df.agg(sqrt(F.sum(residual * residual))).first()[0] or 0.0
        if restart == 0:
            max_residual = max(max_residual, relative_residual * residual_norm)
        if residual_norm <= max_residual:
            return state_df.select("unknown", "value")

        basis_cols = ["d0"]
        state_df = state_df.select(
            *static_cols, "value", (residual / residual_norm).alias("d0")
        )
        # The matrix-vector products and the initial residual, expressed in the Krylov basis.
        hessenberg = np.zeros((MAX_SEARCH_DIRECTIONS + 1, MAX_SEARCH_DIRECTIONS))
        rhs = np.eye(MAX_SEARCH_DIRECTIONS + 1)[0] * residual_norm
        gram = np.zeros((MAX_SEARCH_DIRECTIONS, MAX_SEARCH_DIRECTIONS))
        for step in range(MAX_SEARCH_DIRECTIONS):
            latest_col, dim = basis_cols[-1], step + 1
            state_df = apply_matrix(state_df, col(latest_col) / col("diagonal"))
            projections, gram_row, squared_norm = state_df.select(
                _dot_products("image", basis_cols),
                _dot_products(latest_col, basis_cols),
                expr("sum(image * image)"),
            ).first()
            # Rounding causes loss of orthogonality, so project using the measured Gram matrix.
            gram[step, :dim] = gram[:dim, step] = gram_row
            basis_coeffs = np.linalg.lstsq(gram[:dim, :dim], projections)[0]
            orthogonal_norm = np.sqrt(
                max(squared_norm - basis_coeffs @ projections, 0.0)
            )
            hessenberg[: dim + 1, step] = [*basis_coeffs, orthogonal_norm]
            weights = np.linalg.lstsq(hessenberg[:, :dim], rhs)[0]
            residual_estimate = np.linalg.norm(hessenberg[:, :dim] @ weights - rhs)
            if (
                residual_estimate <= max_residual
                or orthogonal_norm**2 <= 1e-14 * squared_norm
                or dim == MAX_SEARCH_DIRECTIONS
            ):
                break
            next_vector = (
                col("image") - _linear_combination(basis_cols, basis_coeffs)
            ) / float(orthogonal_norm)
            basis_cols.append(f"d{dim}")
            state_df = state_df.withColumn(basis_cols[-1], next_vector).drop("image")

        solution = col("value") + _linear_combination(basis_cols, weights) / col(
            "diagonal"
        )
        state_df = apply_matrix(
            state_df.select(*static_cols, solution.alias("value")), col("value")
        )
    raise ArithmeticError(
        f"no solution was found in {MAX_RESTARTS * MAX_SEARCH_DIRECTIONS} steps"
    )


def _dot_products(vector_col: str, other_cols: list[str]) -> Column:
    return expr(
        f"array({', '.join(f'sum({vector_col} * {other})' for other in other_cols)})"
    )


def _linear_combination(vector_cols: list[str], weights: np.ndarray) -> Column:
    return expr(
        " + ".join(f"{name} * {w!r}D" for name, w in zip(vector_cols, weights.tolist()))
    )
