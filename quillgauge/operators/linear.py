"""Sparse symmetric linear systems with one unknown per row of a DataFrame."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from quillgauge.operators.relational import union_all
from quillgauge.sources.storage import checkpoint

_STATE = ("diagonal", "solution", "residual", "direction", "image")


def solve_conjugate_gradient(
    system: DataFrame,
    multiply_off_diagonal: Callable[[DataFrame], DataFrame],
    is_close: Column,
    max_iterations: int = 1000,
) -> DataFrame:
    """Solve a positive definite system by conjugate gradients, and return each `node` with its `solution`.

    `system` has one row per unknown: its `node`, the matrix's `diagonal` and the right-hand side as `target`.
    `multiply_off_diagonal` multiplies the off-diagonal part of the matrix by a vector of `node` and `value`.
    It may return multiple rows per node, which are summed. `is_close` is the convergence criterion, an
    aggregate over `solution` and `residual`.

    Uses the Chronopoulos and Gear (1989) variant with Jacobi preconditioning. Each iteration needs one
    matrix-vector product and one global reduction, and therefore only one checkpoint.
    """
    diagonal, solution, residual, direction, image = map(col, _STATE)
    scaled_residual = residual / diagonal
    product = col("product")
    zero = lit(0.0)
    state = system.select("node", "diagonal", zero, "target", zero, zero).toDF(
        "node", *_STATE
    )
    alpha = previous_norm = None
    for _ in range(max_iterations):
        off_diagonal_terms = multiply_off_diagonal(
            state.select("node", scaled_residual.alias("value"))
        )
        state = checkpoint(
            union_all([state.withColumn("value", residual), off_diagonal_terms])
            .groupBy("node")
            .agg(
                *(F.max(name).alias(name) for name in _STATE),
                F.sum("value").alias("product"),
            )
        )
        converged, norm, curvature = state.agg(
            is_close,
            F.sum(residual * scaled_residual),
            F.sum(product * scaled_residual),
        ).first()
        if converged or not norm:
            return state.select("node", "solution")
        beta = norm / previous_norm if previous_norm else 0.0
        alpha = norm / (curvature - (beta * norm / alpha if alpha else 0.0))
        previous_norm = norm
        updated = state.withColumns(
            {
                "direction": scaled_residual + beta * direction,
                "image": product + beta * image,
            }
        )
        state = updated.withColumns(
            {
                "solution": solution + alpha * direction,
                "residual": residual - alpha * image,
            }
        ).drop("product")
    raise RuntimeError(f"No solution was close enough after {max_iterations} steps")
