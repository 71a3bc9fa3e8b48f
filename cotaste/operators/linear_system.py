"""Iterative solver for large sparse linear systems with one unknown per item."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotaste.errors import ConvergenceError
from cotaste.sources.scratch import RollingCheckpoint


def solve_linear_system(
    equations: DataFrame,
    coupling: Callable[[DataFrame], DataFrame],
    max_iterations: int = 1_000,
) -> DataFrame:
    """Solve diagonal * x - coupling(x) = target, adding `x` to the (item_id, diagonal, target, tolerance) rows.

    `coupling` maps a vector (item_id, value) to terms (item_id, value) that are summed per item. The system
    must be symmetric and positive definite. Iteration stops when every residual is within its tolerance.

    Uses the Jacobi-preconditioned conjugate gradient method with a single reduction per iteration (Chronopoulos
    and Gear, 1989). The inner products are collected as metrics while the state is checkpointed.
    """
    preconditioned_residual = F.expr("residual / diagonal AS value")
    metric_exprs = {
        "unmet": F.expr("count_if(abs(residual) > tolerance)"),
        "energy": F.expr("sum(residual * residual / diagonal)"),
        "curvature": F.expr("sum(image * residual / diagonal)"),
    }
    state = equations.selectExpr(
        "*", "0d AS x", "target AS residual", "0d AS direction", "0d AS effect"
    )
    # Aggregate each item's state row together with its terms to avoid a join.
    state_aggs = [
        F.max(name).alias(name) for name in state.columns if name != "item_id"
    ]
    matvec_agg = F.expr("max(residual) - zeroifnull(sum(value)) AS image")

    checkpoint = RollingCheckpoint()
    prev_rho, alpha = math.inf, 1.0
    for _ in range(max_iterations):
        terms = coupling(state.select("item_id", preconditioned_residual)).select(
            "item_id", "value"
        )
        grouped = state.unionByName(terms, allowMissingColumns=True).groupBy("item_id")
        state, metrics = checkpoint.advance(
            grouped.agg(*state_aggs, matvec_agg), **metric_exprs
        )
        if not metrics["unmet"]:
            return state.select(*equations.columns, "x")

        rho = metrics["energy"]
        beta, prev_rho = rho / prev_rho, rho
        alpha = rho / (metrics["curvature"] - beta * rho / alpha)
        if not math.isfinite(alpha):
            break
        state = state.selectExpr(
            "* EXCEPT (direction, effect, image)",
            f"residual / diagonal + {beta}d * direction AS direction",
            f"image + {beta}d * effect AS effect",
        ).selectExpr(
            "* EXCEPT (x, residual)",
            f"x + {alpha}d * direction AS x",
            f"residual - {alpha}d * effect AS residual",
        )
    raise ConvergenceError("the linear system could not be solved to its tolerance")
