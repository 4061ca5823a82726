"""Ridge regression with two crossed sets of effects, too large for an explicit design matrix.

Raters give scores to subjects, and ``score = mean + subject effect + rater effect + error``. Given
the rater effects, each subject's effect has a closed form. Substituting it leaves a linear system
in the rater effects alone, which preconditioned conjugate gradients solve in a few iterations.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from moodwire.operators.joins import broadcast_if_small
from moodwire.workspace import cached, checkpoint

MAX_ITERATIONS = 500


def fit_rater_effects(
    score_totals: DataFrame, penalty: float, tolerance: float
) -> DataFrame:
    """Fit the model and return each ``rater`` with its ``n``, ``score_sum`` and ``effect``.

    ``score_totals`` has one row per ``subject`` and ``rater``, with the score count ``n`` and
    ``score_sum``. The effects minimise the squared errors plus ``penalty`` times the sum of squared
    effects. Each effect is guaranteed to be within ``tolerance`` of the exact solution.
    """
    subject_window = Window.partitionBy("subject")
    weighted_totals = score_totals.withColumns(
        {
            "share": col("n") / (F.sum("n").over(subject_window) + penalty),
            "subject_n": F.sum("n").over(subject_window),
            "subject_sum": F.sum("score_sum").over(subject_window),
        }
    )
    with cached(weighted_totals):
        rater_totals = checkpoint(
            weighted_totals.groupBy("rater").agg(
                F.sum("n").alias("n"),
                F.sum("score_sum").alias("score_sum"),
                *(
                    F.sum(col("share") * col(name)).alias(f"shared_{name}")
                    for name in ("n", "subject_n", "subject_sum")
                ),
            )
        )
        n_raters, global_mean = rater_totals.agg(
            count("*"), F.sum("score_sum") / F.sum("n")
        ).first()
        effective_n = col("n") - col("shared_subject_n")
        linear_system = rater_totals.select(
            "rater",
            "n",
            "score_sum",
            (col("n") + penalty - col("shared_n")).alias("diagonal"),
            (effective_n + penalty).alias("row_sum"),
            (
                col("score_sum") - col("shared_subject_sum") - effective_n * global_mean
            ).alias("residual"),
        )
        solution = _solve_conjugate_gradient(
            weighted_totals, linear_system, n_raters, penalty, tolerance
        )
    return solution.select("rater", "n", "score_sum", "effect")


def _solve_conjugate_gradient(
    weighted_totals: DataFrame,
    linear_system: DataFrame,
    n_raters: int,
    penalty: float,
    tolerance: float,
) -> DataFrame:
    """Solve by conjugate gradients with one reduction per iteration (Chronopoulos and Gear, 1989).

    The matrix has positive row sums and no positive off-diagonal entries, so the largest ratio
    of residual to row sum bounds the error of every effect.
    """
    residual = col("residual")
    preconditioned_residual = col("residual") / col("diagonal")
    state = linear_system.withColumns(
        dict.fromkeys(["effect", "direction", "change"], lit(0.0))
    )
    previous_norm, step_size = float("inf"), 1.0
    for _ in range(MAX_ITERATIONS):
        state = checkpoint(
            _with_matrix_vector_product(
                weighted_totals, state, preconditioned_residual, n_raters, penalty
            )
        )
        error_bound, norm, curvature = state.agg(
            F.max(F.abs(residual) / col("row_sum")),
            F.sum(preconditioned_residual * residual),
            F.sum(preconditioned_residual * col("product")),
        ).first()
        if error_bound is None or error_bound <= tolerance:
            return state
        beta = norm / previous_norm
        step_size = norm / (curvature - beta * norm / step_size)
        previous_norm = norm
        direction = preconditioned_residual + beta * col("direction")
        direction_product = col("product") + beta * col("change")
        state = state.withColumns(
            {
                "direction": direction,
                "change": direction_product,
                "effect": col("effect") + step_size * direction,
                "residual": residual - step_size * direction_product,
            }
        )
    raise RuntimeError("the effects did not converge")


def _with_matrix_vector_product(
    weighted_totals: DataFrame,
    state: DataFrame,
    vector: Column,
    n_raters: int,
    penalty: float,
) -> DataFrame:
    """Add the ``product`` of the system matrix and ``vector`` in one pass over the totals."""
    rater_values = broadcast_if_small(
        state.select("rater", vector.alias("value")), n_raters
    )
    subject_total = F.sum(col("n") * col("value")).over(Window.partitionBy("subject"))
    absorbed_effects = (
        weighted_totals.join(rater_values, "rater")
        .select("rater", (col("share") * subject_total).alias("absorbed"))
        .groupBy("rater")
        .agg(F.sum("absorbed").alias("absorbed"))
    )
    product = (col("n") + penalty) * vector - col("absorbed")
    return (
        state.join(absorbed_effects, "rater")
        .withColumn("product", product)
        .drop("absorbed")
    )
