"""Recommendation selection: keep items whose rounded score is at least the user's unrounded mean rating.

Items the user has already rated are not excluded, and there is no per-user limit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotaste.operators.product import SparseProduct
from cotaste.operators.ratings import USER_ITEM_KEYS, mean_rating, compute_user_means
from cotaste.operators.scoring import (
    build_rating_vectors,
    compute_rounded_scores,
    score_items,
    term_value_expr,
)
from cotaste.operators.skew import lookup_join, skew_join
from cotaste.sources.scratch import materialize

USER_MEAN_COLUMNS = ("item_count", "sum_thousandths")
USER_TOTAL_COLUMNS = ("rating_rows", *USER_MEAN_COLUMNS)

# Rounding increases a raw score by at most this much.
_ROUNDING_MARGIN = 0.005
# Keeps the pruning bound conservative despite floating-point error.
_SAFETY_FACTOR = 1 - 1e-6
_NORM_QUANTIZATION_STEPS = 1_000


def meets_user_mean() -> Column:
    """Return the recommendation predicate: `score` is greater than or equal to `mean_rating`."""
    return F.col("score") >= F.col("mean_rating")


def deduplicate_scores(scores: DataFrame) -> DataFrame:
    """Return (user_id, item_id, score, copies) with the maximum score and the row count of each pair."""
    return scores.groupBy(*USER_ITEM_KEYS).agg(
        F.max("score").alias("score"), F.count("*").alias("copies")
    )


def with_user_mean(cells: DataFrame) -> DataFrame:
    """Return (user_id, item_id, rating) joined with the columns from `compute_user_means`."""
    return lookup_join(
        cells.select(*USER_ITEM_KEYS, "rating"),
        materialize(compute_user_means(cells)),
        ["user_id"],
    )


def judged_scores(
    cells: DataFrame, matrix: DataFrame, totals: Sequence[str] = USER_TOTAL_COLUMNS
) -> DataFrame:
    """Return all scores with `mean_rating`, a `recommended` flag and the `totals` columns from `compute_user_means`.

    The means are joined to the rating cells, which are far fewer than the scores, and passed through the matrix
    product. Spark cannot prune columns there, so request only the totals you need.
    """
    can_derive_mean = set(USER_MEAN_COLUMNS) <= set(totals)
    user_cols = totals if can_derive_mean else [*totals, "mean_rating"]
    scores = score_items(with_user_mean(cells), matrix, per_user=user_cols).select(
        *USER_ITEM_KEYS, "rated", "score", *user_cols
    )
    scores_with_mean = (
        scores.withColumn("mean_rating", mean_rating()) if can_derive_mean else scores
    )
    return scores_with_mean.withColumn("recommended", meets_user_mean())


def select_recommendations(scores: DataFrame, cells: DataFrame) -> DataFrame:
    """Return deduplicated (user_id, item_id, score) rows for the stored scores that meet the user's mean rating.

    Users without ratings get no recommendations.
    """
    user_means = materialize(compute_user_means(cells).select("user_id", "mean_rating"))
    joined = skew_join(
        scores.select(*USER_ITEM_KEYS, "score"),
        user_means,
        ["user_id"],
        costly_rows=True,
    )
    return deduplicate_scores(joined.filter(meets_user_mean())).drop("copies")


def recommend_items(cells: DataFrame, matrix: DataFrame) -> DataFrame:
    """Return (user_id, item_id, score) recommendations, pruning pairs that cannot reach the user's mean.

    This is equivalent to scoring every pair and then filtering, but much cheaper. By the Cauchy-Schwarz inequality,
    raw(u, i) is at most the L2 norm of u's rating vector times that of i's weights. Pairs whose upper bound is below
    the mean are skipped before aggregation.
    """
    user_stats = compute_user_means(
        cells, F.sqrt(F.sum(F.pow("rating", 2))).alias("rating_norm")
    )
    min_raw_score = F.col("mean_rating") * _SAFETY_FACTOR - _ROUNDING_MARGIN
    min_weight_norm = F.coalesce(F.try_divide(min_raw_score, "rating_norm"), F.lit(0.0))
    thresholds = materialize(
        user_stats.select(
            "user_id",
            "mean_rating",
            _quantize_norm(min_weight_norm).alias("needed_norm"),
        )
    )
    vectors = lookup_join(build_rating_vectors(cells), thresholds, ["user_id"])
    weights = matrix.withColumn(
        "weight_norm", _quantize_norm(F.try_divide("row_norm", F.abs("row_total")))
    ).drop("row_norm")

    dot_products = SparseProduct(vectors, weights, "other_item_id").aggregate(
        "user_id",
        ["item_id", "row_total"],
        F.sum(term_value_expr()).alias("dot"),
        F.max("mean_rating").alias("mean_rating"),
        at_least=("weight_norm", "needed_norm"),
    )
    return (
        compute_rounded_scores(dot_products)
        .filter(meets_user_mean())
        .select(*USER_ITEM_KEYS, "score")
    )


def _quantize_norm(norm: Column) -> Column:
    """Quantize a norm to two bytes, since it is stored on every row.

    The mapping is monotonic, so a term that satisfies the bound is never pruned.
    """
    return (
        F.least(F.greatest(norm, F.lit(0.0)), F.lit(1.0)) * _NORM_QUANTIZATION_STEPS
    ).cast("smallint")
