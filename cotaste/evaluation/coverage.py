"""User and item coverage metrics for a recommender run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotaste.functions.numbers import THOUSAND, to_hundredths
from cotaste.operators.ratings import count_item_raters
from cotaste.operators.selection import USER_MEAN_COLUMNS
from cotaste.plans.recommender import Recommender

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000


def sweep_thresholds(
    recommender: Recommender, percents: Sequence[int] = (25, 50, 75, 100)
) -> DataFrame:
    """Return (threshold_pct, recommendations, unseen, user_count, item_count) for each score threshold.

    Thresholds are percentages of the user's mean.
    """
    thresholds = F.explode(F.lit(list(percents))).alias("threshold_pct")
    # score >= threshold_pct / 100 * mean, cross-multiplied so that both sides are integers.
    scaled_score = to_hundredths(F.col("score")) * F.col("item_count") * THOUSAND
    candidates = recommender.judged_scores(totals=USER_MEAN_COLUMNS).select(
        "*", thresholds
    )
    candidates = candidates.filter(
        scaled_score >= F.col("threshold_pct") * F.col("sum_thousandths")
    )
    return (
        candidates.unionByName(
            candidates.sparkSession.range(1).select(thresholds),
            allowMissingColumns=True,
        )
        .groupBy("threshold_pct")
        .agg(
            F.count("score").alias("recommendations"),
            F.count_if(~F.col("rated")).alias("unseen"),
            F.count_distinct("user_id").alias("user_count"),
            F.count_distinct("item_id").alias("item_count"),
        )
    )


def compute_item_exposure(recommender: Recommender, movies: DataFrame) -> DataFrame:
    """Return (item_id, raters, scored_users, recommended_users) for every movie, including unscored ones."""
    exposure_counts = (
        recommender.judged_scores(totals=())
        .groupBy("item_id")
        .agg(
            F.count("*").alias("scored_users"),
            F.count_if("recommended").alias("recommended_users"),
        )
    )
    rater_counts = count_item_raters(recommender.cells)
    return (
        movies.select("item_id")
        .join(rater_counts, "item_id", "left")
        .join(exposure_counts, "item_id", "left")
        .fillna(0)
    )


def compute_score_quantiles(
    scores: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return (item_id, scored_users, p50, ...), approximating each item's score quantiles with a mergeable sketch."""
    quantiles = F.percentile_approx(
        "score", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    return scores.groupBy("item_id").agg(
        F.count("*").alias("scored_users"),
        *[
            quantiles[index].alias(f"p{percentile}")
            for index, percentile in enumerate(percentiles)
        ],
    )
