"""Exact measures for the pairs of items that have a common rater, with item_id < other_item_id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotaste.functions.numbers import to_thousandths
from cotaste.operators.matrix import ITEM_PAIR_KEYS
from cotaste.operators.ratings import USER_ITEM_KEYS, count_item_raters
from cotaste.operators.skew import skew_join
from cotaste.operators.tiles import self_join_groups
from cotaste.sources.scratch import materialize

# Chi-squared critical value for one degree of freedom at p = 0.001.
LLR_SIGNIFICANCE_THRESHOLD = 10.83


def with_rater_count(interactions: DataFrame) -> DataFrame:
    """Return (user_id, item_id, raters), where `raters` is the number of users who rated the item."""
    return skew_join(
        interactions.select(*USER_ITEM_KEYS),
        count_item_raters(interactions),
        ["item_id"],
    )


def compute_rater_overlaps(interactions: DataFrame) -> DataFrame:
    """Return (item_id, other_item_id, raters, other_raters, shared) for each item pair.

    Rater counts are attached before the self-join, which avoids two joins on the much larger pair table.
    """
    pairs = self_join_groups(
        materialize(with_rater_count(interactions)), ["user_id"]
    ).filter("item_id < other_item_id")
    return pairs.groupBy(*ITEM_PAIR_KEYS, "raters", "other_raters").agg(
        F.count("*").alias("shared")
    )


def set_cosine_expr() -> Column:
    """Return the cosine similarity of two items' rater sets, from the columns of `compute_rater_overlaps`."""
    return F.expr("shared / sqrt(double(raters) * other_raters)")


def _count_users(interactions: DataFrame) -> float:
    return float(interactions.select("user_id").distinct().count())


def compute_set_similarities(interactions: DataFrame) -> DataFrame:
    """Return (item_id, other_item_id, shared, cosine, jaccard, lift), computed over the items' rater sets."""
    shared, raters, other_raters = (
        F.col(name).cast("double") for name in ("shared", "raters", "other_raters")
    )
    return compute_rater_overlaps(interactions).select(
        *ITEM_PAIR_KEYS,
        "shared",
        set_cosine_expr().alias("cosine"),
        (shared / (raters + other_raters - shared)).alias("jaccard"),
        (shared * _count_users(interactions) / (raters * other_raters)).alias("lift"),
    )


def find_significant_pairs(
    interactions: DataFrame, min_llr: float = LLR_SIGNIFICANCE_THRESHOLD
) -> DataFrame:
    """Return (item_id, other_item_id, shared, llr) for pairs with significantly more shared raters than expected.

    `llr` is the log-likelihood ratio of the 2x2 contingency table of user counts (Dunning, 1993).
    """
    user_count = _count_users(interactions)
    shared, raters, other_raters = (
        F.col(name).cast("double") for name in ("shared", "raters", "other_raters")
    )

    def llr_term(observed: Column, row_total: Column, column_total: Column) -> Column:
        return F.when(
            observed > 0,
            observed * F.log(observed * user_count / (row_total * column_total)),
        ).otherwise(0.0)

    llr = 2 * (
        llr_term(shared, raters, other_raters)
        + llr_term(raters - shared, raters, user_count - other_raters)
        + llr_term(other_raters - shared, user_count - raters, other_raters)
        + llr_term(
            user_count - raters - other_raters + shared,
            user_count - raters,
            user_count - other_raters,
        )
    )
    positive_associations = compute_rater_overlaps(interactions).filter(
        shared * user_count > raters * other_raters
    )
    return positive_associations.select(
        *ITEM_PAIR_KEYS, "shared", llr.alias("llr")
    ).filter(F.col("llr") >= min_llr)


def compute_adjusted_cosine(interactions: DataFrame, min_shared: int = 3) -> DataFrame:
    """Return (item_id, other_item_id, shared, similarity), using the cosine of ratings mean-centred per user.

    `similarity` is null if every shared rater gave one of the items exactly their mean rating (Sarwar et al., 2001).
    """
    scaled_ratings = interactions.select(
        *USER_ITEM_KEYS, to_thousandths(F.col("rating")).alias("value")
    )
    user_means = scaled_ratings.groupBy("user_id").agg(F.avg("value").alias("average"))
    deviations = skew_join(scaled_ratings, user_means, ["user_id"]).select(
        *USER_ITEM_KEYS, (F.col("value") - F.col("average")).alias("deviation")
    )
    left = F.col("deviation")
    right = F.col("other_deviation")
    cosine = F.try_divide(
        F.sum(left * right), F.sqrt(F.sum(left * left)) * F.sqrt(F.sum(right * right))
    )
    return (
        self_join_groups(materialize(deviations), ["user_id"])
        .filter("item_id < other_item_id")
        .groupBy(*ITEM_PAIR_KEYS)
        .agg(
            F.count("*").alias("shared"),
            F.when(F.abs(cosine) > 1, F.signum(cosine))
            .otherwise(cosine)
            .alias("similarity"),
        )
        .filter(F.col("shared") >= min_shared)
    )
