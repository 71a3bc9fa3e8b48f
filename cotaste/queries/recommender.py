"""Recommender queries on typed tables: the end-to-end pipeline and its individual steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotaste.functions.numbers import THOUSAND
from cotaste.operators import matrix, ratings, scoring, selection
from cotaste.operators.derived_ratings import derive_brand_ratings
from cotaste.operators.matrix import ITEM_PAIR_KEYS
from cotaste.operators.ratings import USER_ITEM_KEYS
from cotaste.operators.scoring import LEGACY_BOUNDS, IdBounds
from cotaste.plans.recommender import Recommender
from cotaste.plans.table_jobs import recommend_table
from cotaste.queries import inputs
from cotaste.sources.line_formats import COOCCURRENCE_LINES, SCORE_LINES
from cotaste.sources.scratch import new_scratch_path
from cotaste.sources.tables import read_table, table_path


def recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return all user-item pairs whose score is at least the user's mean rating."""
    return recommend_table(
        spark,
        table_path(data_dir, "ratings"),
        new_scratch_path(spark, "recommendations"),
    )


def recommend_within_id_bounds(
    spark: SparkSession, data_dir: str, bounds: IdBounds = LEGACY_BOUNDS
) -> DataFrame:
    """Return scores with a `recommended` flag for ids within `bounds`, which defaults to the legacy ranges."""
    return (
        inputs.recommender(spark, data_dir)
        .judged_scores(bounds)
        .select(*USER_ITEM_KEYS, "score", "recommended")
    )


def recommend_brands_from_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend brands to customers, using order quantities as implicit ratings."""
    tables = [
        read_table(spark, data_dir, name) for name in ("lineitem", "orders", "part")
    ]
    return Recommender.from_ratings(derive_brand_ratings(*tables)).recommendations()


def interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one user-item interaction per valid rating row."""
    return ratings.get_interactions(inputs.ratings(spark, data_dir))


def unique_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated rating used for scoring and the source row count for each user-item pair."""
    return ratings.rating_cells(inputs.ratings(spark, data_dir)).select(
        *USER_ITEM_KEYS, "rating", "copies"
    )


def user_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's rated items, including duplicates."""
    return ratings.build_user_histories(
        ratings.rating_cells(inputs.ratings(spark, data_dir))
    )


def user_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's score threshold: the sum of their ratings divided by their distinct item count."""
    return ratings.compute_user_means(
        ratings.rating_cells(inputs.ratings(spark, data_dir))
    ).drop("sum_thousandths")


def item_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's contribution to the co-occurrence count of each item pair."""
    return matrix.build_item_pairs(inputs.cells(spark, data_dir))


def item_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each ordered pair of items is rated by the same user."""
    return matrix.compute_cooccurrence(inputs.cells(spark, data_dir))


def row_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's matrix row total, which is used to normalize its scores."""
    return matrix.compute_row_totals(inputs.cells(spark, data_dir))


def normalized_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each co-occurrence count by its row total."""
    return matrix.with_weights(inputs.recommender(spark, data_dir).matrix).select(
        *ITEM_PAIR_KEYS, "weight"
    )


def score_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each co-occurrence count to the ratings it is multiplied by during scoring."""
    model = inputs.recommender(spark, data_dir)
    rating = (F.col("thousandths") / THOUSAND).alias("rating")
    return scoring.build_score_terms(model.cells, model.counts).select(
        "user_id", *ITEM_PAIR_KEYS, "cooc", rating
    )


def dot_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dot product of each matrix row and each user's ratings, before normalizing by the row total."""
    model = inputs.recommender(spark, data_dir)
    return scoring.compute_dot_products(model.cells, model.counts).select(
        *USER_ITEM_KEYS, (F.col("dot") / THOUSAND).alias("dot")
    )


def positive_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unrounded scores greater than 0."""
    model = inputs.recommender(spark, data_dir)
    positive_df = scoring.filter_positive_scores(
        scoring.compute_dot_products(model.cells, model.matrix)
    )
    return positive_df.select(
        *USER_ITEM_KEYS, scoring.normalize_by_row_total(F.col("dot")).alias("raw_score")
    )


def rounded_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each score before and after half-even rounding to two decimals."""
    model = inputs.recommender(spark, data_dir)
    rounded_df = scoring.compute_rounded_scores(
        scoring.compute_dot_products(model.cells, model.matrix)
    )
    return rounded_df.select(
        *USER_ITEM_KEYS,
        scoring.normalize_by_row_total(F.col("dot")).alias("raw_score"),
        "score",
    )


def score_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each user's rating for every item that co-occurs with an item in their history."""
    return inputs.recommender(spark, data_dir).scores().select(*USER_ITEM_KEYS, "score")


def scores_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score items for the users in the ratings table using the external item-item matrix."""
    external_matrix = matrix.prepare_external_matrix(
        inputs.read_valid_rows(spark, data_dir, COOCCURRENCE_LINES)
    )
    return scoring.score_items(inputs.cells(spark, data_dir), external_matrix).select(
        *USER_ITEM_KEYS, "score"
    )


def user_id_bound(
    spark: SparkSession, data_dir: str, bound: int = LEGACY_BOUNDS.users
) -> DataFrame:
    """Return scores only for user ids in [0, `bound`)."""
    return (
        inputs.recommender(spark, data_dir)
        .scores(IdBounds(users=bound))
        .select(*USER_ITEM_KEYS, "score")
    )


def item_id_bound(
    spark: SparkSession, data_dir: str, bound: int = LEGACY_BOUNDS.items
) -> DataFrame:
    """Return scores only for item ids in [0, `bound`)."""
    return (
        inputs.recommender(spark, data_dir)
        .scores(IdBounds(items=bound))
        .select(*USER_ITEM_KEYS, "score")
    )


def scores_with_user_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each score with the user's mean rating, which is the recommendation threshold."""
    return (
        inputs.recommender(spark, data_dir)
        .judged_scores()
        .select(*USER_ITEM_KEYS, "score", "mean_rating")
    )


def at_least_user_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scores at or above the user's mean rating, along with that mean."""
    return scores_with_user_mean(spark, data_dir).filter(selection.meets_user_mean())


def select_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter an external model's scores to those at or above each user's mean in the ratings table."""
    cells = ratings.rating_cells(inputs.ratings(spark, data_dir))
    return selection.select_recommendations(
        inputs.read_valid_rows(spark, data_dir, SCORE_LINES), cells
    )
