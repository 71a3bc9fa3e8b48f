"""Incremental updates to stored tables. With a `state_path`, the tables persist there for reuse by jobs in `plans`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cotaste.plans.backfill import MonthlyMatrix
from cotaste.plans.matrix_archive import VersionedMatrixStore
from cotaste.plans.stored_ratings import StoredRatings
from cotaste.plans.stored_recommender import StoredRecommender
from cotaste.queries import inputs
from cotaste.sources.line_formats import COOCCURRENCE_LINES, HISTORY_LINES
from cotaste.sources.tables import read_table

_RATINGS_BATCH_ID = 0
_CHANGES_BATCH_ID = 1


def apply_rating_changes(
    spark: SparkSession, data_dir: str, state_path: str | None = None
) -> DataFrame:
    """Merge a batch of upserts and deletes into the stored ratings and return the updated table."""
    table = StoredRatings(spark, inputs.resolve_state_path(spark, state_path))
    table.create(inputs.ratings(spark, data_dir))
    table.merge(_CHANGES_BATCH_ID, read_table(spark, data_dir, "rating_changes"))
    return table.read()


def _build_and_update_matrix(
    spark: SparkSession, data_dir: str, state_path: str | None
) -> StoredRecommender:
    recommender = StoredRecommender(spark, inputs.resolve_state_path(spark, state_path))
    recommender.add_ratings(_RATINGS_BATCH_ID, inputs.ratings(spark, data_dir))
    recommender.update_matrix(_RATINGS_BATCH_ID)
    recommender.apply_changes(
        _CHANGES_BATCH_ID, read_table(spark, data_dir, "rating_changes")
    )
    recommender.update_matrix(_CHANGES_BATCH_ID)
    return recommender


def update_matrix_after_changes(
    spark: SparkSession, data_dir: str, state_path: str | None = None
) -> DataFrame:
    """Store the matrix, apply the rating changes incrementally, and return the changed entries."""
    return (
        _build_and_update_matrix(spark, data_dir, state_path)
        .matrix.differences(_CHANGES_BATCH_ID, "cooc")
        .fillna(0)
    )


def refresh_recommendations(
    spark: SparkSession, data_dir: str, state_path: str | None = None
) -> DataFrame:
    """Store the recommendations, apply the rating changes, and return the resulting inserts, updates and deletes."""
    recommender = _build_and_update_matrix(spark, data_dir, state_path)
    recommender.update_recommendations(_RATINGS_BATCH_ID)
    recommender.update_recommendations(_CHANGES_BATCH_ID)
    return recommender.recommendations.differences(_CHANGES_BATCH_ID, "score")


def merge_histories_into_matrix(
    spark: SparkSession, data_dir: str, state_path: str | None = None
) -> DataFrame:
    """Add the co-occurrence counts from the history files to the external matrix and return the result."""
    initial_matrix_path = inputs.extract_text_folder(
        spark, data_dir, COOCCURRENCE_LINES
    )
    store = VersionedMatrixStore(
        spark, inputs.resolve_state_path(spark, state_path), initial_matrix_path
    )
    return store.merge(inputs.extract_text_folder(spark, data_dir, HISTORY_LINES))


def monthly_matrix_backfill(
    spark: SparkSession, data_dir: str, state_path: str | None = None
) -> DataFrame:
    """Backfill and return the monthly and cumulative co-occurrence counts for each item pair."""
    table = MonthlyMatrix(spark, inputs.resolve_state_path(spark, state_path))
    table.backfill(inputs.ratings(spark, data_dir))
    return table.read()
