"""Streaming queries. Each processes all available files of a source table and returns the job's output table.

With a `state_path`, the tables persist there, and the next run processes only newly arrived files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cotaste.queries import inputs
from cotaste.sources.line_formats import COOCCURRENCE_LINES
from cotaste.sources.tables import table_path
from cotaste.streaming.ingest import CurrentRatings, RatingIngest, RatingDeduplicator
from cotaste.streaming.job import StreamJob, table_stream
from cotaste.streaming.recommender import (
    FixedMatrixRecommendations,
    LiveMatrix,
    LiveRecommendations,
    UserProfiles,
)
from cotaste.streaming.trending import TrendingItems


def _run_streaming_job(job: StreamJob, data_dir: str, table_name: str) -> DataFrame:
    return job.catch_up(table_stream(job.spark, table_path(data_dir, table_name)))


def stream_rating_ingest(
    spark: SparkSession, data_dir: str, state_path: str | None = None
) -> DataFrame:
    """Append each well-formed rating line to a typed table exactly once."""
    return _run_streaming_job(
        RatingIngest(spark, inputs.resolve_state_path(spark, state_path)),
        data_dir,
        "rating_lines",
    )


def stream_drop_redeliveries(
    spark: SparkSession, data_dir: str, state_path: str | None = None
) -> DataFrame:
    """Deduplicate ratings that were delivered more than once."""
    return _run_streaming_job(
        RatingDeduplicator(spark, inputs.resolve_state_path(spark, state_path)),
        data_dir,
        "ratings",
    )


def stream_user_profiles(
    spark: SparkSession, data_dir: str, state_path: str | None = None
) -> DataFrame:
    """Update each user's history and mean rating as ratings arrive."""
    return _run_streaming_job(
        UserProfiles(spark, inputs.resolve_state_path(spark, state_path)),
        data_dir,
        "ratings",
    )


def stream_cooccurrence(
    spark: SparkSession, data_dir: str, state_path: str | None = None
) -> DataFrame:
    """Update the co-occurrence matrix as ratings arrive."""
    return _run_streaming_job(
        LiveMatrix(spark, inputs.resolve_state_path(spark, state_path)),
        data_dir,
        "ratings",
    )


def stream_recommendations(
    spark: SparkSession, data_dir: str, state_path: str | None = None
) -> DataFrame:
    """Update the recommendations, along with the matrix and user means, as ratings arrive."""
    return _run_streaming_job(
        LiveRecommendations(spark, inputs.resolve_state_path(spark, state_path)),
        data_dir,
        "ratings",
    )


def stream_stored_matrix_recommendations(
    spark: SparkSession, data_dir: str, state_path: str | None = None
) -> DataFrame:
    """Refresh recommendations from the external matrix for each user with new rating lines."""
    matrix_entries = inputs.read_valid_rows(spark, data_dir, COOCCURRENCE_LINES)
    job = FixedMatrixRecommendations(
        spark, inputs.resolve_state_path(spark, state_path), matrix_entries
    )
    return _run_streaming_job(job, data_dir, "rating_lines")


def stream_rating_changes(
    spark: SparkSession, data_dir: str, state_path: str | None = None
) -> DataFrame:
    """Maintain the current rating for each user-item pair from a stream of upserts and deletes."""
    job = CurrentRatings(spark, inputs.resolve_state_path(spark, state_path))
    job.create(inputs.ratings(spark, data_dir))
    return _run_streaming_job(job, data_dir, "rating_changes")


def stream_trending_items(
    spark: SparkSession, data_dir: str, state_path: str | None = None
) -> DataFrame:
    """Return the top ten items by distinct raters in each seven-day sliding window."""
    return _run_streaming_job(
        TrendingItems(spark, inputs.resolve_state_path(spark, state_path)),
        data_dir,
        "ratings",
    )
