"""Reports on recommendation quality, coverage and input data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cotaste.evaluation import attacks, coverage, holdout, matrix_health, replay
from cotaste.plans.recommender import Recommender
from cotaste.queries import inputs
from cotaste.sources.line_formats import COOCCURRENCE_LINES
from cotaste.sources.tables import read_table


def holdout_rating_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE and RMSE on held-out ratings for the scores and for a user-mean baseline."""
    return holdout.rating_error(inputs.load_holdout(spark, data_dir))


def holdout_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's top-10 hit count and NDCG on held-out items."""
    return holdout.ranking_quality(inputs.load_holdout(spark, data_dir))


def neighbour_limit_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare holdout hit counts across limits on the number of matrix cells kept per item."""
    return holdout.compare_cell_limits(inputs.load_holdout(spark, data_dir))


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression that maps score and user mean to the rating scale."""
    return holdout.calibrate_scores(inputs.load_holdout(spark, data_dir))


def point_in_time_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rated user-item pair with the score a nightly run would have given it on its first rating date."""
    return replay.replay_scores(inputs.ratings(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count recommendations and covered users as the score threshold is lowered."""
    return coverage.sweep_thresholds(inputs.recommender(spark, data_dir))


def catalogue_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users each movie is rated by, scored for and recommended to."""
    return coverage.compute_item_exposure(
        inputs.recommender(spark, data_dir), read_table(spark, data_dir, "movies")
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and upper quantiles of each item's scores."""
    return coverage.compute_score_quantiles(
        inputs.recommender(spark, data_dir).scores()
    )


def history_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket users by history length and report each bucket's share of the co-occurrence counts."""
    return matrix_health.profile_history_lengths(inputs.ratings(spark, data_dir))


def dominant_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the user who contributes most to each item's matrix row, which helps detect shared accounts."""
    return matrix_health.find_dominant_raters(inputs.cells(spark, data_dir))


def neighbour_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure year-over-year drift in each item's nearest neighbours."""
    return matrix_health.compute_neighbour_drift(inputs.ratings(spark, data_dir))


def stored_matrix_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cells of the external matrix that violate co-occurrence matrix invariants."""
    return matrix_health.audit_matrix(
        inputs.read_valid_rows(spark, data_dir, COOCCURRENCE_LINES)
    )


def rating_attack_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of accounts that promote or demote items together, and flag likely shilling attacks."""
    return attacks.detect_attacks(inputs.ratings(spark, data_dir))


def screen_rating_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find suspicious groups of accounts in the unscreened ratings feed."""
    return attacks.detect_attacks(read_table(spark, data_dir, "unscreened_ratings"))


def recommend_without_attackers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recommendations after excluding ratings from flagged accounts."""
    ratings = inputs.ratings(spark, data_dir)
    filtered_ratings = attacks.remove_attacker_ratings(
        ratings, attacks.detect_attacks(ratings)
    )
    return Recommender.from_ratings(filtered_ratings).recommendations()
