"""Item-item and user-user similarity queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cotaste.queries import inputs
from cotaste.similarity import approximate, frequent, measures, temporal, users


def item_similarity_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cosine similarity, Jaccard similarity and lift, which adjust co-occurrence for popularity."""
    return measures.compute_set_similarities(inputs.cells(spark, data_dir))


def significant_item_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find item pairs with significantly more shared raters than expected from their popularity."""
    return measures.find_significant_pairs(inputs.cells(spark, data_dir))


def adjusted_cosine_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the adjusted cosine similarity of item pairs over the users who rated both items."""
    return measures.compute_adjusted_cosine(inputs.cells(spark, data_dir))


def time_decayed_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the normalized co-occurrence matrix with a 180-day half-life on rating weights."""
    return temporal.compute_time_decayed_matrix(inputs.ratings(spark, data_dir))


def session_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often two items are rated in the same session."""
    return temporal.compute_session_cooccurrence(inputs.ratings(spark, data_dir))


def next_item_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transition counts and probabilities between consecutively rated items."""
    return temporal.compute_item_transitions(inputs.ratings(spark, data_dir))


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules of the form {A, B} -> C from each user's rated items."""
    return frequent.mine_association_rules(inputs.cells(spark, data_dir))


def approx_heavy_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the item pairs with the most shared raters without computing the full matrix."""
    return frequent.find_heavy_hitter_pairs(inputs.cells(spark, data_dir))


def approx_item_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of users each item could be recommended to."""
    return approximate.estimate_item_reach(inputs.cells(spark, data_dir))


def approx_similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find highly similar items, pruning pairs that cannot be similar before counting."""
    return approximate.find_similar_items(inputs.cells(spark, data_dir))


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbors for each user."""
    return users.find_similar_users(inputs.cells(spark, data_dir))


def sample_long_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a uniform sample of at most twenty items per user, with their inclusion probabilities."""
    return approximate.sample_histories(inputs.cells(spark, data_dir))
