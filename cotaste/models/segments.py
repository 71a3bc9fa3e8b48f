"""User segmentation by genre distribution."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotaste.operators.derived_ratings import aggregate_genre_ratings
from cotaste.operators.ranking import with_global_position
from cotaste.operators.skew import skew_join
from cotaste.sources.scratch import materialize, materialize_with_metrics


@dataclass(frozen=True)
class Segmentation:
    """Cluster assignments and centroids.

    `members` contains (user_id, segment). `centres` contains each segment's mean profile as (segment, genre, share).
    """

    members: DataFrame
    centres: DataFrame


def segment_users(
    cells: DataFrame, movies: DataFrame, num_segments: int = 8, seed: int = 0
) -> Segmentation:
    """Cluster users with k-means on the genre distribution of the movies they rated.

    Many users have the same profile, so the model is fitted on distinct profiles weighted by user count.
    """
    genre_counts = materialize(aggregate_genre_ratings(cells, movies))
    genre_index = with_global_position(
        genre_counts.select("genre").distinct(), ["genre"]
    )
    profiles = materialize(_build_genre_profiles(genre_counts, genre_index))
    features = array_to_vector(F.col("profile"))

    distinct_profiles, metrics = materialize_with_metrics(
        profiles.groupBy("profile").count(), profiles=F.count("*")
    )
    if metrics["profiles"]:
        kmeans = KMeans(
            k=num_segments,
            seed=seed,
            weightCol="count",
            predictionCol="segment",
            maxIter=100,
            tol=1e-3,
        )
        model = kmeans.fit(distinct_profiles.withColumn("features", features))
        assignments = model.transform(profiles.withColumn("features", features))
    else:
        assignments = profiles.withColumn("segment", F.lit(0))

    centres = (
        assignments.select("segment", F.posexplode("profile").alias("index", "share"))
        .groupBy("segment", (F.col("index") + 1).alias("position"))
        .agg(F.avg("share").alias("share"))
        .join(genre_index, "position")
    )
    return Segmentation(
        assignments.select("user_id", "segment"),
        centres.select("segment", "genre", "share"),
    )


def _build_genre_profiles(genre_counts: DataFrame, genre_index: DataFrame) -> DataFrame:
    """Return (user_id, profile), where `profile` is an array of genre proportions in `genre_index` order."""
    user_counts = (
        skew_join(genre_counts, genre_index, ["genre"])
        .groupBy("user_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("position", "movies"))).alias(
                "movies"
            ),
            F.sum("movies").alias("total"),
        )
    )
    shares = F.transform(
        F.sequence(F.lit(1), F.lit(genre_index.count())),
        lambda position: F.coalesce(F.try_element_at("movies", position), F.lit(0))
        / F.col("total"),
    )
    return user_counts.select("user_id", shares.alias("profile"))
