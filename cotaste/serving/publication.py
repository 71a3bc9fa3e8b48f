"""Build and publish one record per user listing the recommended movies that are currently available."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotaste.errors import PathError
from cotaste.operators.skew import skew_join
from cotaste.sources.scratch import materialize
from cotaste.sources.versioned import VersionedDirectory


def build_recommendation_lists(
    recommendations: DataFrame, movies: DataFrame
) -> DataFrame:
    """Return (user_id, item_ids, titles, scores), with parallel arrays sorted by descending score, then item id."""
    available_movies = movies.filter("available").select("item_id", "title")
    entry = F.struct((-F.col("score")).alias("order"), "item_id", "title", "score")
    user_lists = (
        skew_join(materialize(recommendations), available_movies, ["item_id"])
        .groupBy("user_id")
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    )
    return user_lists.select(
        "user_id",
        F.col("entries.item_id").alias("item_ids"),
        F.col("entries.title").alias("titles"),
        F.col("entries.score").alias("scores"),
    )


class PublishedTable:
    """A table that is replaced atomically: readers see the previous version until the new one is complete."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._editions = VersionedDirectory(spark, path)

    def publish(self, df: DataFrame) -> None:
        """Write a new version and make it current."""
        with self._editions.writing() as version_path:
            df.write.mode("overwrite").parquet(version_path)

    def read(self) -> DataFrame:
        """Read the latest published version."""
        latest_version = self._editions.latest()
        if latest_version is None:
            raise PathError(f"nothing is published at {self._editions.path}")
        return self._spark.read.parquet(self._editions.folder(latest_version))
