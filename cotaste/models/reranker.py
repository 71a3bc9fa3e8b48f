"""Learning-to-rank model for co-occurrence candidates."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotaste.evaluation.holdout import Holdout
from cotaste.models.saved import SavedModel
from cotaste.operators.product import get_owner_group_keys
from cotaste.operators.ranking import top_k
from cotaste.operators.ratings import filter_timestamped_ratings
from cotaste.operators.scoring import (
    compute_dot_products,
    filter_positive_scores,
    normalize_by_row_total,
)
from cotaste.operators.skew import skew_join
from cotaste.plans.recommender import Recommender
from cotaste.sources.scratch import (
    get_table_size,
    materialize,
    materialize_with_metrics,
)


def _build_feature_columns() -> dict[str, Column]:
    """Return the candidate feature expressions by name. Values are positive and log-transformed for the model."""
    return {
        "raw_score": normalize_by_row_total(F.col("dot")),
        "row_total": F.col("row_total"),
        "linked_items": F.col("linked_items"),
        "link_total": F.col("link_total"),
        "strongest_link": F.col("strongest_link"),
    }


def build_candidate_features(
    cells: DataFrame, matrix: DataFrame, *, with_block: bool = False
) -> DataFrame:
    """Return (user_id, item_id, *features) for unrated items with a positive raw score.

    Set `with_block` to include the `block` column.
    """
    dot_products = compute_dot_products(
        cells,
        matrix,
        F.count("*").alias("linked_items"),
        F.sum("cooc").alias("link_total"),
        F.max("cooc").alias("strongest_link"),
        with_block=with_block,
    )
    log_features = [
        F.log(feature).alias(name) for name, feature in _build_feature_columns().items()
    ]
    return (
        filter_positive_scores(dot_products)
        .filter(~F.col("rated"))
        .select(
            *get_owner_group_keys(dot_products, "user_id"), "item_id", *log_features
        )
    )


def _centre_features_by_user(examples: DataFrame) -> DataFrame:
    """Return (*features, hit) with features mean-centred per user, for users with at least one hit.

    Only the ranking within each user matters. With uncentred features, the model would mostly learn which users
    are most active, and would rank worse than the raw score.
    """
    feature_names = list(_build_feature_columns())
    user_means = examples.groupBy("user_id").agg(
        F.max("hit").alias("has_hit"),
        *[F.avg(name).alias(f"average_{name}") for name in feature_names],
    )
    joined = skew_join(examples, materialize(user_means.filter("has_hit")), ["user_id"])
    return joined.selectExpr(
        *[f"{name} - average_{name} AS {name}" for name in feature_names], "hit"
    )


@dataclass(frozen=True)
class Reranker(SavedModel):
    """Linear model of the log-odds that a user rates a candidate next, with one weight per feature."""

    features: list[str]
    weights: list[float]

    @classmethod
    def fit(
        cls, ratings: DataFrame, label_fraction: float = 0.2, reg_param: float = 1e-3
    ) -> Reranker:
        """Fit on a temporal split, with labels from the latest `label_fraction` of rows and features from the rest.

        Falls back to ranking by raw score unless the split yields both positive and negative examples.
        """
        baseline = cls(["raw_score"], [1.0])
        timestamps = filter_timestamped_ratings(ratings).select(
            F.unix_seconds("rated_at").alias("second")
        )
        quantiles = timestamps.approxQuantile(
            "second", [1 - label_fraction], relativeError=1e-4
        )
        if not quantiles:
            return baseline
        holdout = Holdout.split(
            ratings, datetime.fromtimestamp(quantiles[0], timezone.utc)
        )
        candidates = build_candidate_features(
            materialize(holdout.training_of_test_users()),
            Recommender(holdout.training).matrix,
        )
        centred = _centre_features_by_user(materialize(holdout.mark_hits(candidates)))
        examples, metrics = materialize_with_metrics(centred, hits=F.count_if("hit"))
        if not 0 < metrics["hits"] < get_table_size(examples).rows:
            return baseline

        feature_names = list(_build_feature_columns())
        assembled = VectorAssembler(
            inputCols=feature_names, outputCol="features"
        ).transform(examples)
        estimator = LogisticRegression(regParam=reg_param, maxIter=30, tol=1e-5)
        model = estimator.fit(
            assembled.select("features", F.col("hit").cast("double").alias("label"))
        )
        return cls(feature_names, model.coefficients.toArray().tolist())

    def top_items(self, recommender: Recommender, k: int = 10) -> DataFrame:
        """Return (user_id, rank, item_id) for each user's top `k` candidates by predicted log-odds."""
        log_odds = sum(
            weight * F.col(name) for name, weight in zip(self.features, self.weights)
        )
        candidates = build_candidate_features(
            recommender.cells, recommender.matrix, with_block=True
        )
        group_keys = get_owner_group_keys(candidates, "user_id")
        ranked = top_k(
            candidates.withColumn("merit", log_odds),
            group_keys,
            [F.desc("merit"), "item_id"],
            k,
        )
        return ranked.select("user_id", "rank", "item_id")
