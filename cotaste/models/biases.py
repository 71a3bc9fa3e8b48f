"""Baseline rating model: a global mean plus user and item biases."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotaste.models.saved import SavedModel
from cotaste.operators.linear_system import solve_linear_system
from cotaste.operators.ratings import USER_ITEM_KEYS
from cotaste.operators.skew import choose_join_strategy
from cotaste.sources.scratch import materialize


@dataclass(frozen=True)
class BiasModel(SavedModel):
    """Baseline rating model. `biases` has columns (kind, id, bias), where kind is 'user' or 'item'."""

    average: float
    biases: DataFrame

    @classmethod
    def fit(
        cls, ratings: DataFrame, reg_param: float = 5.0, tolerance: float = 0.005
    ) -> BiasModel:
        """Fit the biases by least squares with L2 penalty `reg_param`, solving each to within `tolerance`.

        The optimal user biases are determined by the item biases, which leaves one equation per item. That system is
        diagonally dominant, so an equation's residual divided by its dominance margin bounds the error.
        """
        global_mean = ratings.agg(F.avg("rating")).fillna(0).first()[0]
        centred_ratings = ratings.select(
            *USER_ITEM_KEYS, (F.col("rating") - global_mean).alias("surplus")
        )
        regularized_count = F.count("*") + reg_param
        user_stats = materialize(
            centred_ratings.groupBy("user_id").agg(
                (F.sum("surplus") / regularized_count).alias("user_part"),
                (reg_param / regularized_count).alias("margin"),
            )
        )
        user_join_strategy = choose_join_strategy(
            centred_ratings, user_stats, ["user_id"]
        )
        equations = materialize(
            user_join_strategy.join(centred_ratings, user_stats)
            .groupBy("item_id")
            .agg(
                regularized_count.alias("diagonal"),
                F.sum(F.col("surplus") - F.col("user_part")).alias("target"),
                (tolerance * (F.sum("margin") + reg_param)).alias("tolerance"),
            )
        )
        item_join_strategy = choose_join_strategy(
            centred_ratings, equations.select("item_id", "target"), ["item_id"]
        )

        def propagate_user_means(vector: DataFrame) -> DataFrame:
            ratings_by_user = item_join_strategy.join(centred_ratings, vector).groupBy(
                "user_id"
            )
            return user_join_strategy.join(
                centred_ratings,
                ratings_by_user.agg(
                    (F.sum("value") / regularized_count).alias("value")
                ),
            )

        item_biases = solve_linear_system(equations, propagate_user_means).select(
            "item_id", "x"
        )
        residual_sum = F.sum(F.col("surplus") - F.col("x"))
        user_biases = (
            item_join_strategy.join(centred_ratings, item_biases)
            .groupBy("user_id")
            .agg(residual_sum / regularized_count)
        )
        biases = user_biases.select(F.lit("user"), "*").union(
            item_biases.select(F.lit("item"), "*")
        )
        return cls(global_mean, biases.toDF("kind", "id", "bias"))
