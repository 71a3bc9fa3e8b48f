"""Matrix factorization of the star ratings."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotaste.functions.numbers import hashed_uniform
from cotaste.functions.vectors import dot_product, solve_symmetric
from cotaste.models.saved import SavedModel
from cotaste.operators.ratings import USER_ITEM_KEYS
from cotaste.operators.skew import choose_join_strategy, skew_join
from cotaste.sources.scratch import RollingCheckpoint, materialize


@dataclass(frozen=True)
class FactorSettings:
    """ALS hyperparameters.

    `factor_penalty` is applied per rating (Zhou et al., 2008) and `bias_penalty` per user or item.
    """

    rank: int = 4
    sweeps: int = 3
    bias_penalty: float = 2.0
    factor_penalty: float = 0.2
    seed: int = 0


@dataclass(frozen=True)
class RatingFactorModel(SavedModel):
    """Biased matrix factorization: rating = average + user bias + item bias + dot(user factors, item factors).

    `users` and `items` each contain an id column, `bias` and `factors`.
    """

    average: float
    rank: int
    users: DataFrame
    items: DataFrame

    @classmethod
    def fit(
        cls, cells: DataFrame, settings: FactorSettings = FactorSettings()
    ) -> RatingFactorModel:
        """Fit the model with alternating least squares (ALS).

        The normal equations are sums, so Spark partially aggregates them before the shuffle. MLlib's ALS would
        collect all ratings of a popular item in one task, and only supports 32-bit ids.
        """
        global_mean = cells.agg(F.avg("rating")).fillna(0).first()[0]
        centred = cells.select(
            *USER_ITEM_KEYS, (F.col("rating") - global_mean).alias("surplus")
        )
        initial_factors = [
            hashed_uniform(settings.seed, F.lit(dim), "item_id") - 0.5
            for dim in range(settings.rank)
        ]
        items = materialize(
            centred.groupBy("item_id").agg(
                (F.sum("surplus") / (F.count("*") + settings.bias_penalty)).alias(
                    "bias"
                ),
                F.array(*initial_factors).alias("factors"),
            )
        )
        item_joiner = choose_join_strategy(centred, items, ["item_id"])
        user_joiner = None
        user_checkpoint = RollingCheckpoint()
        item_checkpoint = RollingCheckpoint()
        for _ in range(settings.sweeps):
            users, _ = user_checkpoint.advance(
                _solve_factors(item_joiner.join(centred, items), "user_id", settings)
            )
            user_joiner = user_joiner or choose_join_strategy(
                centred, users, ["user_id"]
            )
            items, _ = item_checkpoint.advance(
                _solve_factors(user_joiner.join(centred, users), "item_id", settings)
            )
        return cls(global_mean, settings.rank, users, items)

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add `prediction` to (user_id, item_id) rows. Terms involving an unknown user or item default to 0."""
        joined = skew_join(
            pairs,
            self.users.toDF("user_id", "user_bias", "user_factors"),
            ["user_id"],
            "left",
        )
        joined = skew_join(
            joined,
            self.items.toDF("item_id", "item_bias", "item_factors"),
            ["item_id"],
            "left",
        )
        terms = [
            F.col("user_bias"),
            F.col("item_bias"),
            dot_product("user_factors", "item_factors", self.rank),
        ]
        prediction = sum(
            (F.coalesce(term, F.lit(0.0)) for term in terms), F.lit(self.average)
        )
        return joined.select(*pairs.columns, prediction.alias("prediction"))


def _solve_factors(ratings: DataFrame, key: str, settings: FactorSettings) -> DataFrame:
    """Solve one ridge regression per `key`, holding the other side's bias and factors in `ratings` fixed."""
    features = [F.lit(1.0), *[F.col("factors")[dim] for dim in range(settings.rank)]]
    penalties = [
        settings.bias_penalty,
        *[settings.factor_penalty * F.count("*")] * settings.rank,
    ]
    upper_triangle = [
        F.sum(features[row] * features[column])
        + (penalties[row] if row == column else 0.0)
        for row, column in combinations_with_replacement(range(len(features)), 2)
    ]
    target = [
        F.sum(feature * (F.col("surplus") - F.col("bias"))) for feature in features
    ]
    equations = ratings.groupBy(key).agg(
        F.array(*upper_triangle).alias("upper"), F.array(*target).alias("target")
    )
    solved = equations.withColumn(
        "solution", solve_symmetric(F.col("upper"), F.col("target"))
    )
    return solved.selectExpr(
        key, "solution[0] AS bias", f"slice(solution, 2, {settings.rank}) AS factors"
    )
