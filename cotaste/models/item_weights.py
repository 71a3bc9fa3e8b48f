"""Item-item neighbour weights learned by ridge regression."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotaste.functions.vectors import solve_symmetric
from cotaste.operators.matrix import compute_cooccurrence
from cotaste.operators.ranking import top_k
from cotaste.operators.skew import skew_join
from cotaste.operators.tiles import self_join_groups
from cotaste.sources.scratch import materialize


def learn_item_weights(
    ratings: DataFrame, num_neighbours: int = 10, reg_param: float = 10.0
) -> DataFrame:
    """Return (item_id, other_item_id, weight) by ridge regression of each item's binary interactions on its neighbours'.

    Neighbours with largely the same raters share their weight, which avoids double counting (Bell and Koren, 2007).
    The normal equations need only co-occurrence counts, so no second pass over the ratings is required.
    """
    gram = materialize(compute_cooccurrence(ratings.withColumn("copies", F.lit(1))))
    top_neighbours = top_k(
        gram.filter("item_id != other_item_id"),
        ["item_id"],
        [F.desc("cooc"), "other_item_id"],
        num_neighbours,
    )
    predictors = materialize(
        top_neighbours.drop("rank").toDF("item_id", "neighbour", "target")
    )

    join_keys = ["neighbour", "other_neighbour"]
    upper_triangle = self_join_groups(predictors, ["item_id"]).filter(
        "neighbour <= other_neighbour"
    )
    entries = skew_join(
        upper_triangle,
        gram.filter("item_id <= other_item_id").toDF(*join_keys, "shared"),
        join_keys,
        "left",
    )
    is_diagonal = F.col("neighbour") == F.col("other_neighbour")
    value = F.coalesce("shared", F.lit(0)) + F.when(
        is_diagonal, float(reg_param)
    ).otherwise(0.0)
    equations = entries.groupBy("item_id").agg(
        F.sort_array(F.collect_list(F.struct(*join_keys, value.alias("value")))).alias(
            "upper"
        ),
        F.sort_array(
            F.collect_list(F.when(is_diagonal, F.struct("neighbour", "target")))
        ).alias("rows"),
    )
    solutions = equations.select(
        "item_id",
        F.col("rows.neighbour").alias("other_item_id"),
        solve_symmetric(
            F.col("upper.value"), F.col("rows.target").cast("array<double>")
        ).alias("weight"),
    )
    return solutions.select(
        "item_id", F.inline(F.arrays_zip("other_item_id", "weight"))
    )
