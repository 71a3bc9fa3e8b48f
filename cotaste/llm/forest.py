"""A random forest (Breiman, 2001) that is trained by aggregates and applied as one column expression."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from cotaste.functions.evaluation_order import evaluate_once, let
from cotaste.functions.numbers import hashed_uniform
from cotaste.sources.scratch import scratch_scope, materialize

# No feature exceeds this threshold, so a node without a split passes all its rows to its left child.
_NO_SPLIT = 2**31 - 1
_POISSON_CDF = list(
    accumulate(math.exp(-1) / math.factorial(draws) for draws in range(8))
)


@dataclass(frozen=True)
class RandomForest:
    """Complete binary trees over small whole-number features, laid end to end.

    Within a tree, node 1 is the root, and node n has the children 2n and 2n + 1. A row goes right if its feature
    exceeds the threshold. `shares` holds the share of positive examples at each node.
    """

    depth: int
    features: list[int]
    thresholds: list[int]
    shares: list[float]

    @classmethod
    @scratch_scope()
    def fit(
        cls,
        examples: DataFrame,
        trees: int = 24,
        depth: int = 7,
        feature_share: float = 0.4,
    ) -> RandomForest:
        """Grow all trees together, one level per pass, from rows of (features array<int>, label boolean).

        Each tree sees a Poisson bootstrap of the rows, and each node about `feature_share` of the features. Both
        are drawn by hashes, so a retry grows the same forest. Only one split per node reaches the caller.
        """
        nodes = trees << (depth + 1)
        forest = cls(depth, [0] * nodes, [_NO_SPLIT] * nodes, [0.0] * nodes)
        bagged = materialize(_draw_bootstrap_samples(examples, trees))
        for level in range(depth):
            node = forest._descend(F.col("features"), F.col("tree"), level)
            for split in _find_best_splits(
                bagged.withColumn("node", evaluate_once(node)),
                feature_share,
                trees << level,
            ):
                forest._grow(split)
        return forest

    def probability(self, features: Column) -> Column:
        """The mean, over the trees, of the share of positives in the leaf that an array of features reaches."""
        trees = len(self.shares) >> (self.depth + 1)
        shares = _array_literal(self.shares, "double")

        def total(values: Column) -> Column:
            def add_vote(votes: Column, tree: Column) -> Column:
                return (
                    votes
                    + shares[
                        F.shiftleft(tree, self.depth + 1)
                        + self._descend(values, tree, self.depth)
                    ]
                )

            return F.aggregate(
                F.sequence(F.lit(0), F.lit(trees - 1)), F.lit(0.0), add_vote
            )

        return let(features, total) / trees

    def _descend(self, values: Column, tree: Column, levels: int) -> Column:
        features = _array_literal(self.features, "int")
        thresholds = _array_literal(self.thresholds, "int")

        def step(node: Column, _: Column) -> Column:
            place = F.shiftleft(tree, self.depth + 1) + node
            return 2 * node + (values[features[place]] > thresholds[place]).cast("int")

        return F.aggregate(F.array_repeat(F.lit(0), levels), F.lit(1), step)

    def _grow(self, split: Row) -> None:
        root = split.tree << (self.depth + 1)
        place = root + split.node
        left = root + 2 * split.node
        if split.gain > 0:
            self.features[place], self.thresholds[place] = split.feature, split.value
            self.shares[left], self.shares[left + 1] = (
                split.left_share,
                split.right_share,
            )
        else:
            self.shares[left] = split.share


def _draw_bootstrap_samples(examples: DataFrame, trees: int) -> DataFrame:
    """(features, label, tree, weight). Equal examples are drawn as one."""
    distinct = examples.dropna().groupBy("features", "label").count()
    drawn = distinct.withColumn(
        "tree", F.explode(F.sequence(F.lit(0), F.lit(trees - 1)))
    )
    chance = hashed_uniform(0, "tree", "features", "label")
    draws = sum((chance >= bound).cast("int") for bound in _POISSON_CDF)
    return drawn.select(
        "features", "label", "tree", (draws * F.col("count")).alias("weight")
    ).filter("weight > 0")


def _find_best_splits(rows: DataFrame, feature_share: float, nodes: int) -> list[Row]:
    """For each node, the threshold on one of its features that lowers the Gini impurity most."""
    histogram = (
        rows.select(
            "tree",
            "node",
            "label",
            "weight",
            F.posexplode("features").alias("feature", "value"),
        )
        .groupBy("tree", "node", "feature", "value")
        .agg(
            F.expr("double(sum(weight)) AS rows"),
            F.expr("sum(weight * int(label)) AS positives"),
        )
        .repartition("tree", "node")
    )
    whole = Window.partitionBy("tree", "node", "feature")
    up_to_value = whole.orderBy("value")
    total = F.sum("rows").over(whole)
    left = F.sum("rows").over(up_to_value)
    positives = F.sum("positives").over(whole)
    left_positives = F.sum("positives").over(up_to_value)
    sides = histogram.withColumns(
        {
            "share": positives / total,
            "left_share": left_positives / left,
            "right_share": F.try_divide(positives - left_positives, total - left),
            "balance": left * (total - left) / total,
        }
    )
    offered = hashed_uniform(1, "tree", "node", "feature") < feature_share
    gain = F.zeroifnull(
        F.when(offered, F.expr("balance * pow(left_share - right_share, 2)"))
    )
    choice = F.struct(
        gain.alias("gain"), "feature", "value", "share", "left_share", "right_share"
    )
    return (
        sides.groupBy("tree", "node")
        .agg(F.max(choice).alias("best"))
        .select("tree", "node", "best.*")
        .take(nodes)
    )


def _array_literal(values: Sequence[float], kind: str) -> Column:
    """A long array literal, sent as one string and folded by the optimizer."""
    return F.split(F.lit(",".join(map(repr, values))), ",").cast(f"array<{kind}>")
