"""K-core filtering of the bipartite user-item graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotaste.operators.ratings import USER_ITEM_KEYS
from cotaste.operators.skew import choose_join_strategy
from cotaste.sources.scratch import RollingCheckpoint


def compute_k_core(
    cells: DataFrame, min_items: int = 5, min_users: int = 5
) -> DataFrame:
    """Return (user_id, item_id, rating) for the k-core of the user-item graph.

    This is the largest subset in which every user has at least `min_items` items and every item has at least
    `min_users` users. Removing a user can drop an item below its threshold and vice versa, so pruning repeats
    until no more rows are removed.
    """
    core = cells.select(*USER_ITEM_KEYS, "rating")
    min_degrees = {"user_id": min_items, "item_id": min_users}
    joiners = {
        key: choose_join_strategy(core, core.select(key).distinct(), [key])
        for key in min_degrees
    }
    checkpoint = RollingCheckpoint()
    previous_size = None
    while True:
        for key, joiner in joiners.items():
            low_degree_ids = (
                core.groupBy(key)
                .count()
                .filter(F.col("count") < min_degrees[key])
                .select(key)
            )
            core = joiner.join(core, low_degree_ids, "left_anti")
        core, metrics = checkpoint.advance(
            core.select(*USER_ITEM_KEYS, "rating"), size=F.count("*")
        )
        if metrics["size"] == previous_size:
            return core
        previous_size = metrics["size"]
