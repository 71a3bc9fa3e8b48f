"""Diversity re-ranking to avoid near-duplicate items in recommendation lists."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotaste.functions.numbers import fraction_sort_keys_numpy
from cotaste.operators.matrix import ITEM_PAIR_KEYS
from cotaste.operators.product import SparseProduct
from cotaste.operators.skew import SaltedJoiner
from cotaste.plans.recommender import Recommender
from cotaste.serving.rankings import best_unseen
from cotaste.settings import ROWS_PER_TASK, estimate_task_count
from cotaste.similarity.measures import compute_rater_overlaps
from cotaste.sources.scratch import get_table_size, materialize


def diversify(
    recommender: Recommender, picks: int = 5, candidates: int = 20
) -> DataFrame:
    """Greedily select a diverse subset of each user's top unrated items, as (user_id, rank, item_id, score).

    Each step selects the item with the highest score times novelty, where novelty is 1 minus its maximum Jaccard
    similarity to any item already selected. Novelty is kept as an exact fraction. Similar users are assigned to the
    same task, which receives the overlaps of their candidates once and then selects items for all of them.
    """
    top_candidates = best_unseen(recommender.scores(with_block=True), candidates)
    entries = F.sort_array(F.collect_list(F.struct("item_id", "score")))
    candidate_lists = materialize(
        top_candidates.groupBy("user_id", "block").agg(
            entries.item_id.alias("items"), entries.score.alias("scores")
        )
    )
    assigned_lists, num_tasks = _assign_tasks(
        candidate_lists, math.comb(candidates + 1, 2)
    )

    overlaps = compute_rater_overlaps(recommender.cells).selectExpr(
        *ITEM_PAIR_KEYS, "shared", "raters + other_raters - shared AS either"
    )
    task_items = materialize(
        assigned_lists.select("task", F.explode("items").alias("item_id")).distinct()
    )
    task_overlaps = SparseProduct(task_items, materialize(overlaps), "item_id").terms()
    # Pad with empty arrays: Spark transfers long runs of null arrays to Python far more slowly.
    padded_overlaps = task_overlaps.withColumns(
        {"items": F.array(), "scores": F.array()}
    )
    return (
        assigned_lists.unionByName(padded_overlaps, allowMissingColumns=True)
        .repartitionById(num_tasks, "task")
        .sortWithinPartitions(F.isnotnull("shared"))
        .mapInArrow(
            partial(_select_diverse_items, picks), top_candidates.drop("block").schema
        )
    )


def _assign_tasks(
    candidate_lists: DataFrame, pairs_per_list: int
) -> tuple[DataFrame, int]:
    """Return the lists with a `task` column, and the task count. Only oversized blocks are salted across tasks."""
    spark = candidate_lists.sparkSession
    num_tasks = estimate_task_count(
        spark, get_table_size(candidate_lists).rows * pairs_per_list
    )
    block_counts = candidate_lists.groupBy("block").count()
    load = F.col("count") * pairs_per_list
    salted_df, _, keys = SaltedJoiner.by_load(
        block_counts, ["block"], load, ROWS_PER_TASK.get(spark) // 2
    ).salt(candidate_lists, block_counts)
    return (
        salted_df.withColumn("task", F.pmod(F.hash(*keys), F.lit(num_tasks))).drop(
            *keys
        ),
        num_tasks,
    )


def _select_diverse_items(
    picks: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Select items for one partition. Candidate lists, each sorted by item id, must precede the overlap rows."""
    buffered_batches = []
    for batch in batches:
        buffered_batches.append(batch)
        if batch["shared"].null_count < len(batch):
            break
    if not buffered_batches:
        return
    candidate_lists = pa.concat_batches(
        [batch.filter(batch["shared"].is_null()) for batch in buffered_batches]
    )
    item_ids = candidate_lists["items"].flatten()
    lengths = candidate_lists["items"].value_lengths().to_numpy()
    unique_ids = item_ids.unique().sort()
    is_available = np.arange(lengths.max()) < lengths[:, None]
    codes = np.zeros(is_available.shape, np.int64)
    scores = np.zeros(is_available.shape)
    codes[is_available], scores[is_available] = (
        pc.index_in(item_ids, unique_ids),
        candidate_lists["scores"].flatten(),
    )
    overlap_index = _OverlapIndex(
        unique_ids, codes, chain(buffered_batches[-1:], batches)
    )

    scaled_scores = np.rint(scores * 100)
    novelty_num = np.ones_like(codes)
    novelty_denom = np.ones_like(codes)
    row_indices = np.arange(len(candidate_lists))
    for rank in range(1, min(picks, lengths.max()) + 1):
        is_best = is_available.copy()
        for sort_key in fraction_sort_keys_numpy(
            scaled_scores * novelty_num, novelty_denom
        ):
            sort_key = np.where(np.isnan(sort_key), np.inf, sort_key)
            is_best &= sort_key == sort_key.max(
                axis=1, where=is_best, initial=-np.inf, keepdims=True
            )
        selected_indices = is_best.argmax(axis=1)
        active_rows = np.flatnonzero(lengths >= rank)
        is_available[row_indices, selected_indices] = False
        yield pa.record_batch(
            {
                "user_id": candidate_lists["user_id"].take(active_rows),
                "rank": np.full(len(active_rows), rank, np.int32),
                "item_id": unique_ids.take(
                    codes[active_rows, selected_indices[active_rows]]
                ),
                "score": scores[active_rows, selected_indices[active_rows]],
            }
        )
        distance_num, distance_denom = overlap_index.distances(
            codes, codes[row_indices, selected_indices, None]
        )
        is_closer = distance_num * novelty_denom < novelty_num * distance_denom
        novelty_num = np.where(is_closer, distance_num, novelty_num)
        novelty_denom = np.where(is_closer, distance_denom, novelty_denom)


class _OverlapIndex:
    """Rater overlaps of items in the same list, keyed by dictionary-encoded ids. Other pairs are discarded on read."""

    def __init__(
        self, unique_ids: pa.Array, codes: np.ndarray, batches: Iterable[pa.RecordBatch]
    ):
        self._base = len(unique_ids) + 1
        keys = np.concatenate(
            [
                self._key(codes[:, [i]], codes[:, i:]).ravel()
                for i in range(codes.shape[1])
            ]
        )
        keys.sort()
        self._keys = keys[np.append(True, keys[1:] != keys[:-1])]
        self._shared, self._either = np.zeros_like(self._keys), np.ones_like(self._keys)
        for batch in batches:
            pairs = batch.filter(batch["shared"].is_valid())
            encoded_columns = [
                pc.index_in(pairs[name], unique_ids)
                .fill_null(len(unique_ids))
                .cast(pa.int64())
                for name in ITEM_PAIR_KEYS
            ]
            keys = self._key(*[column.to_numpy() for column in encoded_columns])
            indices = np.searchsorted(self._keys[:-1], keys)
            is_match = self._keys[indices] == keys
            self._shared[indices[is_match]] = pairs["shared"].to_numpy()[is_match]
            self._either[indices[is_match]] = pairs["either"].to_numpy()[is_match]

    def distances(
        self, codes: np.ndarray, other_codes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the Jaccard distances between items in the same list, as numerators and denominators."""
        indices = np.searchsorted(self._keys, self._key(codes, other_codes))
        return self._either[indices] - self._shared[indices], self._either[indices]

    def _key(self, codes: np.ndarray, other_codes: np.ndarray) -> np.ndarray:
        return np.minimum(codes, other_codes) * self._base + np.maximum(
            codes, other_codes
        )
