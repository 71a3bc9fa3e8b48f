"""Tests for trained models: agreement with reference solutions and accuracy on held-out ratings."""

import os
from collections import defaultdict
from functools import partial

import numpy as np
import pytest

from cotaste import Recommender
from cotaste.models.biases import BiasModel
from cotaste.models.item_weights import learn_item_weights
from cotaste.models.rating_factors import RatingFactorModel
from cotaste.models.reranker import Reranker
from cotaste.models.segments import segment_users
from cotaste.queries.common_sql import SCORED_TRAINING_CTE, build_query
from tests import brute_force
from tests.support import (
    DATED_RATINGS_SCHEMA,
    MOVIES_SCHEMA,
    INVALID_RATINGS,
    timestamp_at,
    connect_duckdb,
    create_df,
    collect_sorted,
)


def held_out_rows(database, select):
    """Run a SELECT against the training cell, score and test pair CTEs and return its rows."""
    return database.execute(build_query(SCORED_TRAINING_CTE, select)).fetchall()


@pytest.fixture
def held_out(database):
    return partial(held_out_rows, database)


def ranked_items_by_user(rows):
    """Group (user_id, rank, item_id, ...) rows into item lists by user, asserting unique items and ranks 1..n."""
    items_by_user = defaultdict(list)
    for user, rank, item, *_ in rows:
        assert rank == len(items_by_user[user]) + 1 and item not in items_by_user[user]
        items_by_user[user].append(item)
    return items_by_user


def count_hits(items_by_user, test_pairs):
    return sum(item in items_by_user.get(user, ()) for user, item in test_pairs)


def test_saved_biases_match_optimum_within_tolerance(spark, tmp_path, sample):
    rating_by_pair = brute_force.max_value_by_pair(sample.rows)
    users, user_idx = np.unique(
        [user for user, _ in rating_by_pair], return_inverse=True
    )
    items, item_idx = np.unique(
        [item for _, item in rating_by_pair], return_inverse=True
    )
    ratings = np.array(list(rating_by_pair.values()), float)
    residuals = ratings - ratings.mean()
    item_bias = np.zeros(len(items))
    for _ in range(500):
        user_bias = np.bincount(user_idx, residuals - item_bias[item_idx]) / (
            np.bincount(user_idx) + 5
        )
        item_bias = np.bincount(item_idx, residuals - user_bias[user_idx]) / (
            np.bincount(item_idx) + 5
        )

    BiasModel.fit(sample.recommender.cells).save(spark, str(tmp_path))
    model = BiasModel.load(spark, str(tmp_path))
    actual = collect_sorted(model.biases)
    assert model.average == pytest.approx(ratings.mean())
    assert [row[:2] for row in actual] == [("item", item) for item in items] + [
        ("user", user) for user in users
    ]
    assert [row[2] for row in actual] == pytest.approx(
        [*item_bias, *user_bias], abs=0.01
    )


def test_item_weights_match_ridge_regression_solution(sample):
    users_by_item = brute_force.users_by_item(sample.rows)
    cooccurrence = brute_force.cooccurrence(
        list(brute_force.max_value_by_pair(sample.rows))
    )
    expected = {}
    for item, candidates in brute_force.items_by_user(cooccurrence).items():
        neighbours = [
            other
            for _, other in sorted(
                (-cooccurrence[item, other], other) for other in candidates - {item}
            )[:10]
        ]
        if neighbours:
            gram = np.array(
                [[cooccurrence[i, j] for j in neighbours] for i in neighbours]
            ) + 10 * np.eye(len(neighbours))
            weights = np.linalg.solve(
                gram,
                [
                    len(users_by_item[item] & users_by_item[other])
                    for other in neighbours
                ],
            )
            expected.update(
                {(item, other): weight for other, weight in zip(neighbours, weights)}
            )
    actual = {
        row[:2]: row[2]
        for row in collect_sorted(learn_item_weights(sample.recommender.cells))
    }
    assert actual == pytest.approx(expected, abs=1e-9)


def test_factor_model_learns_interactions_not_captured_by_biases(spark, as_if_huge):
    rows = [
        (user, item, 5.0 if (user + item) % 2 else 1.0)
        for user in range(20)
        for item in range(2**40, 2**40 + 12)
    ]
    test_rows = rows[::7]
    cold_start_rows = [(99, 99, 3.0)]
    recommender = Recommender.from_ratings(
        create_df(
            spark, [row for row in rows if row not in test_rows] + INVALID_RATINGS
        )
    )
    predictions = collect_sorted(
        RatingFactorModel.fit(recommender.cells).predict(
            create_df(spark, test_rows + cold_start_rows)
        )
    )
    assert [row[3] for row in predictions] == pytest.approx(
        [row[2] for row in test_rows + cold_start_rows], abs=0.75
    )


def test_reranker_without_training_signal_preserves_raw_order(spark):
    rows = [
        (1, 1, 3.0),
        (1, 2, 3.0),
        (1, 3, 3.0),
        (2, 1, 3.0),
        (3, 2, 3.0),
        *INVALID_RATINGS,
    ]
    ratings_df = create_df(
        spark, [(*row, timestamp_at()) for row in rows], DATED_RATINGS_SCHEMA
    )
    items_by_user = ranked_items_by_user(
        collect_sorted(
            Reranker.fit(ratings_df).top_items(Recommender.from_ratings(ratings_df))
        )
    )
    assert items_by_user == {2: [3, 2], 3: [3, 1]}


def test_users_with_identical_genre_profiles_share_segment(spark):
    movies = [
        (1, "", ["drama", "drama", None], True),
        (2, "", ["drama"], True),
        (3, "", ["Drama"], True),
    ]
    rows = [
        (1, 1, 3.0),
        (2, 1, 3.0),
        (2, 2, 3.0),
        (3, 3, 3.0),
        (4, 4, 3.0),
        (5, 5, 3.0),
        *INVALID_RATINGS,
    ]
    movies_df = create_df(spark, [*movies, (4, None, None, None)], MOVIES_SCHEMA)
    segmentation = segment_users(
        Recommender.from_ratings(create_df(spark, rows)).cells, movies_df
    )
    segment_by_user = dict(collect_sorted(segmentation.members))
    assert (
        segment_by_user.keys() == {1, 2, 3}
        and segment_by_user[1] == segment_by_user[2] != segment_by_user[3]
    )
    assert {
        (segment_by_user[1], "drama", 1.0),
        (segment_by_user[3], "Drama", 1.0),
    } <= set(collect_sorted(segmentation.centres))
