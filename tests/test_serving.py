"""Tests for ranking, diversification, popularity fallback and publication of recommendations on small datasets."""

import random
from collections import Counter

from cotaste import Recommender
from cotaste.serving.allocation import allocate_offers
from cotaste.serving.diversity import diversify
from cotaste.serving.fallback import fill_with_popular
from cotaste.serving.publication import build_recommendation_lists
from tests import brute_force
from tests.support import (
    MOVIES_SCHEMA,
    SCORES_SCHEMA,
    INVALID_RATINGS,
    generate_edge_case_ratings,
    create_df,
    collect_sorted,
    collect_stage_metrics,
)


def rank_items_by_score(scores, target_user):
    return sorted(
        (item for user, item in scores if user == target_user),
        key=lambda item: (-scores[target_user, item], item),
    )


def test_diversify_matches_greedy_reference(spark, either_size):
    rows = generate_edge_case_ratings(8)
    scores = brute_force.scores(rows)
    users_by_item = brute_force.users_by_item(rows)
    expected = []
    for user, rated_items in sorted(brute_force.items_by_user(rows).items()):
        novelty = dict.fromkeys(
            [
                item
                for item in rank_items_by_score(scores, user)
                if item not in rated_items
            ][:8],
            1,
        )
        for rank in range(1, min(5, len(novelty)) + 1):
            _, best_item = min(
                (-scores[user, item] * weight, item) for item, weight in novelty.items()
            )
            expected.append((user, rank, best_item, float(scores[user, best_item])))
            novelty = {
                item: min(
                    weight,
                    1
                    - brute_force.jaccard(
                        users_by_item[item], users_by_item[best_item]
                    ),
                )
                for item, weight in novelty.items()
                if item != best_item
            }
    assert (
        collect_sorted(
            diversify(
                Recommender.from_ratings(create_df(spark, rows + INVALID_RATINGS)),
                candidates=8,
            )
        )
        == expected
    )


def test_popularity_fallback_fills_every_list(spark, either_size):
    rows = generate_edge_case_ratings(9)
    recommendations = brute_force.recommendations(rows)
    users_by_item = brute_force.users_by_item(rows)
    popularity_ranking = sorted(
        users_by_item, key=lambda item: (-len(users_by_item[item]), item)
    )
    expected = []
    for user in sorted({row[0] for row in rows + INVALID_RATINGS} - {None}):
        personalized = rank_items_by_score(recommendations, user)
        popular = [
            item
            for item in popularity_ranking
            if item not in personalized and user not in users_by_item[item]
        ]
        entries = [(item, "personal") for item in personalized] + [
            (item, "popular") for item in popular
        ]
        expected += [(user, rank, *entry) for rank, entry in enumerate(entries[:15], 1)]
    assert (
        collect_sorted(fill_with_popular(create_df(spark, rows + INVALID_RATINGS), 15))
        == expected
    )


def test_published_lists_contain_only_available_movies(spark):
    recommendations = create_df(
        spark,
        [(1, item, 4.0) for item in range(1, 6)] + [(1, 6, 4.5), (2, 3, 5.0)],
        SCORES_SCHEMA,
    )
    movies = [
        (1, "A", [], True),
        (2, "B", None, True),
        (3, "C", [], False),
        (4, "D", [], None),
        (6, None, [], True),
    ]
    lists = build_recommendation_lists(
        recommendations, create_df(spark, movies, MOVIES_SCHEMA)
    )
    assert collect_sorted(lists) == [(1, [6, 1, 2], [None, "A", "B"], [4.5, 4.0, 4.0])]


def test_allocation_matches_greedy_reference(spark, either_size):
    rng = random.Random(1)
    capacities = {item: rng.choice([1, 2, 9]) for item in range(-2, 6)}
    pairs = [
        (user, item) for user in range(12) for item in capacities if rng.random() < 0.6
    ]
    candidates = [
        (*pair, rng.choice([0.0, 0.5, 0.51, 2.0, rng.random()])) for pair in pairs
    ]
    offers_per_user = Counter()
    offers_per_item = Counter()
    expected = []
    for user, item, score in sorted(candidates, key=lambda row: (-row[2], *row[:2])):
        if offers_per_user[user] < 3 and offers_per_item[item] < capacities[item]:
            offers_per_user[user] += 1
            offers_per_item[item] += 1
            expected.append((user, item, score))
    capacities_df = create_df(
        spark, capacities.items(), "item_id bigint, capacity bigint"
    )
    assert collect_sorted(
        allocate_offers(create_df(spark, candidates, SCORES_SCHEMA), capacities_df)
    ) == sorted(expected)
    assert (
        collect_sorted(
            allocate_offers(create_df(spark, [], SCORES_SCHEMA), capacities_df)
        )
        == []
    )


def test_allocation_does_not_rerank_users_with_no_rejected_offers(spark):
    uncontested = [(user, user, 1.0) for user in range(100, 5_100)]
    contested = [(user, item, 9.0 - item) for user in range(5) for item in range(5)]
    candidates = create_df(
        spark,
        contested
        + uncontested
        + [(user, -n, 0.5) for user, *_ in uncontested for n in (1, 2)],
        SCORES_SCHEMA,
    )
    capacities_df = spark.range(-2, 5_100).selectExpr("id AS item_id", "1L AS capacity")
    actual = []
    stages = collect_stage_metrics(
        spark,
        lambda: actual.extend(
            collect_sorted(allocate_offers(candidates, capacities_df, per_user=1))
        ),
    )
    assert actual == [(user, user, 9.0 - user) for user in range(5)] + uncontested
    assert (
        sum(
            stage.outputRecords()
            for stage in stages
            if stage.shuffleReadRecords() >= 5_000
        )
        < 4 * 5_000
    )


def test_diversify_shuffle_volume_does_not_grow_with_list_size(spark):
    model = Recommender.from_ratings(create_df(spark, generate_edge_case_ratings(3)))
    assert model.matrix.count()

    def count_shuffle_records(list_size):
        return sum(
            stage.shuffleWriteRecords()
            for stage in collect_stage_metrics(
                spark, lambda: collect_sorted(diversify(model, list_size))
            )
        )

    assert count_shuffle_records(5) <= 1.05 * count_shuffle_records(1)


def test_diversify_returns_no_rows_when_all_items_are_rated(spark):
    assert (
        collect_sorted(
            diversify(
                Recommender.from_ratings(create_df(spark, [(1, 1, 3.0), (1, 2, 4.0)]))
            )
        )
        == []
    )
