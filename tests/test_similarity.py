"""Tests for similarity measures: boundary cases on small datasets and accuracy of the approximations."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cotaste.operators.ratings import rating_cells
from cotaste.queries import inputs, similarity
from cotaste.queries.common_sql import RATINGS_BASE_CTE, build_query
from cotaste.queries.similarity_sql import ITEM_SIMILARITY_MEASURES
from cotaste.similarity.approximate import (
    generate_candidate_pairs,
    estimate_item_reach,
    sample_histories,
    find_similar_items,
)
from cotaste.similarity.frequent import mine_association_rules
from cotaste.similarity.measures import compute_adjusted_cosine
from cotaste.similarity.temporal import (
    compute_time_decayed_matrix,
    compute_session_cooccurrence,
    compute_item_transitions,
)
from cotaste.similarity.users import find_similar_users
from tests import brute_force
from tests.support import (
    DATED_RATINGS_SCHEMA,
    INVALID_RATINGS,
    timestamp_at,
    generate_edge_case_ratings,
    create_df,
    collect_sorted,
    session_conf,
)


def assert_near_optimal_neighbors(neighbors, user_item_pairs):
    histories = brute_force.items_by_user(user_item_pairs)
    user_index = {user: index for index, user in enumerate(histories)}
    user_indices_by_item = {
        item: [user_index[user] for user in users]
        for item, users in brute_force.users_by_item(user_item_pairs).items()
    }
    history_sizes = np.array([len(items) for items in histories.values()])
    optimal_total = 0.0
    for items, user_count in Counter(map(frozenset, histories.values())).items():
        overlaps = np.bincount(
            np.concatenate([user_indices_by_item[item] for item in items]),
            minlength=len(history_sizes),
        )
        optimal_total += (
            user_count
            * np.sort(overlaps / (history_sizes + len(items) - overlaps))[-6:-1].sum()
        )
    for user, neighbor, jaccard in neighbors:
        assert (
            user != neighbor
            and jaccard
            == float(brute_force.jaccard(histories[user], histories[neighbor]))
            > 0
        )
    assert len({row[:2] for row in neighbors}) == len(neighbors)
    assert max(Counter(row[0] for row in neighbors).values()) == 5
    assert sum(row[2] for row in neighbors) >= 0.9 * optimal_total


def test_session_ends_only_when_gap_exceeds_thirty_minutes(spark, either_size):
    timestamps = [
        timestamp_at(minutes=-1),
        timestamp_at(minutes=29),
        timestamp_at(minutes=59),
        timestamp_at(minutes=89, microseconds=1),
        None,
    ]
    rows = [(1, item, 3.0, timestamp) for item, timestamp in enumerate(timestamps)] * 7
    expected = [
        (item, other_item, 1) for item in range(3) for other_item in range(3)
    ] + [(3, 3, 1)]
    assert (
        collect_sorted(
            compute_session_cooccurrence(create_df(spark, rows, DATED_RATINGS_SCHEMA))
        )
        == expected
    )


def test_transitions_use_first_ratings_regardless_of_time_gap(spark):
    first_user_events = [
        (5, timestamp_at()),
        (4, timestamp_at()),
        (3, timestamp_at(minutes=1)),
        (5, timestamp_at(days=1)),
        (2, timestamp_at(days=9)),
        (1, timestamp_at(days=400)),
    ]
    rows = [(1, item, 3.0, timestamp) for item, timestamp in first_user_events] + [
        (2, 4, 1.0, timestamp_at()),
        (2, 1, 1.0, timestamp_at(hours=1)),
    ]
    expected = [
        (2, 1, 1, 1.0),
        (3, 2, 1, 1.0),
        (4, 1, 1, 0.5),
        (4, 5, 1, 0.5),
        (5, 3, 1, 1.0),
    ]
    assert (
        collect_sorted(
            compute_item_transitions(create_df(spark, rows, DATED_RATINGS_SCHEMA))
        )
        == expected
    )


def test_rating_weight_halves_after_one_half_life(spark):
    matrix = compute_time_decayed_matrix(
        create_df(
            spark,
            [(1, 1, 3.0, timestamp_at()), (1, 2, 3.0, timestamp_at(days=180))],
            DATED_RATINGS_SCHEMA,
        )
    )
    assert collect_sorted(matrix.drop("weight")) == [
        (1, 1, 0.25),
        (1, 2, 0.5),
        (2, 1, 0.5),
        (2, 2, 1.0),
    ]


def test_adjusted_cosine_is_null_for_item_always_rated_at_user_mean(spark):
    rows = [
        (user, item, rating)
        for user in range(3)
        for item, rating in enumerate([0.1, 0.2, 0.3])
    ]
    similarities = collect_sorted(
        compute_adjusted_cosine(rating_cells(create_df(spark, rows)))
    )
    assert similarities == [
        (0, 1, 3, None),
        (0, 2, 3, pytest.approx(-1.0)),
        (1, 2, 3, None),
    ]


def test_association_rules_match_brute_force(spark, as_if_huge):
    rows = generate_edge_case_ratings(10, count=250)
    users_by_item = brute_force.users_by_item(rows)
    expected = []
    for first_item, second_item in combinations(sorted(users_by_item), 2):
        antecedent_users = users_by_item[first_item] & users_by_item[second_item]
        for consequent in sorted(users_by_item.keys() - {first_item, second_item}):
            support = len(antecedent_users & users_by_item[consequent])
            if support >= 3 and 2 * support >= len(antecedent_users):
                expected.append(
                    (
                        first_item,
                        second_item,
                        consequent,
                        support,
                        support / len(antecedent_users),
                    )
                )
    assert (
        collect_sorted(
            mine_association_rules(rating_cells(create_df(spark, rows)), min_support=3)
        )
        == expected
        != []
    )


def test_reach_matches_brute_force_for_short_and_long_histories(spark, as_if_huge):
    rows = generate_edge_case_ratings(11, count=40)
    users_by_item = brute_force.users_by_item(rows)
    expected = [
        (
            item,
            len(
                set().union(
                    *(
                        other_users
                        for other_users in users_by_item.values()
                        if other_users & users
                    )
                )
            ),
        )
        for item, users in sorted(users_by_item.items())
    ]
    assert (
        collect_sorted(
            estimate_item_reach(
                rating_cells(create_df(spark, rows + INVALID_RATINGS)), long_history=2
            )
        )
        == expected
    )


def test_reach_estimate_is_within_five_percent(spark, data_dir, database):
    sql = """SELECT counts.item_id, count(DISTINCT user_id)
             FROM counts JOIN cells ON cells.item_id = other_item_id GROUP BY ALL"""
    expected = dict(database.execute(build_query(RATINGS_BASE_CTE, sql)).fetchall())
    assert dict(
        collect_sorted(similarity.approx_item_reach(spark, data_dir))
    ) == pytest.approx(expected, rel=0.05, abs=2)


def test_cosine_is_exact_for_popular_items(spark):
    user_id_ranges = {
        1: (0, 20_000),
        2: (4_000, 24_000),
        3: (0, 10_000),
        4: (19_000, 39_000),
    }
    items = create_df(
        spark,
        [(item, *bounds) for item, bounds in user_id_ranges.items()],
        "item_id long, low long, high long",
    )
    cells = items.select(
        "item_id", F.explode(F.sequence("low", F.col("high") - 1)).alias("user_id")
    )
    cosines = {
        (item, other_item): cosine
        for item, other_item, cosine in collect_sorted(find_similar_items(cells))
    }
    assert cosines == pytest.approx({(1, 2): 0.8, (1, 3): 0.5**0.5})


def test_approx_similar_items_finds_all_high_similarity_pairs(
    spark, data_dir, database
):
    exact_cosines = {
        row[:2]: row[3] for row in database.execute(ITEM_SIMILARITY_MEASURES).fetchall()
    }
    actual = {
        row[:2]: row[2]
        for row in collect_sorted(similarity.approx_similar_items(spark, data_dir))
    }
    assert {
        pair for pair, cosine in exact_cosines.items() if cosine >= 0.6
    } <= actual.keys()
    assert all(
        exact_cosines[pair] >= 0.4 and abs(exact_cosines[pair] - cosine) <= 0.1
        for pair, cosine in actual.items()
    )


def test_similar_users_are_near_optimal_with_tiled_histories(spark, as_if_huge):
    rows = generate_edge_case_ratings(12) + [(user, 1, 3.0) for user in range(200, 230)]
    assert_near_optimal_neighbors(
        collect_sorted(
            find_similar_users(rating_cells(create_df(spark, rows + INVALID_RATINGS)))
        ),
        rows,
    )


def test_similar_users_are_near_optimal(spark, data_dir, database):
    user_item_pairs = database.execute(
        build_query(RATINGS_BASE_CTE, "SELECT user_id, item_id FROM cells")
    ).fetchall()
    assert_near_optimal_neighbors(
        collect_sorted(similarity.approx_similar_users(spark, data_dir)),
        user_item_pairs,
    )


def test_history_sampling_is_uniform_and_deterministic(spark):
    rows = [(user, item, item / 8) for user in range(200) for item in range(40)] + [
        (-1, 1, 2.0),
        (-1, 1, 3.0),
    ]
    sampled = collect_sorted(
        sample_histories(rating_cells(create_df(spark, rows + INVALID_RATINGS)))
    )
    assert sampled == collect_sorted(
        sample_histories(rating_cells(create_df(spark, reversed(rows)).repartition(5)))
    )
    assert sampled[0] == (-1, 1, 3.0, 1.0)
    assert Counter((user, probability) for user, _, _, probability in sampled[1:]) == {
        (user, 0.5): 20 for user in range(200)
    }
    assert all(
        70 <= count <= 130
        for count in Counter(item for _, item, _, _ in sampled[1:]).values()
    )


def test_similar_items_include_all_pairs_meeting_threshold(spark, as_if_huge):
    rows = generate_edge_case_ratings(3, count=300)
    users_by_item = brute_force.users_by_item(rows)
    exact_cosines = {
        (item, other_item): len(users_by_item[item] & users_by_item[other_item])
        / (len(users_by_item[item]) * len(users_by_item[other_item])) ** 0.5
        for item, other_item in combinations(sorted(users_by_item), 2)
    }
    actual = {
        row[:2]: row[2]
        for row in collect_sorted(
            find_similar_items(rating_cells(create_df(spark, rows)), 0.5)
        )
    }
    assert (
        actual
        == pytest.approx(
            {pair: cosine for pair, cosine in exact_cosines.items() if cosine >= 0.5}
        )
        != {}
    )


def test_candidate_generation_prunes_most_pairs(spark, data_dir, database):
    sql = build_query(
        RATINGS_BASE_CTE, "SELECT sum(shared) FROM counts WHERE item_id < other_item_id"
    )
    [(total_pairs,)] = database.execute(sql).fetchall()
    assert (
        generate_candidate_pairs(inputs.cells(spark, data_dir), 0.6).count()
        < 0.4 * total_pairs
    )


def test_similar_users_do_not_depend_on_partitioning(spark):
    cells = rating_cells(create_df(spark, generate_edge_case_ratings(4, count=120)))
    results = []
    for num_partitions in ("1", "48"):
        conf = {
            "spark.sql.shuffle.partitions": num_partitions,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
        with session_conf(spark, conf):
            results.append(
                collect_sorted(find_similar_users(cells, orderings=2, reach=1))
            )
    assert results[0] == results[1]
