"""Tests for evaluation report edge cases, score quantiles and shilling attack detection."""

import random

import numpy as np

from cotaste import Recommender, settings
from cotaste.evaluation.attacks import detect_attacks, remove_attacker_ratings
from cotaste.evaluation.coverage import sweep_thresholds
from cotaste.evaluation.matrix_health import audit_matrix
from cotaste.evaluation.replay import replay_scores
from cotaste.queries import evaluation, inputs
from cotaste.queries.recommender_sql import SCORE_ITEMS
from tests import brute_force
from tests.support import (
    DATED_RATINGS_SCHEMA,
    RECEIVED_RATINGS_SCHEMA,
    INVALID_RATINGS,
    timestamp_at,
    generate_edge_case_ratings,
    create_df,
    collect_sorted,
    session_conf,
    collect_stage_metrics,
)

EARLY = timestamp_at(microseconds=-1)
CUTOFF = timestamp_at()


def test_computed_cooccurrence_matrix_passes_audit(spark):
    assert (
        collect_sorted(
            audit_matrix(
                Recommender.from_ratings(
                    create_df(spark, generate_edge_case_ratings(13))
                ).counts
            )
        )
        == []
    )


def test_approx_quantiles_have_rank_error_within_one_percent(spark, data_dir, database):
    scores = (
        database.execute(SCORE_ITEMS).df().groupby("item_id")["score"].apply(np.array)
    )
    actual = collect_sorted(evaluation.approx_score_quantiles(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (item, len(values)) for item, values in scores.items()
    ]
    for item, _, *quantiles in actual:
        for prob, value in zip([0.5, 0.9, 0.99], quantiles):
            assert value in scores[item]
            assert (
                np.mean(scores[item] < value) <= prob + 0.01
                and np.mean(scores[item] <= value) >= prob - 0.01
            )


def test_flags_injected_attackers_without_false_positives(spark, data_dir, database):
    # The attackers and their ratings are synthetic.
    sql = """SELECT item_id FROM ratings WHERE item_id IS NOT NULL AND isfinite(rating)
             GROUP BY ALL HAVING count(*) >= 8 AND avg(rating) BETWEEN 3 AND 3.6 ORDER BY count(*) DESC, item_id"""
    items = [item for (item,) in database.execute(sql).fetchall()]
    rng = random.Random(0)
    burst_push_users = range(10**12, 10**12 + 12)
    slow_nuke_users = range(2 * 10**12, 2 * 10**12 + 15)
    attack_rows = [
        (user, item, 5.0, timestamp_at(hours=rng.randrange(99)))
        for user in burst_push_users
        for item in items[1:4]
    ]
    attack_rows += [
        (user, item, 0.5, timestamp_at(days=rng.randrange(300)))
        for user in slow_nuke_users
        for item in items[-3:]
    ]
    attackers = [*burst_push_users, *slow_nuke_users]
    filler_rows = [
        (user, item, 3.0, None)
        for user in attackers
        for item in rng.sample(items[4:-3], 4)
    ]
    ratings_df = (
        inputs.ratings(spark, data_dir)
        .drop("received_at")
        .union(create_df(spark, attack_rows + filler_rows, DATED_RATINGS_SCHEMA))
    )

    attacks_df = detect_attacks(ratings_df)
    flagged_df = attacks_df.filter("flagged").select(
        "user_id", "group_id", "pushed_items", "marked_down_items", "in_burst"
    )
    assert collect_sorted(flagged_df) == [
        *((user, burst_push_users[0], 3, 0, True) for user in burst_push_users),
        *((user, slow_nuke_users[0], 0, 3, False) for user in slow_nuke_users),
    ]
    assert remove_attacker_ratings(
        ratings_df, attacks_df
    ).count() == ratings_df.count() - len(attack_rows + filler_rows)


def test_flagged_users_do_not_affect_recommendations(spark, tmp_path):
    # The attackers and their ratings are synthetic.
    genuine_rows = [
        (user, item, 2.0 + (user * item) % 3 / 2)
        for user in range(12)
        for item in range(user % 4 + 1)
    ]
    attack_rows = [
        (user, item, 5.0, timestamp_at(hours=user))
        for user in range(100, 106)
        for item in (2, 3)
    ]
    base_rows = [(*row, None) for row in genuine_rows + INVALID_RATINGS]
    create_df(spark, base_rows + attack_rows, DATED_RATINGS_SCHEMA).write.parquet(
        str(tmp_path / "ratings.parquet")
    )
    expected = brute_force.to_sorted_rows(brute_force.recommendations(genuine_rows))
    assert (
        collect_sorted(evaluation.recommend_without_attackers(spark, str(tmp_path)))
        == expected
        != []
    )


def test_flags_single_item_and_moderate_rating_attacks(spark, data_dir, database):
    # The user groups and their ratings are synthetic.
    sql = """SELECT item_id FROM ratings WHERE item_id IS NOT NULL AND isfinite(rating)
             GROUP BY ALL HAVING avg(rating) BETWEEN 3 AND 3.7 ORDER BY count(*) DESC, item_id"""
    items = [item for (item,) in database.execute(sql).fetchall()]
    rng = random.Random(0)
    push_users, moderate_push_users, nuke_users, polarized_users = (
        range(group * 10**12, group * 10**12 + 50) for group in (1, 2, 3, 4)
    )
    injected_rows = [
        (user, items[-1], 5.0, timestamp_at(minutes=rng.randrange(60)))
        for user in push_users
    ]
    injected_rows += [
        (user, item, 4.5, timestamp_at(days=40))
        for user in moderate_push_users
        for item in items[50:53]
    ]
    injected_rows += [
        (user, items[0], 1.5, timestamp_at(days=80, hours=rng.uniform(-11, 11)))
        for user in nuke_users
    ]
    injected_rows += [
        (user, items[60], 2.0 + user % 2 * 3, timestamp_at(days=120))
        for user in polarized_users
    ]
    filler_rows = [
        (user, item, rng.randint(1, 10) / 2, timestamp_at(days=rng.randrange(300)))
        for user in push_users
        for item in rng.sample(items[100:-1], 4)
    ]
    ratings_df = (
        inputs.ratings(spark, data_dir)
        .drop("received_at")
        .union(create_df(spark, injected_rows + filler_rows, DATED_RATINGS_SCHEMA))
    )
    flagged_df = (
        detect_attacks(ratings_df)
        .filter("flagged")
        .select("user_id", "group_id", "pushed_items", "marked_down_items")
    )
    expected = [(push_users, 1, 0), (moderate_push_users, 3, 0), (nuke_users, 0, 1)]
    assert collect_sorted(flagged_df) == [
        (user, group[0], *target_counts)
        for group, *target_counts in expected
        for user in group
    ]


def test_replay_matches_scores_computed_from_prior_days(spark, as_if_huge):
    rng = random.Random(2)
    arrivals = [
        (row, rng.randrange(5)) for row in generate_edge_case_ratings(9, count=90)
    ]
    rows = [
        (*row, None, timestamp_at(days=day, hours=rng.choice([0, 23.99])))
        for row, day in arrivals
    ]
    expected = {}
    for day in reversed(range(5)):
        scores = brute_force.scores(
            [row for row, arrival_day in arrivals if arrival_day < day]
        )
        for pair, rating in brute_force.max_value_by_pair(
            row for row, arrival_day in arrivals if arrival_day == day
        ).items():
            expected[pair] = (
                timestamp_at(days=day).date(),
                float(rating),
                float(scores[pair]) if pair in scores else None,
            )
    invalid_rows = [(*row, None, timestamp_at(days=-1)) for row in INVALID_RATINGS]
    replayed_df = replay_scores(
        create_df(spark, rows + invalid_rows, RECEIVED_RATINGS_SCHEMA)
    )
    assert collect_sorted(replayed_df) == sorted(
        (*pair, *values) for pair, values in expected.items()
    )


def test_replay_shuffles_each_rating_pair_about_once(spark):
    rows = [
        (user, 100 * user + item, 3.0, None, timestamp_at(days=item % 2))
        for user in range(3)
        for item in range(80)
    ]
    ratings_df = create_df(spark, rows, RECEIVED_RATINGS_SCHEMA)
    actual = []
    with session_conf(
        spark,
        {
            settings.BROADCAST_BYTES.key: "0",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        stages = collect_stage_metrics(
            spark, lambda: actual.extend(collect_sorted(replay_scores(ratings_df)))
        )
    assert actual == [
        (user, item, received_at.date(), rating, None)
        for user, item, rating, _, received_at in rows
    ]
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 1.5 * 3 * 80 * 79 / 2
