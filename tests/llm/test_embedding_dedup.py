"""Tests for binary quantisation and near-duplicate grouping, checked against all-pairs cosine similarity."""

import math

import numpy as np

from cotaste.llm.embedding_dedup import group_near_duplicate_vectors
from cotaste.llm.quantisation import learn_rotation, l2_normalise
from tests.llm import brute_force
from tests.llm.support import with_conflicting_columns
from tests.support import create_df, collect_sorted

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"


def test_learned_rotation_has_lower_quantisation_error_than_random_and_balances_bits():
    rng = np.random.default_rng(0)
    points = rng.standard_normal((2_000, 16)) * np.geomspace(3, 0.3, 16)
    learned_rotation = learn_rotation(points, rng)
    random_rotation = np.linalg.qr(rng.standard_normal((16, 16)))[0]
    losses = [
        np.square(np.sign(points @ rotation) - points @ rotation).mean()
        for rotation in (learned_rotation, random_rotation)
    ]
    assert losses[0] < losses[1] and np.allclose(
        learned_rotation @ learned_rotation.T, np.eye(16)
    )
    assert np.abs(np.sign(points @ learned_rotation).mean(axis=0)).max() < 0.1


def test_finds_pairs_just_above_threshold_without_false_positives(spark):
    rng = np.random.default_rng(1)
    base_vectors = l2_normalise(rng.standard_normal((1_500, 64)) + 0.5)
    noise = rng.standard_normal(base_vectors.shape)
    orthogonal = l2_normalise(
        noise - base_vectors * (noise * base_vectors).sum(axis=1, keepdims=True)
    )
    cosines = rng.uniform(0.89, 0.92, (len(base_vectors), 1))
    vectors = np.vstack(
        [
            base_vectors,
            7 * (cosines * base_vectors + np.sqrt(1 - cosines**2) * orthogonal),
        ]
    ).astype(np.float32)
    unit_vectors = l2_normalise(vectors.astype(np.float64))
    true_degrees = (unit_vectors @ unit_vectors.T >= 0.9).sum(axis=1) - 1
    actual = collect_sorted(
        group_near_duplicate_vectors(
            create_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA),
            sample_size=500,
        )
    )
    degrees = np.array([degree for _, degree, _, _ in actual])
    assert (
        degrees <= true_degrees
    ).all() and degrees.sum() >= 0.95 * true_degrees.sum()


def test_recall_holds_for_high_dimensional_vectors_with_uneven_variance(spark):
    rng = np.random.default_rng(3)
    base_vectors, noise = rng.standard_normal((2, 1_500, 384)) * np.where(
        np.arange(384) < 64, 1, 0.02
    )
    base_vectors = l2_normalise(base_vectors)
    orthogonal = l2_normalise(
        noise - base_vectors * (noise * base_vectors).sum(axis=1, keepdims=True)
    )
    vectors = np.vstack(
        [base_vectors, 0.901 * base_vectors + math.sqrt(1 - 0.901**2) * orthogonal]
    ).astype(np.float32)
    unit_vectors = l2_normalise(vectors.astype(np.float64))
    true_degrees = (unit_vectors @ unit_vectors.T >= 0.9).sum(axis=1) - 1
    actual = collect_sorted(
        group_near_duplicate_vectors(
            create_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
        )
    )
    degrees = np.array([degree for _, degree, _, _ in actual])
    assert (
        degrees <= true_degrees
    ).all() and degrees.sum() >= 0.95 * true_degrees.sum()


def test_handles_dense_clusters_chains_duplicates_and_edge_case_vectors(
    spark, as_if_huge
):
    rng = np.random.default_rng(2)
    dense_cluster = ([0, 0, 0, 5] + rng.standard_normal((40, 4)) / 20).tolist()
    chain = [[math.cos(step / 4), math.sin(step / 4), 0, 0] for step in range(12)]
    valid_vectors = dict(
        enumerate(dense_cluster + chain + [chain[3]] * 9 + [[0, 0, 1, 0]] * 2)
    )
    edge_case_vectors = [
        None,
        [],
        [0, 0, 0, 0],
        [0, 0, 0, 0],
        [None, 0, 0, 5],
        [math.nan, 0, 0, 5],
        [0, 0, 0, math.inf],
        [1, 0],
    ]
    rows = [
        *valid_vectors.items(),
        *enumerate(edge_case_vectors, 100),
        (0, dense_cluster[0]),
        (None, dense_cluster[0]),
    ]
    unit_vectors = l2_normalise(np.array(list(valid_vectors.values())))
    groups = brute_force.components_with_degrees(
        [*valid_vectors, *range(100, 108)],
        np.argwhere(np.triu(unit_vectors @ unit_vectors.T >= 0.9, 1)).tolist(),
    )
    expected = sorted(
        (vec_id, degree, group_id, vec_id == group_id)
        for vec_id, (group_id, degree) in groups.items()
    )
    vectors_df = with_conflicting_columns(create_df(spark, rows, VECTORS_SCHEMA))
    assert (
        collect_sorted(group_near_duplicate_vectors(vectors_df, recall=0.999))
        == expected
    )


def test_finds_exact_and_near_duplicates_within_each_dimensionality(spark):
    vectors = [
        *np.eye(6).tolist(),
        [1, 2, 3],
        [1, 2, 3],
        [1, 2, 3.01],
        [-3, 0, 1],
        [1, 2],
        [1, 2],
        [4],
        [5],
        [1] * 9,
    ]
    actual = collect_sorted(
        group_near_duplicate_vectors(
            create_df(spark, enumerate(vectors), VECTORS_SCHEMA)
        )
    )
    groups = (
        [(0, n) for n in range(6)]
        + [(2, 6)] * 3
        + [(0, 9)]
        + [(1, 10)] * 2
        + [(1, 12)] * 2
        + [(0, 14)]
    )
    assert actual == [
        (vec_id, degree, group_id, vec_id == group_id)
        for vec_id, (degree, group_id) in enumerate(groups)
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted(
            group_near_duplicate_vectors(create_df(spark, [], VECTORS_SCHEMA))
        )
        == []
    )
