"""Tests for the core recommender: a worked example, edge cases and comparison with the brute-force reference."""

import pytest

from cotaste import LEGACY_BOUNDS, Recommender
from cotaste.errors import SchemaError
from cotaste.operators.derived_ratings import derive_brand_ratings
from cotaste.operators.matrix import (
    build_pruned_matrices,
    compute_row_totals,
    prepare_external_matrix,
)
from cotaste.operators.ratings import (
    rating_cells,
    build_user_histories,
    compute_user_means,
)
from cotaste.operators.scoring import score_items
from cotaste.operators.selection import recommend_items, select_recommendations
from tests import brute_force
from tests.support import (
    MATRIX_SCHEMA,
    SCORES_SCHEMA,
    INVALID_RATINGS,
    generate_edge_case_ratings,
    create_df,
    collect_sorted,
)

# Worked example: ratings and expected scores for users 1 to 5 (rows) and items 10001 to 10007 (columns).
EXAMPLE_RATINGS = [
    [5.0, 3.0, 2.5, None, None, None, None],
    [2.0, 2.5, 5.0, 2.0, None, None, None],
    [2.0, None, None, 4.0, 4.5, None, 5.0],
    [5.0, None, 3.0, 4.5, None, 4.0, None],
    [4.0, 3.0, 2.0, 4.0, 3.5, 4.0, None],
]
EXAMPLE_SCORES = [
    [2.10, 2.42, 2.29, 1.86, 1.55, 1.80, 1.25],
    [2.17, 2.50, 2.44, 2.00, 1.55, 2.05, 1.00],
    [1.90, 1.42, 1.44, 2.11, 2.60, 1.65, 3.88],
    [3.00, 2.85, 3.15, 3.06, 2.60, 3.30, 2.38],
    [3.24, 3.27, 3.32, 3.28, 3.20, 3.45, 2.88],
]


def grid_to_rows(grid):
    return [
        (user, item, value)
        for user, row in enumerate(grid, 1)
        for item, value in enumerate(row, 10001)
        if value
    ]


def test_worked_example(spark):
    model = Recommender.from_ratings(create_df(spark, grid_to_rows(EXAMPLE_RATINGS)))
    assert model.counts.count() == 43
    assert [total for _, total in collect_sorted(compute_row_totals(model.cells))] == [
        21,
        13,
        17,
        18,
        10,
        10,
        4,
    ]
    assert collect_sorted(model.scores().drop("rated")) == grid_to_rows(EXAMPLE_SCORES)
    assert collect_sorted(model.recommendations()) == [
        (3, 10007, 3.88),
        (5, 10006, 3.45),
    ]


def test_scores_are_rounded_after_positive_filter_and_before_threshold(spark):
    ratings = [3.0, 3.125, 3.375, 0.004, 0.0, -1.0, 1.015, 3.1, 0.006]
    model = Recommender.from_ratings(
        create_df(spark, [(index, index, value) for index, value in enumerate(ratings)])
    )
    scores = {user: score for user, _, _, score in collect_sorted(model.scores())}
    assert scores == {0: 3.0, 1: 3.12, 2: 3.38, 3: 0.0, 6: 1.02, 7: 3.1, 8: 0.01}
    assert [user for user, _, _ in collect_sorted(model.recommendations())] == [
        0,
        2,
        6,
        7,
        8,
    ]


@pytest.mark.parametrize(
    ("ratings", "scores", "recommended"),
    [
        pytest.param([], [], [], id="no ratings"),
        pytest.param(
            [(1, 1, 4), (1, 1, 4), (1, 2, 2)],
            [(1, 1, 3.33), (1, 2, 3.33)],
            [],
            id="a repeat lifts the mean",
        ),
        pytest.param(
            [(1, 1, 2), (1, 1, 4)], [(1, 1, 4.0)], [], id="the highest repeat scores"
        ),
        pytest.param(
            [(1, 1, 5), (1, 2, -4), (2, 1, 3), (2, 3, 3)],
            [
                (1, 1, 1.5),
                (1, 2, 0.5),
                (1, 3, 2.5),
                (2, 1, 2.25),
                (2, 2, 1.5),
                (2, 3, 3.0),
            ],
            [(1, 1, 1.5), (1, 2, 0.5), (1, 3, 2.5), (2, 3, 3.0)],
            id="an unrated item is offered",
        ),
    ],
)
def test_edge_cases(spark, ratings, scores, recommended):
    model = Recommender.from_ratings(create_df(spark, ratings))
    assert collect_sorted(model.scores().drop("rated")) == scores
    assert collect_sorted(model.recommendations()) == recommended


def test_out_of_bounds_ids_are_not_scored_but_contribute_to_other_scores(spark):
    ratings = [
        (1, 1, 4.0),
        (1, 20000, 2.0),
        (1000, 1, 5.0),
        (-1, -1, 5.0),
        (999, 19999, 1.0),
    ]
    model = Recommender.from_ratings(create_df(spark, ratings))
    assert collect_sorted(model.scores(LEGACY_BOUNDS).drop("rated")) == [
        (1, 1, 3.33),
        (999, 19999, 1.0),
    ]
    assert collect_sorted(model.recommendations(LEGACY_BOUNDS)) == [
        (1, 1, 3.33),
        (999, 19999, 1.0),
    ]


@pytest.mark.parametrize("seed", [1, 2])
def test_matches_brute_force(spark, either_size, seed):
    rows = generate_edge_case_ratings(seed)
    model = Recommender.from_ratings(
        create_df(spark, rows + INVALID_RATINGS).repartition(2 * seed)
    )
    assert collect_sorted(model.counts) == brute_force.to_sorted_rows(
        brute_force.cooccurrence(rows)
    )
    max_ratings = brute_force.max_value_by_pair(rows)
    scores = brute_force.to_sorted_rows(brute_force.scores(rows))
    assert collect_sorted(model.scores()) == [
        (user, item, (user, item) in max_ratings, score) for user, item, score in scores
    ]
    assert (
        collect_sorted(model.recommendations())
        == brute_force.to_sorted_rows(brute_force.recommendations(rows))
        != []
    )


def test_candidate_scores_match_full_run(spark, either_size):
    rows = generate_edge_case_ratings(3)
    expected = {pair: float(score) for pair, score in brute_force.scores(rows).items()}
    candidates = [
        (user, item) for user in (0, 4, 100, 404) for item in (*range(9), 55, 404)
    ]
    scored = Recommender.from_ratings(create_df(spark, rows)).score(
        create_df(spark, candidates, "user_id long, item_id long")
    )
    assert collect_sorted(scored) == [
        (*pair, expected.get(pair)) for pair in candidates
    ]


def test_external_matrix_is_used_as_stored(spark, either_size):
    duplicates = [(1, 1, 2), (1, 1, 5), (1, 2, 1)]
    sums_to_zero = [(2, 1, 3), (2, 3, -3)]
    negative = [(3, 1, -4), (3, 2, 1), (5, 1, 9), (5, 2, -8)]
    large = [(4, 3, 2**40), (4, 1, 0)]
    entries = duplicates + sums_to_zero + negative + large
    rows = generate_edge_case_ratings(4)
    cells = rating_cells(create_df(spark, rows))
    matrix = prepare_external_matrix(create_df(spark, entries, MATRIX_SCHEMA))
    assert collect_sorted(
        score_items(cells, matrix).drop("rated")
    ) == brute_force.to_sorted_rows(brute_force.scores(rows, entries))
    assert collect_sorted(recommend_items(cells, matrix)) == brute_force.to_sorted_rows(
        brute_force.recommendations(rows, entries)
    )


def test_selection_from_stored_scores(spark, either_size):
    cells = rating_cells(
        create_df(spark, [(1, 1, 3.0), (2, 1, -1.0), (3, 1, 0.1), (3, 2, 0.2)])
    )
    stored_scores = [
        (1, 5, 2.0),
        (1, 5, 3.0),
        (1, 6, 2.999),
        (2, 5, -1.0),
        (2, 6, -1.5),
        (3, 5, 0.15),
        (9, 1, 5.0),
    ] * 4
    selected = select_recommendations(
        create_df(spark, stored_scores, SCORES_SCHEMA), cells
    )
    assert collect_sorted(selected) == [(1, 5, 3.0), (2, 5, -1.0), (3, 5, 0.15)]


def test_histories_and_means_include_duplicate_ratings(spark):
    cells = rating_cells(
        create_df(
            spark,
            [(1, 10, 4.0), (1, 9, 2.0), (1, 10, 4.0), (1, -2, 2.0), *INVALID_RATINGS],
        )
    )
    assert collect_sorted(build_user_histories(cells)) == [(1, 4, "-2,9,10,10")]
    assert collect_sorted(compute_user_means(cells).drop("sum_thousandths")) == [
        (1, 4, 3, 4.0)
    ]


def test_rated_flag_is_set_when_diagonal_is_pruned(spark):
    counts = create_df(
        spark, [(1, 1, 1), (1, 2, 3), (2, 1, 3), (2, 2, 9)], MATRIX_SCHEMA
    )
    cells = rating_cells(create_df(spark, [(7, 1, 1.0), (7, 2, 4.0)]))
    scores = score_items(cells, build_pruned_matrices(counts, [1]))
    assert collect_sorted(scores.select("item_id", "rated", "score")) == [
        (1, True, 4.0),
        (2, True, 4.0),
    ]


def test_brand_ratings_ignore_malformed_brand_names(spark):
    brands = [
        "Brand#07",
        "Brand#7",
        "brand#8",
        "Brand#8\n",
        "Brand#",
        "Brand#" + "9" * 19,
        "Brand#٨",
        None,
    ]
    part = create_df(spark, enumerate(brands), "p_partkey long, p_brand string")
    orders = create_df(spark, [(1, 50), (2, None)], "o_orderkey long, o_custkey long")
    lineitem_rows = [
        *((1, key, 5.5 - key) for key in range(len(brands))),
        (1, 0, float("nan")),
        (2, 0, 50.0),
    ]
    lineitem = create_df(
        spark, lineitem_rows, "l_orderkey long, l_partkey long, l_quantity double"
    )
    assert collect_sorted(derive_brand_ratings(lineitem, orders, part)) == [
        (50, 7, 1.0)
    ]


def test_narrow_types_are_widened(spark):
    cells = rating_cells(
        create_df(spark, [(1, 2, 3)], "user_id int, item_id smallint, rating int")
    )
    assert cells.dtypes[:3] == [
        ("user_id", "bigint"),
        ("item_id", "bigint"),
        ("rating", "double"),
    ]


def test_schema_error_lists_missing_and_mistyped_columns(spark):
    with pytest.raises(
        SchemaError,
        match="user_id must be bigint but is string; rating must be double but is missing",
    ):
        Recommender.from_ratings(
            create_df(spark, [("a", 2)], "user_id string, item_id long")
        )


def test_scoring_handles_row_totals_exceeding_64_bits(spark):
    entries = create_df(
        spark,
        [
            (1, 1, 5 * 10**18),
            (1, 2, 5 * 10**18),
            (1, 2, 5 * 10**18),
            (1, 3, 5 * 10**18),
        ],
        MATRIX_SCHEMA,
    )
    scores = score_items(
        rating_cells(create_df(spark, [(7, 2, 4.0)])), prepare_external_matrix(entries)
    )
    assert collect_sorted(scores.select("user_id", "item_id", "score")) == [(7, 1, 1.0)]
