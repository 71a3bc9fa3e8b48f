"""Tests for bound-based pruning, which skips most score aggregations when selecting recommendations."""

import pytest

from cotaste import Recommender, settings
from cotaste.evaluation import coverage
from cotaste.operators import scoring, selection
from cotaste.operators.product import SparseProduct
from cotaste.operators.ratings import compute_user_means
from cotaste.operators.selection import meets_user_mean
from tests.support import (
    generate_edge_case_ratings,
    create_df,
    get_query_plan,
    collect_sorted,
    session_conf,
)


def test_pruning_bound_uses_smallint_and_preserves_all_recommendations(
    spark, monkeypatch
):
    column_types = {}

    def spy_product(left, right, via):
        column_types.update(left.dtypes + right.dtypes)
        return SparseProduct(left, right, via)

    monkeypatch.setattr(selection, "SparseProduct", spy_product)
    boundary_ratings = [
        (-size, 1_000 * size + item, 4.0)
        for size in range(11, 18)
        for item in range(size - 10)
    ]
    model = Recommender.from_ratings(
        create_df(spark, generate_edge_case_ratings(5) + boundary_ratings)
    )
    expected = (
        model.judged_scores()
        .filter("recommended")
        .select("user_id", "item_id", "score")
    )
    assert collect_sorted(model.recommendations()) == collect_sorted(expected)
    assert column_types["weight_norm"] == column_types["needed_norm"] == "smallint"


def test_attaching_user_means_does_not_shuffle_scores(spark):
    model = Recommender.from_ratings(create_df(spark, generate_edge_case_ratings(4)))
    expected = (
        model.scores()
        .join(compute_user_means(model.cells), "user_id")
        .withColumn("recommended", meets_user_mean())
    )
    with session_conf(
        spark,
        {
            settings.BROADCAST_BYTES.key: "0",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        actual = model.judged_scores()
        assert "Exchange" not in get_query_plan(actual).partition("HashAggregate")[0]
        assert actual.columns == expected.columns and collect_sorted(
            actual
        ) == collect_sorted(expected)


@pytest.fixture
def carried(monkeypatch):
    """Capture the names of the extra columns passed to the sparse product with each rating."""
    extra_columns = []

    def spy_product(left, right, via):
        extra_columns.extend(left.drop("user_id", via, "thousandths").columns)
        return SparseProduct(left, right, via)

    monkeypatch.setattr(scoring, "SparseProduct", spy_product)
    return extra_columns


def test_item_exposure_passes_only_mean_rating_through_product(spark, carried):
    model = Recommender.from_ratings(
        create_df(spark, [(1, 1, 4.0), (1, 2, 4.0), (2, 1, 3.0)])
    )
    assert collect_sorted(
        coverage.compute_item_exposure(model, spark.range(1, 4).toDF("item_id"))
    ) == [
        (1, 2, 2, 1),
        (2, 1, 2, 1),
        (3, 0, 0, 0),
    ]
    assert carried == ["mean_rating"]


def test_threshold_sweep_passes_only_count_and_sum_through_product(spark, carried):
    model = Recommender.from_ratings(
        create_df(spark, [(1, 1, 4.0), (1, 2, 4.0), (2, 1, 3.0)])
    )
    assert collect_sorted(coverage.sweep_thresholds(model, [50, 100])) == [
        (50, 4, 1, 2, 2),
        (100, 2, 0, 1, 2),
    ]
    assert carried == ["item_count", "sum_thousandths"]
