"""Tests for skew handling: hot keys and large groups are split across tasks without changing the results."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from cotaste import Recommender, settings
from cotaste.functions.numbers import fraction_sort_keys
from cotaste.operators.matrix import with_row_stats
from cotaste.operators.product import SparseProduct
from cotaste.operators.ranking import top_k, with_global_position
from cotaste.operators.ratings import (
    rating_cells,
    materialize_rating_cells,
    compute_user_means,
)
from cotaste.operators.skew import (
    fits_broadcast,
    skew_join,
    star_join,
    with_key_aggregates,
)
from cotaste.operators.tiles import (
    self_join_groups_triangular,
    pack_tiles,
    self_join_groups,
)
from cotaste.queries import inputs
from cotaste.sources.scratch import materialize
from tests.support import (
    DATED_RATINGS_SCHEMA,
    INVALID_RATINGS,
    timestamp_at,
    generate_edge_case_ratings,
    create_df,
    get_query_plan,
    collect_sorted,
    session_conf,
    collect_stage_metrics,
)

NO_COALESCE_CONF = {
    settings.BROADCAST_BYTES.key: "0",
    settings.ROWS_PER_SALT.key: "100",
    settings.ROWS_PER_TASK.key: "20000",
    settings.TILE_SIZE.key: "20",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def largest_task_share(df):
    partition_sizes = Counter(
        df.select("*", F.spark_partition_id().alias("task"))
        .toArrow()["task"]
        .to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, as_if_huge, how):
    left = create_df(
        spark,
        [*((1, value % 20) for value in range(40)), (2, 0), (3, 0), (None, 0)],
        "key long, value long",
    )
    right = create_df(
        spark, [(1, "a"), (1, "b"), (2, "c"), (4, "d")], "key long, name string"
    )
    assert collect_sorted(skew_join(left, right, ["key"], how)) == collect_sorted(
        left.join(right, "key", how)
    )


def test_skew_join_splits_hot_key_across_tasks(spark):
    df = spark.range(20_000).select(
        F.greatest(F.col("id"), F.lit(15_000)).alias("key"), "id"
    )
    with session_conf(spark, NO_COALESCE_CONF):
        assert (
            largest_task_share(skew_join(df, spark.range(20_000).toDF("key"), ["key"]))
            < 0.25
        )


def test_self_join_splits_long_history_across_tasks(spark):
    df = spark.range(400).select(
        F.lit(0).alias("user_id"), F.col("id").alias("item_id")
    )
    with session_conf(spark, NO_COALESCE_CONF):
        pairs = self_join_groups(materialize(df), ["user_id"])
        assert pairs.count() == pairs.distinct().count() == 400 * 400
        assert largest_task_share(pairs) < 0.25
        assert (
            pack_tiles(df, ["user_id"], 400, 4)
            .agg(F.max(F.array_size("entries")))
            .first()[0]
            <= 40
        )


def test_sparse_product_splits_hot_item_across_tasks(spark):
    left = materialize(
        spark.range(4_000).select(F.col("id").alias("user_id"), F.lit(1).alias("via"))
    )
    right = materialize(
        spark.range(40).select(F.col("id").alias("item_id"), F.lit(1).alias("via"))
    )
    with session_conf(spark, NO_COALESCE_CONF):
        assert largest_task_share(SparseProduct(left, right, "via").terms()) < 0.25


@pytest.mark.parametrize("broadcast_bytes", ["0", "1000000"])
def test_skewed_group_is_aggregated_separately(spark, broadcast_bytes):
    left = materialize(
        spark.range(300).selectExpr("greatest(id, 200) AS user_id", "id AS via")
    )
    right = materialize(spark.range(300).selectExpr("id % 2 AS item_id", "id AS via"))
    conf_overrides = {
        settings.BROADCAST_BYTES.key: broadcast_bytes,
        settings.ROWS_PER_TASK.key: "100",
    }
    with session_conf(spark, NO_COALESCE_CONF | conf_overrides):
        sums = SparseProduct(left, right, "via").aggregate(
            "user_id", ["item_id"], F.sum("via")
        )
        assert "Union" in get_query_plan(sums)
        assert collect_sorted(sums) == collect_sorted(
            left.join(right, "via").groupBy("user_id", "item_id").agg(F.sum("via"))
        )


def test_broadcast_threshold_is_measured_in_bytes(spark):
    with session_conf(spark, {settings.BROADCAST_BYTES.key: "1000"}):
        assert fits_broadcast(spark.range(50))
        assert not fits_broadcast(spark.range(100))
        assert not fits_broadcast(
            spark.range(1).select(F.repeat(F.lit("x"), 1000).alias("text"))
        )
        assert not fits_broadcast(
            spark.range(1).select(F.array_repeat(F.lit(1.0), 200).alias("vector"))
        )


def test_top_k_applies_partial_limit_before_shuffle(spark):
    plan = get_query_plan(
        top_k(spark.range(100).withColumn("key", F.col("id") % 2), ["key"], ["id"], 3)
    )
    assert plan.index("Exchange") < plan.index("Partial")


def test_rating_cells_use_column_pruning_and_partial_aggregation(spark):
    plan = get_query_plan(
        rating_cells(
            materialize(
                create_df(spark, [(1, 1, 1.0, timestamp_at())], DATED_RATINGS_SCHEMA)
            )
        )
    )
    assert "ReadSchema: struct<user_id:bigint,item_id:bigint,rating:double>" in plan
    assert "IsNotNull(user_id)" in plan
    assert plan.index("Exchange") < plan.index("partial_max")


def test_global_positions_are_consecutive_across_partitions(spark):
    with session_conf(spark, NO_COALESCE_CONF):
        numbered = with_global_position(spark.range(500), [F.desc("id")])
        assert collect_sorted(numbered) == [
            (value, 500 - value) for value in range(500)
        ]


def test_sort_keys_distinguish_fractions_equal_in_double_precision(spark):
    large = 3_000_000_000
    expected = [
        (0, 7),
        (1, 3),
        (large + 1, large + 5),
        (large + 2, large + 6),
        (1, 1),
        (7, 2),
    ]
    assert (large + 1) / (large + 5) == (large + 2) / (large + 6)
    fractions = create_df(
        spark, [*reversed(expected), (large, 3 * large)], "n long, d long"
    )
    sort_keys = fraction_sort_keys(F.col("n"), F.col("d"))
    ordered = (
        fractions.groupBy(F.array(*sort_keys).alias("key"))
        .agg(F.min("n"), F.min("d"))
        .orderBy("key")
        .drop("key")
    )
    assert [tuple(row) for row in ordered.collect()] == expected


def test_star_join_salts_each_key_and_joins_each_dimension_once(spark, as_if_huge):
    facts = materialize(
        spark.range(60).selectExpr(
            "greatest(id, 30) AS shop", "least(id, 30) AS day", "id"
        )
    )
    shops, days = (
        spark.range(50).selectExpr(f"id AS {key}", f"-id AS {key}_name")
        for key in ("shop", "day")
    )
    joined = star_join(facts, {"shop": shops, "day": days})
    assert get_query_plan(joined).count(
        "SortMergeJoin"
    ) == 2 and "salt" in get_query_plan(joined)
    assert collect_sorted(joined) == collect_sorted(
        facts.join(shops, "shop").join(days, "day")
    )


def test_triangular_self_join_returns_all_ascending_pairs(spark, as_if_huge):
    df = materialize(
        spark.range(14).selectExpr(
            "int(id < 12) AS user_id", "id AS item_id", "-id AS value"
        )
    )
    expected = self_join_groups(df, ["user_id"]).filter("item_id <= other_item_id")
    assert collect_sorted(
        self_join_groups_triangular(df, ["user_id"], "item_id")
    ) == collect_sorted(expected)


def test_small_group_with_high_join_fanout_is_treated_as_skewed(spark):
    left = materialize(spark.range(3).selectExpr("1 AS user_id", "id AS via"))
    right = materialize(spark.range(150).selectExpr("id AS item_id", "id % 3 AS via"))
    with session_conf(spark, NO_COALESCE_CONF | {settings.ROWS_PER_TASK.key: "100"}):
        assert "Union" in get_query_plan(
            SparseProduct(left, right, "via").aggregate("user_id", [], F.sum("via"))
        )


def test_key_aggregates_are_correct_for_hot_and_rare_keys(spark, either_size):
    rows = [(value, 0 if value < 40 else value // 2) for value in range(61)]
    with_totals = with_key_aggregates(
        create_df(spark, rows, "value int, key int"), ["key"], total=F.sum("value")
    )
    assert collect_sorted(with_totals) == [
        (value, key, sum(v for v, k in rows if k == key)) for value, key in rows
    ]


def test_aggregate_excludes_terms_below_lower_bound(spark, either_size):
    left = materialize(
        spark.range(24).selectExpr(
            "id % 6 AS user_id", "id DIV 6 AS via", "id % 6 * 3 AS floor"
        )
    )
    right = materialize(
        spark.range(28).selectExpr(
            "id % 7 AS item_id", "id DIV 7 AS via", "nullif(id % 11, 4) AS value"
        )
    )
    product = SparseProduct(left, right, "via")
    sums = product.aggregate(
        "user_id", ["item_id"], F.sum("via"), at_least=("value", "floor")
    )
    terms = left.join(right, "via").filter("value >= floor")
    assert collect_sorted(sums) == collect_sorted(
        terms.groupBy("user_id", "item_id").agg(F.sum("via"))
    )


def test_groups_with_same_join_keys_share_one_copy_of_matrix_columns(spark):
    left = materialize(
        spark.range(5_000).selectExpr("id DIV 5 AS user_id", "id % 200 AS via")
    )
    right = materialize(
        spark.range(2_000).selectExpr(
            "id DIV 50 * 10 + id % 10 AS item_id", "id DIV 10 AS via"
        )
    )
    actual = []
    with session_conf(spark, {settings.BROADCAST_BYTES.key: "40000"}):
        sums = SparseProduct(left, right, "via").aggregate(
            "user_id", ["item_id"], F.sum("via")
        )
        stages = collect_stage_metrics(
            spark, lambda: actual.extend(collect_sorted(sums))
        )
    assert actual == collect_sorted(
        left.join(right, "via").groupBy("user_id", "item_id").agg(F.sum("via"))
    )
    assert max(stages, key=lambda stage: stage.stageId()).shuffleReadRecords() == 200


def test_packing_matrix_columns_adds_no_shuffle(spark):
    left = materialize(
        spark.range(300).selectExpr("id AS user_id", "greatest(id, 200) AS via")
    )
    right = materialize(
        spark.range(1_000).selectExpr("id AS item_id", "200 + id % 100 AS via")
    )
    with session_conf(spark, NO_COALESCE_CONF):
        terms = (
            SparseProduct(left, right, "via")
            .terms()
            .select("via", "user_id", "item_id")
        )
        assert (
            "salt" in get_query_plan(terms)
            and get_query_plan(terms).count("Exchange hashpartitioning") == 2
        )
        assert collect_sorted(terms) == collect_sorted(left.join(right, "via"))


def test_row_totals_join_is_eliminated_when_unused(spark):
    counts = materialize(
        spark.range(6).selectExpr(
            "id % 2 AS item_id", "id AS other_item_id", "id AS cooc"
        )
    )
    with session_conf(spark, NO_COALESCE_CONF):
        matrix = with_row_stats(counts)
        assert "Join" not in get_query_plan(matrix.select("item_id", "other_item_id"))
        assert (
            collect_sorted(matrix.select("item_id", "row_total"))
            == [(0, 6.0)] * 3 + [(1, 9.0)] * 3
        )


def test_packing_large_matrix_columns_adds_no_shuffle(spark):
    left = materialize(
        spark.range(300).selectExpr("id AS user_id", "greatest(id, 200) AS via")
    )
    right = materialize(
        spark.range(1_000).selectExpr(
            "id AS item_id", "if(id < 150, 200, 200 + id % 100) AS via"
        )
    )
    with session_conf(spark, NO_COALESCE_CONF | {settings.BROADCAST_BYTES.key: "1000"}):
        terms = (
            SparseProduct(left, right, "via")
            .terms()
            .select("via", "user_id", "item_id")
        )
        assert get_query_plan(terms).count("Exchange hashpartitioning") == 2
        assert collect_sorted(terms) == collect_sorted(left.join(right, "via"))


def test_row_totals_shuffle_about_one_row_per_item_regardless_of_task_count(spark):
    ratings = spark.range(120).selectExpr(
        "id DIV 60 AS user_id", "id % 60 AS item_id", "1d AS rating"
    )
    with session_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        model = Recommender.from_ratings(ratings)
        assert model.counts.count() == 60 * 60
        stages = collect_stage_metrics(spark, lambda: model.matrix)
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 70
    assert collect_sorted(model.matrix.select("row_total").distinct()) == [(120.0,)]


def test_matrix_columns_are_not_replicated_when_similar_groups_fit_one_task(spark):
    left = materialize(
        spark.range(4_000).selectExpr("id DIV 20 AS user_id", "id % 20 AS via")
    )
    right = materialize(
        spark.range(200).selectExpr("id % 10 AS item_id", "id DIV 10 AS via")
    )
    actual = []
    with session_conf(
        spark,
        {settings.BROADCAST_BYTES.key: "1000", settings.ROWS_PER_SALT.key: "4000"},
    ):
        sums = SparseProduct(left, right, "via").aggregate(
            "user_id", ["item_id"], F.sum("via")
        )
        stages = collect_stage_metrics(
            spark, lambda: actual.extend(collect_sorted(sums))
        )
    assert actual == [(user, item, 190) for user in range(200) for item in range(10)]
    assert max(stages, key=lambda stage: stage.stageId()).shuffleReadRecords() == 20


def test_user_means_shuffle_one_row_per_user_regardless_of_task_count(spark, tmp_path):
    ratings = spark.range(2_000).selectExpr(
        "id % 50 AS user_id", "id DIV 50 AS item_id", "2d AS rating"
    )
    ratings.write.parquet(str(tmp_path / "ratings.parquet"))
    actual = []
    with session_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        means = compute_user_means(inputs.cells(spark, str(tmp_path))).select(
            "user_id", "item_count", "mean_rating"
        )
        stages = collect_stage_metrics(
            spark, lambda: actual.extend(collect_sorted(means))
        )
    assert actual == [(user, 40, 2.0) for user in range(50)]
    assert sum(stage.shuffleWriteRecords() for stage in stages) == 50


def test_materialized_cells_match_rating_cells_for_hot_and_rare_users(
    spark, either_size
):
    ratings = create_df(spark, generate_edge_case_ratings(6) + INVALID_RATINGS)
    assert collect_sorted(materialize_rating_cells(ratings)) == collect_sorted(
        rating_cells(ratings)
    )
