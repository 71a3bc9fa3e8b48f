"""Tests that per-user ranking needs no extra shuffle after score aggregation."""

from cotaste import Recommender, settings
from cotaste.models.reranker import Reranker
from tests.support import (
    generate_edge_case_ratings,
    create_df,
    get_query_plan,
    collect_sorted,
    session_conf,
)

NO_BROADCAST_CONF = {
    settings.BROADCAST_BYTES.key: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def get_plan_after_aggregation(df):
    return get_query_plan(df).partition("HashAggregate")[0]


def test_reranker_does_not_shuffle_candidates(spark):
    model = Recommender.from_ratings(create_df(spark, generate_edge_case_ratings(4)))
    reranker = Reranker(["raw_score", "linked_items"], [1.0, 0.5])
    expected = collect_sorted(reranker.top_items(model))
    with session_conf(spark, NO_BROADCAST_CONF):
        top_items_df = reranker.top_items(model)
        assert "Exchange" not in get_plan_after_aggregation(top_items_df)
        assert collect_sorted(top_items_df) == expected
