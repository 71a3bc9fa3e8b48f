from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import duckdb
import pytest
from pyspark.sql import SparkSession

from cotaste import Recommender, settings
from cotaste.queries import inputs
from cotaste.queries.common_sql import VALID_RATINGS_CTE, build_query
from cotaste.session import build_session
from tests.support import (
    INVALID_RATINGS,
    generate_edge_case_ratings,
    connect_duckdb,
    create_df,
    session_conf,
)

# Thresholds low enough that a few dozen rows trigger the tiling, salting and shuffles used for billions.
LARGE_SCALE_CONF = {
    settings.BROADCAST_BYTES.key: "0",
    settings.ROWS_PER_SALT.key: "5",
    settings.TILE_SIZE.key: "3",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="the folder below TEST_DATA_DIR that queries are tested on",
    )


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.default.parallelism": "3",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # Date logic must use UTC regardless of the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.ui.showConsoleProgress": "false",
            # Tests read stage metrics, and Spark retains only 1,000 stages by default.
            "spark.ui.retainedStages": "1000000",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir(request: pytest.FixtureRequest) -> str:
    return str(
        Path(os.environ["TEST_DATA_DIR"])
        / request.config.getoption("--tables", "sf0.01")
    )


@pytest.fixture(scope="session")
def database(data_dir: str) -> duckdb.DuckDBPyConnection:
    return connect_duckdb(data_dir)


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    with session_conf(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(params=["small", "huge"])
def either_size(request: pytest.FixtureRequest) -> None:
    """Run a test with both the small-scale and the large-scale query plans."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")


class Sample(NamedTuple):
    rows: list[tuple[int, int, float]]
    recommender: Recommender


@pytest.fixture(params=["awkward rows", "data folder"])
def sample(request: pytest.FixtureRequest, spark: SparkSession) -> Sample:
    """Provide valid ratings and their recommender: edge cases with large-scale plans, then the full test table."""
    if request.param == "awkward rows":
        request.getfixturevalue("as_if_huge")
        dense_block = [
            (user, item, 3.5) for user in range(6) for item in range(6) if user != item
        ]
        rows = generate_edge_case_ratings(0, count=300) + dense_block
        return Sample(
            rows, Recommender.from_ratings(create_df(spark, rows + INVALID_RATINGS))
        )
    valid_ratings_sql = build_query(
        VALID_RATINGS_CTE, "SELECT user_id, item_id, rating FROM valid"
    )
    rows = request.getfixturevalue("database").execute(valid_ratings_sql).fetchall()
    return Sample(rows, inputs.recommender(spark, request.getfixturevalue("data_dir")))
