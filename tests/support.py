"""Shared test helpers for building test data and comparing results."""

from __future__ import annotations

import math
import random
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta, timezone
from io import StringIO
from pathlib import Path
from uuid import uuid4

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

RATINGS_SCHEMA = "user_id bigint, item_id bigint, rating double"
DATED_RATINGS_SCHEMA = f"{RATINGS_SCHEMA}, rated_at timestamp"
RECEIVED_RATINGS_SCHEMA = f"{DATED_RATINGS_SCHEMA}, received_at timestamp"
CHANGES_SCHEMA = "change_id bigint, user_id bigint, item_id bigint, kind string, rating double, changed_at timestamp"
MATRIX_SCHEMA = "item_id bigint, other_item_id bigint, cooc bigint"
SCORES_SCHEMA = "user_id bigint, item_id bigint, score double"
MOVIES_SCHEMA = "item_id bigint, title string, genres array<string>, available boolean"
LINES_SCHEMA = "line_id bigint, file_name string, line string"

INVALID_RATINGS = [
    (None, 1, 3.0),
    (1, None, 3.0),
    (77, 1, None),
    (2, 2, math.nan),
    (3, 1, math.inf),
]


def timestamp_at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from 2024-01-01 00:00 UTC."""
    return datetime(2024, 1, 1, tzinfo=timezone.utc) + timedelta(**offset)


def create_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = RATINGS_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema))


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect all rows as sorted tuples, with nulls first."""
    rows = [tuple(row.values()) for row in df.toArrow().to_pylist()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def generate_edge_case_ratings(
    seed: int, count: int = 150
) -> list[tuple[int, int, float]]:
    """Generate random ratings with skewed keys, duplicates, extreme IDs, disconnected components and unusual values."""
    rng = random.Random(seed)
    users = [*range(-3, 25), 2**40, 2**63 - 1]
    items = [*range(-1, 12), 2**35, -(2**63)]
    values = [
        *(half_stars / 2 for half_stars in range(1, 11)),
        0.0,
        -1.0,
        10.0,
        3.125,
        3.1,
        0.004,
    ]
    rows = [
        (
            0 if rng.random() < 1 / 3 else rng.choice(users),
            1 if rng.random() < 1 / 3 else rng.choice(items),
            rng.choice(values),
        )
        for _ in range(count)
    ]
    disconnected_rows = [
        (100 + index, 50 + rng.randrange(14), rng.choice(values))
        for index in [*range(12), *range(8)]
    ]
    return rows + disconnected_rows


def write_files(directory: Path, **files: str) -> str:
    directory.mkdir(parents=True, exist_ok=True)
    for name, text in files.items():
        (directory / f"{name}.txt").write_bytes(text.encode())
    return str(directory)


def format_rating_lines(rows: Iterable[tuple]) -> str:
    return "".join(f"{user},{item},{rating}\n" for user, item, rating in rows)


def read_output_lines(directory: Path | str) -> list[str]:
    """Read all lines from the data files in a directory, in file name order."""
    return [
        line
        for part in sorted(Path(directory).glob("[!._]*"))
        for line in part.read_text().splitlines()
    ]


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def measure_io_rows(spark: SparkSession, action: Callable[[], None]) -> tuple[int, int]:
    """Run `action` and return the number of rows read from files and the number written to files."""
    stages = collect_stage_metrics(spark, action)
    return sum(stage.inputRecords() for stage in stages), sum(
        stage.outputRecords() for stage in stages
    )


def collect_stage_metrics(spark: SparkSession, action: Callable[[], None]) -> list:
    """Run `action` and return the metrics for each of its Spark stages."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    return [status_store.lastStageAttempt(stage_id) for stage_id in stage_ids]


@contextmanager
def session_conf(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with one view per Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def assert_matches_sql(
    actual: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> int:
    """Assert that the schema and rows match the SQL result (any row order, rtol=1e-9) and return the row count."""
    expected = connection.sql(sql).to_arrow_table()
    pd.testing.assert_frame_equal(
        _normalize_for_comparison(actual.toArrow()),
        _normalize_for_comparison(expected),
        rtol=1e-9,
        atol=1e-12,
    )
    return len(expected)


def _normalize_for_comparison(table: pa.Table) -> pd.DataFrame:
    pdf = table.to_pandas()
    for field in table.schema:
        if pa.types.is_list(field.type):
            pdf[field.name] = pdf[field.name].map(tuple)
        elif pa.types.is_timestamp(field.type):
            pdf[field.name] = pdf[field.name].dt.tz_convert("UTC")
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return pdf.sort_values([field.name for field in sort_fields], ignore_index=True)
