"""Helpers that load tables from a data directory in the formats the jobs expect."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from cotaste.evaluation.holdout import Holdout
from cotaste.operators.ratings import materialize_rating_cells
from cotaste.plans.recommender import Recommender
from cotaste.sources.line_formats import (
    COOCCURRENCE_LINES,
    HISTORY_LINES,
    RATING_LINES,
    SCORE_LINES,
    LineFormat,
)
from cotaste.sources.scratch import new_scratch_path
from cotaste.sources.tables import read_table
from cotaste.sources.text import parse_and_materialize, read_lines, restore_text_files

# Each table archives a directory of text files as (line_id, file_name, line) rows.
LINE_TABLES = {
    RATING_LINES: "rating_lines",
    HISTORY_LINES: "history_lines",
    COOCCURRENCE_LINES: "cooccurrence_lines",
    SCORE_LINES: "score_lines",
}

# Ratings before this timestamp are used for training, and later ones for testing.
HOLDOUT_CUTOFF = datetime(2024, 10, 1, tzinfo=timezone.utc)


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw ratings table."""
    return read_table(spark, data_dir, "ratings")


def cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all ratings into user-item cells and materialize them."""
    return materialize_rating_cells(ratings(spark, data_dir))


def recommender(spark: SparkSession, data_dir: str) -> Recommender:
    """Build a recommender from all ratings."""
    return Recommender(cells(spark, data_dir))


def load_holdout(spark: SparkSession, data_dir: str) -> Holdout:
    """Split the ratings into training and test sets at `HOLDOUT_CUTOFF`."""
    return Holdout.split(ratings(spark, data_dir), HOLDOUT_CUTOFF)


def read_valid_rows(
    spark: SparkSession, data_dir: str, line_format: LineFormat
) -> DataFrame:
    """Parse the valid lines of an archived text directory into typed rows."""
    lines = read_table(spark, data_dir, LINE_TABLES[line_format])
    return parse_and_materialize(lines.select("line"), line_format).rows


def resolve_state_path(spark: SparkSession, state_path: str | None) -> str:
    """Return the path for a query's model or tables: `state_path` if given, otherwise a new scratch path."""
    return state_path or new_scratch_path(spark, "state")


def extract_text_folder(
    spark: SparkSession, data_dir: str, line_format: LineFormat
) -> str:
    """Extract an archived text directory to scratch space and return its path."""
    path = new_scratch_path(spark, line_format.name)
    restore_text_files(read_table(spark, data_dir, LINE_TABLES[line_format]), path)
    return path


def read_job_output(
    spark: SparkSession, path: str, line_format: LineFormat
) -> DataFrame:
    """Read a job's text output as parsed columns followed by the raw `line`."""
    return line_format.with_values(read_lines(spark, path)).select(
        *line_format.columns, "line"
    )
