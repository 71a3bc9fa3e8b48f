"""Jobs that read a typed ratings table and write a table or a text export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotaste.operators.matrix import compute_cooccurrence
from cotaste.operators.ranking import assign_positions_by_run
from cotaste.operators.ratings import rating_cells, get_rejected_ratings
from cotaste.operators.scoring import UNBOUNDED, IdBounds
from cotaste.plans.recommender import Recommender
from cotaste.sources.line_formats import COOCCURRENCE_LINES
from cotaste.sources.paths import validate_paths
from cotaste.sources.scratch import scratch_scope, materialize
from cotaste.sources.tables import default_quarantine_path, overwrite_table
from cotaste.sources.text import LINE_END, write_text


@scratch_scope()
def recommend_table(
    spark: SparkSession,
    ratings_path: str,
    output_path: str,
    *,
    quarantine_path: str | None = None,
    bounds: IdBounds = UNBOUNDED,
) -> DataFrame:
    """Compute recommendations from a Parquet ratings table and overwrite the Parquet output table.

    Rows with a null ID or without a finite rating are quarantined, by default next to the output.
    """
    quarantine_path = quarantine_path or default_quarantine_path(output_path)
    validate_paths(spark, [ratings_path], [output_path, quarantine_path])
    ratings = spark.read.parquet(ratings_path)
    overwrite_table(get_rejected_ratings(ratings), quarantine_path)
    return overwrite_table(
        Recommender.from_ratings(ratings).recommendations(bounds), output_path
    )


@scratch_scope()
def export_sorted_matrix(
    spark: SparkSession, ratings_path: str, output_path: str
) -> None:
    """Export the co-occurrence matrix of a Parquet ratings table as text, sorted lexicographically by `item:other`."""
    validate_paths(spark, [ratings_path], [output_path])
    cells = materialize(rating_cells(spark.read.parquet(ratings_path)))
    write_text(
        compute_cooccurrence(cells), output_path, COOCCURRENCE_LINES, ordered=True
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text directory as (position, line), numbering lines from 1 across files in file name order."""
    lines = spark.read.text(path, lineSep=LINE_END).select(
        "_metadata.file_name",
        "_metadata.file_block_start",
        F.col("value").alias("line"),
    )
    return assign_positions_by_run(lines, ["file_name", "file_block_start"]).select(
        "position", "line"
    )
