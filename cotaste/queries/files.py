"""Jobs that read and write directories of text files. Each query returns its job's output."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotaste.operators.matrix import compute_cooccurrence
from cotaste.operators.ratings import rating_cells, build_user_histories
from cotaste.plans import file_jobs
from cotaste.plans.staged_run import StagedRun
from cotaste.plans.table_jobs import export_sorted_matrix, read_numbered_lines
from cotaste.queries import inputs
from cotaste.sources.line_formats import (
    COOCCURRENCE_LINES,
    HISTORY_LINES,
    RATING_LINES,
    RECOMMENDATION_LINES,
    SCORE_LINES,
    LineFormat,
)
from cotaste.sources.scratch import new_scratch_path
from cotaste.sources.tables import read_table, table_path
from cotaste.sources.text import parse_and_materialize, read_lines, write_text


def _execute_staged_run(spark: SparkSession, data_dir: str) -> StagedRun:
    ratings_path = inputs.extract_text_folder(spark, data_dir, RATING_LINES)
    pipeline = StagedRun(
        spark,
        ratings_path,
        new_scratch_path(spark, "recommendations"),
        new_scratch_path(spark, "work"),
    )
    pipeline.run()
    return pipeline


def recommend_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the rating files and return the recommendation lines."""
    pipeline = _execute_staged_run(spark, data_dir)
    return inputs.read_job_output(
        spark, pipeline.folder(RECOMMENDATION_LINES), RECOMMENDATION_LINES
    )


def staged_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the rating files and return line counts and totals for its four stage outputs."""
    return _execute_staged_run(spark, data_dir).summary().drop("reused")


def _run_file_job(
    spark: SparkSession,
    data_dir: str,
    job: Callable[..., None],
    reads: list[LineFormat],
    writes: LineFormat,
) -> DataFrame:
    output_path = new_scratch_path(spark, writes.name)
    job(
        spark,
        *[
            inputs.extract_text_folder(spark, data_dir, line_format)
            for line_format in reads
        ],
        output_path,
    )
    return inputs.read_job_output(spark, output_path, writes)


def histories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the rating lines into one history line per user, listing the items they rated."""
    return _run_file_job(
        spark, data_dir, file_jobs.build_histories, [RATING_LINES], HISTORY_LINES
    ).drop("items")


def cooccurrence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count item co-occurrences within the stored history lines and return the matrix lines."""
    return _run_file_job(
        spark,
        data_dir,
        file_jobs.count_cooccurrence,
        [HISTORY_LINES],
        COOCCURRENCE_LINES,
    )


def scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute score lines from the rating files and the external matrix."""
    return _run_file_job(
        spark,
        data_dir,
        file_jobs.score_ratings,
        [RATING_LINES, COOCCURRENCE_LINES],
        SCORE_LINES,
    )


def selection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recommendation lines for stored scores at or above the user's mean rating."""
    return _run_file_job(
        spark,
        data_dir,
        file_jobs.select_scores,
        [RATING_LINES, SCORE_LINES],
        RECOMMENDATION_LINES,
    )


def _run_load_job(
    spark: SparkSession, data_dir: str, job: Callable[..., DataFrame], reads: LineFormat
) -> DataFrame:
    return job(
        spark,
        inputs.extract_text_folder(spark, data_dir, reads),
        new_scratch_path(spark, reads.name),
    )


def load_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rating files into a typed table, excluding malformed lines."""
    return _run_load_job(spark, data_dir, file_jobs.load_ratings, RATING_LINES)


def load_history_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history files into a typed table of entry counts per user-item pair."""
    return _run_load_job(spark, data_dir, file_jobs.load_histories, HISTORY_LINES)


def load_cooccurrence_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the external matrix into a typed, row-normalized table."""
    return _run_load_job(spark, data_dir, file_jobs.load_matrix, COOCCURRENCE_LINES)


def load_score_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the score files into a typed table, deduplicated by user and item."""
    return _run_load_job(spark, data_dir, file_jobs.load_scores, SCORE_LINES)


def malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every line of the four text inputs that would fail in strict mode, with the rejection reason."""
    reports = [
        line_format.parse(read_table(spark, data_dir, table_name))
        .filter(F.col("reason").isNotNull())
        .select(
            F.lit(table_name).alias("dataset"), "line_id", "file_name", "line", "reason"
        )
        for line_format, table_name in inputs.LINE_TABLES.items()
    ]
    return reduce(DataFrame.unionByName, reports)


def key_ordered_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the co-occurrence matrix sorted lexicographically by `item:other` and return the numbered lines."""
    path = new_scratch_path(spark, "export")
    export_sorted_matrix(spark, table_path(data_dir, "ratings"), path)
    return read_numbered_lines(spark, path)


def key_ordered_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the histories sorted numerically by user ID and return the numbered lines."""
    path = new_scratch_path(spark, "histories")
    write_text(
        build_user_histories(rating_cells(inputs.ratings(spark, data_dir))),
        path,
        HISTORY_LINES,
        ordered=True,
    )
    return read_numbered_lines(spark, path)


def _scan_lines(
    spark: SparkSession, data_dir: str, line_format: LineFormat
) -> DataFrame:
    lines = read_lines(spark, inputs.extract_text_folder(spark, data_dir, line_format))
    return parse_and_materialize(lines.select("line"), line_format).rows


def ratings_text_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid line of the rating files into a typed row."""
    return _scan_lines(spark, data_dir, RATING_LINES)


def histories_text_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid line of the history files into a typed row, preserving item order."""
    return _scan_lines(spark, data_dir, HISTORY_LINES)


def cooccurrence_text_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid line of the matrix files into a typed row."""
    return _scan_lines(spark, data_dir, COOCCURRENCE_LINES)


def scores_text_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid line of the score files into a typed row."""
    return _scan_lines(spark, data_dir, SCORE_LINES)


def _export_and_read_lines(rows: DataFrame, line_format: LineFormat) -> DataFrame:
    path = new_scratch_path(rows.sparkSession, line_format.name)
    write_text(rows, path, line_format)
    return read_lines(rows.sparkSession, path).select("line")


def histories_text_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build user histories from the ratings table and export them as text lines."""
    return _export_and_read_lines(
        build_user_histories(rating_cells(inputs.ratings(spark, data_dir))),
        HISTORY_LINES,
    )


def cooccurrence_text_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the co-occurrence matrix from the ratings table and export it as text lines."""
    return _export_and_read_lines(
        compute_cooccurrence(inputs.cells(spark, data_dir)), COOCCURRENCE_LINES
    )


def scores_text_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scores from the ratings table and export them as text lines."""
    return _export_and_read_lines(
        inputs.recommender(spark, data_dir).scores(), SCORE_LINES
    )


def recommendations_text_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recommendations from the ratings table and export them as text lines."""
    return _export_and_read_lines(
        inputs.recommender(spark, data_dir).recommendations(), RECOMMENDATION_LINES
    )
