"""Jobs that read text directories and write text directories or typed tables.

Every job validates its paths first, quarantines malformed lines or fails on them, and fully overwrites its
output. In strict mode, a job fails before modifying any existing output.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cotaste.operators.matrix import (
    ITEM_PAIR_KEYS,
    compute_history_cooccurrence,
    prepare_external_matrix,
    with_weights,
)
from cotaste.operators.ratings import (
    count_history_items,
    rating_cells,
    build_user_histories,
)
from cotaste.operators.scoring import UNBOUNDED, IdBounds, score_items
from cotaste.operators.selection import deduplicate_scores, select_recommendations
from cotaste.sources.line_formats import (
    COOCCURRENCE_LINES,
    HISTORY_LINES,
    RATING_LINES,
    RECOMMENDATION_LINES,
    SCORE_LINES,
    LineFormat,
)
from cotaste.sources.paths import validate_paths, join_path
from cotaste.sources.scratch import scratch_scope, materialize
from cotaste.sources.tables import default_quarantine_path, overwrite_table
from cotaste.sources.text import parse_and_materialize, read_lines, write_text

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobOptions:
    """Options shared by all file jobs.

    strict: fail on any malformed line.
    quarantine_path: where to write malformed lines in non-strict mode; defaults to a path next to the output.
    ordered: sort text output by its key.
    bounds: the id ranges to score.
    """

    strict: bool = False
    quarantine_path: str | None = None
    ordered: bool = False
    bounds: IdBounds = UNBOUNDED

    def quarantine_for(self, output_path: str) -> str:
        """Return the quarantine directory for the given output path."""
        return self.quarantine_path or default_quarantine_path(output_path)


DEFAULT_OPTIONS = JobOptions()


def validate_and_read_inputs(
    spark: SparkSession,
    inputs: Mapping[LineFormat, str],
    output_path: str,
    options: JobOptions,
) -> list[DataFrame]:
    """Validate the job's paths and return the valid rows of each input.

    Malformed lines are quarantined, or fail the job in strict mode.
    """
    quarantine_path = options.quarantine_for(output_path)
    validate_paths(spark, list(inputs.values()), [output_path, quarantine_path])
    valid_dfs = []
    for line_format, path in inputs.items():
        parsed = parse_and_materialize(read_lines(spark, path), line_format)
        if options.strict:
            parsed.require_all_well_formed()
        if parsed.rejected_count:
            logger.warning(
                "%d malformed lines of %s go to %s",
                parsed.rejected_count,
                path,
                quarantine_path,
            )
        overwrite_table(parsed.rejected, join_path(quarantine_path, line_format.name))
        valid_dfs.append(parsed.rows)
    return valid_dfs


@scratch_scope()
def build_histories(
    spark: SparkSession,
    ratings_path: str,
    output_path: str,
    options: JobOptions = DEFAULT_OPTIONS,
) -> None:
    """Group rating lines into one line per user that lists the items they rated."""
    [ratings] = validate_and_read_inputs(
        spark, {RATING_LINES: ratings_path}, output_path, options
    )
    write_text(
        build_user_histories(rating_cells(ratings)),
        output_path,
        HISTORY_LINES,
        ordered=options.ordered,
    )


@scratch_scope()
def count_cooccurrence(
    spark: SparkSession,
    histories_path: str,
    output_path: str,
    options: JobOptions = DEFAULT_OPTIONS,
) -> None:
    """Count how often each pair of items co-occurs in a history line."""
    [histories] = validate_and_read_inputs(
        spark, {HISTORY_LINES: histories_path}, output_path, options
    )
    write_text(
        compute_history_cooccurrence(histories),
        output_path,
        COOCCURRENCE_LINES,
        ordered=options.ordered,
    )


@scratch_scope()
def score_ratings(
    spark: SparkSession,
    ratings_path: str,
    matrix_path: str,
    output_path: str,
    options: JobOptions = DEFAULT_OPTIONS,
) -> None:
    """Score items using a stored co-occurrence matrix, which may have been built from different ratings."""
    inputs = {RATING_LINES: ratings_path, COOCCURRENCE_LINES: matrix_path}
    ratings, matrix_entries = validate_and_read_inputs(
        spark, inputs, output_path, options
    )
    scores = score_items(
        materialize(rating_cells(ratings)),
        prepare_external_matrix(matrix_entries),
        options.bounds,
    )
    write_text(scores, output_path, SCORE_LINES, ordered=options.ordered)


@scratch_scope()
def select_scores(
    spark: SparkSession,
    ratings_path: str,
    scores_path: str,
    output_path: str,
    options: JobOptions = DEFAULT_OPTIONS,
) -> None:
    """Select the stored scores that are at least the user's mean rating."""
    inputs = {RATING_LINES: ratings_path, SCORE_LINES: scores_path}
    ratings, scores = validate_and_read_inputs(spark, inputs, output_path, options)
    recommendations = select_recommendations(scores, rating_cells(ratings))
    write_text(
        recommendations, output_path, RECOMMENDATION_LINES, ordered=options.ordered
    )


@scratch_scope()
def load_ratings(
    spark: SparkSession,
    ratings_path: str,
    table_path: str,
    options: JobOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Load rating lines into a table of (file_name, user_id, item_id, rating)."""
    [ratings] = validate_and_read_inputs(
        spark, {RATING_LINES: ratings_path}, table_path, options
    )
    return overwrite_table(ratings, table_path)


@scratch_scope()
def load_histories(
    spark: SparkSession,
    histories_path: str,
    table_path: str,
    options: JobOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Load history lines into a table of (user_id, item_id, entries)."""
    [histories] = validate_and_read_inputs(
        spark, {HISTORY_LINES: histories_path}, table_path, options
    )
    return overwrite_table(
        count_history_items(histories).withColumnRenamed("copies", "entries"),
        table_path,
    )


@scratch_scope()
def load_matrix(
    spark: SparkSession,
    matrix_path: str,
    table_path: str,
    options: JobOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Load matrix lines into a table of (item_id, other_item_id, cooc, row_total, weight)."""
    [matrix_entries] = validate_and_read_inputs(
        spark, {COOCCURRENCE_LINES: matrix_path}, table_path, options
    )
    matrix = prepare_external_matrix(matrix_entries, total_type="bigint").select(
        *ITEM_PAIR_KEYS, "cooc", "row_total"
    )
    return overwrite_table(with_weights(matrix), table_path)


@scratch_scope()
def load_scores(
    spark: SparkSession,
    scores_path: str,
    table_path: str,
    options: JobOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Load score lines into a table of (user_id, item_id, score, copies)."""
    [scores] = validate_and_read_inputs(
        spark, {SCORE_LINES: scores_path}, table_path, options
    )
    return overwrite_table(deduplicate_scores(scores), table_path)
