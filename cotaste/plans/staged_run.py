"""End-to-end recommender pipeline over text files, split into four reusable, resumable stages."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection
from functools import cache, reduce
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotaste.errors import StageError
from cotaste.functions.numbers import to_hundredths
from cotaste.operators.ratings import materialize_rating_cells, build_user_histories
from cotaste.operators.selection import select_recommendations
from cotaste.plans.file_jobs import (
    DEFAULT_OPTIONS,
    JobOptions,
    validate_and_read_inputs,
)
from cotaste.plans.recommender import Recommender
from cotaste.sources.line_formats import (
    COOCCURRENCE_LINES,
    HISTORY_LINES,
    RATING_LINES,
    RECOMMENDATION_LINES,
    SCORE_LINES,
    LineFormat,
)
from cotaste.sources.paths import validate_paths, join_path, exists, touch
from cotaste.sources.scratch import scratch_scope, materialize
from cotaste.sources.text import compute_path_fingerprint, scan_text, write_text

logger = logging.getLogger(__name__)

DEFAULT_RATINGS_PATH = "data/ratings"
DEFAULT_OUTPUT_PATH = "data/recommendations"
DEFAULT_WORK_PATH = "data/work"

# Each stage is identified by its output format.
STAGES = (HISTORY_LINES, COOCCURRENCE_LINES, SCORE_LINES, RECOMMENDATION_LINES)


class StagedRun:
    """Pipeline that builds histories, co-occurrence counts, scores and recommendations from ratings.

    The first three stages write under `work_path`, in the formats the standalone jobs read. Stages pass typed
    DataFrames downstream, so only the ratings and the last reused output are parsed, and history lines never are.
    A stage is complete once its directory has a marker derived from the input files and options, so partial output
    or output from different ratings is never reused.
    """

    def __init__(
        self,
        spark: SparkSession,
        ratings_path: str = DEFAULT_RATINGS_PATH,
        output_path: str = DEFAULT_OUTPUT_PATH,
        work_path: str = DEFAULT_WORK_PATH,
        options: JobOptions = DEFAULT_OPTIONS,
    ):
        self._spark = spark
        self._ratings_path = ratings_path
        self._output_path = output_path
        self._work_path = work_path
        self._options = options

    def folder(self, stage: LineFormat) -> str:
        """Return a stage's output directory."""
        return (
            self._output_path
            if stage is RECOMMENDATION_LINES
            else join_path(self._work_path, stage.name)
        )

    @scratch_scope()
    def run(self, *, resume: bool = False) -> list[str]:
        """Run all four stages, overwriting their output. With `resume`, start from the first incomplete stage.

        Returns the names of the reused stages. Raises `StageError` on the first stage failure.
        """
        output_paths = [
            *map(self.folder, STAGES),
            self._options.quarantine_for(self._output_path),
        ]
        validate_paths(self._spark, [self._ratings_path], [self._work_path])
        validate_paths(self._spark, [self._ratings_path], output_paths)
        marker_name = self._marker_name()
        get_model = cache(self._load_ratings)
        scores = cache(lambda: self._score(get_model()))
        reused_stages = []
        for stage in STAGES:
            marker_path = join_path(self.folder(stage), marker_name)
            resume = resume and exists(self._spark, marker_path)
            logger.info("%s stage %s", "Reusing" if resume else "Running", stage.name)
            if resume:
                reused_stages.append(stage.name)
                continue
            try:
                self.write_stage(
                    stage, self._compute(stage, get_model(), scores, reused_stages)
                )
            except Exception as error:
                raise StageError(stage.name, error) from error
            touch(self._spark, marker_path)
        return reused_stages

    def write_stage(self, stage: LineFormat, rows: DataFrame) -> None:
        """Overwrite a stage's output directory."""
        write_text(rows, self.folder(stage), stage, ordered=self._options.ordered)

    def summary(self, reused_stages: Collection[str] = ()) -> DataFrame:
        """Return (stage, reused, line_count, total), computed from the four stage outputs.

        `total` sums history lengths, co-occurrence counts or scores in hundredths, depending on the stage. It serves
        as a cheap checksum for comparing runs.
        """
        score_hundredths = to_hundredths(F.col("score")).cast("bigint")
        checksum_exprs = [
            F.array_size("items"),
            F.col("cooc"),
            score_hundredths,
            score_hundredths,
        ]
        rows = [
            self._read(stage).agg(
                F.lit(stage.name).alias("stage"),
                F.lit(stage.name in reused_stages).alias("reused"),
                F.count("*").alias("line_count"),
                F.coalesce(F.sum(checksum_expr), F.lit(0)).alias("total"),
            )
            for stage, checksum_expr in zip(STAGES, checksum_exprs)
        ]
        return reduce(DataFrame.unionByName, rows)

    def _marker_name(self) -> str:
        options = self._options
        run_key = (
            compute_path_fingerprint(self._spark, self._ratings_path),
            options.strict,
            options.ordered,
            options.bounds,
        )
        return f"_FINISHED_{sha256(repr(run_key).encode()).hexdigest()[:16]}"

    def _read(self, stage: LineFormat) -> DataFrame:
        return scan_text(self._spark, self.folder(stage), stage)

    def _load_ratings(self) -> Recommender:
        inputs = {RATING_LINES: self._ratings_path}
        [ratings] = validate_and_read_inputs(
            self._spark, inputs, self._output_path, self._options
        )
        return Recommender(materialize_rating_cells(ratings))

    def _score(self, model: Recommender) -> DataFrame:
        """Materialize the scores so the last two stages share one matrix product."""
        return materialize(
            model.judged_scores(self._options.bounds, totals=()).drop("mean_rating")
        )

    def _compute(
        self,
        stage: LineFormat,
        model: Recommender,
        scores: Callable[[], DataFrame],
        reused_stages: Collection[str],
    ) -> DataFrame:
        if stage is HISTORY_LINES:
            return build_user_histories(model.cells)
        if stage is COOCCURRENCE_LINES:
            return model.counts
        if stage is SCORE_LINES:
            if COOCCURRENCE_LINES.name in reused_stages:
                model.counts = materialize(self._read(COOCCURRENCE_LINES))
            return scores()
        if SCORE_LINES.name in reused_stages:
            return select_recommendations(self._read(SCORE_LINES), model.cells)
        return scores().filter("recommended")
