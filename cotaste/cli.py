"""Command-line interface: `python -m cotaste COMMAND ...`."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import SparkSession

from cotaste.errors import CotasteError
from cotaste.operators.scoring import IdBounds
from cotaste.plans import file_jobs, staged_run, table_jobs
from cotaste.plans.file_jobs import JobOptions
from cotaste.queries.catalogue import discover_queries
from cotaste.session import build_session
from cotaste.sources.paths import validate_paths
from cotaste.sources.tables import overwrite_table
from cotaste.streaming.ingest import RatingIngest, RatingDeduplicator
from cotaste.streaming.job import table_stream, text_stream
from cotaste.streaming.recommender import LiveMatrix, LiveRecommendations, UserProfiles
from cotaste.streaming.trending import TrendingItems

logger = logging.getLogger("cotaste")

_CommandFactory = Callable[[str, str, Callable[..., None]], argparse.ArgumentParser]

# Command name -> (job function, path argument names).
_FILE_JOBS = {
    "histories": (file_jobs.build_histories, ["ratings", "output"]),
    "cooccurrence": (file_jobs.count_cooccurrence, ["histories", "output"]),
    "score": (file_jobs.score_ratings, ["ratings", "matrix", "output"]),
    "select": (file_jobs.select_scores, ["ratings", "scores", "output"]),
    "load-ratings": (file_jobs.load_ratings, ["ratings", "output"]),
    "load-histories": (file_jobs.load_histories, ["histories", "output"]),
    "load-matrix": (file_jobs.load_matrix, ["matrix", "output"]),
    "load-scores": (file_jobs.load_scores, ["scores", "output"]),
}

# Stream name -> (job class, streaming source reader).
_STREAM_JOBS = {
    "ingest": (RatingIngest, text_stream),
    "distinct": (RatingDeduplicator, table_stream),
    "profiles": (UserProfiles, table_stream),
    "matrix": (LiveMatrix, table_stream),
    "recommendations": (LiveRecommendations, table_stream),
    "trending": (TrendingItems, table_stream),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logger.setLevel(logging.INFO)
    try:
        arguments.handler(spark or build_session(), arguments)
    except CotasteError as error:
        logger.error("%s", error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "cotaste", description="Recommend items by co-occurrence."
    )
    parser.set_defaults(user_id_bound=None, item_id_bound=None, ordered=False)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, summary: str, handler: Callable[..., None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(handler=handler)
        return subparser

    for register_commands in (
        _add_text_commands,
        _add_table_commands,
        _add_stream_command,
        _add_query_command,
    ):
        register_commands(add_command)
    return parser


def _add_text_commands(command: _CommandFactory) -> None:
    run_parser = command(
        "run",
        "Turn rating lines into recommendation lines, keeping every stage.",
        _run_stages,
    )
    run_parser.add_argument(
        "ratings",
        nargs="?",
        default=staged_run.DEFAULT_RATINGS_PATH,
        help="default: %(default)s",
    )
    run_parser.add_argument(
        "output",
        nargs="?",
        default=staged_run.DEFAULT_OUTPUT_PATH,
        help="default: %(default)s",
    )
    run_parser.add_argument(
        "work",
        nargs="?",
        default=staged_run.DEFAULT_WORK_PATH,
        help="default: %(default)s",
    )
    run_parser.add_argument(
        "--resume",
        action="store_true",
        help="reuse the stages that an earlier run finished",
    )
    _add_text_options(run_parser, writes_text=True)
    _add_id_bound_options(run_parser)

    for name, (job, paths) in _FILE_JOBS.items():
        job_parser = command(name, job.__doc__, partial(_run_file_job, job, paths))
        for path in paths:
            job_parser.add_argument(path)
        _add_text_options(job_parser, writes_text=not name.startswith("load-"))
        if job is file_jobs.score_ratings:
            _add_id_bound_options(job_parser)


def _add_table_commands(command: _CommandFactory) -> None:
    recommend_parser = command(
        "recommend",
        "Turn a Parquet table of ratings into one of recommendations.",
        _run_recommend,
    )
    export_parser = command(
        "export-matrix",
        "Write the matrix of a Parquet table of ratings as sorted text.",
        _run_export,
    )
    for subparser in (recommend_parser, export_parser):
        subparser.add_argument("ratings")
        subparser.add_argument("output")
    _add_quarantine_option(recommend_parser)
    _add_id_bound_options(recommend_parser)


def _add_stream_command(command: _CommandFactory) -> None:
    stream_parser = command(
        "stream",
        "Keep tables current from a folder into which rating files arrive.",
        _run_stream,
    )
    stream_parser.add_argument(
        "job", choices=_STREAM_JOBS, help="ingest reads text files, the others Parquet"
    )
    stream_parser.add_argument("inbox")
    stream_parser.add_argument(
        "state", help="folder for the job's tables and checkpoint"
    )
    stream_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="such as '5 minutes'; default: catch up and stop",
    )


def _add_query_command(command: _CommandFactory) -> None:
    query_parser = command(
        "query",
        "Run a query on a data folder and write its result as Parquet.",
        _run_query,
    )
    subparsers = query_parser.add_subparsers(required=True, metavar="NAME")
    for name, query_fn in discover_queries().items():
        subparser = subparsers.add_parser(
            name, help=query_fn.__doc__, description=query_fn.__doc__
        )
        subparser.set_defaults(query=query_fn, state=None)
        subparser.add_argument("data_dir")
        subparser.add_argument("output")
        if "state_path" in inspect.signature(query_fn).parameters:
            subparser.add_argument(
                "--state",
                metavar="PATH",
                help="keep the model or tables here, for later runs",
            )


def _add_quarantine_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--quarantine",
        metavar="PATH",
        help="for rejected input; default: OUTPUT_quarantine",
    )


def _add_text_options(parser: argparse.ArgumentParser, *, writes_text: bool) -> None:
    _add_quarantine_option(parser)
    parser.add_argument(
        "--strict", action="store_true", help="fail on any malformed line"
    )
    if writes_text:
        parser.add_argument(
            "--ordered", action="store_true", help="sort the output by its key"
        )


def _add_id_bound_options(parser: argparse.ArgumentParser) -> None:
    for entity in ("user", "item"):
        parser.add_argument(
            f"--{entity}-id-bound",
            type=int,
            metavar="N",
            help=f"score only {entity}s 0 to N - 1",
        )


def _get_id_bounds(arguments: argparse.Namespace) -> IdBounds:
    return IdBounds(arguments.user_id_bound, arguments.item_id_bound)


def _options(arguments: argparse.Namespace) -> JobOptions:
    return JobOptions(
        arguments.strict,
        arguments.quarantine,
        arguments.ordered,
        _get_id_bounds(arguments),
    )


def _run_stages(spark: SparkSession, arguments: argparse.Namespace) -> None:
    pipeline = staged_run.StagedRun(
        spark, arguments.ratings, arguments.output, arguments.work, _options(arguments)
    )
    pipeline.run(resume=arguments.resume)


def _run_file_job(
    job: Callable, paths: list[str], spark: SparkSession, arguments: argparse.Namespace
) -> None:
    job(spark, *[getattr(arguments, path) for path in paths], _options(arguments))


def _run_recommend(spark: SparkSession, arguments: argparse.Namespace) -> None:
    table_jobs.recommend_table(
        spark,
        arguments.ratings,
        arguments.output,
        quarantine_path=arguments.quarantine,
        bounds=_get_id_bounds(arguments),
    )


def _run_export(spark: SparkSession, arguments: argparse.Namespace) -> None:
    table_jobs.export_sorted_matrix(spark, arguments.ratings, arguments.output)


def _run_stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job, read_stream = _STREAM_JOBS[arguments.job]
    validate_paths(spark, [arguments.inbox], [arguments.state])
    job(spark, arguments.state).start(
        read_stream(spark, arguments.inbox), every=arguments.every
    ).awaitTermination()


def _run_query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    state_kwargs = {"state_path": arguments.state} if arguments.state else {}
    validate_paths(
        spark, [arguments.data_dir], [arguments.output, *state_kwargs.values()]
    )
    overwrite_table(
        arguments.query(spark, arguments.data_dir, **state_kwargs), arguments.output
    )
