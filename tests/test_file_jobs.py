"""Tests for file-based jobs: outputs, quarantine, path validation, reruns and the CLI."""

from pathlib import Path

import pytest

from cotaste import JobOptions, StagedRun
from cotaste.cli import main
from cotaste.errors import MalformedInputError, PathError, StageError
from cotaste.operators.product import SparseProduct
from cotaste.plans import file_jobs, staged_run
from cotaste.plans.table_jobs import (
    export_sorted_matrix,
    read_numbered_lines,
    recommend_table,
)
from cotaste.sources.line_formats import (
    COOCCURRENCE_LINES,
    HISTORY_LINES,
    RATING_LINES,
    SCORE_LINES,
)
from tests import brute_force
from tests.support import (
    INVALID_RATINGS,
    generate_edge_case_ratings,
    create_df,
    read_output_lines,
    format_rating_lines,
    collect_sorted,
    session_conf,
    write_files,
)

RATING_ROWS = generate_edge_case_ratings(5)


class FailingScoreWriteJob(StagedRun):
    def write_stage(self, stage, df):
        if stage is SCORE_LINES:
            super().write_stage(stage, df.limit(3))
            raise OSError("disk full")
        super().write_stage(stage, df)


def expected_lines(rows):
    recommendations = brute_force.to_sorted_rows(brute_force.recommendations(rows))
    return sorted(f"{user}\t{item}:{score}" for user, item, score in recommendations)


def get_file_mtimes(*directories):
    return {
        path: path.stat().st_mtime_ns
        for directory in directories
        for path in Path(directory).iterdir()
    }


@pytest.fixture
def paths(tmp_path):
    ratings_dir = write_files(
        tmp_path / "ratings",
        first=format_rating_lines(RATING_ROWS[:60]),
        second=format_rating_lines(RATING_ROWS[60:]),
    )
    return ratings_dir, str(tmp_path / "out"), str(tmp_path / "work")


def test_standalone_jobs_match_pipeline_stage_outputs(spark, tmp_path, paths):
    ratings_dir, output_dir, work_dir = paths
    assert main(["run", *paths], spark) == 0
    assert sorted(read_output_lines(output_dir)) == expected_lines(RATING_ROWS)
    commands = {
        f"{work_dir}/histories": ["histories", ratings_dir],
        f"{work_dir}/cooccurrence": ["cooccurrence", f"{work_dir}/histories"],
        f"{work_dir}/scores": ["score", ratings_dir, f"{work_dir}/cooccurrence"],
        output_dir: ["select", ratings_dir, f"{work_dir}/scores"],
    }
    for stage_dir, command in commands.items():
        assert main([*command, str(tmp_path / "single")], spark) == 0
        assert sorted(read_output_lines(tmp_path / "single")) == sorted(
            read_output_lines(stage_dir)
        )


def test_resume_after_failure_skips_completed_stages(spark, paths):
    ratings_dir, output_dir, work_dir = paths
    with pytest.raises(StageError, match="stage 'scores' failed: disk full"):
        FailingScoreWriteJob(spark, *paths).run()
    assert not Path(output_dir).exists()
    original_mtimes = get_file_mtimes(
        f"{work_dir}/histories", f"{work_dir}/cooccurrence"
    )

    assert StagedRun(spark, *paths).run(resume=True) == ["histories", "cooccurrence"]
    assert (
        get_file_mtimes(f"{work_dir}/histories", f"{work_dir}/cooccurrence")
        == original_mtimes
    )
    assert len(read_output_lines(f"{work_dir}/scores")) == len(
        brute_force.scores(RATING_ROWS)
    )
    assert sorted(read_output_lines(output_dir)) == expected_lines(RATING_ROWS)

    write_files(Path(ratings_dir), first="", second="1,1,3.0")
    assert StagedRun(spark, *paths).run(resume=True) == []
    stage_dirs = [
        f"{work_dir}/histories",
        f"{work_dir}/cooccurrence",
        f"{work_dir}/scores",
        output_dir,
    ]
    assert [read_output_lines(stage_dir) for stage_dir in stage_dirs] == [
        ["1\t1"],
        ["1:1\t1"],
        ["1:1\t3.00"],
        ["1\t1:3.0"],
    ]


def test_malformed_lines_are_quarantined_or_fail_in_strict_mode(spark, tmp_path):
    # The header and the truncated line are synthetic malformed input.
    ratings_dir = write_files(
        tmp_path / "ratings", part="user,item,rating\r\n1,2,3\r\n1,2\r\n1,2,3"
    )
    ratings_df = file_jobs.load_ratings(spark, ratings_dir, str(tmp_path / "out"))
    quarantine_df = spark.read.parquet(str(tmp_path / "out_quarantine" / "ratings"))
    assert collect_sorted(quarantine_df.select("line")) == [
        ("1,2\r",),
        ("user,item,rating\r",),
    ]
    with pytest.raises(MalformedInputError, match="2 malformed lines"):
        file_jobs.load_ratings(
            spark, ratings_dir, str(tmp_path / "out"), JobOptions(strict=True)
        )
    assert (
        main(
            [
                "run",
                ratings_dir,
                str(tmp_path / "out"),
                str(tmp_path / "work"),
                "--strict",
            ],
            spark,
        )
        == 1
    )
    assert collect_sorted(ratings_df) == [("part.txt", 1, 2, 3.0)] * 2


@pytest.mark.parametrize(
    "spelling",
    ["{}/ratings", "{}", "file://{}/x/../ratings/", "{}/link", "{}/ratings/inside"],
)
def test_rejects_output_paths_overlapping_input(spark, tmp_path, paths, spelling):
    ratings_dir, output_dir, work_dir = paths
    (tmp_path / "link").symlink_to(ratings_dir)
    overlapping_path = spelling.format(tmp_path)
    jobs = [
        StagedRun(spark, ratings_dir, overlapping_path, work_dir).run,
        StagedRun(spark, ratings_dir, output_dir, overlapping_path).run,
        lambda: file_jobs.build_histories(spark, f"{tmp_path}/rat*", overlapping_path),
        lambda: file_jobs.load_ratings(
            spark, ratings_dir, output_dir, JobOptions(quarantine_path=overlapping_path)
        ),
        lambda: recommend_table(spark, ratings_dir, overlapping_path),
    ]
    for job in jobs:
        with pytest.raises(PathError, match="overlaps"):
            job()
    assert len(read_output_lines(ratings_dir)) == len(RATING_ROWS)


def test_rejects_missing_paths(spark, tmp_path):
    with pytest.raises(PathError, match="does not exist"):
        file_jobs.build_histories(
            spark, str(tmp_path / "absent"), str(tmp_path / "out")
        )
    with pytest.raises(PathError, match="needs a path"):
        file_jobs.count_cooccurrence(spark, str(tmp_path), "")
    with pytest.raises(SystemExit):
        main(["histories", str(tmp_path)], spark)


def test_table_job_quarantines_invalid_rows_and_overwrites_output(spark, tmp_path):
    ratings_dir = str(tmp_path / "ratings")
    output_dir = str(tmp_path / "out")
    create_df(spark, RATING_ROWS + INVALID_RATINGS).write.parquet(ratings_dir)
    spark.range(3).write.parquet(output_dir)
    assert (
        main(["recommend", ratings_dir, output_dir, "--user-id-bound", "110"], spark)
        == 0
    )
    expected = [
        row
        for row in brute_force.to_sorted_rows(brute_force.recommendations(RATING_ROWS))
        if 0 <= row[0] < 110
    ]
    assert collect_sorted(spark.read.parquet(output_dir)) == expected
    assert spark.read.parquet(f"{output_dir}_quarantine").count() == len(
        INVALID_RATINGS
    )


def test_export_is_sorted_across_files_and_splits(spark, tmp_path):
    ratings_dir = str(tmp_path / "ratings")
    output_dir = tmp_path / "out"
    create_df(spark, RATING_ROWS).write.parquet(ratings_dir)
    counts = {
        f"{item}:{other}": count
        for (item, other), count in brute_force.cooccurrence(RATING_ROWS).items()
    }
    expected = [f"{key}\t{counts[key]}" for key in sorted(counts)]
    small_partitions_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.maxPartitionBytes": "150",
    }
    with session_conf(spark, small_partitions_conf):
        export_sorted_matrix(spark, ratings_dir, str(output_dir))
        assert collect_sorted(read_numbered_lines(spark, str(output_dir))) == list(
            enumerate(expected, 1)
        )
    assert len(list(output_dir.glob("part-*"))) > 1
    assert read_output_lines(output_dir) == expected


def test_cli_runs_query(spark, tmp_path):
    create_df(spark, [(1, 2, 3.0), (1, 2, 4.0)]).write.parquet(
        str(tmp_path / "data" / "ratings.parquet")
    )
    assert (
        main(
            ["query", "unique_cells", str(tmp_path / "data"), str(tmp_path / "out")],
            spark,
        )
        == 0
    )
    assert collect_sorted(spark.read.parquet(str(tmp_path / "out"))) == [(1, 2, 4.0, 2)]


@pytest.mark.parametrize(
    "folders", [["", "file_name=big"], ["", "day2"], ["d1", "d2/deeper", "day=3"]]
)
def test_all_lines_are_returned_or_quarantined_for_any_directory_layout(
    spark, tmp_path, folders
):
    # Each file includes one deliberately malformed line, "broken".
    valid_lines = {
        RATING_LINES: "1,2,3",
        HISTORY_LINES: "1\t2,3",
        COOCCURRENCE_LINES: "1:2\t3",
        SCORE_LINES: "1:2\t.50",
    }
    input_paths = {
        line_format: str(tmp_path / line_format.name) for line_format in valid_lines
    }
    for line_format, line in valid_lines.items():
        for folder in folders:
            write_files(
                Path(input_paths[line_format], folder), part=f"{line}\nbroken\n"
            )
    valid_dfs = file_jobs.validate_and_read_inputs(
        spark, input_paths, str(tmp_path / "out"), JobOptions()
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "out_quarantine" / "*"))
    assert [df.count() for df in valid_dfs] == [len(folders)] * len(valid_lines)
    assert quarantine_df.count() == len(folders) * len(valid_lines)


def test_detects_nested_file_changes_and_full_run_parses_only_ratings(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr(staged_run, "scan_text")
    pipeline = StagedRun(
        spark, str(tmp_path / "ratings"), str(tmp_path / "out"), str(tmp_path / "work")
    )
    for line, expected in [("1,1,3", "1\t1:3.0"), ("1,1,4.5", "1\t1:4.5")]:
        write_files(tmp_path / "ratings" / "monday" / "night", part=line)
        assert pipeline.run(resume=True) == []
        assert read_output_lines(tmp_path / "out") == [expected]


def test_pipeline_computes_matrix_product_once(spark, paths, monkeypatch):
    products = []
    original_aggregate = SparseProduct.aggregate

    def aggregate_spy(product, *args, **kwargs):
        products.append(product)
        return original_aggregate(product, *args, **kwargs)

    monkeypatch.setattr(SparseProduct, "aggregate", aggregate_spy)
    StagedRun(spark, *paths).run()
    assert sorted(read_output_lines(paths[1])) == expected_lines(RATING_ROWS)
    assert len(products) == 1
