"""Tests for parsing and serializing the text formats. All malformed lines are synthetic."""

import random

import duckdb
import pytest

from cotaste.queries import common_sql
from cotaste.queries.inputs import LINE_TABLES
from cotaste.sources.line_formats import (
    COOCCURRENCE_LINES,
    HISTORY_LINES,
    RATING_LINES,
    RECOMMENDATION_LINES,
    SCORE_LINES,
)
from cotaste.sources.text import read_lines, scan_text, restore_text_files, write_text
from tests.support import (
    LINES_SCHEMA,
    MATRIX_SCHEMA,
    RATINGS_SCHEMA,
    SCORES_SCHEMA,
    create_arrow_table,
    assert_matches_sql,
    create_df,
    read_output_lines,
    collect_sorted,
    write_files,
)

# Maps each input line to its expected parsed values, or None if it is malformed.
CASES = {
    RATING_LINES: {
        "1,2,3.0": (1, 2, 3.0),
        " \t1 ,\x00 2\r,\x1f3.0 \r": (1, 2, 3.0),
        "+01,-002,+4.50,surplus,★": (1, -2, 4.5),
        "1,2,.5": (1, 2, 0.5),
        "1,2,5.": (1, 2, 5.0),
        "1,2,4.5E+00": (1, 2, 4.5),
        "1,2,1e-999": (1, 2, 0.0),
        f"{2**63 - 1},{-(2**63)},0": (2**63 - 1, -(2**63), 0.0),
        "0" * 40 + "7,2,3": (7, 2, 3.0),
        **dict.fromkeys(
            [
                "",
                "  ",
                "user,item,rating",
                "1,2",
                "1,2,",
                ",2,3",
                "1;2;3",
                '"1","2","3"',
            ]
        ),
        **dict.fromkeys(
            [
                f"{2**63},2,3",
                "12.0,2,3",
                "1 1,2,3",
                "\xa01,2,3",
                "\x7f1,2,3",
                "١,2,3",
                "+,2,3",
            ]
        ),
        **dict.fromkeys(
            [
                "1,2,NaN",
                "1,2,Infinity",
                "1,2,1e999",
                "1,2,4d",
                "1,2,0x1p2",
                "1,2,.",
                "1,2,3\u2028",
            ]
        ),
    },
    HISTORY_LINES: {
        "1\t7,7,9": (1, [7, 7, 9]),
        "\t 1 \t 09 , -7,, ,\tsurplus\r": (1, [9, -7]),
        "1\t" + "5," * 100_000: (1, [5] * 100_000),
        **dict.fromkeys(
            [
                "1\t",
                "1\t,",
                "1\t,7",
                "1\t7,,9",
                "1\t7,x",
                "1 7",
                "\t7",
                "1\t\t7",
                f"1\t7,{2**63}",
            ]
        ),
    },
    COOCCURRENCE_LINES: {
        "1:2\t3": (1, 2, 3),
        " 1 : 2 :9\t -3000000000 \tedited": (1, 2, -3_000_000_000),
        **dict.fromkeys(
            ["1:2", "1\t3", "1:\t3", "1:2\t3.5", "1:2 3", "1\t2:3", "1:2\t\t3"]
        ),
    },
    SCORE_LINES: {
        "1:2\t.50": (1, 2, 0.5),
        "1:2\t-.125\ttrial": (1, 2, -0.125),
        **dict.fromkeys(
            [
                "1:2\t3,50",
                "1:2\t∞",
                ":2\t1",
                "1\t2:3.5",
                " " * 500_000,
                "1:2\t" + "3" * 500_000 + "x",
            ]
        ),
    },
    RECOMMENDATION_LINES: {"1\t2:5.0E-4": (1, 2, 0.0005), "1:2\t3.5": None},
}


@pytest.mark.parametrize("line_format", CASES, ids=lambda line_format: line_format.name)
def test_parses_valid_lines_and_flags_malformed_lines(spark, line_format):
    parsed_df = line_format.parse(
        create_df(spark, [(line,) for line in CASES[line_format]], "line string")
    )
    actual = {
        line: None if reason else tuple(values)
        for line, *values, reason in parsed_df.collect()
    }
    assert actual == CASES[line_format]


@pytest.mark.parametrize(
    ("line_format", "example", "sql", "parsed_table"),
    [
        (RATING_LINES, "12,-3,4.5", common_sql.RATING_LINES_CTE, "parsed_ratings"),
        (HISTORY_LINES, "12\t3,45,6", common_sql.HISTORY_LINES_CTE, "parsed_histories"),
        (
            COOCCURRENCE_LINES,
            "12:3\t45",
            common_sql.COOCCURRENCE_LINES_CTE,
            "parsed_matrix",
        ),
        (SCORE_LINES, "12:3\t4.50", common_sql.SCORE_LINES_CTE, "parsed_scores"),
    ],
    ids=["ratings", "histories", "cooccurrence", "scores"],
)
def test_regex_parser_matches_sql_parser_on_fuzzed_lines(
    spark, line_format, example, sql, parsed_table
):
    rng = random.Random(0)

    def generate_fuzzed_line():
        characters = list(example)
        for _ in range(rng.randint(1, 4)):
            start = rng.randint(0, len(characters))
            characters[start : start + rng.randint(0, 1)] = rng.choice(
                [*" \t\r\x00,:.+-e07|$\u2028", "", "9" * 19]
            )
        return "".join(characters)

    lines = create_arrow_table(
        [(index, "", generate_fuzzed_line()) for index in range(10_000)], LINES_SCHEMA
    )
    connection = duckdb.connect().register(LINE_TABLES[line_format], lines)
    select_sql = f"SELECT line_id, {', '.join(line_format.columns)} FROM {parsed_table} WHERE well_formed"
    parsed_df = line_format.parse(spark.createDataFrame(lines)).filter("reason IS NULL")
    valid_df = parsed_df.select("line_id", *line_format.columns)
    assert (
        assert_matches_sql(
            valid_df, connection, common_sql.build_query(sql, select_sql)
        )
        > 1_000
    )


@pytest.mark.parametrize(
    ("line_format", "schema", "lines"),
    [
        (
            RATING_LINES,
            RATINGS_SCHEMA,
            {(-1, 2, 3.0): "-1,2,3.0", (1, 2, 0.125): "1,2,0.125"},
        ),
        (
            HISTORY_LINES,
            "user_id long, items array<long>",
            {(2, (3, 3)): "2\t3,3", (10, (-1,)): "10\t-1"},
        ),
        (
            COOCCURRENCE_LINES,
            MATRIX_SCHEMA,
            {
                (-1, 1, 2): "-1:1\t2",
                (10, 1, 2): "10:1\t2",
                (1, 1, 9): "1:1\t9",
                (1, 10, 2): "1:10\t2",
            },
        ),
        (
            SCORE_LINES,
            SCORES_SCHEMA,
            {
                (9, 10, 0.0): "9:10\t.00",
                (5, 1, 0.5): "5:1\t.50",
                (1, 2, 12345678.3): "1:2\t12345678.30",
            },
        ),
        (
            RECOMMENDATION_LINES,
            SCORES_SCHEMA,
            {
                (2, 1, 4.0): "2\t1:4.0",
                (2, 3, 0.0005): "2\t3:5.0E-4",
                (10, 1, 1e7): "10\t1:1.0E7",
            },
        ),
    ],
    ids=lambda value: getattr(value, "name", ""),
)
def test_lines_are_written_in_key_order_and_round_trip(
    spark, tmp_path, line_format, schema, lines
):
    df = create_df(spark, reversed(lines), schema)
    write_text(df, str(tmp_path / "out"), line_format, ordered=True)
    assert read_output_lines(tmp_path / "out") == list(lines.values())
    assert collect_sorted(
        scan_text(spark, str(tmp_path / "out"), line_format)
    ) == collect_sorted(df)


def test_read_lines_handles_line_endings_and_special_file_names(spark, tmp_path):
    input_dir = write_files(
        tmp_path, **{"a b+%": "x\r\n\ny", "empty": "", "plain": "z\n"}
    )
    expected = [
        ("a b+%.txt", ""),
        ("a b+%.txt", "x\r"),
        ("a b+%.txt", "y"),
        ("plain.txt", "z"),
    ]
    assert collect_sorted(read_lines(spark, input_dir)) == expected


def test_restored_text_files_round_trip(spark, tmp_path):
    archive_df = create_df(
        spark,
        [("007", " a\r"), ("_x", ""), ("_x", "b"), ("a/b:c", "c")],
        "file_name string, line string",
    )
    restore_text_files(archive_df, str(tmp_path / "out"))
    assert collect_sorted(read_lines(spark, str(tmp_path / "out"))) == collect_sorted(
        archive_df
    )


def test_lazy_scan_fails_on_malformed_line(spark, tmp_path):
    with pytest.raises(Exception, match="malformed ratings line in part.txt: 1,2"):
        scan_text(
            spark, write_files(tmp_path, part="1,2,3\n1,2\n"), RATING_LINES
        ).collect()


def test_write_text_rejects_null_fields(spark, tmp_path):
    scores_df = spark.range(1).selectExpr(
        "id AS user_id", "nullif(id, 0) AS item_id", "1d AS score"
    )
    with pytest.raises(Exception, match="null field"):
        write_text(scores_df, str(tmp_path), SCORE_LINES)


def test_score_formatting_fast_path_matches_format_number(spark):
    edge_cases = [
        0.0,
        -0.0,
        -0.5,
        0.004,
        0.005,
        0.995,
        1.015,
        2.675,
        999_999_999.99,
        1e9,
        1e300,
        1.7e308,
        None,
    ]
    rounded_df = spark.range(20_000).selectExpr(
        "explode(array(id / 100, id * 4999999 / 100)) AS score"
    )
    scores_df = rounded_df.unionByName(
        create_df(spark, [(score,) for score in edge_cases], "score double")
    )
    lines_df = scores_df.selectExpr("1 AS user_id", "2 AS item_id", "score").selectExpr(
        f"{SCORE_LINES.line_sql} AS line",
        "concat('1:2\\t', format_number(score, '#.00')) AS expected",
    )
    assert collect_sorted(lines_df.filter("line IS DISTINCT FROM expected")) == []
    fast_path_sql = SCORE_LINES.line_sql.replace("format_number(score, '#.00')", "NULL")
    assert (
        create_df(spark, [(1, 2, 3.07)], SCORES_SCHEMA)
        .selectExpr(fast_path_sql)
        .first()[0]
        == "1:2\t3.07"
    )
