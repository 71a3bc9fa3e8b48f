"""Tests that Spark queries return the same rows as their DuckDB reference SQL."""

import pytest

from cotaste.queries import (
    files,
    files_sql,
    recommender,
)
from tests.support import assert_matches_sql


def test_malformed_lines_are_reported_with_reason(spark, data_dir, database):
    report_df = files.malformed_lines(spark, data_dir)
    assert (
        assert_matches_sql(
            report_df.drop("reason"), database, files_sql.MALFORMED_LINES_WITHOUT_REASON
        )
        > 0
    )
    assert report_df.filter("coalesce(reason, '') = ''").isEmpty()
