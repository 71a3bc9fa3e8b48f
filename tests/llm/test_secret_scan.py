"""Tests for the random forest on held-out findings and for secret redaction. All credentials are fake."""

import random

import pytest
from pyspark.sql import functions as F

from cotaste.llm.forest import RandomForest
from cotaste.llm.secret_scan import (
    REDACTION_PLACEHOLDER,
    features,
    list_findings,
    redact_secrets,
    train,
)
from cotaste.llm.starter_findings import generate_synthetic_findings
from tests.llm.support import (
    assert_no_python_udfs,
    generate_random_text,
    with_conflicting_columns,
)
from tests.support import create_df, get_query_plan, collect_sorted

FILES_SCHEMA = "doc_id bigint, text string, source string"
SECRETS = [
    ("é then ", "AKIA" + "Q7ZM4RX2TB6KWN3C", " again"),
    ("login password=", "5e0c91b7a43fd28c6b", ""),
    ('TOKEN = "', "7C1E05B9A4D2F6380E9B7A1C54D3F2086BE4A917", '"!!'),
    ("mysql://root:", "Zr8kLq2vXw9T", "@10.0.0.1/shop"),
]
FALSE_POSITIVES = [
    "fixed in commit 7c1e05b9a4d2f6380e9b7a1c54d3f2086be4a917 yesterday",
    "paid with 4041000074608795 today",
    'api_key = "YOUR_API_KEY_HERE"',
    "token = default_request_token",
    "request_id=3f2c9a1e-77b0-4c5d-9e21-0a6b8d4f1c33",
    "Warning: understanding this takes time",
]


@pytest.fixture(scope="module")
def forest(spark):
    return train(generate_synthetic_findings(spark))


def test_forest_learns_feature_interaction_and_is_partition_independent(spark):
    rng = random.Random(0)
    points = [[rng.randrange(10) for _ in range(4)] for _ in range(1_200)]
    examples = [(point, (point[0] > 3) != (point[1] > 6)) for point in points]
    schema = "features array<int>, label boolean"
    train_df = create_df(spark, examples[:900], schema)
    holdout_df = create_df(spark, examples[900:], schema)
    models = [
        RandomForest.fit(df, trees=9, depth=4, feature_share=0.7)
        for df in (train_df, train_df.repartition(5))
    ]
    is_correct = (models[0].probability(F.col("features")) >= 0.5) == F.col("label")
    assert (
        models[0] == models[1] and holdout_df.filter(is_correct).count() >= 0.97 * 300
    )


def test_classifies_held_out_findings(spark, forest):
    score = forest.probability(
        features(F.struct("path", "before", "candidate", "after"))
    )
    findings_df = generate_synthetic_findings(spark, per_kind=40, seed=1).withColumn(
        "flagged", (score >= 0.5).cast("int")
    )
    flag_rates = dict(
        collect_sorted(findings_df.groupBy("secret").agg(F.avg("flagged")))
    )
    assert flag_rates[True] >= 0.95 and flag_rates[False] <= 0.06, flag_rates


def test_redacts_secrets_and_preserves_false_positives(spark, forest):
    long_text = generate_random_text(random.Random(1), 50_000)
    cases = [
        ("".join(parts), f"{parts[0]}{REDACTION_PLACEHOLDER}{parts[2]}", 1)
        for parts in SECRETS
    ]
    cases += [(text, text, 0) for text in [*FALSE_POSITIVES, None, "", "a" * 200_000]]
    cases += [
        (
            f"{cases[0][0]} {long_text} {cases[1][0]}",
            f"{cases[0][1]} {long_text} {cases[1][1]}",
            2,
        )
    ]
    docs_df = create_df(
        spark,
        [(doc_id, case[0], None) for doc_id, case in enumerate(cases)],
        FILES_SCHEMA,
    )
    redacted_df = redact_secrets(with_conflicting_columns(docs_df), forest)
    assert_no_python_udfs(redacted_df)
    assert "Exchange" not in get_query_plan(redacted_df)
    expected = [(doc_id, *case[1:], "theirs") for doc_id, case in enumerate(cases)]
    assert (
        collect_sorted(redacted_df.select("doc_id", "text", "n_secrets", "parts"))
        == expected
    )
    assert (
        collect_sorted(redact_secrets(create_df(spark, [], FILES_SCHEMA), forest)) == []
    )


def test_redacts_entire_assigned_value_and_preserves_trailing_text(spark, forest):
    # These are fake test credentials.
    cases = [
        ("password=", "hunter2x9k", "."),
        ("password=", "P@ssw0rd123", ""),
        ("(password: ", "r7&Kq2(vX9w", "), it said"),
        ('password="', "@k3;Zq8,x=7.", '"'),
        ("password=", "Zr8kLq2vXw9T4bN6m@7x", " next"),
        ("https://a.example/?access_token=", "Zr8kLq2vXw9T", "&page=2"),
        ("user=jo,password=", "hunter2x9k", ";port=22"),
        ("env:password=", "hunter2x9k", "</code>"),
        ('url="mysql://root:', "Zr8k@q2vXw9T", '@localhost"'),
        ("call=use(", SECRETS[0][1], ")"),
    ]
    docs_df = create_df(
        spark,
        [(doc_id, "".join(parts), None) for doc_id, parts in enumerate(cases)],
        FILES_SCHEMA,
    )
    expected = [
        (doc_id, f"{before}{REDACTION_PLACEHOLDER}{after}")
        for doc_id, (before, _, after) in enumerate(cases)
    ]
    assert (
        collect_sorted(redact_secrets(docs_df, forest).select("doc_id", "text"))
        == expected
    )


def test_finding_offsets_are_correct_for_duplicate_rows_with_null_ids(spark, forest):
    text = "\n".join([*map("".join, SECRETS), *FALSE_POSITIVES])
    docs_df = create_df(spark, [(None, text, "web")] * 2, FILES_SCHEMA)
    findings = collect_sorted(
        list_findings(docs_df, forest).select("start", "candidate")
    )
    assert len(findings) == 2 * (len(SECRETS) + len(FALSE_POSITIVES))
    assert all(text.startswith(candidate, start) for start, candidate in findings)
