"""Tests for text quality metrics, the exact binomial test and risk-controlled cutoff selection."""

import random
from fractions import Fraction
from itertools import accumulate
from math import comb

from pyspark.sql import functions as F

from cotaste.llm import queries
from cotaste.llm.quality import (
    QUALITY_RULES,
    RiskPolicy,
    evaluate_quality,
    add_quality_metrics,
    select_cutoffs,
    max_tolerated_errors,
)
from tests.llm import brute_force
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    TEXTS_SCHEMA,
    assert_no_python_udfs,
    generate_random_text,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted

STATISTIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
HOLDOUT_SCHEMA = "stratum string, is_good boolean, n_symbols bigint"


def symbol_cutoffs(spark, rows, **policy_kwargs):
    holdout_df = create_df(spark, rows, HOLDOUT_SCHEMA).selectExpr(
        "*", "1000 AS n_words", "false AS base_failed"
    )
    cutoffs_df = select_cutoffs(
        holdout_df, RiskPolicy(rules=QUALITY_RULES[:1], **policy_kwargs)
    )
    return dict(collect_sorted(cutoffs_df.select("stratum", "cutoff")))


def test_quality_metrics_match_brute_force(spark):
    rng = random.Random(0)
    texts = [
        None,
        "",
        " \n\t\n \n",
        "a a a a a",
        "a a a a a a",
        "x y\x0bz 😀#|<\r\nx\n\nx\nx\r",
        "w " * 30_000,
    ]
    texts += [
        "".join(rng.choices(["a ", "b ", "é\n", "$"], k=60)) for _ in range(40)
    ] + [generate_random_text(rng, 50_000)]
    metrics_df = add_quality_metrics(
        with_conflicting_columns(create_df(spark, enumerate(texts), TEXTS_SCHEMA))
    )
    assert_no_python_udfs(metrics_df)
    expected = [
        (doc_id, *brute_force.text_statistics(text), "theirs")
        for doc_id, text in enumerate(texts)
    ]
    assert (
        collect_sorted(metrics_df.select("doc_id", *STATISTIC_COLUMNS, "words"))
        == expected
    )


def test_max_tolerated_errors_matches_exact_binomial_tail(spark):
    risk = Fraction(1, 40)
    alpha = Fraction(1, 320)
    sample_sizes = [0, 1, 227, 228, 500, 3_000]

    def compute_exact_max_errors(trials):
        tails = accumulate(
            comb(trials, k) * risk**k * (1 - risk) ** (trials - k)
            for k in range(trials // 20 + 1)
        )
        return sum(tail <= alpha for tail in tails) - 1

    trials_df = create_df(spark, zip(sample_sizes), "trials bigint")
    result_df = trials_df.withColumn(
        "tolerated", max_tolerated_errors(F.col("trials"), float(risk), float(alpha))
    )
    assert collect_sorted(result_df) == [
        (size, compute_exact_max_errors(size)) for size in sample_sizes
    ]


def test_true_risk_is_bounded_per_stratum_even_when_cost_favors_stricter_cutoffs(spark):
    rng = random.Random(1)
    upper_bounds = {f"s{number}": 100 + 20 * number for number in range(30)}
    rows = [
        (stratum, True, rng.randrange(bound))
        for stratum, bound in upper_bounds.items()
        for _ in range(300)
    ]
    rows += [
        (stratum, False, rng.randrange(2 * bound))
        for stratum, bound in upper_bounds.items()
        for _ in range(300)
    ]
    cutoffs = symbol_cutoffs(spark, rows, false_rejection_cost=0.0)
    risks = [
        1 - 1000 * cutoffs[stratum] / bound for stratum, bound in upper_bounds.items()
    ]
    assert 0.02 < max(risks) <= 0.1


def test_strata_with_too_few_labels_are_pooled_or_get_no_cutoff(spark):
    rows = [
        (stratum, is_good, 0 if is_good else 500)
        for stratum in "abc"
        for is_good in [True] * 20 + [False] * 5
    ]
    assert symbol_cutoffs(spark, rows) == {None: 0.25}
    assert symbol_cutoffs(spark, rows, pool_small_strata=False) == dict.fromkeys("abc")


def test_base_rules_still_apply_with_dirty_rows_and_missing_labels(spark):
    good_text = generate_random_text(random.Random(2), 40)
    rows = [(1, good_text, None, None, None)] * 2 + [
        (None, good_text, "en", "a", 0),
        (2, None, "en", "a", 0),
    ]
    labels_df = create_df(
        spark, [(1, None, None), (None, 1, 0), (2, 0, 0), (2, 1, 0)], LABELS_SCHEMA
    )
    verdicts_df = evaluate_quality(
        with_conflicting_columns(create_df(spark, rows, DOCUMENTS_SCHEMA)), labels_df
    )
    assert collect_sorted(verdicts_df.select("doc_id", "kept")) == [
        (None, True),
        (1, True),
        (1, True),
        (2, False),
    ]
    assert (
        collect_sorted(
            evaluate_quality(
                create_df(spark, [], DOCUMENTS_SCHEMA),
                create_df(spark, [], LABELS_SCHEMA),
            )
        )
        == []
    )


def test_rejects_low_quality_and_keeps_high_quality_documents(
    spark, data_dir, database
):
    verdicts = {
        row[0]: row[1:]
        for row in collect_sorted(queries.quality_verdicts(spark, data_dir))
    }
    rows = database.execute(
        "SELECT doc_id, text, quality FROM documents LEFT JOIN labels USING (doc_id)"
    ).fetchall()
    assert all(
        verdicts[doc_id][:6] == brute_force.text_statistics(text)
        for doc_id, text, _ in rows
    )
    outcomes = [
        (quality, verdicts[doc_id][6])
        for doc_id, _, quality in rows
        if not verdicts[doc_id][5]
    ]
    assert outcomes.count((1, False)) <= 0.01 * outcomes.count((1, True))
    assert outcomes.count((0, True)) <= 0.1 * outcomes.count((0, False))
