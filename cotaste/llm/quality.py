"""Document quality rules with cutoffs calibrated to bound the false rejection rate.

Two fixed rules reject texts that are too short or too repetitive. Cutoffs for the other rules are selected per
stratum on a labelled holdout set using learn-then-test (Angelopoulos et al., 2021):

- The false rejection budget is split equally among the rules.
- Each rule's cutoffs are tested from loose to strict with an exact binomial test, until one fails. Fixed-sequence
  testing needs no correction; a Bonferroni correction covers the rules and strata.
- The certified cutoff that best separates the labels is selected. The guarantee holds for all certified cutoffs
  simultaneously, so any of them may be chosen.

The implementation uses only DataFrame functions and never shuffles the text.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cotaste.functions.evaluation_order import evaluate_once, let
from cotaste.llm.rows import (
    WORD_PATTERN,
    wrap_input_row,
    deduplicate_by_id,
    unwrap_input_row,
)
from cotaste.operators.skew import size_aware_join, skew_join
from cotaste.sources.scratch import get_table_size, materialize, stored_result

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
_WINDOW_WORDS = 5
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_POSITION_BITS = 31
_CUTOFFS_PER_RULE = 100


@dataclass(frozen=True)
class QualityRule:
    """Rejects a document when the ratio of two metrics exceeds a cutoff. Cutoffs are multiples of `step`."""

    name: str
    numerator: str
    denominator: str
    step: float

    def level(self) -> Column:
        """Return the ratio's bin index, ceil(ratio / step), capped at the number of cutoffs plus one."""
        ratio = F.zeroifnull(F.try_divide(self.numerator, self.denominator))
        return F.least(F.ceil(ratio / self.step), F.lit(_CUTOFFS_PER_RULE + 1))


QUALITY_RULES = (
    QualityRule("symbols", "n_symbols", "n_words", step=0.01),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", step=0.01),
    QualityRule("stutter", "n_echoes", "n_words", step=0.01),
    QualityRule("long_words", "word_chars", "n_words", step=0.25),
)


@dataclass(frozen=True)
class RiskPolicy:
    """Bounds each stratum's false rejection rate at `false_rejections`, with probability `confidence`.

    false_rejection_cost: number of bad documents a cutoff must reject to justify rejecting one good document.
    pool_small_strata: pool all strata with too few labels for their own test and certify them as one. If
        disabled, only the fixed rules apply to them.
    """

    false_rejections: float = 0.1
    confidence: float = 0.95
    false_rejection_cost: float = 20.0
    pool_small_strata: bool = True
    rules: tuple[QualityRule, ...] = QUALITY_RULES

    @property
    def risk_per_rule(self) -> float:
        """The maximum false rejection rate for a single rule."""
        return self.false_rejections / len(self.rules)

    def test_level(self, num_strata: int) -> float:
        """Return the Bonferroni-corrected significance level for each sequence of tests."""
        return (1 - self.confidence) / (max(num_strata, 1) * len(self.rules))


DEFAULT_POLICY = RiskPolicy()


def add_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add quality metrics for `text` and a `base_failed` flag for the fixed rules. Null text is treated as empty.

    n_words, word_chars: number of words, split on ASCII whitespace, and their total length in code points.
    n_symbols: occurrences of the characters `#*$%&|<>`.
    n_lines, n_dup_lines: number of non-blank lines, and how many of them duplicate an earlier line.
    n_repeat_words: number of words covered by a 5-gram that occurs more than once in the text.
    n_echoes: number of words equal to the preceding word.
    """
    text = F.coalesce("row.text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    words = F.col("words")
    metrics = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": F.size("lines"),
        "n_echoes": F.size(
            F.filter(words, lambda word, i: word == F.get(words, i - 1))
        ),
    }
    with_metrics = (
        wrap_input_row(docs)
        .select(
            "row",
            F.inline(
                F.array(
                    F.struct(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), lines)
                )
            ),
        )
        .toDF("row", "words", "lines")
        .select(
            "row",
            evaluate_once(
                F.struct(
                    *[
                        metric.cast("bigint").alias(name)
                        for name, metric in metrics.items()
                    ]
                )
            ),
        )
        .select("row", "col.*")
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | is_repetitive
    return unwrap_input_row(
        with_metrics, **{name: F.col(name) for name in metrics}, base_failed=base_failed
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    N-grams are sorted as integers that pack a hash and a position. Only those with equal hashes are compared as text.
    """

    def encode_ngram(start: Column) -> Column:
        return F.shiftleft(
            F.xxhash64(F.slice(words, start, _WINDOW_WORDS)), _POSITION_BITS
        ).bitwiseOR(start)

    def decode_ngram(key: Column) -> Column:
        start = key.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        return F.struct(
            F.array_join(F.slice(words, start, _WINDOW_WORDS), " ").alias("window"),
            start.alias("start"),
        )

    starts = F.sequence(F.lit(1), F.size(words) - _WINDOW_WORDS + 1)
    candidates = _filter_shared_prefixes(
        F.transform(starts, encode_ngram), lambda key: F.shiftright(key, _POSITION_BITS)
    )
    repeats = _filter_shared_prefixes(
        F.transform(candidates, decode_ngram), lambda candidate: candidate.window
    )
    covered = F.flatten(
        F.transform(
            repeats,
            lambda repeat: F.sequence(repeat.start, repeat.start + _WINDOW_WORDS - 1),
        )
    )
    return F.when(
        F.size(words) > _WINDOW_WORDS, F.size(F.array_distinct(covered))
    ).otherwise(0)


def _filter_shared_prefixes(
    values: Column, get_prefix: Callable[[Column], Column]
) -> Column:
    """Return the array elements that share their prefix with another element."""

    def filter_sorted(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values,
            lambda value, i: get_prefix(value).isin(
                get_prefix(F.get(sorted_values, i - 1)),
                get_prefix(F.get(sorted_values, i + 1)),
            ),
        )

    return let(F.sort_array(values), filter_sorted)


def max_tolerated_errors(trials: Column, risk: float, alpha: float) -> Column:
    """Return the largest k with P(Binomial(trials, risk) <= k) <= alpha, or -1 if even zero errors fail the test."""

    def add_term(state: Column, errors: Column) -> Column:
        tail = state.tail + F.exp(state.log_term)
        next_term = (
            state.log_term
            + F.log((trials - errors) / (errors + 1))
            + math.log(risk / (1 - risk))
        )
        tolerated = F.when(tail <= alpha, errors).otherwise(state.tolerated)
        return F.struct(
            next_term.alias("log_term"),
            tail.alias("tail"),
            tolerated.alias("tolerated"),
        )

    initial_state = F.struct(
        (trials * math.log1p(-risk)).alias("log_term"),
        F.lit(0.0).alias("tail"),
        F.lit(-1).cast("bigint").alias("tolerated"),
    )
    return F.aggregate(
        F.sequence(F.lit(0), F.floor(trials * risk)), initial_state, add_term
    ).tolerated


@stored_result
def select_cutoffs(
    holdout: DataFrame, policy: RiskPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Select a cutoff for each stratum and rule, along with its supporting holdout counts.

    Returns (stratum, rule, good, level, rejected_good, rejected_bad, cutoff). `holdout` needs the columns from
    `add_quality_metrics`, a non-null `stratum`, and a boolean `is_good`. Pooled small strata are reported under
    a null stratum. `cutoff` is null if a rule has no useful certified cutoff.
    """
    levels = [
        F.struct(F.lit(rule.name).alias("rule"), rule.level().alias("level"))
        for rule in policy.rules
    ]
    histogram = materialize(
        holdout.filter("NOT base_failed")
        .select("stratum", "is_good", F.inline(F.array(*levels)))
        .groupBy("stratum", "rule", "level")
        .agg(
            F.expr("count_if(is_good) AS good"), F.expr("count_if(NOT is_good) AS bad")
        )
    )
    alpha = policy.test_level(
        get_table_size(histogram.select("stratum").distinct()).rows
    )
    rule_window = Window.partitionBy("stratum", "rule")
    if policy.pool_small_strata:
        has_enough_labels = F.sum("good").over(rule_window) >= math.log(
            alpha
        ) / math.log1p(-policy.risk_per_rule)
        histogram = histogram.withColumn(
            "stratum", F.when(has_enough_labels, F.col("stratum"))
        )

    def count_rejected(label: str) -> Column:
        rejected_bins = F.filter(
            "bins", lambda hist_bin: hist_bin.level > F.col("level")
        )
        return F.aggregate(
            rejected_bins[label],
            F.lit(0).cast("bigint"),
            lambda total, count: total + count,
        )

    tests = histogram.groupBy("stratum", "rule").agg(
        F.collect_list(F.struct("level", "good", "bad")).alias("bins"),
        F.sum("good").alias("good"),
    )
    gain = F.col("rejected_bad") - F.col("rejected_good") * policy.false_rejection_cost
    candidates = (
        tests.withColumn(
            "tolerated",
            evaluate_once(
                max_tolerated_errors(F.col("good"), policy.risk_per_rule, alpha)
            ),
        )
        .withColumn("level", F.explode(F.sequence(F.lit(1), F.lit(_CUTOFFS_PER_RULE))))
        .withColumns(
            {
                "rejected_good": count_rejected("good"),
                "rejected_bad": count_rejected("bad"),
            }
        )
        .withColumn(
            "gain",
            F.when((F.col("rejected_good") <= F.col("tolerated")) & (gain > 0), gain),
        )
        .withColumn("is_best", F.col("gain") == F.max("gain").over(rule_window))
    )
    best_levels = F.collect_list(
        F.when(F.col("is_best"), F.struct("level", "rejected_good", "rejected_bad"))
    )
    ties = candidates.groupBy("stratum", "rule", "good").agg(
        F.sort_array(best_levels).alias("tied")
    )
    median_levels = ties.selectExpr(
        "stratum", "rule", "good", "inline(array(get(tied, int(size(tied) / 2))))"
    )
    step_by_rule = F.create_map(
        *[F.lit(value) for rule in policy.rules for value in (rule.name, rule.step)]
    )
    return median_levels.withColumn(
        "cutoff", F.col("level") * step_by_rule[F.col("rule")]
    )


def apply_cutoffs(
    metrics: DataFrame, cutoffs: DataFrame, policy: RiskPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Add a `kept` flag and the `failed_rules` names to rows with a `stratum` and the `add_quality_metrics` columns."""
    rule_limits = [
        F.max(F.when(F.col("rule") == rule.name, F.col("level")))
        for rule in policy.rules
    ]
    limits = materialize(
        cutoffs.groupBy("stratum").agg(F.array(*rule_limits).alias("limits"))
    )
    pooled_row = limits.filter("stratum IS NULL").first()
    effective_limits = F.coalesce(
        "limits", F.lit(pooled_row.limits if pooled_row else None).cast("array<int>")
    )
    failed_rules = F.array_compact(
        F.array(
            *[
                F.when(F.col("levels")[i] > effective_limits[i], rule.name)
                for i, rule in enumerate(policy.rules)
            ]
        )
    )
    wrapped = wrap_input_row(
        metrics,
        "stratum",
        "base_failed",
        F.array(*[rule.level() for rule in policy.rules]).alias("levels"),
    )
    joined = skew_join(wrapped, limits, ["stratum"], "left")
    return unwrap_input_row(
        joined,
        kept=~F.col("base_failed") & (F.size(failed_rules) == 0),
        failed_rules=failed_rules,
    )


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    policy: RiskPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Calibrate the quality rules on `labels` and apply them to each row of (doc_id, text, stratum).

    Returns (doc_id, stratum, the `add_quality_metrics` columns, kept, failed_rules).

    `labels` contains (doc_id, quality), where 1 means good. Null or empty text fails the fixed rules, and a null
    stratum is treated as "". Duplicate rows and rows with a null ID are evaluated like any other. Null labels are
    ignored. Each document counts once in the holdout and is good if any of its labels is good. With too few
    labels, only the fixed rules apply. Empty input returns no rows, and other columns are not read.
    """
    stratified = docs.select(
        "doc_id",
        F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"),
        "text",
    )
    metrics = materialize(add_quality_metrics(stratified).drop("text"))
    doc_labels = (
        labels.groupBy("doc_id").agg((F.max("quality") == 1).alias("is_good")).dropna()
    )
    holdout = metrics.distinct().join(doc_labels, "doc_id")
    return apply_cutoffs(metrics, select_cutoffs(holdout, policy), policy)


def filter_by_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    policy: RiskPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the documents that pass `evaluate_quality`, with all their columns.

    Documents are first deduplicated with `deduplicate_by_id`.
    """
    docs = deduplicate_by_id(docs, "doc_id", "text")
    rejected_ids = materialize(
        evaluate_quality(docs, labels, stratum, policy)
        .filter("NOT kept")
        .select("doc_id")
    )
    return unwrap_input_row(
        size_aware_join(
            wrap_input_row(docs, "doc_id"), rejected_ids, ["doc_id"], "left_anti"
        )
    )
