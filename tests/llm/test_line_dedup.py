"""Tests for banded edit distance and line deduplication against a brute-force all-pairs reference."""

import random
import re

import pytest
from pyspark.sql import functions as F
from cotaste.llm import long_lines, queries
from cotaste.llm.edit_distance import (
    SKETCH_BITS_PER_EDIT,
    WORDS_PER_EDIT,
    banded_levenshtein,
    bigram_sketch,
    count_unshared_words,
)
from cotaste.llm.line_dedup import remove_repeated_lines
from cotaste.sources.scratch import materialize
from tests.llm import brute_force
from tests.llm.support import (
    TEXTS_SCHEMA,
    assert_no_python_udfs,
    apply_random_edits,
    create_dirty_texts_df,
    generate_random_text,
)
from tests.support import create_df, get_query_plan, collect_sorted, session_conf

ALPHABET = "ab é😀"


def test_banded_levenshtein_and_sketch_bound_agree_with_full_edit_distance(spark):
    rng, limits = random.Random(0), [0, 1, 2, 5, 30]
    texts = [
        "".join(rng.choices(ALPHABET, k=rng.choice([0, 1, 4, 12, 90])))
        for _ in range(400)
    ]
    pairs = [
        (text, "".join(apply_random_edits(rng, text, rng.randrange(9), ALPHABET)))
        for text in texts
    ]
    left_col, right_col = F.col("one"), F.col("other")
    result_df = create_df(spark, pairs, "one string, other string").select(
        left_col,
        right_col,
        F.bit_count(bigram_sketch(left_col).bitwiseXOR(bigram_sketch(right_col))).alias(
            "bits"
        ),
        *[
            banded_levenshtein(left_col, right_col, limit).alias(f"within_{limit}")
            for limit in limits
        ],
    )
    for left, right, hamming_distance, *banded_distances in collect_sorted(result_df):
        distance = brute_force.edit_distance(left, right)
        assert banded_distances == [min(distance, limit + 1) for limit in limits]
        assert hamming_distance <= SKETCH_BITS_PER_EDIT * distance


@pytest.mark.parametrize(
    ("max_edits", "either_size"), [(2, "huge"), (3, "small")], indirect=["either_size"]
)
def test_removes_exactly_the_near_duplicates_of_earlier_lines(
    spark, max_edits, either_size
):
    rng = random.Random(max_edits)
    lines = [
        "".join(rng.choices(ALPHABET, k=rng.randint(5, 24))) for _ in range(70)
    ] + ["a crowded line"] * 15

    def generate_variant():
        return "".join(
            apply_random_edits(
                rng, rng.choice([*lines, "", " \r"]), rng.randrange(5), ALPHABET
            )
        )

    texts = {
        doc_id: "\n".join(generate_variant() for _ in range(6))
        for doc_id in range(-5, 35)
    }
    texts |= {50: None, 51: "", 52: "\n\n"}
    result_df = remove_repeated_lines(
        create_dirty_texts_df(spark, texts), max_edits, min_chars=8
    )
    assert_no_python_udfs(result_df)
    assert dict(
        collect_sorted(result_df.select("doc_id", "text"))
    ) == brute_force.remove_duplicate_lines(texts, max_edits, 8)
    assert result_df.first().lines == "theirs"


def test_compares_long_lines_in_full_and_counts_removals(spark):
    line = generate_random_text(random.Random(1), 8_000)
    texts = [
        f"{line}\nshort",
        f"short\nshirt\nX{line}Y\n\n{line}",
        f"{line}XYZ",
        "short",
    ]
    assert collect_sorted(
        remove_repeated_lines(create_df(spark, enumerate(texts), TEXTS_SCHEMA))
    ) == [
        (0, texts[0], 2, 0, 0),
        (1, "shirt\n", 5, 2, 1),
        (2, texts[2], 1, 0, 0),
        (3, "", 1, 1, 0),
    ]


@pytest.mark.parametrize(
    ("percent", "either_size"), [(5, "small"), (10, "huge")], indirect=["either_size"]
)
def test_edit_limit_scales_with_longer_line(spark, percent, either_size):
    rng = random.Random(percent)
    lines = [
        "".join(rng.choices(ALPHABET, k=length)) for length in (29, 40, 58, 60, 79, 120)
    ] + ["ab" * 45]
    variants = [
        "".join(apply_random_edits(rng, rng.choice(lines), rng.randrange(9), ALPHABET))
        for _ in range(90)
    ]
    texts = {doc_id: "\n".join(variants[doc_id::30]) for doc_id in range(30)} | {
        50: None,
        51: " " * 90,
        52: " " * 91,
    }
    result_df = remove_repeated_lines(
        create_dirty_texts_df(spark, texts), edit_percent=percent
    )
    assert dict(
        collect_sorted(result_df.select("doc_id", "text"))
    ) == brute_force.remove_duplicate_lines(texts, 2, 20, percent)


def test_lines_with_evenly_spaced_edits_match_only_within_limit(spark):
    rng, cases = random.Random(2), []
    for length in [*range(57, 500, 3), 640, 5_000]:
        for replacement, extra_edits in [("", 0), ("#", 0), ("", 1), ("#", 1)]:
            line, n_edits = (
                generate_random_text(rng, length)[:length],
                length // 20 + extra_edits,
            )
            positions = {
                step * (length // (n_edits + 1)) + 3
                for step in rng.sample(range(n_edits + 1), n_edits)
            }
            edited = "".join(
                replacement if i in positions else char for i, char in enumerate(line)
            )
            cases.append(("\n".join(rng.sample([line, edited], 2)), 1 - extra_edits))
    result_df = remove_repeated_lines(
        create_df(spark, enumerate(text for text, _ in cases), TEXTS_SCHEMA),
        edit_percent=5,
    )
    assert collect_sorted(result_df.select("doc_id", "n_similar_lines")) == list(
        enumerate(n_similar for _, n_similar in cases)
    )


def test_unrelated_lines_sharing_less_than_a_segment_are_not_candidates(
    spark, monkeypatch
):
    # Synthetic lines: random characters around a shared 14-character phrase.
    rng = random.Random(4)
    candidate_counts = []
    original_verify = long_lines._verified

    def generate_chars(count):
        return "".join(chr(0x4E00 + rng.randrange(20_000)) for _ in range(count))

    def verify_spy(pairs, lines, percent):
        candidate_counts.append(pairs.count())
        return original_verify(pairs, lines, percent)

    monkeypatch.setattr(long_lines, "_verified", verify_spy)
    phrases = [generate_chars(14) for _ in range(20)]
    rows = [
        (
            doc_id,
            0,
            500,
            generate_chars(97) + phrases[doc_id % 20] + generate_chars(389),
        )
        for doc_id in range(60)
    ]
    lines_df = materialize(
        create_df(
            spark, rows, "doc_id bigint, line_no int, n_chars bigint, line string"
        )
    )
    assert collect_sorted(long_lines.similar_long_lines(lines_df, 5, 3)) == []
    assert sum(candidate_counts) == 0


def test_shared_passage_does_not_generate_quadratic_candidate_pairs(spark, monkeypatch):
    # Synthetic lines: a shared passage followed by random characters, plus edited copies of two such lines.
    rng = random.Random(7)
    candidate_counts = []
    original_verify = long_lines._verified

    def generate_chars(count):
        return "".join(chr(0x4E00 + rng.randrange(20_000)) for _ in range(count))

    def verify_spy(pairs, lines, percent):
        candidate_counts.append(pairs.count())
        return original_verify(pairs, lines, percent)

    def substitute_chars(line, n_edits):
        return "".join(
            "#" if i in range(105, 200, 9)[:n_edits] else char
            for i, char in enumerate(line)
        )

    monkeypatch.setattr(long_lines, "_verified", verify_spy)
    passage = generate_chars(100)
    texts = [passage + generate_chars(100) for _ in range(120)]
    texts += [substitute_chars(texts[70], 10), substitute_chars(texts[90], 11)]
    rows = [(doc_id, 0, 200, text) for doc_id, text in enumerate(texts)]
    lines_df = materialize(
        create_df(
            spark, rows, "doc_id bigint, line_no int, n_chars bigint, line string"
        )
    )
    assert collect_sorted(long_lines.similar_long_lines(lines_df, 5, 3)) == [(120, 0)]
    # The 7,381 possible pairs reduce to one candidate per line, plus pairs from small buckets at the passage boundary.
    assert sum(candidate_counts) < 3 * len(texts)


def test_large_band_is_indexed_in_two_passes(spark):
    assert long_lines._plan_passes(
        create_df(spark, [(8, 10**9)], "band bigint, n_chars bigint")
    ) == [[-8], [8]]


def test_matches_lines_shifted_by_full_edit_limit(spark):
    rng, texts = random.Random(5), []
    for length in range(80, 700, 7):
        line, limit = generate_random_text(rng, length)[:length], length // 20
        for shifted in (
            line[limit:],
            line[:-limit],
            line[limit // 2 :] + "#" * (limit // 2),
        ):
            tagged_lines = [
                text.replace(" ", chr(0x4E00 + len(texts)))
                for text in rng.sample([line, shifted], 2)
            ]
            texts.append("\n".join(tagged_lines))
    result_df = remove_repeated_lines(
        create_df(spark, enumerate(texts), TEXTS_SCHEMA), edit_percent=5
    )
    assert collect_sorted(result_df.select("n_similar_lines")) == [(1,)] * len(texts)


def test_unshared_word_count_gives_lower_bound_on_edit_distance(spark):
    rng = random.Random(6)
    texts = [
        "".join(rng.choices(ALPHABET, k=rng.choice([0, 1, 4, 12, 90])))
        for _ in range(400)
    ]
    pairs = [
        (text, "".join(apply_random_edits(rng, text, rng.randrange(4), ALPHABET)))
        for text in texts
    ] + [("a b", "ab")]
    pairs_df = create_df(spark, pairs, "one string, other string")
    actual = collect_sorted(
        pairs_df.withColumn("words", count_unshared_words(F.col("one"), F.col("other")))
    )
    assert all(
        n_unshared <= WORDS_PER_EDIT * brute_force.edit_distance(left, right)
        for left, right, n_unshared in actual
    )
    assert ("a b", "ab", WORDS_PER_EDIT) in actual


def test_pair_verification_does_not_broadcast_line_text(spark):
    rows = [(0, 0, "a" * 100), (1, 0, "a" * 95), (2, 0, "a" * 94)]
    lines_df = materialize(
        create_df(spark, rows, "doc_id bigint, line_no int, line string")
    )
    pairs_df = lines_df.filter("doc_id > 0").selectExpr(
        "struct(doc_id, line_no) AS place", "struct(0L AS doc_id, line_no) AS other"
    )
    verified_df = long_lines._verified.__wrapped__(pairs_df, lines_df, 5)
    assert "Broadcast" not in get_query_plan(verified_df)
    assert collect_sorted(verified_df.select("place.*")) == [(1, 0)]


def test_hot_minimizers_are_sampled_once_for_all_passes(spark, monkeypatch):
    rng = random.Random(8)
    sampled_flags = []
    original_postings = long_lines._postings

    def postings_spy(halves, *args):
        sampled_flags.append("Sample" in get_query_plan(halves))
        return original_postings(halves, *args)

    monkeypatch.setattr(long_lines, "_postings", postings_spy)
    monkeypatch.setattr(long_lines, "_MIN_CHARS_PER_PASS", 1)
    line, unrelated_line = (generate_random_text(rng, 200)[:200] for _ in range(2))
    rows = [
        (doc_id, 0, 200, text)
        for doc_id, text in enumerate([line, unrelated_line, line[:190] + "#" * 10])
    ]
    lines_df = materialize(
        create_df(
            spark, rows, "doc_id bigint, line_no int, n_chars bigint, line string"
        )
    )
    assert collect_sorted(long_lines.similar_long_lines(lines_df, 5, 3)) == [(2, 0)]
    assert sum(sampled_flags) == 1


def test_index_codegen_methods_stay_within_jit_size_limit(spark, capsys):
    schema = "doc_id bigint, line_no int, n_chars bigint, line string, band bigint, half bigint"
    postings_df = long_lines._postings(
        materialize(create_df(spark, [], schema)), 5, 7
    ).drop("half")
    sample_df = create_df(spark, [], "key bigint, stands_for double")
    with session_conf(spark, {"spark.sql.adaptive.enabled": "false"}):
        long_lines._find_shared_postings.__wrapped__(postings_df, sample_df, 7).explain(
            "codegen"
        )
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        <= 8_000
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted(remove_repeated_lines(create_df(spark, [], TEXTS_SCHEMA))) == []
    )
