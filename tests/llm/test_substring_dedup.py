"""Tests for suffix array construction, and for substring deduplication against brute-force window counts."""

import random
from hashlib import sha256
from itertools import pairwise
from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from cotaste.llm import queries, substring_dedup
from cotaste.llm.substring_dedup import remove_repeated_substrings
from cotaste.llm.suffix_array import compute_lcp_array, build_suffix_array
from tests.llm import brute_force
from tests.llm.support import TEXTS_SCHEMA, create_dirty_texts_df, generate_random_text
from tests.support import create_df, collect_sorted


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from([0, 1, 2, 200, 255]), min_size=1, max_size=60).map(bytes),
    st.sampled_from([1, 3, 64]),
)
def test_two_stage_suffix_sort_matches_direct_comparison(text, depth):
    data = np.frombuffer(text, np.uint8)
    suffixes = build_suffix_array(data, depth)
    prefixes = [text[start : start + depth] for start in suffixes]
    assert sorted(suffixes) == list(range(len(text))) and prefixes == sorted(prefixes)
    assert compute_lcp_array(data, suffixes, depth).tolist() == [
        len(commonprefix(pair)) for pair in pairwise(prefixes)
    ]


def test_handles_dense_repeats_and_hot_anchors(spark, as_if_huge):
    rng = random.Random(0)
    texts = {
        doc_id: "".join(rng.choices("abé\x00", [5, 5, 1, 1], k=rng.randrange(70)))
        for doc_id in range(1, 40)
    }
    texts |= {
        doc_id: f"{generate_random_text(rng, 3)}common pa{generate_random_text(rng, 3)}"
        for doc_id in range(40, 90)
    }
    texts |= {-1: None, -2: "", -3: "z" * 12, -4: "y" * 13, -5: "xw" * 200}
    texts |= {-6: "QRSTUV", -7: "WXYZ01", -8: "QRSTUVWXYZ01"}
    result_df = remove_repeated_substrings(
        create_dirty_texts_df(spark, texts), min_bytes=12
    )
    rows = collect_sorted(
        result_df.select("doc_id", "spans.start", "spans.end", "kept")
    )
    actual = {
        doc_id: (list(zip(starts, ends)), deduped_bytes)
        for doc_id, starts, ends, deduped_bytes in rows
    }
    assert actual == brute_force.remove_repeated_spans(texts, 12)
    assert result_df.first()["a.b"] == "theirs"


def test_digests_match_brute_force_for_long_texts_and_threshold_length_passages(
    spark, tmp_path
):
    rng = random.Random(1)
    passage = generate_random_text(rng, 80).replace("é", "e")
    long_text = generate_random_text(rng, 40_000)
    texts = {
        1: f"<{passage[:199]}>",
        2: f"[{passage[:199]}]",
        3: f"({passage[-200:]})",
        4: f"{{{passage[-200:]}}}",
    }
    texts |= {
        5: long_text,
        6: long_text[32_700:33_100],
        7: "-" * 100_000,
        8: None,
        9: generate_random_text(rng, 60) * 2,
    }
    create_df(spark, texts.items(), TEXTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = [
        (
            doc_id,
            size := len((texts[doc_id] or "").encode()),
            size - len(deduped_bytes),
            len(spans),
            sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, (spans, deduped_bytes) in brute_force.remove_repeated_spans(
            texts, 200
        ).items()
    ]
    assert collect_sorted(queries.repeated_passages(spark, str(tmp_path))) == expected
    assert [row[2] for row in expected[:4]] == [0, 0, 200, 200]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted(remove_repeated_substrings(create_df(spark, [], TEXTS_SCHEMA)))
        == []
    )


def test_long_duplicate_passage_yields_single_candidate_run(spark):
    # Synthetic documents built from random bytes.
    rng = random.Random(0)
    passage = rng.randbytes(20_000)
    rows = [
        (doc_id, rng.randbytes(1_000) + passage + rng.randbytes(1_000))
        for doc_id in range(2)
    ]
    docs_df = create_df(spark, rows, "doc_id bigint, content binary")
    assert [
        len(runs)
        for _, runs in collect_sorted(
            substring_dedup._find_candidate_runs(docs_df, 200)
        )
    ] == [1, 1]
    spans = [{"start": 1_000, "end": 21_000}]
    assert collect_sorted(substring_dedup.repeated_spans(docs_df, 200)) == [
        (0, spans),
        (1, spans),
    ]
