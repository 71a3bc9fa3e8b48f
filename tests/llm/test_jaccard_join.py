"""Tests for the partition-based Jaccard similarity join against a brute-force all-pairs reference."""

import random

import numpy as np
import pytest

from cotaste.llm import queries
from cotaste.llm.jaccard_join import (
    SimilarityConfig,
    select_cheapest_units,
    group_near_duplicates,
)
from tests.llm import brute_force
from tests.llm.support import (
    TEXTS_SCHEMA,
    apply_random_edits,
    create_dirty_texts_df,
    generate_random_text,
)
from tests.support import create_df, collect_sorted


def expected_rows(texts, similarity):
    shingle_sets = {
        doc_id: brute_force.build_shingles(text, similarity.shingle_words)
        for doc_id, text in texts.items()
    }
    groups = brute_force.components_with_degrees(
        shingle_sets, brute_force.find_similar_pairs(shingle_sets, similarity.percent)
    )
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), *groups[doc_id]) for doc_id in texts
    )


@pytest.mark.parametrize(
    ("similarity", "either_size"),
    [(SimilarityConfig(1, 85), "huge"), (SimilarityConfig(3, 55), "small")],
    indirect=["either_size"],
)
def test_finds_all_pairs_near_threshold_and_across_bands(
    spark, similarity, either_size
):
    rng = random.Random(similarity.percent)
    vocabulary = [f"w{number}" for number in range(2_000)]
    originals = [
        rng.sample(vocabulary, size)
        for size in [*range(1, 42), 59, 60, 61, 90, 91, 92, 136]
    ]
    variants = [
        apply_random_edits(rng, words, rng.randint(0, len(words) // 6 + 1), vocabulary)
        for words in originals * 7
    ]
    long_text = generate_random_text(rng, 30_000)
    texts = dict(enumerate(" ".join(words) for words in variants if words))
    texts |= {-1: None, -2: "", -3: " \n", -4: " Ab\tÉ ", -5: "aB É", -6: "ab é"}
    texts |= {-7: long_text, -8: long_text[9_000:]}
    assert collect_sorted(
        group_near_duplicates(create_dirty_texts_df(spark, texts), similarity)
    ) == expected_rows(texts, similarity)


def test_unit_allocation_avoids_long_posting_lists():
    segments, units, costs = np.array(
        [[0, 1, 900], [1, 1, 1], [1, 2, 2], [2, 1, 3], [2, 2, 500], [3, 2, 1]]
    ).T
    assert select_cheapest_units(segments, units, costs, spare_units=3).tolist() == [
        False,
        True,
        True,
        True,
        False,
        True,
    ]


def test_corpus_groups_match_brute_force(spark, data_dir, database):
    texts = dict(database.execute("SELECT doc_id, text FROM documents").fetchall())
    assert collect_sorted(queries.shingle_groups(spark, data_dir)) == expected_rows(
        texts, SimilarityConfig(4, 85)
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted(group_near_duplicates(create_df(spark, [], TEXTS_SCHEMA))) == []
    )
