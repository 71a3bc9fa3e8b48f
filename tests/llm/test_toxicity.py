"""Tests for the string kernel and for toxicity classification of held-out and obfuscated insults."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa

from cotaste.llm import queries, toxicity
from cotaste.llm.string_kernel import SubsequenceKernel, WordSvm
from tests.llm.support import (
    LABELS_SCHEMA,
    TEXTS_SCHEMA,
    generate_random_text,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted

# The insults and their surrounding sentences are synthetic test data.
INSULTS = ["nitwit", "dimwitted", "dolthood", "clodpoll"]


def subsequence_weights(word, kernel):
    padded_word, weights = f"\1{word}\1", Counter()
    for indices in combinations(range(len(padded_word)), kernel.order):
        if (gaps := indices[-1] - indices[0] + 1 - kernel.order) <= kernel.max_gaps:
            weights["".join(padded_word[i] for i in indices)] += kernel.decay**gaps
    norm = sum(weight**2 for weight in weights.values()) ** 0.5
    return Counter(
        {subsequence: weight / norm for subsequence, weight in weights.items()}
    )


def test_kernel_and_margins_match_brute_force():
    kernel = SubsequenceKernel()
    words = ["a", "cat", "cart", "aaaaaaaa", "banana", "bandana", "größe"]
    weights = [subsequence_weights(word, kernel) for word in words]
    expected = np.array(
        [
            [sum(left[key] * right[key] for key in left) for right in weights]
            for left in weights
        ]
    )
    np.testing.assert_allclose(
        kernel.matrix(pa.array(words), pa.array(words)), expected, atol=1e-5
    )
    labels = np.array([-1, 1, 1, -1, -1, -1, 1])
    svm = WordSvm.fit(
        kernel, pa.array(words[1:]), pa.array(words), labels, np.full(len(words), 10.0)
    )
    margins = svm.margins(pa.array(words), svm.slot_weights())
    np.testing.assert_allclose(
        margins, expected[:, 1:] @ svm.coefficients + svm.bias, atol=1e-4
    )
    assert (np.sign(margins) == labels).all()


def test_detects_obfuscated_insults_anywhere_in_text(spark):
    rng = random.Random(0)
    texts = [
        f"{generate_random_text(rng, 20)}. {generate_random_text(rng, 5)} {rng.choice(INSULTS) * (n % 5 == 0)}."
        for n in range(400)
    ]
    labels = [(doc_id, 1, int(doc_id % 5 == 0)) for doc_id in range(400)] + [
        (None, 1, 1),
        (1, 1, None),
        (1, 1, 0),
    ]
    docs_df = with_conflicting_columns(
        create_df(
            spark,
            [*enumerate(texts), (None, texts[0]), (2, None), (3, texts[3])],
            TEXTS_SCHEMA,
        )
    )
    model = toxicity.train(docs_df, create_df(spark, labels, LABELS_SCHEMA))

    toxic = [
        "NITWIT!",
        "you n.i.t.w.i.t",
        "so d i m w i t t e d",
        "dolt3hood",
        "clodxpoll",
        "dimmwitted",
    ]
    toxic += [
        "n1tw!t",
        "cl0dp0ll!",
        "banerikosu,nitwit/zuyaphvean",
        "banerikosu\u00a0dolthood\u2014zuyaphvean",
    ]
    toxic.append(f"{generate_random_text(rng, 100_000)} clodpoll")
    clean = [
        None,
        "",
        " \n",
        "123 ...",
        "é",
        "b4ne,k0su",
        "ri@ko.example",
        generate_random_text(rng, 20_000),
        "ba" * 50_000,
    ]
    scored_df = create_df(spark, enumerate(toxic + clean), TEXTS_SCHEMA).select(
        "doc_id", model.score("text").alias("score")
    )
    scores = [score for _, score in collect_sorted(scored_df)]
    assert all(0.7 <= score <= 1 for score in scores[: len(toxic)]), scores
    assert all(0 <= score < 0.3 for score in scores[len(toxic) :]), scores


def test_detects_split_insults_and_toxic_phrases_of_benign_words(spark):
    # The phrase and the split insults are synthetic test data.
    rng = random.Random(1)
    endings = [
        rng.choice([*INSULTS, "go mud sock"] if n % 4 == 0 else ["go", "mud", "sock"])
        for n in range(400)
    ]
    texts = [
        f"{generate_random_text(rng, 20)}. {generate_random_text(rng, 5)} {ending}."
        for ending in endings
    ]
    labelled_df = create_df(
        spark,
        [(text, n % 4 == 0) for n, text in enumerate(texts)],
        "text string, toxic boolean",
    )
    model = toxicity.calibrate(
        toxicity.fit(labelled_df.toDF("sentence", "toxic")), labelled_df
    )

    toxic = [
        "nit wit",
        "bane dim witted kosu",
        "DOLT  HOOD!",
        "cl odp oll",
        "cl0d p0ll",
        "bane go mud sock.",
    ]
    clean = ["go", "mud", "sock", "mud bane sock", generate_random_text(rng, 20_000)]
    scored_df = create_df(spark, enumerate(toxic + clean), TEXTS_SCHEMA).select(
        "doc_id", model.score("text").alias("score")
    )
    scores = [score for _, score in collect_sorted(scored_df)]
    assert min(scores[: len(toxic)]) >= 0.7 and max(scores[len(toxic) :]) < 0.3, scores


def test_model_trained_on_empty_data_scores_text_as_non_toxic(spark):
    model = toxicity.train(
        create_df(spark, [], TEXTS_SCHEMA), create_df(spark, [], LABELS_SCHEMA)
    )
    assert (
        create_df(spark, [(1, INSULTS[0])], TEXTS_SCHEMA)
        .select(model.score("text"))
        .first()[0]
        < 0.1
    )
    assert (
        collect_sorted(
            create_df(spark, [], TEXTS_SCHEMA).select(
                model.score("text").alias("score")
            )
        )
        == []
    )


def test_classifies_held_out_documents_without_label_leakage(
    spark, data_dir, database, monkeypatch
):
    original_train, training_ids = toxicity.train, []

    def train_spy(docs, labels):
        training_ids.extend(
            doc_id for (doc_id,) in collect_sorted(labels.select("doc_id"))
        )
        return original_train(docs, labels)

    monkeypatch.setattr(toxicity, "train", train_spy)
    predictions = {
        row[0]: row[3]
        for row in collect_sorted(queries.toxicity_scores(spark, data_dir))
        if row[1]
    }
    labels = database.execute("SELECT doc_id, toxic FROM labels").fetchall()
    confusion_matrix = Counter(
        (toxic, predictions[doc_id])
        for doc_id, toxic in labels
        if doc_id in predictions
    )
    assert training_ids and predictions.keys().isdisjoint(training_ids)
    assert (
        confusion_matrix[1, 1] >= 3 * confusion_matrix[1, 0]
        and confusion_matrix[1, 1] >= 6 * confusion_matrix[0, 1]
    ), confusion_matrix


def test_skips_norm_computation_for_words_guaranteed_below_margin_floor(monkeypatch):
    kernel = SubsequenceKernel()
    original_norms = SubsequenceKernel._norms
    norm_counts = []
    words = pa.array(
        INSULTS + sorted(set(generate_random_text(random.Random(0), 600).split()))
    )
    labels = np.where(np.arange(len(words)) < len(INSULTS), 1, -1)
    svm = WordSvm.fit(kernel, words[:50], words, labels, np.full(len(words), 10.0))
    expected = np.maximum(svm.margins(words, svm.slot_weights()), 0)

    def norms_spy(self, slots, gaps):
        norm_counts.append(len(slots))
        return original_norms(self, slots, gaps)

    monkeypatch.setattr(SubsequenceKernel, "_norms", norms_spy)
    np.testing.assert_array_equal(
        svm.margins(words, svm.slot_weights(), floor=0.0), expected
    )
    assert len(INSULTS) <= sum(norm_counts) < len(words) / 4


def test_scoring_does_not_retain_concatenated_tokens_across_batches():
    # Synthetic words built from random letters.
    rng = random.Random(0)
    words = ["".join(rng.choices("abcdefghijklmnop", k=4)) for _ in range(3_000)]
    texts = pa.array(
        [" ".join(rng.choices(words, k=200)) for _ in range(3_000)] + ["a nit wit"]
    )
    svm = WordSvm(SubsequenceKernel(), ["nitwit"], [2.0], -1.0)
    baseline_bytes = pa.total_allocated_bytes()
    batch_stats = []
    for margins in toxicity._compute_ranked_margins(
        toxicity.ToxicityModel(svm, svm), iter([texts[:-1], texts[-1:]])
    ):
        batch_stats.append(
            (pa.total_allocated_bytes() - baseline_bytes, margins[0].as_py()[0])
        )
    assert batch_stats[-1][0] < texts.nbytes / 4 and batch_stats[-1][1] > 0.99
