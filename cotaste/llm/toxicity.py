"""Toxicity scoring with a string-kernel support vector machine (SVM) trained on labelled sentences.

Each sentence is a bag of words scored by its most toxic word (MI-SVM; Andrews et al., 2002): the top-scoring word
of a toxic sentence must lie on the positive side of the margin, and every word of a clean one on the negative side.
Logistic regression on the labelled texts then maps a text's top three word margins to a probability.

The kernel tolerates inserted letters, and spaces between single letters are removed. A token with digits or symbols
gets the maximum score of its variants: with them removed, decoded as leetspeak, or treated as word separators.
Bigrams and trigrams of short tokens are also concatenated, to detect phrases and insults split by a space.
These n-grams use a separate SVM, because the many clean ones would make the word-level SVM less sensitive.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cotaste.llm.batches import (
    WordCache,
    get_text_buffers,
    split_words,
    iter_text_slices,
)
from cotaste.llm.rows import sanitise_text
from cotaste.llm.string_kernel import SubsequenceKernel, WordSvm
from cotaste.operators.ranking import top_k
from cotaste.operators.skew import size_aware_join, skew_join
from cotaste.sources.scratch import scratch_scope, materialize

# A sentence ends at a newline, at terminal punctuation before a space, or at the last space within 400 characters.
_SENTENCE_PATTERN = (
    r"\S(?:[^\n]{0,400}?(?:[.!?](?=\s)|(?=\n)|\z)|[^\n]{0,400}(?=\s)|[^\n]{400})"
)
# A stem is a whole word or its first four letters.
_STEM_PATTERNS = (r"(?<!\p{L})\p{L}{3,4}", r"\p{L}{5,}")
# Additive smoothing: the pseudo-count of clean documents for each stem.
_PRIOR_CLEAN_DOCUMENTS = 3
_MIN_TOXIC_RATIO = 0.5
_SENTENCES_PER_DOCUMENT = 3
# A candidate positive word must be this many times more frequent in toxic sentences than in clean ones.
_MIN_LIFT = 20
# A phrase of benign words must also recur in toxic sentences, since most coincidental n-grams occur only once.
_MIN_PHRASE_COUNT = 5

# Longer words are scored in sliding windows of this length with 50% overlap.
_MAX_WORD_LENGTH = 24
_SPELLED_OUT_LETTERS = 4
# Sizes of the token n-grams to concatenate, and their maximum combined length in characters.
_TOKEN_NGRAM_SIZES = (2, 3)
_MAX_JOINED_LENGTH = 16
# Digits and symbols used as substitutes for letters.
_LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
}
_TOP_K_WORDS = 3
_CLEAN_MARGIN = -1.0
# Keep slices small: token variants and their indices use dozens of times the memory of the text.
_SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class TrainingConfig:
    """Sample size limits and hyperparameters for training.

    max_documents: the maximum number of labelled training documents, sampled by id hash.
    max_toxic_sentences, max_clean_sentences: limits on the collected sentences, each at most 500 characters.
    landmarks: the size of the Nyström basis, split evenly between toxic words and the most similar clean words.
    disguises: the number of augmented examples, each a frequent toxic word with a random letter inserted.
    rounds: the number of rounds of positive instance selection and hard negative mining.
    """

    max_documents: int = 12_000
    max_toxic_sentences: int = 4_000
    max_clean_sentences: int = 100_000
    landmarks: int = 512
    clean_words_per_round: int = 1_500
    disguises: int = 300
    rounds: int = 4
    cost: float = 10.0
    kernel: SubsequenceKernel = SubsequenceKernel()


DEFAULT_TRAINING_CONFIG = TrainingConfig()


@dataclass(frozen=True)
class ToxicityModel:
    """Models a text's log odds as `intercept` plus the dot product of `weights` and its top distinct word margins."""

    svm: WordSvm
    phrase_svm: WordSvm
    weights: tuple[float, ...] = (4.0, 0.0, 0.0)
    intercept: float = 0.0

    def score(self, text: Column | str) -> Column:
        """Return a toxicity score from 0 to 1 for each text. Null text and text without letters score as clean.

        The score depends only on the text, so ids may be null or duplicated, and other columns are ignored.
        """
        terms = F.zip_with(
            _top_word_margins(text, self),
            F.lit(list(self.weights)),
            lambda x, weight: x * weight,
        )
        return 1 / (
            1
            + F.exp(
                -F.aggregate(terms, F.lit(self.intercept), lambda acc, term: acc + term)
            )
        )


@scratch_scope()
def train(
    docs: DataFrame,
    labels: DataFrame,
    training: TrainingConfig = DEFAULT_TRAINING_CONFIG,
) -> ToxicityModel:
    """Train a model on `docs` (doc_id, text) and `labels` (doc_id, toxic), where 1 means toxic.

    Null ids and labels are ignored. Texts are deduplicated, and a text is toxic if any of its labels is. If either
    class is missing, the model classifies every text as clean.
    """
    doc_labels = (
        labels.groupBy("doc_id").agg((F.max("toxic") == 1).alias("toxic")).dropna()
    )
    sample = materialize(
        doc_labels.orderBy(F.xxhash64("doc_id")).limit(training.max_documents)
    )
    labelled_docs = size_aware_join(
        docs.select("doc_id", sanitise_text("text").alias("text")), sample, ["doc_id"]
    )
    distinct_texts = labelled_docs.groupBy("text").agg(F.max("toxic").alias("toxic"))
    texts = materialize(
        distinct_texts.repartition(
            docs.sparkSession.sparkContext.defaultParallelism, "text"
        )
    )
    return calibrate(fit(label_sentences(texts), training), texts, training)


def label_sentences(texts: DataFrame) -> DataFrame:
    """Derive (sentence, toxic) labels from distinct document-level rows of (text, toxic boolean).

    All sentences of a clean text are labelled clean. In a toxic text, the few sentences with the most
    discriminative word stems are labelled toxic, and the rest are dropped.
    """

    def explode_stems(text: str) -> Column:
        matches = [
            F.regexp_extract_all(F.lower(text), F.lit(pattern), 0)
            for pattern in _STEM_PATTERNS
        ]
        return F.explode(F.array_distinct(F.concat(*matches))).alias("stem")

    toxic_ratio = F.count_if("toxic") / (F.count("*") + _PRIOR_CLEAN_DOCUMENTS)
    evidence = F.when(
        toxic_ratio >= _MIN_TOXIC_RATIO, toxic_ratio * F.count_if("toxic")
    )
    toxic_stems = (
        texts.select("toxic", explode_stems("text"))
        .groupBy("stem")
        .agg(evidence.alias("evidence"))
        .dropna()
    )
    sentences = texts.select(
        F.xxhash64("text").alias("text_id"), "toxic", _explode_sentences("text")
    )
    candidates = (
        skew_join(
            sentences.filter("toxic").select("*", explode_stems("sentence")),
            materialize(toxic_stems),
            ["stem"],
        )
        .groupBy("text_id", "toxic", "sentence")
        .agg(F.max("evidence").alias("evidence"))
    )
    top_sentences = top_k(
        candidates,
        ["text_id"],
        [F.desc("evidence"), "sentence"],
        _SENTENCES_PER_DOCUMENT,
    )
    has_strong_evidence = F.col("evidence") * 3 >= F.max("evidence").over(
        Window.partitionBy("text_id")
    )
    toxic_sentences = (
        top_sentences.withColumn("strong", has_strong_evidence)
        .filter("strong")
        .select("sentence", "toxic")
    )
    return toxic_sentences.unionByName(
        sentences.filter("NOT toxic").select("sentence", "toxic")
    )


def fit(
    sentences: DataFrame, training: TrainingConfig = DEFAULT_TRAINING_CONFIG
) -> ToxicityModel:
    """Train on a bounded, hash-based sample of the distinct (sentence, toxic boolean) rows.

    Rows with nulls are ignored, as are those over 500 characters, which are too long to be a single sentence.
    """
    valid_sentences = sentences.select(
        sanitise_text("sentence").alias("sentence"), "toxic"
    ).filter("length(sentence) <= 500")

    def collect_sample(is_toxic: bool, size: int) -> pa.Array:
        distinct_sentences = (
            valid_sentences.filter(F.col("toxic") == is_toxic)
            .select("sentence")
            .distinct()
        )
        return (
            distinct_sentences.orderBy(F.xxhash64("sentence"))
            .limit(size)
            .toArrow()["sentence"]
            .combine_chunks()
        )

    toxic = collect_sample(True, training.max_toxic_sentences)
    clean = collect_sample(False, training.max_clean_sentences)

    def find_candidates(
        toxic_words: pa.Array, clean_words: pa.Array, min_count: int
    ) -> tuple[np.ndarray, pa.Array]:
        encoded = pa.concat_arrays([toxic_words, clean_words]).dictionary_encode()
        ids_by_class = np.split(encoded.indices.to_numpy(), [len(toxic_words)])
        toxic_counts, clean_counts = (
            np.bincount(ids, minlength=len(encoded.dictionary)) for ids in ids_by_class
        )
        is_candidate = (
            toxic_counts * len(clean) > _MIN_LIFT * clean_counts * len(toxic)
        ) & (toxic_counts >= min_count)
        return is_candidate[ids_by_class[0]], encoded.dictionary.filter(
            clean_counts > 0
        )

    (words, word_bag_ids), (phrases, phrase_bag_ids) = _words(toxic), _extract_phrases(
        toxic
    )
    is_candidate_word, clean_words = find_candidates(words, _words(clean)[0], 1)
    is_candidate_phrase, clean_phrases = find_candidates(
        phrases, _extract_phrases(clean)[0], _MIN_PHRASE_COUNT
    )
    # Keep candidate phrases only in sentences with no frequent candidate word; there they replace the candidate words.
    word_ids = words.dictionary_encode().indices.to_numpy()
    frequent_word_bag_ids = word_bag_ids[
        is_candidate_word & (np.bincount(word_ids)[word_ids] >= _MIN_PHRASE_COUNT)
    ]
    is_candidate_phrase &= ~np.isin(phrase_bag_ids, frequent_word_bag_ids)
    is_candidate_word &= ~np.isin(word_bag_ids, phrase_bag_ids[is_candidate_phrase])
    candidates = words.filter(is_candidate_word)
    bag_ids = word_bag_ids[is_candidate_word]
    phrase_svm = _fit_multi_instance_svm(
        pa.concat_arrays([candidates, phrases.filter(is_candidate_phrase)]),
        np.append(bag_ids, phrase_bag_ids[is_candidate_phrase]),
        pa.concat_arrays([clean_words, clean_phrases]).unique(),
        training,
    )
    return ToxicityModel(
        _fit_multi_instance_svm(candidates, bag_ids, clean_words, training), phrase_svm
    )


def calibrate(
    model: ToxicityModel,
    texts: DataFrame,
    training: TrainingConfig = DEFAULT_TRAINING_CONFIG,
) -> ToxicityModel:
    """Fit the logistic weights on a bounded (text, toxic boolean) sample, L2-regularized towards the current ones."""
    scored_texts = texts.select(
        F.xxhash64("text").alias("draw"),
        "toxic",
        _top_word_margins("text", model).alias("margins"),
    )
    sample = (
        materialize(scored_texts.dropna())
        .orderBy("draw")
        .limit(training.max_documents)
        .toArrow()
    )
    labels = sample["toxic"].to_numpy()
    if labels.all() or not labels.any():
        return model
    features = np.pad(
        sample["margins"].to_pylist(), ((0, 0), (0, 1)), constant_values=1
    )
    weights = prior = np.array([*model.weights, model.intercept])
    # Böhning's bound on the Hessian guarantees that every step decreases the loss.
    inverse_hessian_bound = np.linalg.inv(
        features.T @ features / 4 + np.eye(len(prior))
    )
    for _ in range(1_000):
        errors = (1 + np.tanh(features @ weights / 2)) / 2 - labels
        weights = weights - inverse_hessian_bound @ (
            features.T @ errors + weights - prior
        )
    return replace(
        model, weights=tuple(weights[:-1].tolist()), intercept=float(weights[-1])
    )


def _top_word_margins(text: Column | str, model: ToxicityModel) -> Column:
    """Return the highest distinct word margins of each text, floored at `_CLEAN_MARGIN`.

    A positive n-gram margin replaces the top word margin if it is higher. N-grams are not ranked separately, because
    a toxic word would then be counted again for each n-gram that contains it.
    """

    @F.arrow_udf("array<double>")
    def compute_top_margins(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from _compute_ranked_margins(model, batches)

    return compute_top_margins(sanitise_text(text))


def _compute_ranked_margins(
    model: ToxicityModel, batches: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    margin_cache = WordCache(_build_token_scorer(model.svm, _CLEAN_MARGIN))
    score_ngrams = _build_token_scorer(model.phrase_svm, 0.0)
    for texts in iter_text_slices(batches, _SLICE_BYTES):
        tokens, text_indices = _tokenize(texts)
        ngrams, ngram_text_indices = _join_adjacent_tokens(tokens, text_indices)
        # Most n-grams never recur, so deduplicate them within each slice instead of caching them.
        encoded = ngrams.dictionary_encode()
        ngram_margins = score_ngrams(encoded.dictionary).take(encoded.indices)
        max_ngram_margins = _max_by_group(
            ngram_margins.to_numpy(), ngram_text_indices, len(texts)
        )
        margins = margin_cache(tokens).to_numpy()
        top_margins = []
        keep_mask = margins > _CLEAN_MARGIN
        for _ in range(_TOP_K_WORDS):
            margins = margins[keep_mask]
            text_indices = text_indices[keep_mask]
            top_margins.append(
                np.maximum(
                    _max_by_group(margins, text_indices, len(texts)), _CLEAN_MARGIN
                )
            )
            keep_mask = margins < top_margins[-1][text_indices]
        top_margins[0] = np.where(
            max_ngram_margins > 0,
            np.maximum(top_margins[0], max_ngram_margins),
            top_margins[0],
        )
        yield pa.array(np.transpose(top_margins).tolist())


def _build_token_scorer(svm: WordSvm, floor: float) -> Callable[[pa.Array], pa.Array]:
    """Build a scorer for the maximum margin over each token's variants. Margins below `floor` are not distinguished."""
    slot_weights = svm.slot_weights()

    def score_tokens(tokens: pa.Array) -> pa.Array:
        variants, token_indices = _expand_token_variants(tokens)
        words, variant_indices = _normalise_words(variants)
        return pa.array(
            _max_by_group(
                svm.margins(words, slot_weights, floor),
                token_indices[variant_indices],
                len(tokens),
            )
        )

    return score_tokens


def _explode_sentences(text: str) -> Column:
    return F.explode(F.regexp_extract_all(text, F.lit(_SENTENCE_PATTERN), 0)).alias(
        "sentence"
    )


def _fit_multi_instance_svm(
    candidates: pa.Array,
    bag_ids: np.ndarray,
    clean_words: pa.Array,
    training: TrainingConfig,
) -> WordSvm:
    """Fit an MI-SVM. The first round weights a bag's candidates equally; later rounds use only the top-scoring one."""
    if not len(candidates) or not len(clean_words):
        return WordSvm(training.kernel, [], [], bias=_CLEAN_MARGIN)
    rng = np.random.default_rng(0)
    encoded = candidates.dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    instance_weights = 1 / np.bincount(bag_ids)[bag_ids]
    hard_negatives = rng.permutation(len(clean_words))[: training.clean_words_per_round]
    for remaining_rounds in reversed(range(training.rounds)):
        weights = np.bincount(word_ids, instance_weights)
        positive_ids = np.argsort(-weights, kind="stable")[: np.count_nonzero(weights)]
        toxic = encoded.dictionary.take(positive_ids)
        clean = clean_words.take(hard_negatives)
        toxic_landmarks = toxic[: training.landmarks // 2]
        sampled_ids = rng.choice(
            positive_ids,
            training.disguises,
            p=weights[positive_ids] ** 2 / (weights**2).sum(),
        )
        augmented = _insert_random_letter(encoded.dictionary.take(sampled_ids), rng)
        model = WordSvm.fit(
            training.kernel,
            landmarks=pa.concat_arrays(
                [toxic_landmarks, clean[: training.landmarks - len(toxic_landmarks)]]
            ),
            words=pa.concat_arrays([toxic, augmented, clean]),
            signs=np.repeat([1, -1], [len(toxic) + len(augmented), len(clean)]),
            costs=np.append(weights[positive_ids], np.ones(len(augmented) + len(clean)))
            * training.cost,
        )
        if not remaining_rounds:
            break
        slot_weights = model.slot_weights()
        margins = model.margins(encoded.dictionary, slot_weights)[word_ids]
        instance_weights = (
            margins == _max_by_group(margins, bag_ids, bag_ids.max() + 1)[bag_ids]
        ).astype(float)
        clean_margins = model.margins(clean_words, slot_weights)
        hard_negatives = np.union1d(
            hard_negatives,
            np.argsort(-clean_margins, kind="stable")[: training.clean_words_per_round],
        )
        hard_negatives = hard_negatives[
            np.argsort(-clean_margins[hard_negatives], kind="stable")
        ]
    return model


def _insert_random_letter(words: pa.Array, rng: np.random.Generator) -> pa.Array:
    def insert_letter(word: str) -> str:
        position = rng.integers(1, max(len(word), 2))
        return (
            word[:position]
            + ascii_lowercase[rng.integers(len(ascii_lowercase))]
            + word[position:]
        )

    return pa.array([insert_letter(word) for word in words.to_pylist()], words.type)


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the normalised words to score and their source text indices."""
    tokens, text_indices = _tokenize(texts)
    words, token_indices = _normalise_words(tokens)
    return words, text_indices[token_indices]


def _extract_phrases(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the normalised token n-grams and their source text indices."""
    ngrams, text_indices = _join_adjacent_tokens(*_tokenize(texts))
    words, ngram_indices = _normalise_words(ngrams)
    return words, text_indices[ngram_indices]


def _join_adjacent_tokens(
    tokens: pa.Array, text_indices: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return short token n-grams joined without whitespace, and their text indices. N-grams never span clauses."""
    trimmed = pc.ascii_rtrim_whitespace(tokens)
    parts = pc.ascii_rtrim(trimmed, ".,;:?")
    lengths = pc.utf8_length(parts).to_numpy()
    can_join_next = (
        (lengths > 0)
        & (lengths == pc.utf8_length(trimmed).to_numpy())
        & (np.diff(text_indices, append=-1) == 0)
    )
    starts, ngram_lengths, ngrams, ngram_text_indices = (
        np.arange(len(tokens)),
        lengths,
        [],
        [],
    )
    for n in _TOKEN_NGRAM_SIZES:
        can_extend = can_join_next[starts + n - 2]
        starts, ngram_lengths = (
            starts[can_extend],
            ngram_lengths[can_extend] + lengths[starts[can_extend] + n - 1],
        )
        starts, ngram_lengths = (
            starts[ngram_lengths <= _MAX_JOINED_LENGTH],
            ngram_lengths[ngram_lengths <= _MAX_JOINED_LENGTH],
        )
        ngram_parts = [parts.take(starts + offset) for offset in range(n)]
        ngrams.append(
            pc.binary_join_element_wise(*ngram_parts, pa.scalar("", parts.type))
        )
        ngram_text_indices.append(text_indices[starts])
    return pa.concat_arrays(ngrams), np.concatenate(ngram_text_indices)


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return whitespace-delimited tokens and their text indices, merging runs of single characters into one token."""
    data, offsets = get_text_buffers(texts)
    is_space = np.pad(data <= ord(" "), 1, constant_values=True)
    can_start = is_space[:-1].copy()
    can_end = is_space[1:].copy()
    can_start[offsets] = can_end[offsets] = True
    is_start = can_start[:-1] & ~is_space[1:-1]

    starts = np.flatnonzero(is_start)
    first_bytes = data[starts]
    character_bytes = (
        1
        + (first_bytes >= 0xC0).astype(int)
        + (first_bytes >= 0xE0)
        + (first_bytes >= 0xF0)
    )
    single_char_indices = np.flatnonzero(can_end[starts + character_bytes])
    text_ids = np.searchsorted(offsets, starts[single_char_indices], side="right")
    continues_run = (np.diff(single_char_indices, prepend=-2) == 1) & (
        np.diff(text_ids, prepend=0) == 0
    )
    run_ids = np.cumsum(~continues_run)
    is_start[
        starts[
            single_char_indices[
                continues_run & (np.bincount(run_ids)[run_ids] >= _SPELLED_OUT_LETTERS)
            ]
        ]
    ] = False

    tokens, token_offsets = split_words(data, offsets, is_start)
    return tokens, np.repeat(np.arange(len(texts)), np.diff(token_offsets))


def _normalise_words(tokens: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return lowercase, letters-only words and their token indices. Long words are split into overlapping windows."""
    letters = pc.utf8_lower(pc.ascii_rtrim(tokens, " \n.,"))
    is_non_alpha = pc.invert(pc.utf8_is_alpha(letters))
    stripped = pc.replace_substring_regex(letters.filter(is_non_alpha), r"\PL", "")
    letters = pc.replace_with_mask(letters, is_non_alpha, stripped)
    lengths = pc.utf8_length(letters).to_numpy()
    short_indices = np.flatnonzero((lengths > 0) & (lengths <= _MAX_WORD_LENGTH))
    long_indices = np.flatnonzero(lengths > _MAX_WORD_LENGTH)
    long_words = letters.take(long_indices).to_pylist()
    stride = _MAX_WORD_LENGTH // 2
    slices = [
        [word[i : i + _MAX_WORD_LENGTH] for i in range(0, len(word) - stride, stride)]
        for word in long_words
    ]
    windows = pa.array(slices, pa.list_(letters.type))
    words = pa.concat_arrays([letters.take(short_indices), windows.flatten()])
    return words, np.append(
        short_indices, long_indices[pc.list_parent_indices(windows).to_numpy()]
    )


def _expand_token_variants(tokens: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the tokens followed by their variants (leetspeak decoded, split on non-letters), with token indices."""
    trimmed = pc.ascii_rtrim(tokens, " \n.,!")
    mixed_indices = np.flatnonzero(pc.invert(pc.utf8_is_alpha(trimmed)))
    mixed_indices = mixed_indices[
        np.flatnonzero(pc.match_substring_regex(trimmed.take(mixed_indices), r"\pL"))
    ]
    decoded = mixed_tokens = trimmed.take(mixed_indices)
    for symbol, letter in _LEETSPEAK_MAP.items():
        decoded = pc.replace_substring(decoded, symbol, letter)
    changed_indices = np.flatnonzero(pc.not_equal(mixed_tokens, decoded))
    compound_indices = np.flatnonzero(
        pc.match_substring_regex(mixed_tokens, r"\pL\PL+\pL")
    )
    parts = pc.split_pattern_regex(mixed_tokens.take(compound_indices), r"\PL+")
    token_indices = [
        np.arange(len(tokens)),
        mixed_indices[changed_indices],
        np.repeat(mixed_indices[compound_indices], np.diff(parts.offsets)),
    ]
    return pa.concat_arrays(
        [tokens, decoded.take(changed_indices), parts.flatten()]
    ), np.concatenate(token_indices)


def _max_by_group(values: np.ndarray, group_ids: np.ndarray, count: int) -> np.ndarray:
    maxima = np.full(count, -np.inf)
    np.maximum.at(maxima, group_ids, values)
    return maxima
