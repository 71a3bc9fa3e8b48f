"""Brute-force reference implementations of the operators."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from itertools import combinations


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def text_statistics(text: str | None) -> tuple[int, int, int, int, int, bool]:
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed)."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum((text or "").count(symbol) for symbol in "#*$%&|<>")
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def remove_repeated_spans(
    texts: Mapping[int, str | None], width: int
) -> dict[int, tuple[list[tuple[int, int]], bytes]]:
    """Return the removed spans and remaining bytes of each text."""
    encoded_texts = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    ngram_counts = Counter(
        data[start : start + width]
        for data in encoded_texts.values()
        for start in range(len(data) - width + 1)
    )
    results = {}
    for doc_id, data in encoded_texts.items():
        removal_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if ngram_counts[data[start : start + width]] > 1:
                removal_mask[start : start + width] = b"\1" * width
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        results[doc_id] = spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
    return results


def build_shingles(text: str | None, width: int) -> set[tuple[bytes, ...]]:
    words = [word.encode().lower() for word in split_words(text)]
    return (
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
        }
        if words
        else set()
    )


def find_similar_pairs(
    shingle_sets: Mapping[int, set], threshold_percent: int
) -> list[tuple[int, int]]:
    """Return all pairs that meet the Jaccard similarity threshold. Disjoint sets cannot match and are skipped."""
    inverted_index = defaultdict(list)
    for doc_id, shingles in shingle_sets.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter()
    for doc_ids, shingles in Counter(map(tuple, inverted_index.values())).items():
        for pair in combinations(doc_ids, 2):
            overlaps[pair] += shingles
    return [
        (a, b)
        for (a, b), overlap in overlaps.items()
        if 100 * overlap
        >= threshold_percent * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]


def components_with_degrees(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, tuple[int, int]]:
    """Map each node to (smallest node in its connected component, degree)."""
    adjacency = {node: set() for node in nodes}
    for src, dst in edges:
        adjacency[src].add(dst)
        adjacency[dst].add(src)
    component = {}
    for start in sorted(adjacency):
        frontier = [start]
        while frontier:
            if (node := frontier.pop()) not in component:
                component[node] = start
                frontier.extend(adjacency[node])
    return {
        node: (component[node], len(neighbours))
        for node, neighbours in adjacency.items()
    }


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        previous_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    previous_row[j + 1] + 1,
                    previous_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


def remove_duplicate_lines(
    texts: Mapping[int, str | None],
    max_edits: int,
    min_chars: int,
    edit_percent: int = 0,
) -> dict[int, str | None]:
    seen_lines, results = [], {}

    def is_duplicate(line: str, other: str) -> bool:
        max_distance = max(max_edits, max(len(line), len(other)) * edit_percent // 100)
        comparable = (
            min(len(line), len(other)) >= min_chars
            and abs(len(line) - len(other)) <= max_distance
        )
        return line == other or (
            comparable and edit_distance(line, other) <= max_distance
        )

    for doc_id, text in sorted(texts.items()):
        retained_lines = []
        for line in (text or "").split("\n"):
            if not split_words(line) or not any(
                is_duplicate(line, other) for other in seen_lines
            ):
                retained_lines.append(line)
            if split_words(line):
                seen_lines.append(line)
        results[doc_id] = None if text is None else "\n".join(retained_lines)
    return results
