"""A word-level support vector machine using the gap-weighted subsequence kernel (Lodhi et al., 2002).

Word similarity is based on shared subsequences, each down-weighted by the number of characters it skips. Inserting
a character therefore reduces similarity only slightly, whereas it would break every n-gram spanning that position.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa

from cotaste.llm.batches import batch_words_by_length

_SLOT_BITS = 22
_GAP_BITS = 4
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CELLS_PER_BATCH = 1 << 14
_MAX_NEWTON_ITERATIONS = 50
# Keeps the upper bound conservative despite single-precision rounding.
_ROUNDING_TOLERANCE = 1e-3


@dataclass(frozen=True)
class SubsequenceKernel:
    """Normalised kernel over subsequences of length `order` that skip at most `max_gaps` characters.

    Both word boundaries count as characters. Subsequences are hashed into about four million slots.
    """

    order: int = 3
    max_gaps: int = 3
    decay: float = 0.7

    def features(
        self, words: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (word indices, subsequence hash slots, normalised weights) for each batch of equal-length words."""
        for indices, slots, gaps in self._subsequences(words):
            yield indices, slots, self._weights(slots, gaps)

    def products(
        self, words: pa.Array, slot_weights: np.ndarray, floor: float
    ) -> np.ndarray:
        """Return the dot product of each word's features with `slot_weights`, or -inf if provably below `floor`.

        The exact norm is expensive. Assuming no repeated subsequences gives a lower bound on it that prunes most words.
        """
        products = np.full(len(words), 0.0)
        for indices, slots, gaps in self._subsequences(words):
            values = slot_weights.take(slots)
            discounts = self._discounts[gaps]
            may_reach_floor = (
                np.maximum(values @ discounts, 0) / np.linalg.norm(discounts)
                + _ROUNDING_TOLERANCE
                >= floor
            )
            products[indices] = -np.inf
            if may_reach_floor.any():
                products[indices[may_reach_floor]] = (
                    values[may_reach_floor]
                    * self._weights(slots[may_reach_floor], gaps)
                ).sum(axis=1)
        return products

    def matrix(self, words: pa.Array, landmarks: pa.Array) -> np.ndarray:
        """Compute the kernel matrix between `words` and `landmarks`."""
        landmark_batches = list(self.features(landmarks))
        used_slots = np.unique(
            np.concatenate([slots.ravel() for _, slots, _ in landmark_batches])
        )
        slot_to_row = np.zeros(1 << _SLOT_BITS, np.int32)
        slot_to_row[used_slots] = np.arange(1, len(used_slots) + 1)
        landmark_features = np.zeros((len(used_slots) + 1, len(landmarks)), np.float32)
        for indices, slots, weights in landmark_batches:
            np.add.at(
                landmark_features, (slot_to_row[slots], indices[:, None]), weights
            )
        kernel_matrix = np.zeros((len(words), len(landmarks)), np.float32)
        for indices, slots, weights in self.features(words):
            for index, rows, row_weights in zip(indices, slot_to_row[slots], weights):
                kernel_matrix[index] = row_weights @ landmark_features[rows]
        return kernel_matrix

    def _subsequences(
        self, words: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (word indices, subsequence hash slots, gap counts) for each batch of equal-length words."""
        get_positions = cache(self._picks)
        for indices, chars in batch_words_by_length(words, _CELLS_PER_BATCH):
            padded_chars = np.ones(
                (max(chars.shape[1] + 2, self.order), len(chars)), np.uint32
            )
            padded_chars[1 : chars.shape[1] + 1] = chars.T
            positions = get_positions(len(padded_chars))
            slots = (padded_chars * _HASH_MULTIPLIER)[positions[:, 0]]
            for next_positions in positions.T[1:]:
                slots ^= slots >> 15
                slots += padded_chars[next_positions]
                slots *= _HASH_MULTIPLIER
            slots >>= 32 - _SLOT_BITS
            gaps = (positions[:, -1] - positions[:, 0] + 1 - self.order).astype(
                np.uint32
            )
            yield indices, np.ascontiguousarray(slots.T), gaps

    def _weights(self, slots: np.ndarray, gaps: np.ndarray) -> np.ndarray:
        return self._discounts[gaps] / self._norms(slots, gaps)[:, None]

    @property
    def _discounts(self) -> np.ndarray:
        return self.decay ** np.arange(1 << _GAP_BITS, dtype=np.float32)

    def _picks(self, length: int) -> np.ndarray:
        """Return the character positions of every subsequence in a word of the given length."""
        offsets = np.array(
            [
                (0, *rest)
                for rest in combinations(
                    range(1, self.order + self.max_gaps), self.order - 1
                )
            ]
        )
        positions = (np.arange(length)[:, None, None] + offsets).reshape(-1, self.order)
        return positions[positions[:, -1] < length]

    def _norms(self, slots: np.ndarray, gaps: np.ndarray) -> np.ndarray:
        """Compute each word's norm, sqrt(kernel(word, word)). Sorting makes repeated subsequences adjacent."""
        sorted_keys = np.sort((slots << _GAP_BITS) | gaps, axis=1)
        weights = self._discounts[sorted_keys & ((1 << _GAP_BITS) - 1)]
        sorted_keys = sorted_keys >> _GAP_BITS
        squared_norms = np.square(weights).sum(axis=1)
        active_rows = np.arange(len(slots))
        for lag in range(1, slots.shape[1]):
            is_same_slot = sorted_keys[:, lag:] == sorted_keys[:, :-lag]
            squared_norms[active_rows] += 2 * np.einsum(
                "ij,ij->i", weights[:, lag:] * is_same_slot, weights[:, :-lag]
            )
            if not (has_repeats := is_same_slot.any(axis=1)).any():
                break
            active_rows = active_rows[has_repeats]
            sorted_keys = sorted_keys[has_repeats]
            weights = weights[has_repeats]
        return np.sqrt(squared_norms)


@dataclass(frozen=True, eq=False)
class WordSvm:
    """Kernel SVM where margin(word) = bias + the sum of coefficient * kernel(word, landmark) over all landmarks."""

    kernel: SubsequenceKernel
    landmarks: list[str]
    coefficients: list[float]
    bias: float

    @classmethod
    def fit(
        cls,
        kernel: SubsequenceKernel,
        landmarks: pa.Array,
        words: pa.Array,
        signs: np.ndarray,
        costs: np.ndarray,
    ) -> WordSvm:
        """Train in the Nyström feature space spanned by the landmarks (Williams and Seeger, 2001)."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            kernel.matrix(landmarks, landmarks).astype(np.float64)
        )
        whitening = (
            eigenvectors[:, eigenvalues > 1e-4]
            / np.sqrt(eigenvalues[eigenvalues > 1e-4])
        ).astype(np.float32)
        features = np.pad(
            kernel.matrix(words, landmarks) @ whitening,
            ((0, 0), (0, 1)),
            constant_values=1,
        )
        weights = _fit_squared_hinge_svm(features, signs, costs)
        return cls(
            kernel,
            landmarks.to_pylist(),
            (whitening @ weights[:-1]).tolist(),
            float(weights[-1]),
        )

    def slot_weights(self) -> np.ndarray:
        """Aggregate the landmarks into one weight per hash slot, so scoring cost is independent of landmark count."""
        weight_table = np.zeros(1 << _SLOT_BITS, np.float32)
        coefficients = np.array(self.coefficients, np.float32)
        for indices, slots, weights in self.kernel.features(
            pa.array(self.landmarks, pa.string())
        ):
            np.add.at(weight_table, slots, weights * coefficients[indices, None])
        return weight_table

    def margins(
        self, words: pa.Array, slot_weights: np.ndarray, floor: float = -np.inf
    ) -> np.ndarray:
        """Return each word's decision value, clamped to at least `floor`. An empty word's value is the bias."""
        return np.maximum(
            self.bias + self.kernel.products(words, slot_weights, floor - self.bias),
            floor,
        )


def _fit_squared_hinge_svm(
    features: np.ndarray, signs: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Solve the primal by Newton's method: refit ridge regression on examples within the margin until that set is stable."""
    within_margin = np.ones(len(signs), bool)
    for _ in range(_MAX_NEWTON_ITERATIONS):
        sqrt_costs = np.sqrt(costs[within_margin], dtype=np.float32)
        weighted_features = features[within_margin] * sqrt_costs[:, None]
        hessian = weighted_features.T @ weighted_features + np.eye(features.shape[1])
        weights = np.linalg.solve(
            hessian, weighted_features.T @ (signs[within_margin] * sqrt_costs)
        )
        prev_within_margin = within_margin
        within_margin = signs * (features @ weights.astype(np.float32)) < 1
        if np.array_equal(prev_within_margin, within_margin):
            break
    return weights
