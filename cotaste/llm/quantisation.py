"""Binary codes from iterative quantisation (Gong and Lazebnik, 2011), split into keys for multi-index hashing."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from cotaste.errors import ConvergenceError

_BITS_PER_ROTATION = 64
_ROTATION_ITERATIONS = 20
_MAX_TABLES = 2_000
# Centring balances the bits, but a centre inside a cluster makes nearby vectors point in different directions.
_MAX_CENTRE_NORM = 0.4


@dataclass(frozen=True, eq=False)
class MultiIndex:
    """Multi-probe hash index over binary codes, computed as the sign of `(vector - centre) @ projection`.

    Each `key_bits`-bit substring is the vector's key in one hash table. In each table, a vector also probes the keys
    at Hamming distance one that flip one of its `probes` lowest-margin bits (Norouzi et al., 2012; Lv et al., 2007).
    """

    centre: np.ndarray
    projection: np.ndarray
    key_bits: int
    probes: int

    @property
    def tables(self) -> int:
        """The number of hash tables, one per complete substring of the code."""
        return self.projection.shape[1] // self.key_bits

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return hash keys indexed by [vector, table, probe], where probe 0 is the vector's own key."""
        projected = (unit_vectors - self.centre) @ self.projection[
            :, : self.tables * self.key_bits
        ]
        margins = projected.reshape(len(unit_vectors), self.tables, self.key_bits)
        base_keys = ((margins > 0) @ (1 << np.arange(self.key_bits)))[..., None]
        probe_bits = np.argpartition(np.abs(margins), self.probes, axis=2)[
            ..., : self.probes
        ]
        return np.concatenate([base_keys, base_keys ^ (1 << probe_bits)], axis=2)


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm. All rows must be non-zero."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def learn_rotation(
    points: np.ndarray, rng: np.random.Generator, iterations: int = _ROTATION_ITERATIONS
) -> np.ndarray:
    """Learn a rotation that aligns centred points with hypercube vertices, spreading their variance evenly.

    Alternates between taking the signs and solving the orthogonal Procrustes problem for them.
    """
    rotation = np.linalg.qr(rng.standard_normal((points.shape[1], points.shape[1])))[0]
    for _ in range(iterations):
        u, _, vt = np.linalg.svd(points.T @ np.sign(points @ rotation))
        rotation = u @ vt
    return rotation


def fit_index(
    sample: np.ndarray, key_bits: int, probes: int, min_cosine: float, recall: float
) -> MultiIndex:
    """Fit an index, extending the code one learned rotation at a time until it reaches `recall` on worst-case pairs.

    These pairs match each vector with a copy rotated to a cosine similarity of exactly `min_cosine`. They come from
    a held-out half of the sample, because recall on training vectors is overestimated. The sample must contain at
    least two vectors.

    Recall must hold for two kinds of perturbation: isotropic, and along differences between vectors. In high
    dimensions the projection discards most of the first kind, while the second lies along its principal components.
    """
    rng = np.random.default_rng(0)
    train = l2_normalise(sample[::2])
    holdout = l2_normalise(sample[1::2])
    centre = train.mean(axis=0)
    centre /= max(np.linalg.norm(centre) / _MAX_CENTRE_NORM, 1)
    centred = train - centre
    components = np.linalg.eigh(centred.T @ centred)[1][:, -_BITS_PER_ROTATION:]

    queries = holdout[rng.integers(len(holdout), size=2_000)]
    noise = rng.standard_normal(queries.shape)
    endpoints = [
        split[rng.integers(len(split), size=len(queries))] for split in (train, holdout)
    ]
    # A little isotropic noise keeps the direction defined when a difference is zero or parallel to its query.
    directions = np.vstack([noise, endpoints[0] - endpoints[1] + 1e-9 * noise])
    queries = np.vstack([queries, queries])
    neighbours = _rotate_to_cosine(queries, min_cosine, directions)
    projection = np.empty((train.shape[1], 0))
    found = np.zeros(len(queries), bool)
    num_tables = 0
    while num_tables < _MAX_TABLES:
        # In low dimensions, training keeps converging to the same few rotations, so later ones are left random.
        iterations = (
            _ROTATION_ITERATIONS
            if projection.shape[1] < components.shape[1] ** 2
            else 0
        )
        projection = np.hstack(
            [
                projection,
                components @ learn_rotation(centred @ components, rng, iterations),
            ]
        )
        untested_index = MultiIndex(
            centre, projection[:, num_tables * key_bits :], key_bits, probes
        )
        query_keys = untested_index.keys(queries)
        neighbour_keys = untested_index.keys(neighbours)
        for collisions in (
            (
                (query_keys == neighbour_keys[..., :1])
                | (neighbour_keys == query_keys[..., :1])
            )
            .any(axis=2)
            .T
        ):
            found = found | collisions
            num_tables = num_tables + 1
            if found.reshape(2, -1).mean(axis=1).min() >= recall:
                return MultiIndex(
                    centre, projection[:, : num_tables * key_bits], key_bits, probes
                )
    raise ConvergenceError(
        f"{_MAX_TABLES} tables do not reach a recall of {recall} at a cosine of {min_cosine}"
    )


def _rotate_to_cosine(
    unit_vectors: np.ndarray, cosine: float, directions: np.ndarray
) -> np.ndarray:
    if unit_vectors.shape[1] == 1:
        return unit_vectors
    orthogonal = l2_normalise(
        directions
        - unit_vectors * (directions * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal
