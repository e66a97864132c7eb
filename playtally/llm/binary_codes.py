"""Binary codes for unit vectors using iterative quantisation (ITQ; Gong and Lazebnik, 2011), split into hash keys.

A code consists of the signs of a vector's centred principal components under several learned rotations. Each hash
table is keyed by a different substring of the code. Codes whose Hamming distance is less than the number of tables
are guaranteed to share a key, and codes at several times that distance are still likely to.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

NUM_PRINCIPAL_COMPONENTS = 128
MAX_HASH_TABLES = 96

_NUM_PROBES = 4000
_ROWS_PER_ROTATION = 2000
_ROTATION_ITERATIONS = 15


@dataclass(frozen=True)
class Quantiser:
    """A fitted ITQ model. `projection` has one column per code bit, with `key_bits` columns per hash table."""

    centre: np.ndarray
    projection: np.ndarray
    key_bits: int

    @property
    def tables(self) -> int:
        return self.projection.shape[1] // self.key_bits

    def bits(self, vectors: np.ndarray) -> np.ndarray:
        return (
            pad_or_truncate(vectors, len(self.centre)) - self.centre
        ) @ self.projection > 0

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return each unit vector's key in each hash table."""
        return self.bits(vectors).reshape(len(vectors), self.tables, self.key_bits) @ (
            1 << np.arange(self.key_bits)
        )


def pad_or_truncate(vectors: np.ndarray, dim: int) -> np.ndarray:
    return np.pad(vectors[:, :dim], ((0, 0), (0, max(dim - vectors.shape[1], 0))))


def fit_itq_rotation(projected: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Fit a rotation by alternately binarising the vectors and solving the orthogonal Procrustes problem."""
    rotation = np.linalg.qr(rng.standard_normal((projected.shape[1],) * 2))[0]
    for _ in range(_ROTATION_ITERATIONS):
        # Regularise towards the previous rotation to constrain directions that a small sample does not span.
        u, _, vh = np.linalg.svd(
            projected.T @ np.sign(projected @ rotation) + 1e-3 * rotation
        )
        rotation = u @ vh
    return rotation


def fit_quantiser(
    sample: np.ndarray, threshold: float, key_bits: int, miss_rate: float, seed: int = 0
) -> Quantiser:
    """Fit enough hash tables on a `sample` of unit vectors to miss at most `miss_rate` of the pairs at `threshold`.

    The miss rate is measured on sample vectors paired with copies perturbed to a cosine similarity of `threshold`,
    so more similar pairs are missed less often. If `MAX_HASH_TABLES` tables are not enough, the keys are shortened.
    """
    rng = np.random.default_rng(seed)
    # Shrink the mean: for few or very similar vectors it lies among them, and would give near-duplicates opposite signs.
    centre = sample.sum(axis=0) / (len(sample) + 50)
    centre *= 0.9 / max(np.linalg.norm(centre), 0.9)
    centred = sample - centre
    components = np.linalg.eigh(centred.T @ centred)[1][:, -NUM_PRINCIPAL_COMPONENTS:]
    projected = centred @ components

    probes = _perturb_vectors(
        sample[rng.integers(len(sample), size=_NUM_PROBES)], sample, threshold, rng
    )
    pairs = (
        np.stack([probes, _perturb_vectors(probes, sample, threshold, rng)]) - centre
    ) @ components
    rotations = []
    bit_flips = np.zeros((_NUM_PROBES, 0), bool)
    for n_bits in range(key_bits, 0, -1):
        missed = np.ones(_NUM_PROBES, bool)
        for table in range(MAX_HASH_TABLES):
            while bit_flips.shape[1] < (table + 1) * n_bits:
                rotations.append(
                    fit_itq_rotation(
                        rng.permutation(projected)[:_ROWS_PER_ROTATION], rng
                    )
                )
                bit_flips = np.hstack(
                    [bit_flips, np.not_equal(*(pairs @ rotations[-1] > 0))]
                )
            missed &= bit_flips[:, table * n_bits : (table + 1) * n_bits].any(axis=1)
            if missed.mean() <= miss_rate:
                return Quantiser(
                    centre,
                    components @ np.hstack(rotations)[:, : (table + 1) * n_bits],
                    n_bits,
                )
    raise ValueError(f"binary codes cannot find the pairs at a cosine of {threshold}")


def _perturb_vectors(
    vectors: np.ndarray, sample: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Rotate each vector by arccos(`cosine`), mostly along a direction in which `sample` varies."""
    sample_a, sample_b = sample[rng.integers(len(sample), size=(2, len(vectors)))]
    direction = (
        sample_a
        - sample_b
        + rng.standard_normal(vectors.shape) * 0.1 / np.sqrt(vectors.shape[1])
    )
    direction -= (direction * vectors).sum(axis=1, keepdims=True) * vectors
    direction /= np.maximum(np.linalg.norm(direction, axis=1, keepdims=True), 1e-12)
    return cosine * vectors + np.sqrt(1 - cosine**2) * direction
