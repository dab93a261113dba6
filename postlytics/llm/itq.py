"""Iterative quantisation (Gong and Lazebnik, 2011): binary codes, split into substrings for multi-index hashing."""

from typing import NamedTuple

import numpy as np

_BITS_PER_ROTATION = 64
_ITERATIONS = 20
_MAX_TABLES = 128
_MAX_SUBSTRING_BITS = 40
# With this many bits beyond log2 of the vector count, one vector in eight has a random bucket collision.
_SPARE_BITS = 3
_N_PROBES = 4096
# Centring balances the bits but widens angles. Capping the centre's norm here limits that to a factor of two.
_MAX_CENTRE_NORM = 0.5
_RADIUS_MARGIN = 1.5


class BinaryCoder(NamedTuple):
    """A binary encoder with ``bits`` bits per table. Pairs beyond Hamming distance ``radius`` are not reranked."""

    centre: np.ndarray
    projection: np.ndarray
    bits: int
    radius: int

    def substrings(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Encode each unit vector as one integer per table, truncating or repeating the projection to fit."""
        n, dimension = unit_vectors.shape
        centred = (
            unit_vectors - self.centre
            if dimension == len(self.centre)
            else unit_vectors
        )
        signs = (
            centred @ np.resize(self.projection, (dimension, self.projection.shape[1]))
            > 0
        )
        return signs.reshape(n, -1, self.bits) @ (1 << np.arange(self.bits))


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale non-zero rows to unit L2 norm, avoiding overflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def learn_rotation(
    points: np.ndarray, rng: np.random.Generator, iterations: int = _ITERATIONS
) -> np.ndarray:
    """Learn a rotation from a random start by alternating sign quantisation and orthogonal Procrustes updates."""
    rotation = np.linalg.qr(rng.normal(size=(points.shape[1],) * 2))[0]
    for _ in range(iterations):
        # The small regularisation term preserves the rotation in directions that the points do not span.
        u, _, vt = np.linalg.svd(
            points.T @ np.sign(points @ rotation) + 1e-6 * rotation
        )
        rotation = u @ vt
    return rotation


def fit_coder(
    sample: np.ndarray, n_vectors: int, min_cosine: float, recall: float
) -> BinaryCoder:
    """Fit a binary encoder on a sample of unit vectors, for an index of ``n_vectors``.

    The rotations are trained on half of the sample. Tables are added until a fraction ``recall`` of held-out pairs
    at exactly ``min_cosine`` collide in at least one table. Substrings are shortened if that requires too many
    tables, so the index size affects search cost but not recall.
    """
    rng = np.random.default_rng(0)
    training = sample[::2]
    held_out = sample[len(sample) > 1 :: 2]
    centre = training.mean(axis=0)
    centre *= _MAX_CENTRE_NORM / max(np.linalg.norm(centre), _MAX_CENTRE_NORM)
    centred = training - centre
    principal_axes = np.linalg.eigh(centred.T @ centred)[1][:, -_BITS_PER_ROTATION:]
    projected = centred @ principal_axes
    probes, neighbours = (
        vectors - centre
        for vectors in _generate_pairs_at_cosine(held_out, min_cosine, rng)
    )

    projection = np.empty((len(centre), 0))
    bit_diffs = np.empty((_N_PROBES, 0), bool)
    for bits in range(
        min(n_vectors.bit_length() + _SPARE_BITS, _MAX_SUBSTRING_BITS), 0, -1
    ):
        missed = np.ones(_N_PROBES, bool)
        for end in range(bits, bits * _MAX_TABLES + 1, bits):
            while projection.shape[1] < end:
                hyperplanes = principal_axes @ learn_rotation(projected, rng)
                projection = np.hstack([projection, hyperplanes])
                bit_diffs = np.hstack(
                    [
                        bit_diffs,
                        (probes @ hyperplanes > 0) != (neighbours @ hyperplanes > 0),
                    ]
                )
            missed &= bit_diffs[:, end - bits : end].any(axis=1)
            if missed.mean() <= 1 - recall:
                radius = int(_RADIUS_MARGIN * bit_diffs[:, :end].sum(axis=1).max())
                return BinaryCoder(centre, projection[:, :end], bits, radius)
    raise ValueError(
        f"Binary codes cannot find pairs of cosine {min_cosine} with a recall of {recall}"
    )


def _generate_pairs_at_cosine(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Generate worst-case pairs: pad the input with random vectors and give each a neighbour at exactly ``cosine``."""
    shape = (_N_PROBES, unit_vectors.shape[1])
    probes = np.vstack([unit_vectors, l2_normalize(rng.normal(size=shape))])[:_N_PROBES]
    if shape[1] == 1:
        return probes, probes
    directions = rng.permutation(probes) + l2_normalize(rng.normal(size=shape)) / 2
    directions = l2_normalize(
        directions - probes * np.sum(directions * probes, axis=1, keepdims=True)
    )
    return probes, cosine * probes + np.sqrt(1 - cosine**2) * directions
