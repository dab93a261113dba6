import numpy as np
import pytest

from postlytics.llm.embedding_dedup import near_duplicate_vectors
from postlytics.llm.itq import fit_coder, learn_rotation, l2_normalize
from tests.comparing import assert_rows
from tests.llm.corpus import min_reachable_ids

SCHEMA = "vec_id long, embedding array<float>"


def rotate_vectors(unit_vectors, cosine, rng):
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal = l2_normalize(
        orthogonal
        - unit_vectors * np.sum(orthogonal * unit_vectors, axis=1, keepdims=True)
    )
    return cosine * unit_vectors + (1 - cosine**2) ** 0.5 * orthogonal


def test_rotation_is_orthogonal_and_reduces_quantization_error():
    points = np.random.default_rng(0).normal(size=(2000, 16)) * np.linspace(0.2, 3, 16)
    initial, learned = (
        learn_rotation(points, np.random.default_rng(1), iterations)
        for iterations in (0, 20)
    )
    initial_error, final_error = (
        np.square(np.sign(points @ rotation) - points @ rotation).sum()
        for rotation in (initial, learned)
    )
    assert learned @ learned.T == pytest.approx(np.eye(16), abs=1e-9)
    assert (
        final_error < initial_error
        and np.abs(np.sign(points @ learned).mean(axis=0)).max() < 0.15
    )


@pytest.mark.parametrize(
    ("n_vectors", "dimension", "shift"),
    [(2, 64, 0), (10**4, 64, 0), (10**9, 64, 1), (10**4, 200, 0), (100, 2, 0)],
)
def test_recall_at_threshold_is_high_across_sizes_and_distributions(
    n_vectors, dimension, shift
):
    rng = np.random.default_rng(2)
    sample, held_out = np.split(
        l2_normalize(rng.normal(shift, size=(2000, dimension))), 2
    )
    coder = fit_coder(sample[:n_vectors], n_vectors, 0.95, 0.999)
    differences = coder.substrings(held_out) ^ coder.substrings(
        rotate_vectors(held_out, 0.95, rng)
    )
    assert (
        np.mean(
            (differences == 0).any(axis=1)
            & (np.bitwise_count(differences).sum(axis=1) <= coder.radius)
        )
        > 0.98
    )


def test_links_and_groups_match_brute_force(spark):
    rng = np.random.default_rng(3)
    base = l2_normalize(rng.normal(size=(200, 32)))
    chain = [base[:1]]
    for _ in range(12):
        chain.append(rotate_vectors(chain[-1], 0.97, rng))
    dense_cluster = rotate_vectors(np.repeat(base[1:2], 120, axis=0), 0.99, rng)
    above_threshold = rotate_vectors(base[10:40], 0.96, rng)
    below_threshold = rotate_vectors(base[40:70], 0.945, rng)
    valid = np.vstack(
        [
            base,
            *chain,
            dense_cluster,
            above_threshold,
            below_threshold,
            base[:3] * 1e30,
            np.repeat(base[10:11], 40, axis=0),
        ]
    ).tolist()
    invalid = [
        None,
        [],
        [0.0] * 32,
        [None, *valid[0][1:]],
        [float("nan")] * 32,
        [float("inf"), *valid[0][1:]],
    ]
    vectors = (
        valid
        + [[1.0, 2.0], [1.0, 2.1], [1.0, 2.0, 0.0], valid[5], valid[5]]
        + invalid * 2
    )
    ids = [*range(len(valid) + 3), 5, None, *range(-12, 0)]

    adjacency = np.zeros((len(ids),) * 2, bool)
    for dimension in (32, 2):
        rows = [
            row for row, vector in enumerate(vectors[:-12]) if len(vector) == dimension
        ]
        unit_vectors = l2_normalize(
            np.array([vectors[row] for row in rows], np.float32)
        )
        adjacency[np.ix_(rows, rows)] = (
            unit_vectors @ unit_vectors.T >= 0.95
        ) & ~np.eye(len(rows), dtype=bool)
    groups = min_reachable_ids(ids, adjacency)

    vectors_df = spark.createDataFrame(list(zip(ids, vectors)), SCHEMA).selectExpr(
        "*", "0 AS node", "0 AS n_links"
    )
    expected = zip(
        ids,
        adjacency.sum(axis=1).tolist(),
        groups,
        (vec_id == group for vec_id, group in zip(ids, groups)),
    )
    assert_rows(near_duplicate_vectors(vectors_df, part_rows=16), expected)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, [0.0])]])
def test_input_without_valid_vectors_has_no_links(spark, rows):
    result = near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA))
    assert_rows(result, [(vec_id, 0, vec_id, True) for vec_id, _ in rows])
