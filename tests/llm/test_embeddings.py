from math import inf, nan

import numpy as np
import pytest

from playtally.llm import binary_codes, embeddings, queries
from tests.llm.corpora import make_dataframe, read_sample_rows, normalize_rows

SCHEMA = "vec_id long, embedding array<double>, label int"


def normalize_vectors(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def make_vectors_at_cosine(vectors, cosines, rng):
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return vectors * cosines[:, None] + orthogonal * np.sqrt(1 - cosines**2)[:, None]


def brute_force_clusters(matrix, labels):
    adjacency = (normalize_vectors(matrix) @ normalize_vectors(matrix).T >= 0.98) & (
        labels[:, None] == labels
    )
    component_ids = np.arange(len(matrix))
    while (
        (updated_ids := np.where(adjacency, component_ids, len(matrix)).min(axis=1))
        != component_ids
    ).any():
        component_ids = updated_ids
    return adjacency.sum(axis=1) - 1, component_ids


def groups(spark, matrix, labels, **options):
    vectors_df = make_dataframe(
        spark, zip(range(len(matrix)), matrix.tolist(), labels.tolist()), SCHEMA
    )
    return np.array(
        sorted(embeddings.group_similar_embeddings(vectors_df, **options).collect())
    )[:, 1:].T


def test_itq_rotation_reduces_quantisation_error_and_balances_bits():
    rng = np.random.default_rng(0)
    vectors = normalize_vectors(
        rng.normal(size=(2000, 16)) * np.linspace(0.2, 2, 16) + 0.5
    )
    centred = vectors - vectors.mean(axis=0)
    itq_rotation = binary_codes.fit_itq_rotation(centred, rng)
    random_rotation = np.linalg.qr(rng.normal(size=(16, 16)))[0]
    assert np.allclose(itq_rotation @ itq_rotation.T, np.eye(16))
    assert (
        np.abs(centred @ itq_rotation).sum() > np.abs(centred @ random_rotation).sum()
    )
    assert np.allclose(
        binary_codes.fit_quantiser(vectors, 0.98, 16, 0.01).bits(vectors).mean(axis=0),
        0.5,
        atol=0.08,
    )


@pytest.mark.parametrize("width, offset", [(64, 0), (200, 1)])
def test_recall_at_threshold_against_brute_force(spark, width, offset):
    rng = np.random.default_rng(width)
    base_vectors = normalize_vectors(rng.normal(size=(1200, width)) + offset)
    matrix = np.vstack(
        [
            base_vectors,
            make_vectors_at_cosine(
                base_vectors, rng.uniform(0.976, 0.984, len(base_vectors)), rng
            ),
        ]
    )
    labels = np.tile(rng.integers(3, size=len(base_vectors)), 2)
    degrees, _ = groups(spark, matrix, labels, sample_size=500)
    true_degrees, _ = brute_force_clusters(matrix, labels)
    assert (
        degrees <= true_degrees
    ).all() and degrees.sum() >= 0.98 * true_degrees.sum() > 1000


def test_dense_clusters_duplicates_and_chains_match_brute_force(spark):
    rng = np.random.default_rng(1)
    base_vectors = normalize_vectors(rng.normal(size=(300, 32)))
    dense_cluster = make_vectors_at_cosine(
        base_vectors[[0] * 300], 1 - rng.exponential(0.003, 300), rng
    )
    chain = np.c_[
        np.cos(np.arange(12) * 0.12), np.sin(np.arange(12) * 0.12), np.zeros((12, 30))
    ]
    matrix = rng.permutation(
        np.vstack(
            [
                base_vectors,
                dense_cluster,
                dense_cluster[:20],
                base_vectors[[1] * 50],
                3 * base_vectors[1:9],
                chain,
            ]
        )
    )
    labels = (rng.random(len(matrix)) < 0.1).astype(int)
    assert np.array_equal(
        groups(spark, matrix, labels, block_rows=32, miss_rate=0),
        brute_force_clusters(matrix, labels),
    )


def test_edge_case_rows(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, nan], [inf, 1.0]]
    cases = [
        *[
            (1, [1.0, 2.0], 1, 4, 1),
            (2, [1e300, 2e300], 1, 4, 1),
            (3, [1e-300, 2.1e-300], 1, 4, 1),
        ],
        *[(4, [1.0, 2.0], 1, 4, 1)] * 2,
        *[
            (5, [1.0, 2.0], 2, 0, 5),
            (6, [1.0, 2.0], None, 0, 6),
            (7, [1.0, 2.0], None, 0, 7),
        ],
        (8, [-1.0, -2.0], 1, 0, 8),
        *[
            (None, [1.0, 2.0], 1, 0, None),
            (9, [1.0, 2.0, 0.0], 1, 1, 9),
            (10, [2.0, 4.0, 0.0], 1, 1, 9),
        ],
        *(
            (20 + n, vector, 1, 0, 20 + n)
            for n, vector in enumerate(invalid_vectors * 2)
        ),
    ]
    actual = embeddings.group_similar_embeddings(
        make_dataframe(spark, cases, SCHEMA)
    ).collect()
    assert normalize_rows(actual) == normalize_rows(
        (case[0], *case[3:]) for case in cases
    )


def test_empty_input(spark):
    assert (
        embeddings.group_similar_embeddings(make_dataframe(spark, [], SCHEMA)).collect()
        == []
    )


def test_query_matches_brute_force(spark, medium_dir):
    rows = sorted(
        read_sample_rows(medium_dir, "embeddings", "vec_id", "embedding", "label")
    )
    ids, vectors, labels = map(np.array, zip(*rows))
    degrees, root_indices = brute_force_clusters(vectors, labels)
    expected = zip(
        ids.tolist(),
        degrees.tolist(),
        ids[root_indices].tolist(),
        (ids[root_indices] == ids).tolist(),
    )
    assert normalize_rows(
        queries.embedding_duplicates(spark, medium_dir).collect()
    ) == normalize_rows(expected)
