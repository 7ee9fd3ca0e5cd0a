"""Test multi-index hashing against linear scans."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from rarecast.functions.frames import create_local_df
from rarecast.llm import queries
from rarecast.llm.kernels.hamming import MultiIndex, l2_normalise, learn_rotation
from rarecast.llm.vector_search import nearest_by_inner_product
from tests.support import to_sorted_pandas, read_pandas

SCHEMA = "vec_id long, embedding array<double>"


def recall(result_df, vectors, k=20):
    """Validate the ranks and scores, then return the mean recall@k across queries."""
    recalls = []
    for query_id, neighbours in to_sorted_pandas(result_df, "query_id", "rank").groupby(
        "query_id"
    ):
        inner_products = vectors @ vectors[query_id]
        inner_products[query_id] = -np.inf
        assert (
            list(neighbours["rank"]) == list(range(1, k + 1))
            and neighbours.score.is_monotonic_decreasing
        )
        np.testing.assert_allclose(
            neighbours.score, inner_products[neighbours.vec_id], rtol=1e-12
        )
        recalls.append(
            np.isin(np.argsort(-inner_products)[:k], neighbours.vec_id).mean()
        )
    assert len(recalls) == math.ceil(len(vectors) / 20)
    return np.mean(recalls)


def test_probing_retrieves_every_code_at_each_hamming_distance():
    rng = np.random.default_rng(0)
    bits = rng.random((3000, 64)) < rng.random((3000, 1))
    codes = np.packbits(bits, axis=1).view(np.int64).ravel()
    distances = (bits != bits[7]).sum(axis=1)
    ids_by_radius = [ids.tolist() for ids in MultiIndex(codes).rings(codes[7])]
    assert ids_by_radius == [
        np.flatnonzero(distances == radius).tolist() for radius in range(65)
    ]


def test_learned_rotation_reduces_quantisation_error():
    vectors = np.random.default_rng(1).normal(size=(500, 64)) * np.linspace(0.1, 2, 64)
    initial = learn_rotation(vectors, 1, steps=0)
    learned = learn_rotation(vectors, 1)
    np.testing.assert_allclose(learned @ learned.T, np.eye(64), atol=1e-9)
    before, after = (
        np.abs(l2_normalise(vectors) @ rotation).sum()
        for rotation in (initial, learned)
    )
    assert after > 1.02 * before


@pytest.mark.parametrize(
    "length, clusters, spread", [(64, 1, 0.0), (16, 1, 1.0), (200, 12, 0.3)]
)
def test_recall_across_multiple_shards(spark, length, clusters, spread):
    rng = np.random.default_rng(2)
    centroids = rng.normal(size=(clusters, length)) * (clusters > 1)
    vectors = centroids[rng.integers(clusters, size=2400)] + rng.normal(
        size=(2400, length)
    )
    vectors *= np.exp(rng.normal(0, spread, (2400, 1)))
    embeddings_df = create_local_df(spark, enumerate(vectors.tolist()), SCHEMA)
    result_df = nearest_by_inner_product(
        embeddings_df, F.col("vec_id") % 20 == 0, shard_numbers=1200 * length
    )
    assert recall(result_df, vectors) >= 0.9


def test_handles_ties_invalid_vectors_duplicate_rows_and_empty_input(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [9.0] * 3,
    ]
    rows = [
        (5, [1.0, 0.0]),
        (3, [1.0, 0.0]),
        (4, [1.0, 0.0]),
        (4, [1.0, 0.0]),
        (2, [3.0, 1.0]),
    ]
    rows += [(1, [-1.0, 2.0]), (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)]
    embeddings_df = create_local_df(spark, rows, SCHEMA).withColumns(
        {"id": F.lit(0), "rank": F.lit(None)}
    )
    result_df = nearest_by_inner_product(embeddings_df, F.col("vec_id") >= 5)
    assert sorted(result_df.collect()) == [
        (5, 1, 2, 3),
        (5, 2, 3, 1),
        (5, 3, 4, 1),
        (5, 4, 1, -1),
    ]
    empty_df = nearest_by_inner_product(embeddings_df.limit(0), F.lit(True))
    assert empty_df.isEmpty() and empty_df.dtypes == result_df.dtypes


def test_query_meets_recall_target(spark, medium_dir):
    embeddings = read_pandas(medium_dir, "embeddings").sort_values("vec_id")
    vectors = np.stack(embeddings.embedding).astype(float)
    assert recall(queries.nearest_embeddings(spark, medium_dir), vectors) >= 0.9
