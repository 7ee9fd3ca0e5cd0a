"""Approximate maximum inner product search using multi-index hashing of learned binary codes."""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rarecast.functions.frames import quoted_col
from rarecast.llm.frames import MAX_TASKS
from rarecast.llm.kernels.hamming import (
    encode,
    learn_rotation,
    list_array_to_matrix,
    search,
)
from rarecast.llm.text import seeded_uniform
from rarecast.session import checkpoint_to_parquet

# Number of vector elements per index shard or query block: 32 MiB as doubles. At 64 dimensions
# this is one vector per bucket of a substring hash table.
VALUES_PER_SHARD = 1 << 22
SEARCH_RESULT_SCHEMA = "query_id long, ids array<long>, scores array<double>"


def nearest_by_inner_product(
    vectors: DataFrame,
    is_query: Column,
    count: int = 20,
    miss_rate: float = 0.1,
    sample_size: int = 5000,
    shard_numbers: int = VALUES_PER_SHARD,
    seed: int = 42,
    vector_col: str = "embedding",
    key: str = "vec_id",
) -> DataFrame:
    """Find up to ``count`` approximate nearest neighbours of each row matching ``is_query``.

    Returns query_id, rank (1-based), ``key`` and score, the exact inner product in double
    precision. Self-matches are excluded. The rotation is fitted on at most ``sample_size`` vectors,
    but every row is indexed. Each query block is searched against each index shard, and both are
    bounded in size. A query expands its search radius until the probability of missing its
    lowest-scoring result falls to ``miss_rate``.

    Ties are broken by the smaller key. Rows are excluded if their key is null, or their vector is
    null, empty or all zeros, contains a null or non-finite value, or does not have the most common
    dimension. Duplicate keys are resolved by keeping the smallest vector. Identical vectors with
    different keys are treated as ordinary neighbours. Empty input returns no rows, and other
    columns are ignored.
    """
    valid_vectors = _filter_valid_vectors(vectors, is_query, vector_col, key)
    by_dim = valid_vectors.groupBy(F.size("vector").alias("length"))
    dim_counts = by_dim.agg(F.count("*").alias("rows"), F.count_if("asks"))
    dim, num_vectors, num_queries = dim_counts.orderBy(
        F.desc("rows"), "length"
    ).first() or (1, 0, 0)
    valid_vectors = valid_vectors.filter(F.size("vector") == dim)

    results = vectors.sparkSession.createDataFrame([], SEARCH_RESULT_SCHEMA)
    if num_queries:
        index = checkpoint_to_parquet(
            _with_binary_codes(
                valid_vectors,
                _fit_rotation(valid_vectors, num_vectors, sample_size, seed),
            ),
            "vector-codes",
        )
        num_shards = math.ceil(num_vectors * dim / shard_numbers)
        cores_per_shard = (
            vectors.sparkSession.sparkContext.defaultParallelism // num_shards
        )
        num_blocks = max(
            math.ceil(num_queries * dim / shard_numbers),
            min(cores_per_shard, num_queries // 50),
        )
        results = _search_shards(
            index, num_shards, num_blocks, count, NormalDist().inv_cdf(1 - miss_rate)
        )

    pairs = results.select("query_id", F.inline(F.arrays_zip("ids", "scores")))
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("scores"), "ids")
    )
    ranked = pairs.select("query_id", rank.alias("rank"), "ids", "scores")
    return ranked.filter(F.col("rank") <= count).toDF("query_id", "rank", key, "score")


def _filter_valid_vectors(
    vectors: DataFrame, is_query: Column, vector_col: str, key: str
) -> DataFrame:
    df = vectors.select(
        quoted_col(key).cast("long").alias("id"),
        quoted_col(vector_col).alias("vector"),
        is_query.alias("asks"),
    )
    # Spark sorts NaN above infinity, so the upper bound check also rejects NaN.
    min_value = F.array_min("vector")
    max_value = F.array_max("vector")
    has_no_nulls = F.size(F.array_compact("vector")) == F.size("vector")
    is_finite = (min_value > -math.inf) & (max_value < math.inf)
    return df.filter(
        F.col("id").isNotNull()
        & has_no_nulls
        & is_finite
        & ((min_value != 0) | (max_value != 0))
    )


def _fit_rotation(
    vectors: DataFrame, num_vectors: int, sample_size: int, seed: int
) -> np.ndarray:
    """Fit the rotation on a sample of distinct vectors, so that duplicates do not bias it."""
    hashed = vectors.select(
        seeded_uniform(F.col("vector"), seed).alias("draw"), "vector"
    )
    oversampled = hashed.filter(
        F.col("draw") < 2 * sample_size / num_vectors
    ).distinct()
    sample = oversampled.orderBy("draw").limit(sample_size).toArrow()
    if not sample.num_rows:
        sample = hashed.orderBy("draw").limit(1).toArrow()
    return learn_rotation(list_array_to_matrix(sample["vector"]), seed)


def _with_binary_codes(vectors: DataFrame, rotation: np.ndarray) -> DataFrame:
    def binary_code(batch: pa.Array) -> pa.Array:
        return pa.array(encode(list_array_to_matrix(batch), rotation))

    deduplicated = (
        vectors.groupBy("id")
        .agg(F.min("vector"), F.bool_or("asks"))
        .toDF(*vectors.columns)
    )
    return deduplicated.withColumn("code", F.arrow_udf(binary_code, "long")("vector"))


def _search_shards(
    index: DataFrame, num_shards: int, num_blocks: int, count: int, z_score: float
) -> DataFrame:
    def probe(shard: pa.Table, queries: pa.Table) -> pa.Table:
        if not shard.num_rows or not queries.num_rows:
            return pa.table({})
        return search(shard, queries, count, z_score)

    def partition_and_group(df: DataFrame, shard: Column, block: Column):
        assigned = df.select(
            "id", "vector", "code", shard.alias("shard"), block.alias("block")
        )
        # Probing is expensive relative to data size, so Spark must not coalesce these partitions.
        num_partitions = min(2 * num_shards * num_blocks, MAX_TASKS)
        return assigned.repartition(num_partitions, "shard", "block").groupBy(
            "shard", "block"
        )

    def hash_to_bucket(num_buckets: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(num_buckets)).cast("int")

    def replicate_to_buckets(num_buckets: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))

    index_groups = partition_and_group(
        index, hash_to_bucket(num_shards), replicate_to_buckets(num_blocks)
    )
    query_groups = partition_and_group(
        index.filter("asks"),
        replicate_to_buckets(num_shards),
        hash_to_bucket(num_blocks),
    )
    return index_groups.cogroup(query_groups).applyInArrow(probe, SEARCH_RESULT_SCHEMA)
