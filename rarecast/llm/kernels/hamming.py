"""Binary vector codes and multi-index hashing for nearest-neighbour search within a shard.

Codes come from iterative quantisation (ITQ; Gong and Lazebnik, 2011). The index follows
Norouzi, Punjani and Fleet (2012).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CODE_BITS, SUBSTRING_BITS = 64, 16
NUM_SUBSTRINGS = CODE_BITS // SUBSTRING_BITS


def list_array_to_matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    array = pa.chunked_array(
        [column] if isinstance(column, pa.Array) else column
    ).combine_chunks()
    return array.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def learn_rotation(vectors: np.ndarray, seed: int, steps: int = 30) -> np.ndarray:
    """Learn the ITQ rotation by alternating minimisation of the quantisation error."""

    def orthogonalise(matrix: np.ndarray) -> np.ndarray:
        u, _, vt = np.linalg.svd(matrix, full_matrices=False)
        return u @ vt

    vectors = l2_normalise(vectors)
    rng = np.random.default_rng(seed)
    rotation = orthogonalise(rng.normal(size=(vectors.shape[1], CODE_BITS)))
    for _ in range(steps):
        rotation = orthogonalise(vectors.T @ np.sign(vectors @ rotation) + rotation)
    return rotation


def encode(vectors: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    return np.packbits(l2_normalise(vectors) @ rotation > 0, axis=1).view("<i8").ravel()


def flip_masks_by_bit_count() -> list[np.ndarray]:
    """Return all XOR masks for a substring, grouped by the number of bits they flip."""
    masks = np.arange(1 << SUBSTRING_BITS)
    return [
        masks[np.bitwise_count(masks) == count] for count in range(SUBSTRING_BITS + 1)
    ]


class MultiIndex:
    """An index with one hash table per code substring, mapping substring values to rows."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes.view(np.uint64)
        self.flips = flip_masks_by_bit_count()
        self.tables = []
        for substrings in codes.view(np.uint16).reshape(-1, NUM_SUBSTRINGS).T:
            bucket_sizes = np.bincount(substrings, minlength=1 << SUBSTRING_BITS)
            rows = substrings.argsort(kind="stable")
            offsets = np.append(0, bucket_sizes.cumsum())
            self.tables.append(
                (bucket_sizes > 0, offsets.astype(np.int32), rows, self.codes[rows])
            )

    def rings(self, code: np.int64) -> Iterator[np.ndarray]:
        """Yield all row indices at Hamming distance 0 from ``code``, then 1, 2 and so on.

        With m tables, step r probes table r mod m at distance r div m. Any code not yet found
        exceeds the probed distance in every substring, so its total distance is greater than r.
        """
        substrings = np.array([code]).view(np.uint16).tolist()
        distances = np.full(len(self.codes), CODE_BITS + 1, np.uint8)
        for radius in range(CODE_BITS + 1):
            num_flips, table_idx = divmod(radius, NUM_SUBSTRINGS)
            occupied, offsets, rows, codes = self.tables[table_idx]
            buckets = self.flips[num_flips] ^ substrings[table_idx]
            buckets = buckets.take(occupied.take(buckets).nonzero()[0])
            ends = offsets[1:].take(buckets)
            counts = ends - offsets.take(buckets)
            hits = (ends - counts.cumsum()).repeat(counts)
            hits += np.arange(len(hits))
            distances[rows.take(hits)] = np.bitwise_count(
                codes.take(hits) ^ code.view(np.uint64)
            )
            yield np.flatnonzero(distances == radius)


def hamming_radius_for_cosine(cosine: float, num_stddevs: float) -> float:
    """Return the Hamming search radius for vectors with at least this cosine similarity."""
    flip_prob = math.acos(min(max(cosine, -1.0), 1.0)) / math.pi
    return CODE_BITS * flip_prob + num_stddevs * math.sqrt(
        CODE_BITS * flip_prob * (1 - flip_prob)
    )


class Shard:
    """A shard of vectors and the multi-index over their binary codes."""

    def __init__(self, rows: pa.Table):
        self.ids = rows["id"].to_numpy()
        self.vectors = list_array_to_matrix(rows["vector"])
        self.index = MultiIndex(rows["code"].to_numpy())
        self.longest = np.linalg.norm(self.vectors, axis=1).max()
        # float32 is enough to prefilter most candidates, allowing for the rounding error below.
        self.shrunk = (self.vectors / self.longest).astype(np.float32)
        self.error = (self.vectors.shape[1] + 2) * np.finfo(np.float32).eps

    def nearest(
        self,
        query_id: int,
        query: np.ndarray,
        code: np.int64,
        k: int,
        num_stddevs: float,
    ):
        """Return the ids and inner products of the approximate top ``k`` rows, highest first.

        The radius grows until it covers the widest angle at which the maximum-norm vector could
        still enter the top ``k``. Candidates within it are reranked by exact inner product.
        """
        query_norm = np.linalg.norm(query)
        unit_query = (query / query_norm).astype(np.float32)
        top_ids = np.empty(0, np.int64)
        scores = np.empty(0)
        threshold = -1.0
        for radius, rows in enumerate(self.index.rings(code)):
            rows = rows[
                self.shrunk.take(rows, axis=0) @ unit_query >= threshold - self.error
            ]
            if len(rows := rows[self.ids[rows] != query_id]):
                top_ids = np.append(top_ids, self.ids[rows])
                scores = np.append(scores, (self.vectors[rows] * query).sum(axis=1))
                order = np.lexsort((top_ids, -scores))[:k]
                top_ids, scores = top_ids[order], scores[order]
                if len(top_ids) == k:
                    threshold = scores[-1] / self.longest / query_norm
            if radius >= hamming_radius_for_cosine(threshold, num_stddevs):
                break
        return top_ids, scores


def search(rows: pa.Table, queries: pa.Table, k: int, num_stddevs: float) -> pa.Table:
    """Return each query's top ``k`` inner-product matches in one shard, as id and score lists."""
    shard = Shard(rows)
    query_rows = zip(
        queries["id"].to_numpy(),
        list_array_to_matrix(queries["vector"]),
        queries["code"].to_numpy(),
    )
    ids, scores = zip(*[shard.nearest(*query, k, num_stddevs) for query in query_rows])
    return pa.table(
        {"query_id": queries["id"], "ids": list(ids), "scores": list(scores)}
    )
