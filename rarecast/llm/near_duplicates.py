"""Near-duplicate detection with Order MinHash, verified by banded alignment.

Two texts match if both their shingle overlap (the Jaccard similarity of occurrence-labelled word
shingles) and their word edit similarity reach the threshold. Case and whitespace differences are
ignored. A duplicate class is a connected component of the match graph.

1. Sketch every text in a single scan, and deduplicate exact copies by digest.
2. Treat texts that share a signature as candidates, and group connected candidates into clusters.
3. Shuffle only the candidate texts, in blocks of bounded size, and verify the matches within each
   cluster exactly. Candidate pairs are never materialised.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarecast.functions.frames import quoted_col
from rarecast.llm.components import connected_components
from rarecast.llm.frames import (
    left_join_lookup,
    fits_broadcast,
    unique_column_names,
    use_small_batches,
)
from rarecast.llm.kernels.order_minhash import (
    EPSILON,
    SimilarityConfig,
    merge_duplicate_classes,
    shingle_lists,
    sketch_batches,
)
from rarecast.session import checkpoint_to_parquet

BLOCK_WORDS = 250_000
# Added to each text's word count, so the block size also bounds the number of texts per block.
TEXT_OVERHEAD = 500
# Growth factor, per verification round, of the number of blocks a text has been compared against.
WIDENING = 32
# Maximum false negative rate of sketching for a pair exactly at the similarity threshold.
MISS_RATE = 1e-4
ROW_BYTES = 96


def find_duplicate_classes(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_words: int = BLOCK_WORDS,
    text_col: str = "text",
    key: str = "doc_id",
) -> DataFrame:
    """Assign each document to a class of exact and near duplicates.

    Returns one row per integer key: ``key``, class_id (the class's smallest key), kept and n_rows.

    Each null text forms its own class, and all blank texts form one class. A text shorter than a
    shingle only matches texts with identical words. Texts are never truncated, and the similarity
    threshold is inclusive. Rows with a null key are excluded. The ``n_rows`` rows that share a key
    are treated as one document, using the text with the smallest digest. Empty input returns no
    rows, and other columns are ignored.
    """
    use_small_batches(docs.sparkSession)
    texts = docs.select(
        quoted_col(key).cast("long").alias("node"),
        _digest(quoted_col(text_col)).alias("digest"),
        quoted_col(text_col).cast("string").alias("text"),
    ).filter(F.col("node").isNotNull())
    sketches = checkpoint_to_parquet(_compute_sketches(texts, config), "sketches")
    exact_duplicates = checkpoint_to_parquet(_find_exact_duplicates(sketches), "copies")

    originals = exact_duplicates.filter(F.col("node") == F.col("original")).select(
        "node", "digest"
    )
    distinct_sketches = sketches.join(originals, ["node", "digest"]).dropDuplicates(
        ["node", "digest"]
    )
    members = checkpoint_to_parquet(
        _cluster_candidates(_find_candidates(distinct_sketches, config)), "clusters"
    )
    can_broadcast = fits_broadcast(members, ROW_BYTES)
    candidate_texts = _with_texts(texts, members, block_words, can_broadcast)
    classes = _verify_clusters(
        candidate_texts, config, block_words, can_broadcast
    ).toDF("original", "class_id")

    labelled = left_join_lookup(
        exact_duplicates, classes, "original", F.col("node"), can_broadcast
    )
    class_id = F.coalesce("class_id", "original")
    return labelled.select(
        F.col("node").alias(key),
        class_id.alias("class_id"),
        (class_id == F.col("node")).alias("kept"),
        "n_rows",
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_words: int = BLOCK_WORDS,
    text_col: str = "text",
    key: str = "doc_id",
) -> DataFrame:
    """Keep one row per class from :func:`find_duplicate_classes`: the one with the smallest key.

    All columns are unchanged. Rows with a null key are always kept.
    """
    node_col, kept_col = unique_column_names(docs, "_node", "_kept")
    classes = find_duplicate_classes(docs, config, block_words, text_col, key)
    duplicates = classes.filter(~F.col("kept") | (F.col("n_rows") > 1)).select(
        quoted_col(key), "kept"
    )
    duplicates = checkpoint_to_parquet(duplicates.toDF("node", "kept"), "duplicates")
    has_duplicate_keys = not duplicates.filter("kept").isEmpty()
    can_broadcast = fits_broadcast(duplicates, ROW_BYTES)

    keyed = docs.withColumn(node_col, quoted_col(key).cast("long"))
    flagged = left_join_lookup(
        keyed,
        duplicates.toDF(node_col, kept_col),
        node_col,
        quoted_col(text_col),
        can_broadcast,
    )
    unique_docs = flagged.filter(F.col(kept_col).isNull()).drop(node_col, kept_col)
    if not has_duplicate_keys:
        return unique_docs
    first_row = F.min_by(
        F.struct(*map(quoted_col, docs.columns)),
        _digest_sort_key(_digest(quoted_col(text_col))),
    )
    deduplicated = (
        flagged.filter(F.col(kept_col)).groupBy(node_col).agg(first_row.alias(kept_col))
    )
    return unique_docs.union(deduplicated.select(F.inline(F.array(kept_col))))


def min_shared_signatures(
    config: SimilarityConfig, miss_rate: float = MISS_RATE
) -> int:
    """Return a lower bound on the signatures shared by a pair at the similarity threshold.

    The bound allows a false negative rate of ``miss_rate``, and is always at least 1.
    """
    num_signatures = config.signatures
    match_prob = config.similarity**config.shingles_per_signature
    cumulative_prob = 0.0
    for k in range(num_signatures):
        cumulative_prob += (
            math.comb(num_signatures, k)
            * match_prob**k
            * (1 - match_prob) ** (num_signatures - k)
        )
        if cumulative_prob > miss_rate:
            return max(k, 1)
    return num_signatures


def _digest(text: Column) -> Column:
    return F.substring(F.unhex(F.sha2(text.cast("string"), 256)), 1, 16)


def _digest_sort_key(digest: Column) -> Column:
    return F.struct(digest.isNull(), digest)


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def order_minhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return sketch_batches(config, batches)

    return_type = "n_words bigint, signatures array<bigint>"
    sketch = F.arrow_udf(order_minhash, return_type)("text")
    return texts.select("node", "digest", sketch.alias("sketch"))


def _find_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Return each node's digest, n_rows and ``original`` (the smallest node with the same text)."""
    nodes = sketches.groupBy("node").agg(
        F.min("digest").alias("digest"), F.count("*").alias("n_rows")
    )
    duplicate_groups = (
        nodes.groupBy("digest")
        .agg(F.min("node").alias("original"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    duplicate_groups = checkpoint_to_parquet(
        duplicate_groups.drop("copies"), "copied-texts"
    )
    labelled = left_join_lookup(
        nodes,
        duplicate_groups,
        "digest",
        F.col("node"),
        fits_broadcast(duplicate_groups, ROW_BYTES),
    )
    return labelled.withColumn("original", F.coalesce("original", "node"))


def _find_candidates(sketches: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the candidate duplicates, each with the signatures to use as its LSH buckets.

    Near duplicates share at least t signatures. The rarest of those is never among either text's
    t - 1 most frequent, so these can be skipped without losing a pair. This avoids clustering
    texts that share only boilerplate or a quoted passage.
    """
    min_shared = min_shared_signatures(config)
    sketches = checkpoint_to_parquet(
        sketches.select("node", "digest", "sketch.*"), "distinct-sketches"
    )
    node_signatures = sketches.select(
        "node", F.explode("signatures").alias("signature")
    )
    bucket_sizes = node_signatures.groupBy("signature").agg(F.count("*").alias("crowd"))
    bucket_sizes = checkpoint_to_parquet(
        bucket_sizes.filter(F.col("crowd") > 1), "buckets"
    )
    with_sizes = left_join_lookup(
        node_signatures,
        bucket_sizes,
        "signature",
        F.col("node"),
        fits_broadcast(bucket_sizes, ROW_BYTES),
    )
    buckets = F.sort_array(F.collect_list(F.struct("crowd", "signature")))["signature"]
    return (
        with_sizes.filter(F.col("crowd").isNotNull())
        .groupBy("node")
        .agg(buckets.alias("buckets"), F.sum("crowd").alias("centrality"))
        .filter(F.size("buckets") >= min_shared)
        .withColumn(
            "buckets", F.slice("buckets", 1, F.size("buckets") - (min_shared - 1))
        )
        .join(sketches.drop("signatures"), "node")
    )


def _cluster_candidates(candidates: DataFrame) -> DataFrame:
    """Assign each candidate a ``cluster``, using a star graph per bucket instead of all pairs."""
    candidates = checkpoint_to_parquet(candidates, "candidates")
    node_signatures = candidates.select("node", F.explode("buckets").alias("signature"))
    centres = node_signatures.groupBy("signature").agg(F.min("node").alias("smaller"))
    can_broadcast = fits_broadcast(candidates, F.size("buckets") * ROW_BYTES)
    edges = left_join_lookup(
        node_signatures, centres, "signature", F.col("node"), can_broadcast
    ).select("node", "smaller")
    return candidates.join(connected_components(edges), "node", "left").select(
        "node",
        "digest",
        "centrality",
        (F.col("n_words") + TEXT_OVERHEAD).alias("load"),
        F.coalesce("smaller", "node").alias("cluster"),
    )


def _with_texts(
    texts: DataFrame, members: DataFrame, block_words: int, small: bool
) -> DataFrame:
    """Join members to their texts, adding each cluster's number of ``blocks`` and ``centre``."""
    num_blocks = F.least(F.ceil(F.sum("load") / block_words), F.count("*"))
    centre = F.max_by("node", F.struct("centrality", F.bitwise_not("node")))
    cluster_stats = (
        members.groupBy("cluster")
        .agg(num_blocks, centre, F.min("load"), F.count("*"))
        .toDF("cluster", "blocks", "centre", "least_load", "size")
        .filter(F.col("size") > 1)
    )
    with_stats = left_join_lookup(
        members, cluster_stats, "cluster", F.col("node"), small
    ).dropna(subset="blocks")
    candidate_texts = texts.join(
        F.broadcast(with_stats) if small else with_stats, ["node", "digest"]
    )
    # The input may contain duplicate rows, but each text is only needed once.
    return checkpoint_to_parquet(
        candidate_texts.drop("digest", "centrality", "size").distinct(),
        "candidate-texts",
    )


def _verify_clusters(
    candidates: DataFrame, config: SimilarityConfig, block_words: int, small: bool
) -> DataFrame:
    """Return the verified classes as (node, smaller) edges to each class's smallest node.

    Most clusters fit in one block. In larger ones, the most central text is replicated to every
    block, which merges a large group of near duplicates in linear time. Texts still outside the
    central class probe more blocks each round, until they join it or have probed every block.
    """

    def verify_block(table: pa.Table) -> pa.Table:
        return merge_duplicate_classes(config, table)

    def find_edges(rows: DataFrame, *group_cols: str) -> DataFrame:
        grouped = rows.select(*group_cols, "label", "probes", "text").groupBy(
            *group_cols
        )
        return grouped.applyInArrow(verify_block, "node bigint, smaller bigint")

    num_blocks = F.col("blocks")
    own_block = F.pmod(F.xxhash64("node"), num_blocks)
    initial_blocks = F.when(
        F.col("node") == F.col("centre"), _index_range(0, num_blocks)
    ).otherwise(F.array(own_block))
    initial_cols = {
        "label": F.col("node"),
        "probes": F.lit(True),
        "block": F.explode(initial_blocks),
    }
    classes = connected_components(
        find_edges(candidates.withColumns(initial_cols), "cluster", "block")
    )

    blocks_probed = 1
    while not candidates.filter(num_blocks > blocks_probed).isEmpty():
        if blocks_probed == WIDENING:
            candidates = _drop_unmatchable_texts(
                candidates.filter(num_blocks > blocks_probed), config
            )
        labelled = _with_classes(
            candidates.filter(num_blocks > blocks_probed), classes, small
        )
        outside_central_class = F.col("label") != F.col("central")
        offsets = _index_range(
            blocks_probed, F.least(num_blocks, F.lit(blocks_probed * WIDENING))
        )
        # Split each block's probe rows into batches of about one block in size.
        num_batches = F.ceil(
            F.sum(F.col("load") * F.size(offsets) / num_blocks) / block_words
        )
        batch_counts = checkpoint_to_parquet(
            labelled.filter(outside_central_class)
            .groupBy("cluster")
            .agg(num_batches.alias("lots")),
            "lots",
        )
        if batch_counts.isEmpty():
            break
        labelled = left_join_lookup(
            labelled, batch_counts, "cluster", F.col("node"), small
        ).dropna(subset="lots")
        build_rows = labelled.withColumns(
            {
                "probes": F.lit(False),
                "block": own_block,
                "lot": F.explode(_index_range(0, F.col("lots"))),
            }
        )
        target_block = F.explode(
            F.transform(offsets, lambda offset: (own_block + offset) % num_blocks)
        )
        probe_rows = labelled.filter(outside_central_class).withColumns(
            {
                "probes": F.lit(True),
                "block": target_block,
                "lot": F.pmod(F.hash("node"), "lots"),
            }
        )
        new_edges = find_edges(
            build_rows.unionByName(probe_rows), "cluster", "block", "lot"
        )
        classes = connected_components(classes.union(new_edges))
        blocks_probed = blocks_probed * WIDENING
    return classes


def _drop_unmatchable_texts(rows: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Drop texts with too many unshared shingles to match any other text in their cluster.

    Counting a cluster's shingles takes linear time, unlike probing every block without a match.
    """

    def extract_shingles(texts: pa.Array) -> pa.Array:
        return shingle_lists(config, texts)

    def count_shingles(load_col: str) -> Column:
        return F.greatest(
            F.col(load_col) - TEXT_OVERHEAD - config.shingle_words + 1, F.lit(1)
        )

    shingle = F.explode(F.arrow_udf(extract_shingles, "array<bigint>")("text")).alias(
        "shingle"
    )
    unshared_counts = (
        rows.select("cluster", "node", shingle)
        .groupBy("cluster", "shingle")
        .agg(F.min("node").alias("node"), F.count("*").alias("texts"))
        .filter(F.col("texts") == 1)
        .groupBy("node")
        .agg(F.count("*").alias("private"))
    )
    max_shared = count_shingles("load") - F.coalesce("private", F.lit(0))
    min_union = count_shingles("load") + F.greatest(
        count_shingles("least_load") - max_shared, F.lit(0)
    )
    can_match = max_shared + EPSILON >= config.similarity * min_union
    return checkpoint_to_parquet(
        rows.join(unshared_counts, "node", "left").filter(can_match).drop("private"),
        "linkable",
    )


def _with_classes(rows: DataFrame, classes: DataFrame, small: bool) -> DataFrame:
    """Add the current class of each row (``label``) and of its cluster centre (``central``)."""
    for node_col, class_col in (("node", "label"), ("centre", "central")):
        rows = left_join_lookup(
            rows, classes.toDF(node_col, class_col), node_col, F.col("node"), small
        )
        rows = rows.withColumn(class_col, F.coalesce(class_col, node_col))
    return rows


def _index_range(start: int, end: Column) -> Column:
    return F.sequence(F.lit(start), end - 1)
