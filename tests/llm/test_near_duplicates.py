"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rarecast.functions.frames import create_local_df
from rarecast.llm import near_duplicates, queries
from rarecast.llm.components import connected_components
from rarecast.llm.kernels.order_minhash import (
    SimilarityConfig,
    sketch_batches,
    within_edit_distance,
)
from rarecast.llm.near_duplicates import drop_near_duplicates, find_duplicate_classes
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    replace_words,
    generate_text,
    split_words,
)
from tests.support import read_pandas


def edit_distance(left, right):
    offsets = np.arange(len(right) + 1)
    row, right = offsets, np.array(right)
    for i, word in enumerate(left, 1):
        row = np.append(i, np.minimum(row[1:] + 1, row[:-1] + (right != word)))
        row = np.minimum.accumulate(row - offsets) + offsets
    return row[-1]


def brute_force_clusters(texts):
    words_by_id = {
        doc_id: split_words(text.lower())
        for doc_id, text in enumerate(texts)
        if text is not None
    }
    shingles = {}
    for doc_id, words in words_by_id.items():
        counts = Counter(
            hash(tuple(words[i : i + 5])) for i in range(max(len(words) - 4, 1))
        )
        shingles[doc_id] = {
            hash((shingle, occurrence))
            for shingle in counts
            for occurrence in range(counts[shingle])
        }
    class_ids = list(range(len(texts)))
    for a, b in combinations(words_by_id, 2):
        overlap = len(shingles[a] & shingles[b])
        max_length = max(len(words_by_id[a]), len(words_by_id[b]))
        if 5 * overlap >= 4 * (len(shingles[a]) + len(shingles[b]) - overlap):
            if (
                class_ids[a] != class_ids[b]
                and 5 * edit_distance(words_by_id[a], words_by_id[b]) <= max_length
            ):
                low, high = sorted((class_ids[a], class_ids[b]))
                class_ids = [
                    low if class_id == high else class_id for class_id in class_ids
                ]
    return dict(enumerate(class_ids))


@settings(max_examples=300, deadline=None, database=None)
@given(*[st.lists(st.integers(0, 2), max_size=25)] * 2)
def test_banded_alignment_matches_edit_distance(left, right):
    distance = edit_distance(left, right)
    pair = (np.array(left), np.array(right))
    assert within_edit_distance(*pair, distance) and within_edit_distance(
        *pair, distance + 3
    )
    assert not within_edit_distance(*pair, distance - 1)


def test_signatures_are_sensitive_to_passage_order():
    passages = [generate_text(seed, 500) for seed in range(8)]
    texts = [
        " ".join(passages),
        replace_words(" ".join(passages), 7),
        " ".join(reversed(passages)),
    ]
    sketches = next(sketch_batches(SimilarityConfig(signatures=400), [pa.array(texts)]))
    original, edited, reordered = np.array(sketches.field("signatures").to_pylist())
    assert (original == edited).mean() > 0.95 and (original == reordered).mean() < 0.25


def test_duplicate_classes_match_brute_force(spark):
    base = generate_text(1, 200)
    passage = generate_text(2, 60)
    at_threshold = generate_text(3, 49)
    texts = [
        base,
        base.upper().replace(" ", " \n"),
        replace_words(base, 20, 60, 100),
        replace_words(base, 20, 60, 100, 130, 150, 170),
        replace_words(base, *range(5, 200, 15)),
        " ".join(base.split()[100:] + base.split()[:100]),
        at_threshold,
        replace_words(at_threshold, 25),
        *["echo " * count for count in (100, 110, 200)],
        *[f"{generate_text(seed, 40)} {passage}" for seed in range(10, 40)],
        *EDGE_CASE_TEXTS * 2,
    ]
    class_ids = collect_by_id(
        find_duplicate_classes(make_documents(spark, texts)), "class_id"
    )
    assert class_ids == brute_force_clusters(texts)
    assert [class_ids[doc_id] for doc_id in range(12)] == [
        0,
        0,
        0,
        0,
        4,
        5,
        6,
        6,
        8,
        8,
        10,
        11,
    ]


@pytest.mark.parametrize(("limits", "widening"), [("tight_limits", 32), ("spark", 3)])
def test_finds_all_duplicates_in_multi_block_cluster(
    spark, request, monkeypatch, limits, widening
):
    request.getfixturevalue(limits)
    monkeypatch.setattr(near_duplicates, "WIDENING", widening)
    rng = random.Random(3)
    base = generate_text(4, 150)
    texts = [
        replace_words(base, *rng.sample(range(150), rng.randint(1, 5)))
        for _ in range(70)
    ]
    texts += [replace_words(text, 0) for text in texts[:30]] + [texts[0]] * 40
    class_ids = collect_by_id(
        find_duplicate_classes(make_documents(spark, texts), block_words=10_000),
        "class_id",
    )
    assert class_ids == brute_force_clusters(texts)
    assert 5 < len(set(class_ids.values())) < 60


def test_prunes_only_unmatchable_texts(spark):
    base = generate_text(3, 49)
    load = 49 + near_duplicates.TEXT_OVERHEAD
    indexed_texts = enumerate(
        [base, replace_words(base, 25), replace_words(base, 0, 10)]
    )
    schema = "cluster long, node long, text string, load long, least_load long"
    candidates_df = create_local_df(
        spark, [(0, *entry, load, load) for entry in indexed_texts], schema
    )
    remaining_df = near_duplicates._drop_unmatchable_texts(
        candidates_df, SimilarityConfig()
    )
    assert sorted(row.node for row in remaining_df.collect()) == [0, 1]


def test_deduplication_keeps_one_row_per_class_and_preserves_columns(spark):
    long_text = generate_text(5, 120_000)
    rows = [
        (1, long_text),
        (2, replace_words(long_text, 9, 60_000, 119_990)),
        (3, "twice"),
        (3, "twice"),
    ]
    rows += [
        (4, "twice"),
        (None, "twice"),
        (5, None),
        (6, None),
        (7, long_text[: len(long_text) // 2]),
    ]
    docs_df = create_local_df(spark, rows, "doc_id long, text string")
    docs_df = docs_df.withColumns(
        {name: F.lit(name) for name in ("node", "_node", "kept", "class_id")}
    )
    deduplicated_rows = drop_near_duplicates(docs_df).collect()
    assert Counter(row.doc_id for row in deduplicated_rows) == Counter(
        [1, 3, None, 5, 6, 7]
    )
    assert {row[2:] for row in deduplicated_rows} == {
        ("node", "_node", "kept", "class_id")
    }


def test_empty_input_has_no_duplicate_classes(spark):
    assert find_duplicate_classes(make_documents(spark, [])).isEmpty()


def test_finds_connected_components_of_shuffled_chain(spark):
    chain = random.Random(1).sample(range(-5, 15), 20)
    edges = [
        sorted(pair, reverse=True)
        for pair in [*zip(chain, chain[1:]), (90, 91), (90, 90)]
    ]
    components_df = connected_components(
        create_local_df(spark, edges, "node long, smaller long")
    )
    assert sorted(components_df.collect()) == [(node, -5) for node in range(-4, 15)] + [
        (91, 90)
    ]


def test_query_matches_brute_force(spark, small_dir):
    texts = list(read_pandas(small_dir, "documents").sort_values("doc_id").text)
    class_ids = collect_by_id(
        queries.near_duplicate_classes(spark, small_dir), "class_id"
    )
    assert class_ids == brute_force_clusters(texts)
