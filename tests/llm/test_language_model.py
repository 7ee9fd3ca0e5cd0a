"""Tests for the recurrent language model: numerics, token counts and held-out likelihood."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rarecast.functions.frames import create_local_df
from rarecast.llm import queries
from rarecast.llm.kernels import recurrent
from rarecast.llm.kernels.recurrent import GruNetwork, TrainingConfig
from rarecast.llm.kernels.tokens import NUM_SUFFIX_BUCKETS
from rarecast.llm.language_model import LanguageModelConfig, score_documents
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    split_words,
)
from tests.support import to_sorted_pandas, read_pandas

BOUNDS = np.array([0, 1, 4, 9])


def random_network():
    num_params = len(GruNetwork(BOUNDS, 4).flat)
    return GruNetwork(BOUNDS, 4, np.random.default_rng(0).normal(size=num_params))


def brute_force_token_counts(texts, held_out):
    """Return each text's per-token training counts, total training tokens and vocabulary size."""
    docs = [
        [word.encode().lower() for word in split_words(text)] + [None] for text in texts
    ]
    counts = Counter(
        token
        for doc, is_held_out in zip(docs, held_out)
        if not is_held_out
        for token in doc
    )
    counts_per_doc = [np.array([counts[token] for token in doc]) for doc in docs]
    return counts_per_doc, counts.total(), len(counts)


def assert_base_columns(scores_pdf, texts):
    counts, total, vocab_size = brute_force_token_counts(texts, scores_pdf.held_out)
    assert list(scores_pdf.n_tokens) == [len(doc_counts) for doc_counts in counts]
    assert list(scores_pdf.n_known) == [
        np.count_nonzero(doc_counts) for doc_counts in counts
    ]
    assert set(scores_pdf.train_tokens) == {total}
    expected = [
        np.log10((doc_counts + 1) / (total + vocab_size + 1)).sum()
        for doc_counts in counts
    ]
    np.testing.assert_allclose(scores_pdf.base_score, expected, rtol=1e-10)


def test_backpropagation_matches_numerical_gradients():
    network = random_network()
    rng = np.random.default_rng(1)
    inputs = rng.integers(10, size=(6, 5))
    targets = rng.integers(9, size=(6, 5))
    state = rng.normal(size=(5, 4))

    def loss(params):
        perturbed = GruNetwork(BOUNDS, 4, params)
        states = perturbed.advance(inputs, state).reshape(-1, 4)
        return -perturbed.predict(states, targets.ravel())[0].sum()

    steps = 1e-6 * np.eye(len(network.flat))
    gradients = [
        (loss(network.flat + step) - loss(network.flat - step)) / 2e-6 for step in steps
    ]
    np.testing.assert_allclose(
        network.backpropagate(inputs, targets, state)[0], gradients, atol=1e-6
    )


@pytest.mark.parametrize("scale", [1, 1000])
def test_factored_softmax_sums_to_one(scale):
    network = random_network()
    network.outputs *= scale
    log_probs = network.predict(np.tile([0.3, -0.8, 0.5, 1.0], (9, 1)), np.arange(9))[0]
    assert np.exp(log_probs).sum() == pytest.approx(1)


def test_likelihoods_are_independent_of_windowing_and_batching(monkeypatch):
    network = random_network()
    lengths = np.array([3, 40, 1, 17])
    symbols = np.random.default_rng(2).integers(9, size=lengths.sum())
    expected = []
    for sequence in np.split(symbols, lengths.cumsum()[:-1]):
        states = network.advance(
            np.append(network.start, sequence[:-1])[:, None], np.zeros((1, 4))
        )
        expected.append(network.predict(states[:, 0], sequence)[0].sum())
    monkeypatch.setattr(recurrent, "SCORED_AT_ONCE", 6)
    np.testing.assert_allclose(network.log_likelihoods(symbols, lengths), expected)


def test_untrained_network_matches_unigram_model_for_frequent_and_rare_tokens(spark):
    texts = [*EDGE_CASE_TEXTS * 2, "x" * 100, "X" * 100, generate_text(1, 30_000)]
    texts += [generate_text(seed, 50) for seed in range(30)]
    config = LanguageModelConfig(
        TrainingConfig(learning_rate=0.0),
        token_symbols=20,
        frequent_tokens=300,
        phases=1,
    )
    scores_df = score_documents(
        make_documents(spark, texts), F.col("doc_id") % 4 == 1, config
    )
    scores_pdf = to_sorted_pandas(scores_df, "doc_id")
    assert_base_columns(scores_pdf, texts)
    counts, total, vocab_size = brute_force_token_counts(texts, scores_pdf.held_out)
    expected = [
        np.log10((doc_counts + 1) / (total + vocab_size + NUM_SUFFIX_BUCKETS)).sum()
        for doc_counts in counts
    ]
    np.testing.assert_allclose(scores_pdf.score, expected, rtol=1e-5)


def test_averaged_training_learns_word_order_regardless_of_partitioning(spark):
    cycle = [f"w{i}" for i in range(12)] * 4
    texts = [" ".join(cycle[i % 12 :]) for i in range(800)]
    texts.append(" ".join(random.Random(0).sample(cycle, len(cycle))))
    docs_df = make_documents(spark, texts)
    held_out = F.col("doc_id") % 800 == 0
    config = LanguageModelConfig(tokens_per_task=3000)
    scores_pdf = to_sorted_pandas(score_documents(docs_df, held_out, config), "doc_id")
    assert scores_pdf.base_score[0] == pytest.approx(scores_pdf.base_score[800])
    assert scores_pdf.score[800] < scores_pdf.base_score[0] < 5 * scores_pdf.score[0]
    repartitioned_pdf = to_sorted_pandas(
        score_documents(docs_df.repartition(3), held_out, config), "doc_id"
    )
    np.testing.assert_allclose(repartitioned_pdf.score, scores_pdf.score, rtol=1e-4)


def test_handles_duplicates_null_keys_and_column_collisions(spark):
    rows = [(1, "a b", 0, 0), (1, "a b", 0, 0), (2, "a new", 0, 0), (None, "a", 0, 0)]
    docs_df = create_local_df(
        spark, rows, "doc_id long, text string, score int, row int"
    )
    scores_pdf = to_sorted_pandas(
        score_documents(docs_df, F.col("doc_id") == 2, LanguageModelConfig(phases=1)),
        "doc_id",
    )
    assert list(scores_pdf.held_out) == [False, False, True, False]
    assert_base_columns(scores_pdf, [row[1] for row in rows])


def test_handles_empty_training_set_and_empty_input(spark):
    docs_df = make_documents(spark, ["a b"])
    config = LanguageModelConfig(phases=1)
    (row,) = score_documents(docs_df, F.lit(True), config).collect()
    assert row[2:] == (
        3,
        0,
        0,
        0.0,
        pytest.approx(-3 * math.log10(NUM_SUFFIX_BUCKETS), abs=0.01),
    )
    assert score_documents(docs_df.limit(0), F.lit(False), config).isEmpty()


def test_query_outperforms_baseline_on_held_out_documents(spark, medium_dir):
    docs_pdf = read_pandas(medium_dir, "documents").sort_values("doc_id")
    scores_pdf = to_sorted_pandas(
        queries.language_model_scores(spark, medium_dir), "doc_id"
    )
    assert list(scores_pdf.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 7 == 2 for doc_id in docs_pdf.doc_id
    ]
    assert_base_columns(scores_pdf, docs_pdf.text)
    held_out_totals = scores_pdf[scores_pdf.held_out].sum()
    assert (
        held_out_totals.score - held_out_totals.base_score
    ) / held_out_totals.n_tokens > 0.15
