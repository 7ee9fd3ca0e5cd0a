"""Tests that raking matches a reference implementation and samples meet the target marginals."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rarecast.functions.frames import create_local_df
from rarecast.llm import queries
from rarecast.llm.mixing import TargetMarginal, classify_topic, assign_mixture_sample
from tests.llm.corpora import (
    collect_by_id,
    make_documents,
    has_no_python_udfs,
    generate_text,
)
from tests.support import to_sorted_pandas

SCHEMA = "doc_id long, source string, lang string, topic string, tokens long"
TARGETS = {
    "source": {"web": 0.5, "books": 0.3, None: 0.2},
    "lang": {"en": 0.6, "fr": 0.4},
    "topic": {"law": 0.5, "science": 0.5},
}


@pytest.fixture(scope="module")
def skewed(spark):
    rng, rows = random.Random(5), []
    for doc_id in range(8000):
        source = rng.choices(list(TARGETS["source"]), [7, 2, 1])[0]
        lang = "fr" if rng.random() < (0.5 if source == "books" else 0.2) else "en"
        topic = "law" if rng.random() < (0.5 if lang == "fr" else 0.3) else "science"
        rows.append((doc_id, source, lang, topic, rng.randint(1, 200)))
    return create_local_df(spark, rows, SCHEMA)


def collect_mixture(docs_df, marginals, **options):
    mixture_df = assign_mixture_sample(docs_df, marginals, F.col("tokens"), **options)
    assert has_no_python_udfs(mixture_df)
    return to_sorted_pandas(
        mixture_df.select("*", "mixture.*").drop("mixture"), "doc_id"
    ).fillna({"source": "-"})


def test_weights_match_reference_raking_and_sample_meets_targets(skewed):
    mixture_pdf = collect_mixture(
        skewed,
        [TargetMarginal(F.col(name), weights) for name, weights in TARGETS.items()],
    )
    target_shares = {
        name: mixture_pdf[name].map(targets).fillna(0.2)
        for name, targets in TARGETS.items()
    }

    def compute_shares(amounts, name):
        return amounts.groupby(mixture_pdf[name]).transform("sum") / amounts.sum()

    weights = np.ones(len(mixture_pdf))
    for name in list(TARGETS) * 50:
        weights = (
            weights
            * target_shares[name]
            / compute_shares(weights * mixture_pdf.tokens, name)
        )
    np.testing.assert_allclose(mixture_pdf.weight, weights, rtol=1e-3)
    for name in TARGETS:
        expected_shares = compute_shares(
            mixture_pdf.tokens * mixture_pdf.probability, name
        )
        sampled_shares = compute_shares(mixture_pdf.tokens * mixture_pdf.sampled, name)
        np.testing.assert_allclose(expected_shares, target_shares[name], atol=0.005)
        np.testing.assert_allclose(sampled_shares, target_shares[name], atol=0.04)
    assert mixture_pdf.probability.max() == 1


def test_sampling_meets_token_budget_and_is_unaffected_by_salting(skewed, request):
    marginals = [TargetMarginal(F.col("source"), exponent=0.0)]
    mixture_pdf = collect_mixture(skewed, marginals, token_budget=90_000)
    tokens_per_source = (
        (mixture_pdf.probability * mixture_pdf.tokens).groupby(mixture_pdf.source).sum()
    )
    np.testing.assert_allclose(tokens_per_source, 30_000)
    request.getfixturevalue("tight_limits")
    salted_pdf = collect_mixture(skewed.repartition(3), marginals, token_budget=90_000)
    assert salted_pdf.sampled.equals(mixture_pdf.sampled)


def test_handles_edge_case_rows_and_missing_categories(spark):
    rows = [
        (1, "a", 30),
        (1, "a", 30),
        (None, "b", 20),
        (3, "b", None),
        (4, "b", 0),
        (5, "c", 20),
    ]
    docs_df = create_local_df(spark, rows, "doc_id long, source string, tokens long")
    docs_df = docs_df.withColumns(
        {"_cell": F.lit(1), "_weight": F.lit(2), "mixture": F.lit(3)}
    )
    marginals = [TargetMarginal(F.col("source"), {"a": 1, "b": 1, "absent": 8})]
    mixture_pdf = collect_mixture(docs_df, marginals, max_shortfall=0.0)
    np.testing.assert_allclose(mixture_pdf.probability, [1 / 3, 1 / 3, 0, 0, 0, 1])
    assert set(mixture_pdf["_cell"]) == {1} and set(mixture_pdf["_weight"]) == {2}
    assert collect_mixture(docs_df.limit(0), marginals).empty
    with pytest.raises(ValueError, match="not negative"):
        collect_mixture(docs_df, [TargetMarginal(F.col("source"), {"a": -1})])


def test_first_marginal_takes_precedence_on_conflict(spark, caplog):
    docs_df = create_local_df(
        spark, [(1, "a", "en", "", 10), (2, "b", "fr", "", 10)], SCHEMA
    )
    marginals = [
        TargetMarginal(F.col("source"), {"a": 4, "b": 1}),
        TargetMarginal(F.col("lang")),
    ]
    np.testing.assert_allclose(
        collect_mixture(docs_df, marginals, max_sweeps=2).weight, [1.6, 0.4]
    )
    assert "not all met" in caplog.text


def test_classifies_topics_by_keyword(spark):
    topic_by_text = {
        "The COURT upheld the (license).": "law",
        "court software": "computing",
        generate_text(1, 100_000) + " theorem": "science",
        "courtly words": "general",
        "": "general",
        None: "general",
    }
    actual = collect_by_id(
        make_documents(spark, topic_by_text), classify_topic(F.col("text"))
    )
    assert actual == dict(enumerate(topic_by_text.values()))


def test_query_rebalances_languages(spark, medium_dir):
    mixture_pdf = to_sorted_pandas(queries.source_mixture(spark, medium_dir), "doc_id")
    targets = mixture_pdf.groupby("lang").n_tokens.sum() ** 0.7
    expected_tokens = (
        (mixture_pdf.n_tokens * mixture_pdf.probability).groupby(mixture_pdf.lang).sum()
    )
    np.testing.assert_allclose(
        expected_tokens / expected_tokens.sum(), targets / targets.sum(), atol=0.006
    )
