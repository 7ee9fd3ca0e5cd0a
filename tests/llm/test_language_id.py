"""Tests for language identification, covering held-out accuracy and edge cases."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rarecast.functions.frames import create_local_df
from rarecast.llm import queries
from rarecast.llm.kernels import svm
from rarecast.llm.language_id import fit_language_id_model, identify_language
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    collect_by_id,
    make_documents,
    generate_text,
)
from tests.support import to_sorted_pandas, read_pandas

# Synthetic languages with real language codes. Languages in a family differ by one syllable.
SYLLABLES = {
    "da": "sk je ld er øj".split(),
    "nb": "sk je ld er øy".split(),
    "sv": "sk je ld er ö".split(),
    "es": "ra mo ta ci ón".split(),
    "pt": "ra mo ta ci ão".split(),
    "xx": "山 川 日 月".split(),
}


def make_labelled_documents(spark, start_id, docs_per_language):
    labels = enumerate(list(SYLLABLES) * docs_per_language, start_id)
    rows = [
        (doc_id, generate_text(doc_id, 30, SYLLABLES[lang]), lang, "")
        for doc_id, lang in labels
    ]
    return create_local_df(spark, rows, DOCUMENT_SCHEMA)


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (None, "12 34", "fi", None),
        (1, None, "hu", None),
        (1, "text", None, None),
    ]
    docs_df = make_labelled_documents(spark, 0, 150).union(
        create_local_df(spark, invalid_rows, DOCUMENT_SCHEMA)
    )
    return fit_language_id_model(
        docs_df.withColumn("draw", F.lit(0)), rows_per_language=30
    )


def test_svm_finds_maximum_margin():
    features = np.array([[2.0, 0.0], [3.0, 1.0], [-2.0, 0.0], [-4.0, 1.0]])
    weights = svm.fit_svm(features, np.array([1, 1, -1, -1]), cost=100.0)
    np.testing.assert_allclose(weights, [0.5, 0], atol=0.02)


def test_features_are_independent_of_chunk_size(monkeypatch):
    texts = pa.array([generate_text(1, 300), "é", ""])
    expected = svm.features(texts)
    monkeypatch.setattr(svm, "BYTES_AT_ONCE", 7)
    np.testing.assert_array_equal(svm.features(texts), expected)


def test_tie_resolves_to_first_class():
    classifier = svm.OneVsOneClassifier(
        ["a", "b"], np.array([[0, 1]]), np.zeros((1, 2))
    )
    assert [list(output) for output in classifier.decide(np.ones((1, 2)))] == [
        ["a"],
        [0.5],
    ]


def test_hierarchical_model_distinguishes_related_languages(spark, model):
    assert model.families.names == ["germanic", "romance", "only xx"]
    assert [len(classifier.weights) for classifier in model.within.values()] == [
        3,
        1,
        0,
    ]
    rows = identify_language(make_labelled_documents(spark, 5000, 20), model).collect()
    assert all(
        row.language.lang == row.lang and 0.5 < row.language.score <= 1 for row in rows
    )


def test_handles_edge_case_long_and_duplicate_texts(spark, model):
    mixed_text = (
        generate_text(1, 2000, SYLLABLES["es"])
        + " "
        + generate_text(2, 100_000, SYLLABLES["sv"])
    )
    docs_df = make_documents(
        spark, [None, "", " 12 ?! 🙂", mixed_text, "山川日 月山", "山川日 月山"]
    )
    predictions = collect_by_id(
        identify_language(docs_df.withColumn("language", F.lit(1)), model), "language"
    )
    assert [predictions[doc_id].lang for doc_id in range(6)] == ["und"] * 3 + [
        "sv",
        "xx",
        "xx",
    ]
    assert predictions[0].score == 0 and predictions[4] == predictions[5]
    assert identify_language(docs_df.limit(0), model).isEmpty()


def test_handles_single_language_and_empty_training_sets(spark):
    docs_df = make_documents(spark, ["some words"])
    assert collect_by_id(
        identify_language(docs_df, fit_language_id_model(docs_df)), "language"
    ) == {0: ("en", 1.0)}
    empty_model = fit_language_id_model(docs_df.limit(0))
    assert collect_by_id(identify_language(docs_df, empty_model), "language") == {
        0: ("und", 0.0)
    }


def test_query_is_accurate_on_held_out_documents(spark, medium_dir):
    docs_pdf = read_pandas(medium_dir, "documents").sort_values(
        "doc_id", ignore_index=True
    )
    predictions_pdf = to_sorted_pandas(
        queries.language_predictions(spark, medium_dir), "doc_id"
    )
    assert list(predictions_pdf.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in docs_pdf.doc_id
    ]
    assert (predictions_pdf.lang_pred == docs_pdf.lang)[
        predictions_pdf.held_out
    ].mean() > 0.98
