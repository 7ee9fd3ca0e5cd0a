"""Test the five-stage pipeline end to end on a synthetic corpus with one case per stage."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rarecast.functions.frames import create_local_df
from rarecast.session import checkpoint_to_parquet
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    replace_words,
    generate_text,
)

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="No tokenizer folder"
)


def make_corpus(spark, rows):
    docs_df = create_local_df(spark, rows, DOCUMENT_SCHEMA)
    return docs_df.withColumn("n_chars", F.char_length("text").cast("long"))


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_texts = {doc_id: generate_text(doc_id, 120) for doc_id in range(60)}
    rows = [
        (n, f"Site menu\n{clean_texts[n]}", "en", "big" if n < 54 else "small")
        for n in clean_texts
    ]
    rows += [
        (60, "buy " * 80, "en", "small"),
        (61, None, "en", "small"),
        (62, clean_texts[55], "en", "small"),
        (63, replace_words(clean_texts[56], 40), "en", "small"),
    ]
    make_corpus(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = corpus_pipeline.run(spark, str(tmp_path))

    lengths = collect_by_id(result_df, "n_chars")
    assert lengths == {doc_id: len(clean_texts[doc_id]) for doc_id in lengths}
    assert set(range(54, 60)) <= set(lengths) and 15 <= len(lengths) <= 35
    assert result_df.filter("NOT round_trip OR n_pieces < 120").isEmpty()


@pytest.mark.parametrize(
    "stage, kept",
    [
        ("quality_rules", [20, 20, None]),
        ("line_dedup", [*range(len(EDGE_CASE_TEXTS)), 20, 20, None]),
        ("near_dedup", [0, 1, *range(3, len(EDGE_CASE_TEXTS)), 20, None]),
        ("source_mixing", [*range(3, len(EDGE_CASE_TEXTS)), 20, 20, None]),
        ("sentencepiece", [*range(len(EDGE_CASE_TEXTS)), 20, 20, None]),
    ],
)
def test_stage_handles_edge_cases_column_conflicts_and_empty_input(spark, stage, kept):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(20, generate_text(1, 50))] * 2,
        (None, generate_text(2, 60_000)),
    ]
    conflicting_columns = {
        name: F.lit(name)
        for name in ("quality", "line_counts", "kept", "mixture", "topic")
    }
    docs_df = make_corpus(spark, [(*row, None, None) for row in rows]).withColumns(
        conflicting_columns
    )
    run_stage = dict(corpus_pipeline.STAGES)[stage]

    result_df = checkpoint_to_parquet(run_stage(spark, docs_df, ""), stage)
    assert [
        row.doc_id for row in result_df.orderBy(F.asc_nulls_last("doc_id")).collect()
    ] == kept
    assert result_df.select(*conflicting_columns).distinct().collect() == [
        tuple(conflicting_columns)
    ]
    assert stage == "sentencepiece" or result_df.dtypes == docs_df.dtypes
    assert checkpoint_to_parquet(
        run_stage(spark, docs_df.limit(0), ""), stage
    ).isEmpty()
