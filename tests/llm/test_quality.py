"""Test quality rules against hand-written cases, a brute-force reference and SQL."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rarecast.llm import queries, queries_sql
from rarecast.llm.quality import QualityRule, assess_quality, filter_by_quality
from rarecast.sources.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    has_no_python_udfs,
    get_executed_plan,
    generate_text,
    split_words,
)
from tests.support import assert_matches_sql

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def brute_force_counts(text):
    words = split_words(text)
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return [
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    ]


def test_counts_match_brute_force(spark):
    rng = random.Random(1)
    parts = ["a", "b", "é#", " ", " ", "\n", "\t"]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(parts, k=size)) for size in range(0, 400, 4)
    ]
    texts += ["x " * count for count in range(8)] + [
        generate_text(1, 150_000) + " " + generate_text(1, 900)
    ]
    quality_by_id = collect_by_id(
        assess_quality(make_documents(spark, texts)), "quality"
    )
    for doc_id, text in enumerate(texts):
        assert [
            quality_by_id[doc_id][name] for name in COUNT_COLUMNS
        ] == brute_force_counts(text)


def test_each_rule_flags_its_target_defect(spark):
    # Synthetic texts, deliberately corrupted for this test.
    words = generate_text(2, 100).split()
    lines = [" ".join(words[start : start + 10]) for start in range(0, 100, 10)]
    cases = {
        " ".join(words): [],
        " ".join(words[:10]): [],
        " ".join(words[:9]): ["n_words"],
        " ".join(words[:90] + words[:10]): [],
        " ".join(words[:89] + words[:11]): ["repeat_word_ratio"],
        " ".join(word * 9 for word in words[:20]): ["mean_word_length"],
        " | ".join(words): ["symbol_ratio"],
        "! ".join(words[:20]): ["exclamation_ratio"],
        " ".join(f"{word} {word}" for word in words[:8]): ["echo_word_ratio"],
        " ".join(word for word in words if len(word) > 3): ["stop_word_ratio"],
        "\nmenu\n".join(lines) + "\nmenu" * 4: ["duplicate_line_ratio"],
        "\n".join(f"• {line}" for line in lines): ["bullet_line_ratio"],
        "... \r\n".join(lines): ["ellipsis_line_ratio"],
        None: ["n_words", "mean_word_length"],
    }
    docs_df = make_documents(spark, cases)
    quality_by_id = collect_by_id(assess_quality(docs_df), "quality")
    assert [quality_by_id[doc_id].failed_rules for doc_id in range(len(cases))] == list(
        cases.values()
    )
    assert sorted(collect_by_id(filter_by_quality(docs_df), "text")) == [0, 1, 3]


def test_quality_rules_are_configurable(spark):
    docs_df = make_documents(spark, ["a b", "a b c"])
    assessed_df = assess_quality(docs_df, [QualityRule("n_words", most=2)])
    assert collect_by_id(assessed_df, "quality.kept") == {0: True, 1: False}
    assert filter_by_quality(docs_df, []).count() == 2
    with pytest.raises(ValueError, match="Unknown measure"):
        assess_quality(docs_df, [QualityRule("charm", least=1)])


def test_handles_duplicate_rows_column_conflicts_and_empty_input(spark):
    docs_df = make_documents(spark, [generate_text(3, 30)]).withColumns(
        {"quality": F.lit(7), "words": F.lit(None)}
    )
    assert [
        row.quality.kept for row in assess_quality(docs_df.union(docs_df)).collect()
    ] == [True, True]
    assert filter_by_quality(docs_df).collect() == docs_df.collect()
    assert assess_quality(docs_df.limit(0)).isEmpty()


def test_plan_is_single_native_projection(spark, small_dir):
    assessed_df = assess_quality(read_table(spark, small_dir, "documents"))
    assert has_no_python_udfs(assessed_df)
    assert get_executed_plan(assessed_df).count(
        "Project"
    ) == 1 and "Exchange" not in get_executed_plan(assessed_df)


def test_query_matches_sql_and_labels(spark, small_dir):
    assessed_df = queries.quality_assessments(spark, small_dir)
    counts_df = assessed_df.select("doc_id", *COUNT_COLUMNS, "base_failed")
    assert_matches_sql(counts_df, queries_sql.TEXT_COUNTS, small_dir)
    labels_df = read_table(spark, small_dir, "labels")
    joined_df = assessed_df.filter("NOT base_failed").join(labels_df, "doc_id")
    assert all(row.kept == bool(row.quality) for row in joined_df.collect())
