"""Tests for boilerplate removal against hand-computed results and reference SQL."""

import pytest
from pyspark.sql import functions as F

from rarecast.functions.frames import create_local_df
from rarecast.llm import queries, queries_sql
from rarecast.llm.boilerplate import drop_boilerplate, extract_host
from tests.llm.corpora import collect_by_id, make_documents, has_no_python_udfs
from tests.support import assert_matches_sql


@pytest.mark.parametrize("limits", ["spark", "tight_limits"])
def test_drops_only_lines_frequent_within_same_host(spark, request, limits):
    request.getfixturevalue(limits)
    rows = [(n, "big", f"Menu\nbig {n}\n\nhalf {n % 2}\n  Menu\r") for n in range(40)]
    rows += [(40, "small", "Menu\nown"), (41, "small", "echo\necho\necho\necho")]
    rows += [(42, "small", None), (43, "small", "")]
    rows += [(n, None, "Footer") for n in range(44, 48)]
    pages_df = create_local_df(spark, rows, "doc_id long, host string, text string")
    cleaned_df = drop_boilerplate(pages_df, F.col("host"), max_ratio=0.5)

    expected = {n: f"big {n}\n\nhalf {n % 2}" for n in range(40)}
    expected |= {n: text for n, _, text in rows[40:44]} | dict.fromkeys(
        range(44, 48), ""
    )
    assert collect_by_id(cleaned_df, "text") == expected
    line_counts = collect_by_id(cleaned_df, "line_counts")
    assert [tuple(line_counts[n]) for n in (0, 42, 43, 44)] == [
        (5, 2),
        (0, 0),
        (1, 0),
        (1, 1),
    ]
    assert has_no_python_udfs(cleaned_df)


def test_handles_long_pages_with_many_boilerplate_lines(spark):
    boilerplate = "\n".join(f"line {n}" for n in range(30_000))
    pages_df = make_documents(spark, [f"{boilerplate}\nown {n}" for n in range(4)])
    cleaned_df = drop_boilerplate(pages_df, F.col("source"))
    assert collect_by_id(cleaned_df, "text") == {n: f"own {n}" for n in range(4)}


def test_handles_duplicates_null_keys_column_collisions_and_empty_input(spark):
    rows = [(None, "a", "nav", 1, 2, 3)] * 4 + [(1, "a", "nav\nbody", 1, 2, 3)]
    schema = (
        "doc_id long, site string, text string, _site int, _common int, line_counts int"
    )
    pages_df = create_local_df(spark, rows, schema)
    cleaned_df = drop_boilerplate(pages_df, F.col("site"))
    assert cleaned_df.columns == pages_df.columns
    assert sorted(row[2:5] for row in cleaned_df.collect()) == [("", 1, 2)] * 4 + [
        ("body", 1, 2)
    ]
    assert drop_boilerplate(pages_df.limit(0), F.col("site")).isEmpty()


def test_extracts_host_from_url(spark):
    host_by_url = {
        "https://user@WWW.Example.org:8080/a?b#c": "example.org",
        "http://m.example.org": "m.example.org",
        "http://[::1]:80/": "[::1]",
        "no address": None,
        None: None,
    }
    actual = collect_by_id(
        make_documents(spark, host_by_url), extract_host(F.col("text"))
    )
    assert actual == dict(enumerate(host_by_url.values()))


def test_query_matches_sql(spark, medium_dir):
    cleaned_df = queries.boilerplate_removal(spark, medium_dir)
    assert_matches_sql(cleaned_df, queries_sql.TEXTS_WITHOUT_BOILERPLATE, medium_dir)
    assert not cleaned_df.filter("n_dropped > 0").isEmpty()
