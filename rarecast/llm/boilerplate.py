"""Line-level deduplication: remove boilerplate lines that appear on many of a host's pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarecast.functions.frames import quoted_col
from rarecast.llm.frames import left_join_lookup, fits_broadcast, unique_column_names
from rarecast.llm.text import has_word, let, split_lines, strip_whitespace
from rarecast.session import checkpoint_to_parquet

MAX_RATIO = 0.01
MIN_PAGES = 4


def extract_host(url: Column) -> Column:
    """Return the lowercase host of a URL without a leading ``www.``, or null if it has none."""
    host = F.regexp_extract(
        url, r"^\s*\w[\w+.-]*://(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)", 1
    )
    return F.nullif(F.regexp_replace(F.lower(host), r"^www\.|\.$", ""), F.lit(""))


def find_boilerplate_lines(
    pages_df: DataFrame,
    host: Column,
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
    text_col: str = "text",
) -> DataFrame:
    """Find lines on more than ``max_ratio`` of a host's pages and on at least ``min_pages`` of them.

    Returns site (the host wrapped in a struct for null-safe joins), line_key, line_pages and
    host_pages. Only 64-bit line hashes are shuffled, after map-side aggregation.
    """
    line_keys = F.transform(
        F.filter(split_lines(quoted_col(text_col)), has_word), _line_key
    )
    # Append one null sentinel key per page; its count is the host's total page count.
    page_keys = F.array_append(F.coalesce(F.array_distinct(line_keys), F.array()), None)
    counts_df = checkpoint_to_parquet(
        pages_df.select(
            _site_key(host).alias("site"), F.explode(page_keys).alias("line_key")
        )
        .groupBy("site", "line_key")
        .agg(F.count("*").alias("line_pages"))
        .filter(F.col("line_pages") >= min_pages),
        "line-counts",
    )
    is_total = F.col("line_key").isNull()
    totals_df = counts_df.filter(is_total).select(
        "site", F.col("line_pages").alias("host_pages")
    )
    can_broadcast = fits_broadcast(totals_df, _estimate_site_bytes())
    joined_df = left_join_lookup(
        counts_df.filter(~is_total), totals_df, "site", F.col("line_key"), can_broadcast
    )
    return joined_df.filter(F.col("line_pages") / F.col("host_pages") > max_ratio)


def drop_boilerplate(
    pages_df: DataFrame,
    host: Column,
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
    text_col: str = "text",
    key_col: str = "doc_id",
    report: str = "line_counts",
) -> DataFrame:
    """Remove the lines found by :func:`find_boilerplate_lines` from ``text_col``, preserving order.

    Adds a struct column, named by ``report``, with n_lines and n_dropped. Lines are split on line
    feeds and compared without surrounding whitespace. A host has fewer than
    (mean lines per page) / max_ratio boilerplate lines, regardless of its page count. If these
    per-host lists can be broadcast, the text is not shuffled; otherwise hot hosts are salted by
    ``key_col``.

    Blank lines and lines exactly at the ratio are kept. Null text stays null and counts as zero
    lines, and a page containing only boilerplate becomes empty. Pages without a host are grouped
    as one site. Every row counts as a page regardless of its key, including duplicates, and
    empty input gives empty output. Text is never truncated. Other columns pass through
    unchanged, except an existing ``report`` column, which is overwritten.
    """
    site_col, temp_col = unique_column_names(pages_df, "_site", "_common")
    boilerplate_df = checkpoint_to_parquet(
        find_boilerplate_lines(pages_df, host, max_ratio, min_pages, text_col)
        .groupBy("site")
        .agg(F.sort_array(F.collect_list("line_key")).alias("line_keys")),
        "boilerplate",
    )
    can_broadcast = fits_broadcast(
        boilerplate_df, _estimate_site_bytes() + 8 * F.size("line_keys").cast("long")
    )
    keyed_df = pages_df.withColumn(site_col, _site_key(host))
    joined_df = left_join_lookup(
        keyed_df,
        boilerplate_df.toDF(site_col, temp_col),
        site_col,
        quoted_col(key_col),
        can_broadcast,
    )

    def clean_lines(all_lines: Column) -> Column:
        return let(
            F.filter(
                all_lines,
                lambda line: ~_sorted_array_contains(F.col(temp_col), _line_key(line)),
            ),
            lambda content_lines: F.struct(
                F.array_join(content_lines, "\n").alias("text"),
                F.struct(
                    _array_size_or_zero(all_lines).alias("n_lines"),
                    (
                        _array_size_or_zero(all_lines)
                        - _array_size_or_zero(content_lines)
                    ).alias("n_dropped"),
                ).alias("report"),
            ),
        )

    input_cols = [quoted_col(name) for name in pages_df.columns]
    return (
        joined_df.select(
            *input_cols,
            let(split_lines(quoted_col(text_col)), clean_lines).alias(temp_col),
        )
        .withColumns(
            {text_col: F.col(temp_col)["text"], report: F.col(temp_col)["report"]}
        )
        .drop(temp_col)
    )


def _site_key(host: Column) -> Column:
    return F.struct(host.cast("string").alias("host"))


def _estimate_site_bytes() -> Column:
    return F.coalesce(F.octet_length("site.host"), F.lit(0)) + 64


def _line_key(line: Column) -> Column:
    return F.xxhash64(strip_whitespace(line))


def _array_size_or_zero(array: Column) -> Column:
    return F.coalesce(F.array_size(array), F.lit(0)).cast("long")


def _sorted_array_contains(sorted_array: Column, target: Column) -> Column:
    """Test membership by binary search, so checking long pages against long lists stays cheap."""
    powers = F.sequence(
        F.floor(F.log2(F.size(sorted_array))).cast("int"), F.lit(0), F.lit(-1)
    )

    def binary_search(value: Column) -> Column:
        def advance(index: Column, power: Column) -> Column:
            next_index = index + F.call_function("shiftleft", F.lit(1), power)
            return F.when(
                F.get(sorted_array, next_index) <= value, next_index
            ).otherwise(index)

        return F.get(sorted_array, F.aggregate(powers, F.lit(0), advance)) == value

    return F.when(sorted_array.isNull(), False).otherwise(let(target, binary_search))
