"""Infer column types for exports with an unknown schema and clean each file accordingly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarecast.functions.csv_text import ascii_lower, inferred_type, null_if_missing
from rarecast.operators.cleaning import compute_group_fill_values, is_included
from rarecast.operators.encoding import gender_code
from rarecast.operators.exports import data_lines, find_headers, header_index
from rarecast.operators.skew import join_lookup
from rarecast.session import checkpoint
from rarecast.settings import GENDER, Settings


def _parse_table_lines(
    lines: DataFrame, headers: DataFrame, *columns: str
) -> DataFrame:
    """Keep data lines with no more fields than their header and extract ``columns`` as text."""
    layouts = headers.select(
        "file_id",
        "header_columns",
        *[header_index(name).alias(name) for name in columns],
    )
    joined = join_lookup(data_lines(lines), layouts, ["file_id"], "left")
    valid_lines = joined.filter(
        F.array_size("fields") <= F.coalesce("header_columns", F.lit(0))
    )
    return valid_lines.withColumns(
        {n: null_if_missing(F.get("fields", F.col(n))) for n in columns}
    )


def _cells(table: DataFrame, *extra_columns: Column) -> DataFrame:
    """Explode each line into one (file_id, position, text) row per header column."""
    padding = F.array_repeat(F.lit(""), F.col("header_columns") - F.size("fields"))
    exploded = F.posexplode(F.concat("fields", padding)).alias("position", "text")
    return table.select("file_id", *extra_columns, exploded).withColumn(
        "text", null_if_missing(F.col("text"))
    )


def _describe_columns(
    headers: DataFrame, cells: DataFrame, *aggregates: Column
) -> DataFrame:
    """Return column_name, inferred_type and ``aggregates`` for each file and column position."""
    column_type = inferred_type(F.col("text")).alias("inferred_type")
    column_stats = cells.groupBy("file_id", "position").agg(column_type, *aggregates)
    names = headers.select(
        "file_id", F.posexplode("names").alias("position", "column_name")
    )
    return column_stats.join(names, ["file_id", "position"])


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the type of each column in each file from all of its values."""
    missing_count = F.count_if(F.col("text").isNull()).alias("missing_values")
    headers = find_headers(lines)
    return _describe_columns(
        headers, _cells(_parse_table_lines(lines, headers)), missing_count
    ).select(
        "file_id",
        (F.col("position") + 1).alias("column_no"),
        "column_name",
        "inferred_type",
        "missing_values",
    )


def _build_cleaning_rules(
    headers: DataFrame, table: DataFrame, settings: Settings
) -> DataFrame:
    """Build each file's ``numeric`` and ``category`` rule arrays, with one rule per column."""
    included, text = F.col("kept"), F.col("text")
    # min() on strings needs a sort-based aggregate, so deduplicate first to keep the sort small.
    cells = _cells(table, is_included(F.col(GENDER), settings).alias("kept")).distinct()
    column_stats = _describe_columns(
        headers,
        cells,
        F.min(F.when(included, text)).alias("baseline"),
        F.bool_and(
            ~included | gender_code(text, settings.gender_codes).isNotNull()
        ).alias("codable"),
    ).withColumn("name", ascii_lower(F.col("column_name")))

    name = F.col("name")
    is_text = F.col("inferred_type") == "text"
    is_coded = is_text & (name == GENDER) & F.col("codable")
    fill_value = F.when(name == settings.fill_column, F.col("fill"))

    def collect_rules(condition: Column, *extra_fields: Column | str) -> Column:
        rule = F.struct("position", "name", *extra_fields)
        return F.sort_array(F.collect_list(F.when(condition, rule)))

    return (
        column_stats.join(
            compute_group_fill_values(table, settings, ["file_id"]), "file_id", "left"
        )
        .withColumn("used", ~name.isin(settings.key, *settings.drop_columns))
        .withColumns({"coded": is_coded, "fill": fill_value})
        .groupBy("file_id")
        .agg(
            collect_rules(F.col("used") & (~is_text | is_coded), "coded", "fill").alias(
                "numeric"
            ),
            collect_rules(F.col("used") & is_text & ~is_coded, "baseline").alias(
                "category"
            ),
        )
    )


def clean_by_inferred_types(lines: DataFrame, settings: Settings) -> DataFrame:
    """Clean each file independently and return (file_id, line_no, numbers, ones).

    ``numbers`` holds the name and value of each numeric column, and ``ones`` holds the names of
    the one-hot indicators set to 1. This sparse encoding needs only each column's baseline
    (minimum) value, so even a free-text column that is unique per line is fully encoded.
    """
    headers = find_headers(lines)
    table = _parse_table_lines(lines, headers, GENDER, settings.fill_column)
    rules = checkpoint(_build_cleaning_rules(headers, table, settings))
    included_lines = table.filter(is_included(F.col(GENDER), settings)).select(
        "file_id", "line_no", "fields"
    )
    rule_bytes = 2 * F.octet_length(F.to_json(F.struct("numeric", "category")))

    def get_field(rule: Column) -> Column:
        return F.get("fields", rule["position"])

    def parse_numeric(rule: Column) -> Column:
        parsed = F.coalesce(
            null_if_missing(get_field(rule)).try_cast("double"), rule["fill"]
        )
        value = F.when(
            rule["coded"], gender_code(get_field(rule), settings.gender_codes)
        )
        return F.struct(
            rule["name"].alias("name"), value.otherwise(parsed).alias("value")
        )

    def encode_category(rule: Column) -> Column:
        is_non_baseline = null_if_missing(get_field(rule)) != rule["baseline"]
        return F.when(is_non_baseline, F.concat_ws("_", rule["name"], get_field(rule)))

    return join_lookup(included_lines, rules, ["file_id"], row_bytes=rule_bytes).select(
        "file_id",
        "line_no",
        F.transform("numeric", parse_numeric).alias("numbers"),
        F.sort_array(F.array_compact(F.transform("category", encode_category))).alias(
            "ones"
        ),
    )
