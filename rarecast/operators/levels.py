"""Counts of categorical values by target class.

Results are derived from a single long-format table of value counts, so indicator columns are
never materialised and there is no limit on column cardinality.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rarecast.functions.frames import explode_records, filter_existing_columns
from rarecast.functions.numbers import percent
from rarecast.operators.encoding import gender_code, unpivot_levels
from rarecast.operators.ordered import with_row_number, slice_by_sorting
from rarecast.session import checkpoint
from rarecast.settings import GENDER, Settings

# The catch-all category is too uninformative to chart against the target.
CATCH_ALL = "Other"


def outcome_counts(target: str) -> list[Column]:
    """Return aggregate expressions that count negatives and positives."""
    return [
        F.count_if(F.col(target) == 0).alias("negatives"),
        F.count_if(F.col(target) == 1).alias("positives"),
    ]


def class_counts(df: DataFrame, target: str, group_by: Sequence[str] = ()) -> DataFrame:
    """Return each class's row_count and its percentage of the ``group_by`` group."""
    counts = df.groupBy(*group_by, target).agg(F.count("*").alias("row_count"))
    group_total = F.sum("row_count").over(
        Window.partitionBy(*group_by, F.col(target).isNull())
    )
    return counts.withColumn("percent", percent(F.col("row_count"), group_total))


def level_counts(df: DataFrame, columns: Sequence[str], target: str) -> DataFrame:
    """Return (column_name, level_value, negatives, positives), treating null as its own level."""
    unpivoted = unpivot_levels(df, columns, [target])
    return unpivoted.groupBy("column_name", "level_value").agg(*outcome_counts(target))


def describe_levels(
    df: DataFrame, columns: Sequence[str], settings: Settings
) -> DataFrame:
    """Extend :func:`level_counts` with per-column totals and each level's encoding.

    ``coded`` is true for gender when all its values map to a 0/1 code. ``indicator`` is the
    level's one-hot indicator name. It is null for coded gender, for null values and for the
    column's baseline (minimum) value.
    """
    counts = checkpoint(level_counts(df, columns, settings.target))
    value = F.col("level_value")
    all_codable = F.bool_and(gender_code(value, settings.gender_codes).isNotNull())
    column_stats = counts.groupBy("column_name").agg(
        F.min(value).alias("baseline"),
        ((F.col("column_name") == GENDER) & all_codable).alias("coded"),
        F.sum("negatives").alias("all_negatives"),
        F.sum("positives").alias("all_positives"),
    )
    indicator_name = F.concat_ws("_", "column_name", value)
    return counts.join(F.broadcast(column_stats), "column_name").withColumn(
        "indicator",
        F.when(~F.col("coded") & (value != F.col("baseline")), indicator_name),
    )


def index_levels(df: DataFrame, settings: Settings) -> DataFrame:
    """Number the distinct values of each text column in code-point order, with nulls last."""
    levels = describe_levels(
        df,
        filter_existing_columns(df, settings.text_columns, "Listing values"),
        settings,
    )
    sort_key = F.struct(F.col("level_value").isNull(), "level_value")
    ordered = slice_by_sorting(levels, ["column_name"], sort_key)
    return with_row_number(ordered, "level_no").select(
        "column_name",
        F.col("level_no").cast("int"),
        "level_value",
        (F.col("negatives") + F.col("positives")).alias("row_count"),
        "indicator",
    )


def binary_feature_counts(df: DataFrame, settings: Settings) -> DataFrame:
    """Count rows by feature, feature_value and class for flags, coded gender and indicators."""
    columns = filter_existing_columns(
        df, (*settings.flags, *settings.text_columns), "Counting indicators"
    )
    levels = describe_levels(df, columns, settings)
    column = F.col("column_name")
    value = F.col("level_value")
    is_indicator = F.col("indicator").isNotNull() & column.isin(*settings.categories)
    binary_levels = levels.filter(
        column.isin(*settings.flags)
        | F.col("coded")
        | (is_indicator & (value != CATCH_ALL))
    )
    encoded_value = (
        F.when(is_indicator, 1)
        .when(F.col("coded"), gender_code(value, settings.gender_codes))
        .otherwise(value.try_cast("int"))
    )
    records = []
    for label, count_column in enumerate(("negatives", "positives")):
        level_count = F.col(count_column)
        complement_count = F.when(
            is_indicator, F.col(f"all_{count_column}") - level_count
        )
        records.append(
            {
                "feature_value": encoded_value,
                settings.target: label,
                "row_count": level_count,
            }
        )
        records.append(
            {"feature_value": 0, settings.target: label, "row_count": complement_count}
        )
    feature = F.when(is_indicator, F.col("indicator")).otherwise(column)
    return binary_levels.select(
        feature.alias("feature"), explode_records(records)
    ).filter(F.col("row_count") > 0)


def find_unseen_values(
    reference: DataFrame, requests: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Find values in already deduplicated ``requests`` that are absent from ``reference``.

    Returns each value's request count, clinic count and first request time. Requests are
    aggregated by value before the anti join, so frequent values do not cause skew.
    """
    join_keys = ["column_name", "level_value"]
    request_stats = (
        unpivot_levels(requests, columns, ["clinic_id", "requested_at"])
        .filter(F.col("level_value").isNotNull())
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("requests"),
            F.count_distinct("clinic_id").alias("clinics"),
            F.min("requested_at").alias("first_requested_at"),
        )
    )
    unseen = request_stats.join(
        unpivot_levels(reference, columns).distinct(), join_keys, "left_anti"
    )
    return unseen.withColumnRenamed("level_value", "unseen_value")
