"""Streaming monitoring statistics over labelled records and logged scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rarecast.functions.numbers import mean
from rarecast.operators import cleaning, metrics
from rarecast.operators.levels import level_counts
from rarecast.operators.quantiles import unpivot_measures
from rarecast.plans.evaluation import MODEL
from rarecast.session import output_folder
from rarecast.settings import AGE_GROUP, DEFAULTS, GENDER, Settings
from rarecast.sources.tables import stream_table
from rarecast.streaming.sinks import upsert_into


def _scaler_statistics(df: DataFrame, settings: Settings) -> DataFrame:
    """Compute per-measure scaler statistics matching a batch fit after imputation and filtering.

    The fill value changes with every record, so nulls cannot be imputed on arrival. Instead, they
    are counted and pooled with the observed values as an extra group with zero variance.
    """
    is_included = cleaning.is_included(F.col(GENDER), settings)
    value = F.when(is_included, F.col("value"))
    fill_value = F.col("fill_value")
    fill_aggregate = cleaning.fill_aggregate(F.col("value"), settings)
    moments_df = (
        unpivot_measures(
            cleaning.nullify_non_finite(df, settings), settings.measures, [GENDER]
        )
        .groupBy("measure")
        .agg(
            F.when(F.col("measure") == settings.fill_column, fill_aggregate).alias(
                "fill_value"
            ),
            F.count_if(is_included & value.isNull()).alias("missing_values"),
            F.count(value).alias("given"),
            mean(value).alias("mean"),
            F.var_pop(value).alias("variance"),
        )
    )

    def zero_if_null(column: Column) -> Column:
        return F.coalesce(column, F.lit(0))

    imputed_count = zero_if_null(
        F.when(fill_value.isNotNull(), F.col("missing_values"))
    )
    value_count = F.col("given") + imputed_count
    imputed_ratio = F.try_divide(imputed_count, value_count)
    delta = zero_if_null(fill_value - F.col("mean"))
    variance = (1 - imputed_ratio) * (
        zero_if_null(F.col("variance")) + imputed_ratio * delta * delta
    )
    return moments_df.select(
        "measure",
        "fill_value",
        "missing_values",
        value_count.alias("value_count"),
        (F.coalesce("mean", fill_value) + imputed_ratio * delta).alias("fit_mean"),
        F.when(variance == 0, 1.0).otherwise(F.sqrt(variance)).alias("fit_scale"),
    )


def stream_scaler_statistics(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Upsert each measure's fill value and scaler statistics to monitor drift from a model's fit."""
    patients_df = stream_table(
        spark, data_dir, "patients", settings.stream_files_per_batch
    )
    path = f"{output_folder(spark, out_dir, 'stream')}/scaler_statistics"
    return upsert_into(
        _scaler_statistics(patients_df, settings), ["measure"], path, settings
    )


def stream_category_target_counts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Upsert running target counts per category level, including previously unseen levels."""
    patients_df = stream_table(
        spark, data_dir, "patients", settings.stream_files_per_batch
    )
    cohort_df = cleaning.with_age_group(
        cleaning.filter_included_genders(patients_df, settings), settings
    )
    counts_df = level_counts(
        cohort_df, (*settings.text_columns, AGE_GROUP), settings.target
    )
    non_null_df = counts_df.filter(F.col("level_value").isNotNull())
    path = f"{output_folder(spark, out_dir, 'stream')}/category_counts"
    return upsert_into(non_null_df, ["column_name", "level_value"], path, settings)


def stream_model_metrics(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Upsert each model's confusion counts and metrics as labelled scores arrive."""
    scores_df = stream_table(
        spark, data_dir, "holdout_scores", settings.stream_files_per_batch
    )
    counts_df = metrics.confusion_counts(metrics.filter_finite_scores(scores_df), MODEL)
    metrics_df = metrics.with_metrics(counts_df).drop("scored_rows", "positives")
    path = f"{output_folder(spark, out_dir, 'stream')}/model_metrics"
    return upsert_into(metrics_df, MODEL, path, settings)
