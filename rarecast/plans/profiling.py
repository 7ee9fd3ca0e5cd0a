"""Cohort profiling jobs that build the tables used for exploratory charts."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarecast.functions.frames import (
    create_local_df,
    filter_existing_columns,
    union_all,
)
from rarecast.functions.numbers import percent
from rarecast.operators import cleaning, correlations, distributions, levels, summaries
from rarecast.operators.quantiles import unpivot_measures, value_counts
from rarecast.plans import cohort
from rarecast.plans.preparation import FINAL, patient_stages
from rarecast.session import (
    run_concurrently,
    compute_once,
    output_folder,
    was_cancelled,
)
from rarecast.settings import AGE, AGE_GROUP, CLINIC, DEFAULTS, NO_AGE_GROUP, Settings
from rarecast.sources.outputs import publish
from rarecast.sources.stages import read_stage

log = logging.getLogger(__name__)

SUMMARY_COLUMNS = (
    "feature string, `{target}` int, class_rows bigint, class_percent double, value_count bigint, "
    "minimum double, q1 double, median double, q3 double, maximum double, target_correlation double"
)
# Maps each chart table to its (subject column, plotted value column).
CHARTS = {
    "class_balance": (None, "row_count"),
    "measure_histograms": ("measure", "row_count"),
    "measure_densities": ("measure", "density"),
    "target_correlations": ("feature", "correlation"),
    "top_correlation_matrix": ("feature_a", "correlation"),
    "indicator_target_counts": ("feature", "row_count"),
    "age_group_target_counts": (AGE_GROUP, "row_count"),
    "box_statistics": ("measure", "median"),
    "box_outliers": ("measure", "measure_value"),
}


def write_profile(
    df: DataFrame, folder: str, settings: Settings
) -> dict[str, DataFrame]:
    """Publish the profile tables of a cleaned cohort, and return those that succeeded.

    Profiles have no downstream dependencies, so a failed table does not stop the other tables
    or the caller. The error is logged and recorded in the ``failures`` table.
    """
    spark, target = df.sparkSession, settings.target
    numeric_cols = filter_existing_columns(
        df, (*settings.measures, *settings.flags), "Profiling"
    )
    get_counts = compute_once(
        lambda: value_counts(
            df, numeric_cols, filter_existing_columns(df, [target], "Profiling")
        )
    )
    get_correlations = compute_once(
        lambda: correlations.target_correlations(df, settings)
    )

    def get_measure_counts() -> DataFrame:
        return get_counts().filter(F.col("measure").isin(*settings.measures))

    table_builders = {
        "feature_summary": lambda: summaries.feature_summary(
            df, get_counts(), numeric_cols, target
        ),
        "class_balance": lambda: levels.class_counts(df, target),
        "measure_histograms": lambda: distributions.histograms(get_measure_counts()),
        "measure_densities": lambda: distributions.densities(get_measure_counts()).drop(
            "bandwidth"
        ),
        "target_correlations": lambda: correlations.ranked(
            get_correlations(), settings
        ),
        "top_correlation_matrix": lambda: correlations.top_matrix(
            df, get_correlations(), settings
        ),
        "indicator_target_counts": lambda: levels.binary_feature_counts(df, settings),
        "age_group_target_counts": lambda: _age_group_counts(df, settings),
        "box_statistics": lambda: distributions.box_statistics(
            get_measure_counts(), target
        ),
        "box_outliers": lambda: _find_outliers(df, get_measure_counts(), settings),
    }
    if not filter_existing_columns(df, [AGE], "Counting age groups"):
        del table_builders["age_group_target_counts"]
    published, failures = {}, []

    def try_publish(name: str, build: Callable[[], DataFrame]) -> None:
        try:
            published[name] = publish(build(), f"{folder}/profile/{name}")
        except Exception as error:
            if was_cancelled(error):
                raise
            log.exception("The profile table %s failed", name)
            failures.append((name, str(error)))

    run_concurrently(
        spark,
        [partial(try_publish, name, build) for name, build in table_builders.items()],
    )
    try_publish(
        "failures",
        lambda: create_local_df(spark, failures, "profile_table string, error string"),
    )
    return published


def profile_report(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Write every profile table, and return the summary of each numeric feature by class.

    Returns an empty DataFrame if the summary table failed.
    """
    df = cohort.load_cleaned_patients(spark, data_dir, settings)
    published = write_profile(df, output_folder(spark, out_dir, "profile"), settings)
    if "feature_summary" not in published:
        return create_local_df(
            spark, [], SUMMARY_COLUMNS.format(target=settings.target)
        )
    return published["feature_summary"]


def profile_saved_stage(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
    saved: str | None = None,
) -> DataFrame:
    """Write every chart table using only a final stage, and summarize the output.

    Reads the stage of an earlier run from ``saved``, or builds it from the patients if omitted.
    Returns the row count and the sum of absolute plotted values per table and subject.
    """
    folder = output_folder(spark, out_dir, "profile")
    if saved is None:
        stages = patient_stages(spark, data_dir, folder, settings)
        stages.finish(stages.preprocess())
    stage = read_stage(spark, saved or f"{folder}/stages/{FINAL}")
    settings = replace(settings, gender_codes=stage.encoding.gender_codes)
    published = write_profile(stage.encoding.decode(stage.rows), folder, settings)
    chart_values_df = union_all(
        published[name].select(
            F.lit(name).alias("table_name"),
            (F.col(subject_col) if subject_col else F.lit(settings.target)).alias(
                "subject"
            ),
            F.abs(value_col).cast("double").alias("value"),
        )
        for name, (subject_col, value_col) in CHARTS.items()
        if name in published
    )
    agg_exprs = F.count("*").alias("table_rows"), F.sum("value").alias("value_sum")
    return chart_values_df.groupBy("table_name", "subject").agg(*agg_exprs)


def missing_value_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count missing values per column and class, since values are rarely missing at random."""
    return summaries.missing_values(cohort.load_patients(spark, data_dir), settings)


def category_levels(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the levels of each categorical column with their row counts and indicator columns."""
    return levels.index_levels(
        cohort.load_included_patients(spark, data_dir, settings), settings
    )


def class_balance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the row count and percentage of each target class."""
    return levels.class_counts(
        cohort.load_included_patients(spark, data_dir, settings), settings.target
    )


def age_group_target_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the outcomes in each age group; out-of-range ages are grouped under 'none'."""
    return _age_group_counts(
        cohort.load_included_patients(spark, data_dir, settings), settings
    )


def _age_group_counts(df: DataFrame, settings: Settings) -> DataFrame:
    positive_percent = percent(F.col("positives"), F.col("row_count"))
    return (
        cleaning.with_age_group(df, settings, NO_AGE_GROUP)
        .groupBy(AGE_GROUP)
        .agg(F.count("*").alias("row_count"), *levels.outcome_counts(settings.target))
        .select(
            AGE_GROUP,
            "row_count",
            "positives",
            "negatives",
            positive_percent.alias("positive_percent"),
        )
    )


def indicator_target_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cross-tabulate each binary feature against the target to show their association."""
    return levels.binary_feature_counts(
        cohort.load_included_patients(spark, data_dir, settings), settings
    )


def measure_histograms(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build an equal-width histogram per measure; sample size and spread set the bin count."""
    df = cohort.load_cleaned_patients(spark, data_dir, settings)
    return distributions.histograms(value_counts(df, settings.measures))


def measure_densities(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate each measure's Gaussian kernel density estimate at 200 evenly spaced points."""
    df = cohort.load_cleaned_patients(spark, data_dir, settings)
    return distributions.densities(value_counts(df, settings.measures)).drop(
        "bandwidth"
    )


def approx_measure_densities(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Approximate the densities to within 1% of their peak, regardless of cardinality."""
    df = cohort.load_cleaned_patients(spark, data_dir, settings)
    return distributions.approx_densities(unpivot_measures(df, settings.measures))


def target_correlations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank every numeric and encoded feature by its correlation with the target."""
    df = cohort.load_cleaned_patients(spark, data_dir, settings)
    return correlations.ranked(correlations.target_correlations(df, settings), settings)


def top_correlation_matrix(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the correlation matrix of the target and its ten highest-ranked features."""
    df = cohort.load_cleaned_patients(spark, data_dir, settings)
    return correlations.top_matrix(
        df, correlations.target_correlations(df, settings), settings
    )


def box_statistics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute box plot statistics per measure and class: exact quartiles, whiskers and outliers."""
    df = cohort.load_cleaned_patients(spark, data_dir, settings)
    counts_df = value_counts(df, settings.measures, [settings.target])
    return distributions.box_statistics(counts_df, settings.target)


def box_outliers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the values more than 1.5 * IQR below Q1 or above Q3 for their class."""
    df = cohort.load_cleaned_patients(spark, data_dir, settings)
    return _find_outliers(
        df, value_counts(df, settings.measures, [settings.target]), settings
    )


def _find_outliers(
    df: DataFrame, counts_df: DataFrame, settings: Settings
) -> DataFrame:
    key, target = settings.key, settings.target
    values_df = unpivot_measures(
        df, filter_existing_columns(df, settings.measures, "Outliers"), [key, target]
    )
    outliers_df = distributions.outliers(values_df, counts_df, target)
    return outliers_df.select(
        key, "measure", target, F.col("value").alias("measure_value"), "side"
    )


def approx_box_statistics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Approximate each measure's quartiles by clinic and class, with at most 0.1% rank error."""
    df = cohort.load_cleaned_patients(spark, data_dir, settings)
    return distributions.approx_quartiles(
        df, settings.measures, [CLINIC, settings.target]
    )


def clinic_profiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Profile each clinic's measures before imputation, to identify clinics with atypical data."""
    df = cohort.load_included_patients(spark, data_dir, settings)
    profiles_df = summaries.group_profiles(df, CLINIC, settings)
    return profiles_df.withColumnRenamed("group_rows", "clinic_rows")
