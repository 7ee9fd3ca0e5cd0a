"""Loaders for the patient table at each preprocessing stage used by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rarecast.functions.frames import require_columns
from rarecast.operators import cleaning
from rarecast.operators.features import to_examples
from rarecast.operators.training_sets import TrainingSets, build_training_sets
from rarecast.settings import Settings
from rarecast.sources.tables import read_table


def load_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw labelled patient records."""
    return read_table(spark, data_dir, "patients")


def load_included_patients(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Load patients, drop excluded genders and nullify non-finite measures, without imputing."""
    patients_df = load_patients(spark, data_dir)
    require_columns(patients_df, settings.target)
    return cleaning.filter_included_genders(
        cleaning.nullify_non_finite(patients_df, settings), settings
    )


def load_cleaned_patients(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Load patients, impute missing values, then drop excluded genders."""
    return cleaning.clean(load_patients(spark, data_dir), settings)


def build_model_inputs(
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    hold_out: bool = False,
    cross_validate: bool = False,
) -> TrainingSets:
    """Encode the complete records, optionally holding out a test set and assigning folds."""
    examples = to_examples(load_cleaned_patients(spark, data_dir, settings), settings)
    return build_training_sets(examples, settings, hold_out, cross_validate)
