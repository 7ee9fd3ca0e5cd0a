"""Jobs that load and validate CSV exports from clinics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rarecast.operators import exports, inference
from rarecast.plans import cohort
from rarecast.session import output_folder
from rarecast.settings import DEFAULTS, Settings
from rarecast.sources.csv_files import read_csv, read_exports, write_csv
from rarecast.sources.outputs import publish


def read_patient_exports(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Read each valid export line as a typed patient record with its source file and line number.

    Columns are resolved from each file's header, and missing-value markers become null.
    """
    validated_lines = exports.check_lines(
        read_exports(spark, data_dir, settings), settings
    )
    return exports.valid_records(validated_lines)


def reject_export_lines(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Quarantine invalid lines for repair, recording the first validation error for each."""
    validated_lines = exports.check_lines(
        read_exports(spark, data_dir, settings), settings
    )
    rejects_dir = output_folder(spark, out_dir, "rejects")
    return publish(exports.rejected_lines(validated_lines), f"{rejects_dir}/quarantine")


def audit_export_files(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report each file's status, missing columns and valid record count."""
    return exports.audit_files(read_exports(spark, data_dir, settings), settings)


def infer_export_types(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Infer each file's column types from all values, to detect numbers that load as text."""
    return inference.infer_column_types(read_exports(spark, data_dir, settings))


def clean_with_inferred_schema(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Clean and encode each file using its inferred schema, skipping steps for missing columns."""
    return inference.clean_by_inferred_types(
        read_exports(spark, data_dir, settings), settings
    )


def csv_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the patient table to CSV and read it back."""
    patients_df = cohort.load_patients(spark, data_dir)
    path = f"{output_folder(spark, out_dir, 'csv')}/patients"
    write_csv(patients_df, path)
    return read_csv(spark, path, dict(patients_df.dtypes))
