"""Batch jobs. Each takes a SparkSession and a data directory, and returns a DataFrame.

Jobs that write output take an ``out_dir``, which defaults to a new directory under the session's
shared directory. The ``*_sql`` modules hold the equivalent DuckDB queries used by the tests.
"""

from rarecast.plans.exports import (
    audit_export_files,
    clean_with_inferred_schema,
    csv_round_trip,
    infer_export_types,
    read_patient_exports,
    reject_export_lines,
)
from rarecast.plans.profiling import (
    age_group_target_counts,
    approx_box_statistics,
    approx_measure_densities,
    box_outliers,
    box_statistics,
    category_levels,
    class_balance,
    clinic_profiles,
    indicator_target_counts,
    measure_densities,
    measure_histograms,
    missing_value_profile,
    profile_report,
    profile_saved_stage,
    target_correlations,
    top_correlation_matrix,
)

__all__ = [
    "age_group_target_counts",
    "approx_box_statistics",
    "approx_measure_densities",
    "audit_export_files",
    "box_outliers",
    "box_statistics",
    "category_levels",
    "class_balance",
    "clean_with_inferred_schema",
    "clinic_profiles",
    "csv_round_trip",
    "indicator_target_counts",
    "infer_export_types",
    "measure_densities",
    "measure_histograms",
    "missing_value_profile",
    "profile_report",
    "profile_saved_stage",
    "read_patient_exports",
    "reject_export_lines",
    "target_correlations",
    "top_correlation_matrix",
]
